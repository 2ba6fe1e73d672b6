"""Entry point for ``python -m tillmart`` and ``spark-submit``."""

from tillmart.cli import main

if __name__ == "__main__":
    main()
