"""Customer and revenue analytics over retail invoice lines, built on PySpark.

``functions``   column expressions shared by every job
``operators``   DataFrame transformations: cleaning, validation, marts and reports
``scale``       ordering, pairing and graph operations that stay distributed under key skew
``models``      segmentation, forecasting and recommendation models
``sources``     CSV uploads and exports, JDBC, and stored Parquet tables
``streaming``   the same metrics, updated from the streaming feed
``plans``       runnable jobs that apply the steps above to directories of tables
"""

__version__ = "0.2.0"
