"""Fixtures for the corpus operator tests."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the corpus tables to a temporary directory.

    The documents table includes extra columns to expose column name collisions.
    """

    def write_tables(
        docs: Sequence[tuple], benchmark: Sequence = (), labels: Sequence = ()
    ) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        int64, string = pa.int64(), pa.string()
        extras = ["extra"] * len(CLASHING_COLUMNS)
        table_specs = {
            "documents": (
                {
                    "doc_id": int64,
                    "text": string,
                    "lang": string,
                    "source": string,
                    "n_chars": int64,
                }
                | dict.fromkeys(CLASHING_COLUMNS, string),
                [
                    (*(*row, None)[:3], None, len(row[1] or "") or None, *extras)
                    for row in docs
                ],
            ),
            "benchmark": ({"item_id": int64, "text": string}, benchmark),
            "labels": ({"doc_id": int64, "quality": pa.int32()}, labels),
        }
        for name, (types, rows) in table_specs.items():
            table = pa.Table.from_pylist(
                [dict(zip(types, row)) for row in rows], pa.schema(types)
            )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write_tables
