"""Helpers for running NumPy code on a corpus inside Spark tasks, in size-bounded slices."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillmart
from tillmart.functions.columns import to_column
from tillmart.scale.partitions import spread
from tillmart.scale.staging import materialize, shared_folder
from tillmart.sources import files

# A task's working memory is a few dozen times the larger of this size and its longest text.
SLICE_BYTES = 3 * 2**19
ROWS_PER_BATCH = 10_000

STAGE_SETTINGS = {
    # Upstream shuffle files are never read again once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to the non-null, valid UTF-8 form that every operator uses."""
    return F.coalesce(F.make_valid_utf8(to_column(text).cast("string")), F.lit(""))


def map_texts(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema_ddl: str,
    *text_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, returning one ``schema_ddl`` struct per row.

    ``func`` receives one list of strings per text column.
    """
    ship_library(spark)
    schema = arrow_schema(schema_ddl)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for batch_slice in slice_batch(batch, batch.column_names, slice_bytes):
                outputs = func(
                    *[strings.to_pylist() for strings in batch_slice.columns]
                )
                yield record_batch(outputs, schema).to_struct_array()

    # Spark would evaluate a deterministic UDF once for a filter and again for the projection.
    udf = F.arrow_udf(process_texts, schema_ddl).asNondeterministic()
    inputs = [sanitize_text(col).alias(f"text_{i}") for i, col in enumerate(text_cols)]
    return udf(F.struct(*inputs))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    payload_col: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing any number of ``schema_ddl`` rows.

    Slices are sized by the byte length of ``payload_col``.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, [payload_col], slice_bytes):
                yield record_batch(func(batch_slice), schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``, producing any number of ``schema_ddl`` rows.

    ``keys`` must be integer columns. Unlike ``applyInArrow``, this sends many groups in one batch,
    which suits very small groups.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch.slice(start, end - start)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(split_by_key, batches)), key=lambda pair: pair[0]
        )
        tables = (
            pa.Table.from_batches([batch_slice for _, batch_slice in group])
            for _, group in groups
        )
        output_rows = chain.from_iterable(map(func, tables))
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield record_batch(list(zip(*batch_rows)), schema)

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema_ddl)
    )


def slice_batch(
    batch: pa.RecordBatch, payload_cols: Sequence[str], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose payload exceeds ``slice_bytes`` by at most one row."""
    sizes = sum(
        pc.binary_length(batch[name]).to_numpy().astype(np.int64)
        for name in payload_cols
    )
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a Spark field list such as ``"id bigint, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given in schema order, casting each to its field type."""
    typed_columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(typed_columns, schema=schema)


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a corpus-sized result in the shared folder and clean up its shuffle files."""
    with session_settings(df.sparkSession, STAGE_SETTINGS):
        return materialize(df, folder=folder)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings for jobs that run inside the block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, even if it is only installed on the driver."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(tillmart.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit distributes.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                zip_info = zipfile.ZipInfo(
                    module.relative_to(package.parent).as_posix()
                )
                archive.writestr(zip_info, module.read_bytes())
        folder = files.TemporaryFolder(spark, shared_folder(spark), "tillmart-code")
        path = f"{folder.path}/tillmart-{uuid.uuid4().hex}.zip"
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
    _shipped_contexts.add(spark.sparkContext)
