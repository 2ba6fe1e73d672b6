"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_root = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(files.TemporaryFolder(spark, temp_root, "tillmart").path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, empty scratch folder under the checkpoint directory.

    It is removed when the enclosing :func:`scratch_scope` ends or, without one, on application exit.
    """
    folder = files.TemporaryFolder(spark, shared_folder(spark), f"tillmart-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope and write its results before
    the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, spark: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner the
    actual size, so Spark broadcasts the result only when it really is small. It is read back in
    ``spark``, which defaults to the session of ``df``. To keep it beyond the current
    :func:`scratch_scope`, pass a scratch ``folder`` created outside that scope.
    """
    spark = spark or df.sparkSession
    folder = folder or scratch_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
