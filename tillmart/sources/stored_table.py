"""A Parquet table with atomic replace, append and upsert operations.

Plain Parquet has no such guarantee: an interrupted overwrite loses the old rows, and a retried
append duplicates the new ones. Each write therefore goes to a new folder and becomes visible only
once the next version's marker file lists that folder. Data files are never modified or deleted, and
the cost of a write does not grow with table size. Concurrent writers are not supported.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmart.scale.joins import join_sparse, staged_semi_join
from tillmart.sources import files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
UNLABELLED = "unlabelled"
NUM_BUCKETS = 2**14
METADATA_SCHEMA = "_deleted boolean, _bucket int, commit string"


class Commit(NamedTuple):
    """Metadata for one commit's data folder. Commit names sort by version."""

    version: int
    kind: str
    label: str
    level: int
    """Compaction level: 0 for a regular write, otherwise how many times its rows were compacted."""
    attempt: str

    @property
    def name(self) -> str:
        return (
            f"{self.version:010d}.{self.kind}.{self.label}.{self.level}.{self.attempt}"
        )

    @classmethod
    def from_name(cls, name: str) -> "Commit":
        version, kind, label, level, attempt = name.split(".")
        return cls(int(version), kind, label, int(level), attempt)


class StoredTable:
    """A versioned Parquet table stored at ``path``. It is empty until the first write.

    Passing a ``label``, such as a batch id, makes a write idempotent: it is skipped if that label
    is already committed. Upserts use null-safe matching on ``key`` and are merged on read. Set
    ``key_can_be_hot`` for skewed data, where one key may account for a large share of the rows.
    Files are sorted by a hash of ``cluster_by`` to enable data skipping in :meth:`rows_sharing`.

    The last ``fold_after`` commits are compacted into one when they have the same kind and level.
    This limits the number of folders without rewriting older files or other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        fold_after: int = 32,
        key_can_be_hot: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self.fold_after = fold_after
        self.key_can_be_hot = key_can_be_hot

    def version(self) -> int:
        """Return the latest version (the commit count) by exponential search over marker files."""

        def is_missing(version: int) -> bool:
            return not files.is_file(self.spark, self._marker(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1 and files.list_entry_names(
            self.spark, f"{self.path}/_commits"
        ):
            raise RuntimeError(
                f"{self.path} was written by tillmart 0.1; load it afresh."
            )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits in ``version`` (default: latest). The last one created the version."""
        version = self.version() if version is None else version
        names = (
            files.read_text(self.spark, self._marker(version)).split()
            if version
            else []
        )
        return [Commit.from_name(name) for name in names]

    def commit_of(self, label: str) -> Commit | None:
        """Return the commit for this label, or None if it was never committed."""
        if not files.is_file(self.spark, self._claim(label)):
            return None
        candidate = Commit.from_name(files.read_text(self.spark, self._claim(label)))
        marker_exists = files.is_file(self.spark, self._marker(candidate.version))
        return (
            candidate
            if marker_exists and candidate in self.commits(candidate.version)
            else None
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed."""
        return self.commit_of(label) is not None

    def read(
        self, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a snapshot as of ``version`` (default: latest). Later writes do not affect it.

        ``where`` is applied before upserts are merged, so that whole files can be skipped. It must
        evaluate to the same result for all stored rows with the same key.
        """
        merged_df = self._merged(self.commits(version), where)
        return merged_df.filter(F.col("_deleted").isNull()).select(*self.schema.names)

    def rows_sharing(
        self, keys_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Semi-join the table with ``keys_df`` on ``cluster_by`` and return the staged result.

        Only the parts of files that hold matching buckets are read. See :meth:`read` for ``where``.
        """
        in_buckets = F.col("_bucket").isin(
            keys_df.agg(F.collect_set(self._bucket())).first()[0]
        )
        pruned_df = self.read(where=in_buckets if where is None else in_buckets & where)
        return staged_semi_join(pruned_df, keys_df, self.cluster_by)

    def written_by(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the rows written by ``commits`` (default: all active), including superseded rows.

        Deleted keys appear as tombstones, with nulls in all non-key columns.
        """
        return self._scan(self.commits() if commits is None else commits).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        self._change(df.select(*self.schema.names), REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._change(df.select(*self.schema.names), APPEND, label)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        stale_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that have a matching key.

        Stored rows with a key in ``stale_keys`` are deleted even if ``df`` has no replacement.
        """
        df = df.select(*self.schema.names)
        if stale_keys is not None:
            tombstones_df = stale_keys.select(*self.key, F.lit(True).alias("_deleted"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._change(df, UPSERT, label)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit, so that reads need no merge."""
        self._commit(
            self.fold(self.read()), self.commits(), REPLACE, UNLABELLED, level=1, kept=0
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Return the rows to write during compaction. Subclasses may override to aggregate them."""
        return df

    def folder_of(self, commit: Commit) -> str:
        """Return the path of the folder containing a commit's Parquet files."""
        return f"{self.path}/commit={commit.name}"

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to delete between writes."""
        in_use = {self.folder_of(commit) for commit in self.commits()}
        names = [
            name
            for name in files.list_entry_names(self.spark, self.path)
            if "commit=" in name
        ]
        return [
            folder for name in names if (folder := f"{self.path}/{name}") not in in_use
        ]

    def _change(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label is not None and self.has(label):
            return
        commits = self.commits()
        num_retained = 0 if kind == REPLACE else len(commits)
        commits = self._commit(
            df, commits, kind, label or UNLABELLED, level=0, kept=num_retained
        )
        while len(recent := commits[-self.fold_after :]) == self.fold_after > 1:
            if any(
                (commit.kind, commit.level) != (kind, recent[-1].level)
                for commit in recent
            ):
                break
            df = self.fold(self._merged(recent).select(*self.schema.names, "_deleted"))
            num_retained = len(commits) - len(recent)
            commits = self._commit(
                df, commits, kind, recent[-1].label, recent[-1].level + 1, num_retained
            )

    def _commit(
        self,
        df: DataFrame,
        base: list[Commit],
        kind: str,
        label: str,
        level: int,
        kept: int,
    ) -> list[Commit]:
        """Commit ``df`` as the version after ``base``, retaining its first ``kept`` commits."""
        version = base[-1].version + 1 if base else 1
        commit = Commit(version, kind, label, level, uuid.uuid4().hex)
        self._laid_out(df).write.partitionBy(*self.partition_by).parquet(
            self.folder_of(commit)
        )
        if files.is_file(self.spark, self._marker(version)):
            raise RuntimeError(
                f"Another writer changed {self.path}; nothing was committed."
            )
        if label != UNLABELLED and not level:
            files.write_marker(
                self.spark, self._claim(label), commit.name, replace=True
            )
        commits = [*base[:kept], commit]
        files.write_marker(
            self.spark, self._marker(version), " ".join(c.name for c in commits)
        )
        return commits

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            df = df.withColumn("_bucket", self._bucket())
            df = df.sortWithinPartitions(*self.partition_by, "_bucket")
        return df

    def _merged(
        self, commits: Sequence[Commit], where: Column | None = None
    ) -> DataFrame:
        """Merge ``commits``, dropping rows superseded by a later upsert. Includes tombstones."""
        where = F.lit(True) if where is None else where
        df = self._scan(commits).filter(where)
        upsert_commits = [commit for commit in commits[1:] if commit.kind == UPSERT]
        if not upsert_commits:
            return df
        join_key = F.struct(*self.key).alias("_key")
        upserts_df = self._scan(upsert_commits).filter(where)
        latest_versions_df = upserts_df.groupBy(join_key).agg(
            F.max("_version").alias("_newest")
        )
        keyed_df = df.select("*", join_key)
        if self.key_can_be_hot:
            df = join_sparse(keyed_df, latest_versions_df, ["_key"], "left")
        else:
            df = keyed_df.join(latest_versions_df, "_key", "left")
        return df.filter(F.col("_version") >= F.zeroifnull("_newest"))

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema.toDDL()}, {METADATA_SCHEMA}")
        if commits:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*[self.folder_of(commit) for commit in commits])
        return df.withColumn(
            "_version", F.substring_index("commit", ".", 1).cast("int")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.cluster_by), NUM_BUCKETS).cast("int")

    def _marker(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}"

    def _claim(self, label: str) -> str:
        """Return the path of the file that records the latest commit attempt for a label."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return f"{self.path}/_labels/{label}"
