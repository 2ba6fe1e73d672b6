"""Invoice revisions. The highest-numbered revision replaces all lines of its invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.scale.joins import join_staged, key_row_count, lookup_join
from tillmart.scale.staging import materialize
from tillmart.schema import RAW_COLUMNS

REVISION_KEY = ["invoice", "revision_no"]


def latest_revision_numbers(revisions_df: DataFrame) -> DataFrame:
    """Return a lookup table with the highest ``revision_no`` of each invoice."""
    return revisions_df.groupBy("invoice").agg(
        F.max("revision_no").alias("revision_no"), key_row_count()
    )


def apply_revisions(raw_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Apply each invoice's latest revision to the raw lines, regardless of arrival order."""
    latest_revisions_df = materialize(latest_revision_numbers(revisions_df))
    revised_df = join_staged(revisions_df, latest_revisions_df, REVISION_KEY).filter(
        ~F.col("is_void")
    )
    unchanged_df = join_staged(
        raw_df, latest_revisions_df.select("invoice"), ["invoice"], "left_anti"
    )
    return unchanged_df.unionByName(revised_df.select(*RAW_COLUMNS))


def with_arrival_week(revisions_df: DataFrame) -> DataFrame:
    """Add ``arrival_week``, the Monday of the week in which each revision's last row arrived.

    All rows of a revision get the same value, so no revision is split across weeks.
    """
    arrival_week = F.trunc(F.max("received_at").cast("date"), "week").alias(
        "arrival_week"
    )
    return lookup_join(
        revisions_df,
        revisions_df.groupBy(*REVISION_KEY).agg(arrival_week, key_row_count()),
        REVISION_KEY,
    )
