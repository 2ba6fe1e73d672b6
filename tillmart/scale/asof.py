"""An as-of join that avoids the row explosion of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.scale.joins import KEY_ROWS, lookup_join


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same keys at or before its timestamp.

    With ``forward``, match the earliest event at or after the timestamp instead. The new struct
    ``output_col`` holds the event's timestamp and remaining non-key columns, or null if there is no
    match. Ties are broken by taking the greatest struct. Null keys and timestamps never match.

    Both sides are unioned and aggregated to one row per key and timestamp. Invoice timestamps have
    minute precision, so the date range bounds the window partition size even for a hot key.
    """
    join_keys = [*keys, time_col]
    event_struct = F.when(
        F.col(time_col).isNotNull(),
        F.struct(time_col, *events_df.drop(*join_keys).columns),
    )
    left_keys_df = df.select(*join_keys).withColumn("_asked", F.lit(True))
    window = Window.partitionBy(*keys).orderBy(
        F.desc(time_col) if forward else F.asc(time_col)
    )
    lookup_df = (
        events_df.select(*join_keys, event_struct.alias(output_col))
        .unionByName(left_keys_df, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max(output_col).alias(output_col), F.count("_asked").alias(KEY_ROWS))
        .withColumn(output_col, F.last(output_col, ignorenulls=True).over(window))
        .filter(F.col(KEY_ROWS) > 0)
    )
    return lookup_join(df, lookup_df, join_keys, "left").select(*df.columns, output_col)
