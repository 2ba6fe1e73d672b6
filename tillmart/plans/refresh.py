"""Full refresh pipeline, from uploaded CSV files to dashboard exports.

Output folder layout::

    raw/          the typed raw table
    quarantine/   the rejected lines, with their rejection reasons
    checks/       the five validation results, as CSV
    exports/      the ten marts, as CSV

Every step overwrites its output, so a refresh that fails at any point is safe to rerun.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money
from tillmart.operators import validation
from tillmart.operators.cleaning import clean_transactions
from tillmart.operators.marts import RANKED_MARTS, build_marts
from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.staging import materialize, scratch_scope
from tillmart.sources import uploads
from tillmart.sources.exports import export_csv, export_single_csv
from tillmart.sources.raw_table import RawTable, raw_full_refresh
from tillmart.sources.stored_table import StoredTable

REVENUE_COLUMNS = ("monetary", "total_revenue", "sales_revenue")


def full_refresh(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Load, publish, validate and export the data; return each output's size and total revenue."""
    with scratch_scope():
        raw_table = load_uploads(spark, input_folder, output_folder, multi_line)
        raw_df = raw_table.lines()
        clean_df = clean_transactions(raw_df, strict)
        steps = {
            "views": lambda: raw_table.publish(strict),
            "checks": lambda: export_checks(clean_df, f"{output_folder}/checks"),
            "exports": lambda: export_marts(
                build_marts(clean_df), f"{output_folder}/exports"
            ),
        }
        results = map_concurrently(spark, steps, lambda name: steps[name]())
    return describe_outputs({"raw": raw_df, **results["exports"]})


def load_uploads(
    spark: SparkSession, input_folder: str, output_folder: str, multi_line: bool = False
) -> RawTable:
    """Overwrite the raw and quarantine tables from a folder of CSV files."""
    raw_table = RawTable(spark, f"{output_folder}/raw")
    with scratch_scope():
        parsed_df = materialize(
            uploads.read_uploads(spark, input_folder, multi_line=multi_line)
        )
        quarantine_table = quarantine(spark, output_folder)
        writes = (
            lambda: quarantine_table.replace(uploads.get_rejected_lines(parsed_df)),
            lambda: raw_full_refresh(uploads.get_accepted_lines(parsed_df), raw_table),
        )
        map_concurrently(spark, writes, lambda write: write())
    return raw_table


def quarantine(spark: SparkSession, output_folder: str) -> StoredTable:
    """Return the table of rejected lines in an output folder."""
    return StoredTable(spark, f"{output_folder}/quarantine", uploads.QUARANTINE_SCHEMA)


def export_checks(clean_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Run the five validation checks and export each result as CSV."""
    report_df = materialize(validation.validation_report(clean_df))
    checks = {
        name: report_df.select(*columns)
        for name, columns in validation.REPORT_PARTS.items()
    }
    checks["revenue_by_country"] = validation.revenue_by_country(clean_df)

    def export_check(name: str) -> DataFrame:
        return export_csv(checks[name], folder, name, keep_order=True)

    return map_concurrently(clean_df.sparkSession, checks, export_check)


def export_marts(marts: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Export marts concurrently and read them back. Each ranked mart is written as one file."""

    def export_mart(name: str) -> DataFrame:
        if name in RANKED_MARTS:
            return export_single_csv(marts[name], folder, name, *RANKED_MARTS[name])
        return export_csv(marts[name], folder, name)

    return map_concurrently(next(iter(marts.values())).sparkSession, marts, export_mart)


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output's row count, column count and total revenue (null if not applicable)."""

    def describe_output(name: str, df: DataFrame) -> DataFrame:
        totals = [F.sum(column) for column in REVENUE_COLUMNS if column in df.columns]
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            to_money(totals[0] if totals else F.lit(None)).alias("revenue_total"),
        )

    return reduce(
        DataFrame.unionByName, [describe_output(*output) for output in outputs.items()]
    )
