"""Jobs that publish the marts as SQL views or CSV files.

Without an ``output_folder``, files go to a scratch folder that lasts as long as the application.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.marts import ALL_MARTS, MAIN_MARTS, RANKED_MARTS, build_marts
from tillmart.operators.rfm import rfm_customers
from tillmart.operators.segments import sample_customers
from tillmart.plans.cleaning import clean_lines
from tillmart.plans.refresh import describe_outputs, export_marts
from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.joins import join_staged
from tillmart.scale.staging import materialize, scratch_folder
from tillmart.schema import RAW_COLUMNS
from tillmart.sources import files, views
from tillmart.sources.exports import export_csv
from tillmart.sources.tables import table_path


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean layer and the ten marts, and return each view's row count and columns."""
    path = files.qualified(spark, table_path(data_dir, "invoice_lines"))
    raw_query = (
        f"SELECT {', '.join(RAW_COLUMNS)} FROM {views.parquet_table_identifier(path)}"
    )
    views.publish_catalog_views(spark, raw_query, source=path)
    view_names = {
        "clean_transactions": views.CLEAN_VIEW,
        **{n: f"mart.{n}" for n in ALL_MARTS},
    }

    def describe_view(name: str) -> DataFrame:
        view_df = spark.table(view_names[name])
        return materialize(
            view_df.agg(
                F.lit("mart" if name in ALL_MARTS else "clean").alias("layer"),
                F.lit(name).alias("view_name"),
                F.count("*").alias("n_rows"),
                F.lit(view_df.columns).alias("column_names"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, view_names, describe_view).values(),
    )


def export_marts_csv(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export the seven main marts as CSV, read them back and return their row and column counts."""
    marts = build_marts(clean_lines(spark, data_dir), MAIN_MARTS)
    exports = export_marts(marts, output_folder or scratch_folder(spark, "exports"))
    summary_df = describe_outputs(exports).drop("revenue_total")
    return summary_df.withColumnRenamed("output_name", "view")


def export_ranked_csv(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Export both top-20 lists and the KPIs as one file each; return the lists in file order."""
    marts = build_marts(clean_lines(spark, data_dir), list(RANKED_MARTS))
    exports = export_marts(marts, output_folder or scratch_folder(spark, "exports"))
    ranked_dfs = [
        exports[name].select(
            F.lit(name).alias("view"),
            # A single multi-line CSV file is read as one partition, so IDs are consecutive from 0.
            (F.monotonically_increasing_id() + 1).alias("record_no"),
            F.col(rank_col).alias("list_rank"),
            "product_label",
            "stock_code",
            "product_description",
            "sales_revenue",
            "return_share_pct",
        )
        for name, sort_cols in RANKED_MARTS.items()
        for rank_col in sort_cols
    ]
    return reduce(DataFrame.unionByName, ranked_dfs)


def customer_sample_extract(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Sample 10% of customers per segment, export all their cleaned lines and return the sample."""
    clean_df = clean_lines(spark, data_dir)
    customers_df = rfm_customers(clean_df).select(
        "customer_id", "customer_segment", "monetary"
    )
    sample_df = materialize(sample_customers(materialize(customers_df)))
    extract_df = export_csv(
        join_staged(clean_df, sample_df, ["customer_id"], "left_semi").select(
            *clean_df.columns
        ),
        output_folder or scratch_folder(spark, "exports"),
        "customer_sample",
    )
    line_counts_df = extract_df.groupBy("customer_id").agg(
        F.count("*").alias("n_lines")
    )
    return sample_df.join(line_counts_df, "customer_id").select(
        *customers_df.columns, "n_lines", "sample_weight"
    )
