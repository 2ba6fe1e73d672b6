"""Median product prices and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money
from tillmart.operators.cleaning import coded_sales
from tillmart.scale.joins import KEY_ROWS, lookup_join
from tillmart.scale.ordering import with_running_sums
from tillmart.scale.staging import materialize


def median_prices(clean: DataFrame) -> DataFrame:
    """Compute the exact lower median price and line count of each product's valid sales.

    Uses cumulative line counts in price order, because Spark's built-in exact percentile would
    collect all of a product's prices in one task.
    """
    line_count = F.col("count")
    price_counts = with_running_sums(
        materialize(coded_sales(clean).groupBy("stock_code", "price").count()),
        order_by=["price"],
        running={"lines_so_far": line_count},
        totals={"all_lines": line_count},
        partition_by=["stock_code"],
    )
    return (
        price_counts.filter(F.col("lines_so_far") * 2 >= F.col("all_lines"))
        .groupBy("stock_code")
        .agg(F.min("price").alias("median_price"), F.max("all_lines").alias("n_lines"))
    )


def price_outlier_lines(clean: DataFrame, factor: int = 3) -> DataFrame:
    """Return valid sales with outlier prices, along with their revenue impact.

    A price is an outlier if it is above ``median * factor`` or below ``median / factor``.
    """
    price = F.col("price")
    median = F.col("median_price")
    medians = median_prices(clean).withColumnRenamed("n_lines", KEY_ROWS)
    return (
        lookup_join(coded_sales(clean), medians, ["stock_code"], spread_by=["invoice"])
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "invoice",
            "stock_code",
            "customer_id",
            "quantity",
            price,
            median,
            to_money(F.col("quantity") * (price - median)).alias("revenue_effect"),
        )
    )
