"""Attribution of returns to customers and purchases. Returns do not reference the original sale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.lines import is_return, is_valid_sale, units
from tillmart.functions.numbers import to_money, to_money_or_zero
from tillmart.operators.cleaning import return_lines, valid_sales
from tillmart.scale.asof import asof_join
from tillmart.scale.joins import key_row_count, lookup_join, staged_semi_join
from tillmart.scale.ordering import with_running_sums
from tillmart.scale.staging import materialize

RETURN_WINDOW_HOURS = 720
CUSTOMER_PRODUCT = ["customer_id", "stock_code"]
EVENT_KEY = [*CUSTOMER_PRODUCT, "invoice_datetime"]


def with_latest_sale(
    returns: DataFrame, sales: DataFrame, sale_columns: Sequence[str]
) -> DataFrame:
    """As-of join each return to the latest sale at or before it, by customer and product.

    Adds a ``sale`` struct with that sale's ``invoice_datetime`` and ``sale_columns``. Ties are
    broken by the greatest ``sale_columns`` values.
    """
    candidates = staged_semi_join(
        sales, returns, CUSTOMER_PRODUCT, [*EVENT_KEY, *sale_columns]
    )
    return asof_join(returns, candidates, CUSTOMER_PRODUCT, "invoice_datetime", "sale")


def return_sale_matching(clean: DataFrame) -> DataFrame:
    """Match each return line to its most likely original sale, keeping unmatched returns."""
    returns = materialize(return_lines(clean).select("invoice", *EVENT_KEY, "quantity"))
    return_time = F.col("invoice_datetime")
    sale_time = F.col("sale.invoice_datetime")
    return with_latest_sale(returns, valid_sales(clean), ["invoice", "price"]).select(
        F.col("invoice").alias("return_invoice"),
        *CUSTOMER_PRODUCT,
        return_time.alias("return_time"),
        "quantity",
        F.col("sale.invoice").alias("sale_invoice"),
        sale_time.alias("sale_time"),
        F.col("sale.price").alias("sale_price"),
        F.datediff(return_time, sale_time).alias("days_to_return"),
    )


def return_fifo_netting(clean: DataFrame) -> DataFrame:
    """Allocate returned units to purchases in FIFO order and output the affected purchases.

    Uses running sums instead of simulating a queue. The unmatched quantity is the maximum excess of
    cumulative returns over cumulative purchases. The rest is allocated oldest first, so a purchase
    receives the matched units that exceed all earlier purchases, up to its own quantity.
    """
    movements = materialize(
        with_running_sums(
            materialize(_stock_movements(clean)),
            order_by=["invoice_datetime", F.col("sold") == 0, "invoice"],
            running={
                "sold_so_far": F.col("sold"),
                "returned_so_far": F.col("returned"),
            },
            partition_by=CUSTOMER_PRODUCT,
        )
    )
    unmatched_units = F.greatest(
        F.max(F.col("returned_so_far") - F.col("sold_so_far")), F.lit(0)
    )
    matched_units = (F.sum("returned") - unmatched_units).alias("taken")
    matched_totals = movements.groupBy(*CUSTOMER_PRODUCT).agg(
        matched_units, key_row_count()
    )
    sold_units = F.col("sold")
    allocated_units = F.least(
        sold_units, F.col("taken") - (F.col("sold_so_far") - sold_units)
    )
    return (
        lookup_join(movements, matched_totals, CUSTOMER_PRODUCT)
        .filter(allocated_units > 0)
        .select(
            *CUSTOMER_PRODUCT,
            F.col("invoice_datetime").alias("sale_time"),
            "invoice",
            sold_units.alias("sold_quantity"),
            allocated_units.alias("returned_quantity"),
            (sold_units - allocated_units).alias("kept_quantity"),
        )
    )


def customer_net_value(clean: DataFrame) -> DataFrame:
    """Rank customers by gross revenue and by revenue net of returns. Ties share a rank."""
    revenue = F.col("line_revenue")
    customers = materialize(
        clean.filter(F.col("customer_id").isNotNull() & (is_valid_sale() | is_return()))
        .groupBy("customer_id")
        .agg(
            to_money_or_zero(F.sum(F.when(is_valid_sale(), revenue))).alias(
                "gross_revenue"
            ),
            to_money_or_zero(F.abs(F.sum(F.when(is_return(), revenue)))).alias(
                "returned_value"
            ),
        )
        .withColumn(
            "net_revenue", to_money(F.col("gross_revenue") - F.col("returned_value"))
        )
    )
    rank_columns = {"gross_revenue": "gross_rank", "net_revenue": "net_rank"}
    amounts = customers.unpivot([], list(rank_columns), "measure", "amount").groupBy(
        "measure", "amount"
    )
    rank_lookup = materialize(
        with_running_sums(
            materialize(amounts.count()),
            order_by=[-F.col("amount")],
            running={"as_high": F.col("count")},
            partition_by=["measure"],
        ).select(
            "measure", "amount", (F.col("as_high") - F.col("count") + 1).alias("rank")
        )
    )
    ranked = customers
    for measure, rank_col in rank_columns.items():
        measure_ranks = rank_lookup.filter(F.col("measure") == measure).drop("measure")
        ranked = ranked.join(measure_ranks.toDF(measure, rank_col), measure)
    return ranked.select(*customers.columns, *rank_columns.values())


def _stock_movements(clean: DataFrame) -> DataFrame:
    """Sum units ``sold`` per purchase and ``returned`` per timestamp.

    Only customer-product pairs with at least one return are included.
    """
    returns = materialize(
        return_lines(clean)
        .dropna(subset=[*EVENT_KEY, "quantity"])
        .groupBy(*EVENT_KEY)
        .agg(F.sum(units()).alias("returned"))
    )
    purchase_key = [*EVENT_KEY, "invoice"]
    purchases = (
        staged_semi_join(
            valid_sales(clean), returns, CUSTOMER_PRODUCT, [*purchase_key, "quantity"]
        )
        .dropna()
        .groupBy(*purchase_key)
        .agg(F.sum(units()).alias("sold"))
    )
    return purchases.unionByName(returns, allowMissingColumns=True).fillna(
        0, ["sold", "returned"]
    )
