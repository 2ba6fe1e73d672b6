"""Item-to-item recommendations of unpurchased products, based on basket co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.models.training import with_age
from tillmart.operators.baskets import attach_rules
from tillmart.operators.cleaning import valid_sales
from tillmart.scale.concurrency import stage_all
from tillmart.scale.joins import KEY_ROWS, join_staged, lookup_join
from tillmart.scale.ordering import top_rows_per_group, with_row_number
from tillmart.scale.pairs import Baskets, item_support
from tillmart.scale.partitions import spread, summarize_by, tasks_for
from tillmart.scale.staging import materialize

# Hyperparameters: the association rule thresholds, the pseudo-count of baskets that smooths the
# attach rates of rare products, and the half-life of a purchase's weight.
MIN_BASKETS = 4
MIN_ATTACH_RATE = Fraction(1, 10)
RATE_DAMPING = 10
HALF_LIFE_DAYS = 365
# Chunk size for the popularity ranks of a customer who has bought much of the catalogue.
PLACES_PER_ROW = 1000
# Number of purchases whose votes are aggregated in one task.
PURCHASES_PER_TASK = 100_000


def product_recommendations(
    clean: DataFrame, k: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Recommend ``k`` products per customer, based on the sales up to the cutoff.

    Each purchased product votes for its co-purchased products with their attach rates, weighted by
    purchase frequency and recency. Any remaining slots fall back to the most popular products.
    Customers are never cross joined with the whole catalogue.
    """
    sales = valid_sales(clean).select(
        "customer_id", "invoice", "stock_code", "invoice_date"
    )
    sales = materialize(summarize_by(sales, "customer_id", lambda df: df.distinct()))
    history = (
        with_age(sales, holdout_days)
        .filter((F.col("age") >= 0) & F.col("stock_code").isNotNull())
        .withColumnsRenamed({"invoice": "basket", "stock_code": "item"})
    )
    interest = F.sqrt(F.sum(F.pow(0.5, F.col("age") / HALF_LIFE_DAYS))).alias(
        "interest"
    )
    purchases = summarize_by(
        history,
        "customer_id",
        lambda df: df.groupBy("customer_id", "item").agg(interest),
    )
    members = summarize_by(
        history.select("basket", "item"), "basket", lambda df: df.distinct()
    )
    purchases, members = stage_all([purchases, members])
    buyer_counts = materialize(item_support(purchases))
    candidates = (
        _collect_votes(purchases, buyer_counts, members)
        .unionByName(
            _popular_candidates(purchases, buyer_counts, k), allowMissingColumns=True
        )
        .unionByName(purchases, allowMissingColumns=True)
        .repartition(
            tasks_for(purchases, purchases.count(), PURCHASES_PER_TASK), "customer_id"
        )
        .transform(_explode_votes)
    )
    # Round so that floating-point summation order cannot break ties. Fallback items score below 0.
    score = F.coalesce(F.round(F.sum("vote"), 9), 1 / (F.min("place") + 1) - 1)
    unpurchased = (
        candidates.groupBy("customer_id", F.col("item").alias("stock_code"))
        .agg(score.alias("score"), F.count("interest").alias("purchases"))
        .filter(F.col("purchases") == 0)
    )
    sort_order = [F.desc("score"), "stock_code"]
    ranked = top_rows_per_group(
        unpurchased, ["customer_id"], sort_order, k, "recommendation_rank"
    )
    return ranked.select("customer_id", "recommendation_rank", "stock_code", "score")


def _collect_votes(
    purchases: DataFrame, buyer_counts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per purchase, with its votes packed in arrays for the shuffle by customer."""
    rules = (
        attach_rules(Baskets(members), MIN_BASKETS, MIN_ATTACH_RATE)
        .groupBy("item", "support")
        .agg(
            F.sort_array(F.collect_list(F.struct("companion", "together"))).alias(
                "rules"
            )
        )
        .select("item", "support", "rules.companion", "rules.together")
        .toDF("item", "support", "companions", "counts")
        .join(buyer_counts.toDF("item", KEY_ROWS), "item")
    )
    votes = lookup_join(purchases, rules, ["item"], spread_by=["customer_id"])
    return votes.drop("item").withColumnRenamed("interest", "weight")


def _explode_votes(ballots: DataFrame) -> DataFrame:
    """Explode to one row per ``item`` and ``vote``, keeping rows that have no ``companions``."""
    attach_rate = F.col("counts")[F.col("index")] / (F.col("support") + RATE_DAMPING)
    return ballots.select(
        "*", F.posexplode_outer("companions").alias("index", "companion")
    ).select(
        "customer_id",
        F.coalesce("companion", "item").alias("item"),
        (F.col("weight") * attach_rate).alias("vote"),
        "place",
        "interest",
    )


def _popular_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``k`` unpurchased ones."""
    # Estimate join key skew: every customer needs the top k ranks, while rank k + n requires n
    # purchases, so it has at most (total purchases / n) rows. Salting only needs the proportions.
    key_frequency = 1 / F.greatest(F.col("place") - k, F.lit(1))
    ranked = with_row_number(
        buyer_counts, [-F.col("support"), "item"], "place"
    ).withColumn(KEY_ROWS, key_frequency)
    chunk_start = F.col("first_place")
    max_rank = F.col("count") + k
    ranks = F.sequence(chunk_start, F.least(chunk_start + PLACES_PER_ROW - 1, max_rank))
    return (
        purchases.groupBy("customer_id")
        .count()
        .withColumn(
            "first_place",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(PLACES_PER_ROW))),
        )
        .transform(spread, "customer_id", chunk_start)
        .withColumn("place", F.explode(ranks))
        .transform(
            join_staged, materialize(ranked), ["place"], spread_by=["customer_id"]
        )
        .select("customer_id", "item", "place")
    )
