"""Market basket analysis. A basket is the set of products in one invoice's valid sales.

The two dashboard tables key products by stock code and description; the others use the code alone.
Large baskets are never truncated; see :mod:`tillmart.scale.pairs` for how they are handled.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.lines import units
from tillmart.functions.numbers import pct, ratio
from tillmart.operators.cleaning import coded_sales
from tillmart.scale.joins import KEY_ROWS, lookup_join
from tillmart.scale.ordering import kth_highest
from tillmart.scale.pairs import Baskets, symmetrize_pairs, numbered, with_values
from tillmart.scale.partitions import summarize_by
from tillmart.scale.staging import materialize

TOP_PAIRS = 100
PRODUCTS_PER_BUCKET = 100_000
PAIR_KEY = (
    "product_1_code",
    "product_1_description",
    "product_2_code",
    "product_2_description",
)


def basket_members(clean: DataFrame) -> DataFrame:
    """Return the distinct invoice and stock code pairs of valid sales as ``(basket, item)``."""
    lines = coded_sales(clean).select("invoice", "stock_code").toDF("basket", "item")
    return summarize_by(lines, "basket", lambda df: df.distinct())


def basket_lines(clean: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select invoice, code, description and ``extra_cols`` from valid sales with a stock code."""
    return coded_sales(clean).select(
        "invoice", "stock_code", "description", *extra_cols
    )


def described_members(lines: DataFrame) -> DataFrame:
    """Like :func:`basket_members`, but each item is a hash of stock code and description."""
    return lines.select(F.col("invoice").alias("basket"), _item_id()).distinct()


def described_items(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(item, stock_code, description, support)``, where support is the item's line count.

    Any ``extra_aggs`` are appended. An id collision raises an error instead of merging products.
    """
    is_unique = F.count("*").over(Window.partitionBy("item")) == 1
    return (
        lines.groupBy("stock_code", "description")
        .agg(F.count("*").alias("support"), *extra_aggs)
        .select(_item_id(), "*")
        .withColumn("is_unique", is_unique)
        .filter(
            F.assert_true("is_unique", "Two products have the same 64-bit id.").isNull()
        )
        .drop("is_unique")
    )


def baskets_with_sales(
    clean: DataFrame, orders: DataFrame
) -> tuple[Baskets, DataFrame]:
    """Return baskets of item ids and their :func:`described_items` with ``units`` and ``revenue``.

    ``orders`` holds subtotals of the valid sales, each with its ``invoice`` and line ``count``.
    """
    return _described_baskets(
        clean, orders, units=units(), revenue=F.col("line_revenue")
    )


def describe_pairs(counts: DataFrame, items: DataFrame) -> DataFrame:
    """Resolve the item ids in pair counts to stock codes and descriptions, smaller code first."""
    products = items.select("item", F.struct("stock_code", "description"))
    with_first_product = counts.join(products.toDF("first", "one"), "first")
    return _canonicalize_pairs(
        with_first_product.join(products.toDF("second", "other"), "second")
    )


def basket_pair_counts(clean: DataFrame) -> DataFrame:
    """Count the invoices of every co-purchased product pair, keyed by code and description."""
    baskets, items = _described_baskets(clean)
    items = numbered(items)
    products = items.select(
        "number", F.struct("stock_code", "description").alias("value")
    )
    num_buckets = math.ceil(items.count() / PRODUCTS_PER_BUCKET)
    pairs = with_values(baskets.by_number(items).pair_counts(), products, num_buckets)
    return _canonicalize_pairs(pairs.toDF("one", "other", "together"))


def product_pairs(
    clean: DataFrame,
    k: int = TOP_PAIRS,
    described: tuple[Baskets, DataFrame] | None = None,
) -> DataFrame:
    """Return the ``k`` pairs most often bought together, including ties at the last rank.

    Pairs among the best sellers give a lower bound on the count needed to reach the top ``k``. A
    pair's count cannot exceed the support of either product, so products below the bound are
    pruned. The bound grows with the data, so the number of products above it does not.

    Pass the result of :func:`baskets_with_sales` for ``clean`` as ``described`` if already staged.
    """
    baskets, items = described or _described_baskets(clean)
    counts = baskets.frequent_pairs(
        _top_k_count_lower_bound(baskets.members, items, k), support=items
    )
    return top_pairs(materialize(describe_pairs(counts, items)), k)


def top_pairs(counts: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Return the rows ranked in the top ``k`` by ``times_bought_together``; ties share a rank.

    Ranks are looked up among the ``k`` highest counts, so even millions of ties stay distributed.
    """
    count = F.col("times_bought_together")
    top_counts = counts.select(count).orderBy(count.desc()).limit(k)
    sorted_counts = top_counts.agg(
        F.sort_array(F.collect_list(count), asc=False)
    ).scalar()
    ranked = counts.withColumn("pair_rank", F.array_position(sorted_counts, count))
    return ranked.filter(F.col("pair_rank") > 0)


def attach_rules(
    baskets: Baskets, min_count: int, min_confidence: Fraction
) -> DataFrame:
    """Return association rules as ``(item, companion, together, support, companion_support)``.

    The consequent (``companion``) must occur in at least ``min_count`` of the baskets containing
    the antecedent (``item``), and in at least a ``min_confidence`` share of them.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(antecedent).alias("item"),
            F.col(consequent).alias("companion"),
            "together",
            F.col(f"{antecedent}_support").alias("support"),
            F.col(f"{consequent}_support").alias("companion_support"),
        )

    numerator, denominator = min_confidence.as_integer_ratio()
    return (
        baskets.supported_pairs(min_count, min_confidence)
        .select(
            F.inline(
                F.array(build_rule("first", "second"), build_rule("second", "first"))
            )
        )
        .filter(F.col("together") * denominator >= F.col("support") * numerator)
    )


def pair_association_rules(
    clean: DataFrame, min_count: int = 5, min_confidence: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return directed pairwise association rules with support, confidence and lift."""
    baskets = Baskets(materialize(basket_members(clean)))
    num_baskets = F.lit(_basket_count(baskets.members))
    confidence = ratio("together", "support")
    return attach_rules(baskets, min_count, min_confidence).select(
        F.col("item").alias("antecedent"),
        F.col("companion").alias("consequent"),
        F.col("together").alias("times_bought_together"),
        ratio("together", num_baskets).alias("support"),
        confidence.alias("confidence"),
        ratio(confidence, ratio("companion_support", num_baskets)).alias("lift"),
    )


def cross_sell_top5(clean: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, breaking ties by smallest code."""
    baskets = Baskets(materialize(basket_members(clean)))
    return (
        baskets.top_companions(k)
        .join(baskets.support, "item")
        .select(
            F.col("item").alias("stock_code"),
            "companion_rank",
            F.col("companion").alias("companion_code"),
            F.col("together").alias("times_bought_together"),
            pct("together", "support").alias("attach_rate_pct"),
        )
    )


def approx_frequent_pairs(
    clean: DataFrame, min_count: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find the pairs in at least ``min_count`` baskets and a ``min_support`` share of all baskets.

    At most ``mean basket size / min_support`` products meet the threshold regardless of data size,
    and only their pairs are counted. This gives the memory bound of a sketch without its
    approximation error: ``estimated_count`` is exact.
    """
    members = materialize(basket_members(clean))
    threshold = max(min_count, math.ceil(_basket_count(members) * min_support))
    pairs = Baskets(members).frequent_pairs(threshold)
    return pairs.toDF("product_1_code", "product_2_code", "estimated_count")


def frequent_bundles(
    clean: DataFrame, min_count: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more stock codes that meet ``min_count`` and ``min_support``.

    Uses Apriori: itemsets grow one code at a time from the frequent pairs. An itemset is a
    candidate only if all its subsets are frequent, and it is checked only against baskets that
    contain its prefix (all codes but the last). The cost per basket is therefore bounded by the
    number of candidates, and unlike FP-growth this never needs a whole basket in one task.
    """
    baskets = Baskets(materialize(basket_members(clean)))
    num_baskets = _basket_count(baskets.members)
    threshold = max(min_count, math.ceil(num_baskets * min_support))
    pairs = baskets.frequent_pairs(threshold).select(
        F.array("first", "second"), "together"
    )
    levels = [materialize(pairs.toDF("codes", "together"))]

    candidates = _candidates(levels[0])
    singletons = baskets.members.select("basket", F.array("item").alias("codes"))
    prefixes = (
        candidates.select(F.col("codes")[0], F.col("codes")[1])
        .toDF("first", "item")
        .distinct()
    )
    prefixes = prefixes.join(baskets.support.toDF("first", KEY_ROWS), "first")
    occurrences = _extend_bundles(
        singletons, prefixes.withColumn("codes", F.array("first")), baskets.members
    )
    while not candidates.isEmpty():
        occurrences = materialize(
            _extend_bundles(occurrences, candidates, baskets.members)
        )
        counts = occurrences.groupBy("codes").agg(F.count("*").alias("together"))
        levels.append(materialize(counts.filter(F.col("together") >= threshold)))
        candidates = _candidates(levels[-1])
    return reduce(DataFrame.unionByName, levels).select(
        F.col("codes").alias("stock_codes"),
        F.size("codes").alias("bundle_size"),
        F.col("together").alias("times_bought_together"),
        ratio("together", F.lit(num_baskets)).alias("support"),
    )


def _candidates(frequent: DataFrame) -> DataFrame:
    """Generate and materialize the next level of Apriori candidates as ``(codes, item)``.

    Each extends a frequent itemset with a larger code such that all proper subsets are frequent.
    """
    prefix = F.slice("codes", 1, F.size("codes") - 1).alias("stem")
    last_code = F.element_at("codes", -1)
    prefix_matches = (
        frequent.select(prefix, "codes", F.col("together").alias(KEY_ROWS))
        .join(frequent.select(prefix, last_code.alias("item")), "stem")
        .filter(last_code < F.col("item"))
    )
    extended_codes = F.array_append("codes", F.col("item"))
    subsets = F.transform("codes", lambda code: F.array_remove(extended_codes, code))
    return materialize(
        prefix_matches.withColumn("part", F.explode(subsets))
        .join(frequent.select(F.col("codes").alias("part")), "part", "left_semi")
        .groupBy("codes", "item", KEY_ROWS)
        .count()
        .filter(F.col("count") == F.size("codes"))
    )


def _extend_bundles(
    occurrences: DataFrame, candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Extend each ``(basket, codes)`` occurrence with each candidate item found in its basket."""
    return (
        lookup_join(occurrences, candidates, ["codes"], spread_by=["basket"])
        .join(members, ["basket", "item"], "left_semi")
        .select("basket", F.array_append("codes", F.col("item")).alias("codes"))
    )


def _described_baskets(
    clean: DataFrame, orders: DataFrame | None = None, **measures: Column
) -> tuple[Baskets, DataFrame]:
    """Build baskets of item ids and their :func:`described_items`, reading descriptions only once.

    Each of the ``measures`` is also summed per item.
    """
    sales = basket_lines(
        clean, *[measure.alias(name) for name, measure in measures.items()]
    )
    sums = [F.sum(name).alias(name) for name in measures]

    def aggregate_lines(df: DataFrame) -> DataFrame:
        if not sums:
            return df.distinct()
        return df.groupBy("invoice", "stock_code", "description").agg(*sums)

    lines = materialize(summarize_by(sales, "invoice", aggregate_lines, counted=orders))
    members = lines.select(F.col("invoice").alias("basket"), _item_id())
    return Baskets(members), materialize(described_items(lines, *sums))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each ``(one, other)`` product pair by stock code, dropping pairs with equal codes."""
    low = F.least("one", "other")
    high = F.greatest("one", "other")
    return (
        pairs.filter(F.col("one.stock_code") != F.col("other.stock_code"))
        .select(
            low.stock_code,
            low.description,
            high.stock_code,
            high.description,
            "together",
        )
        .toDF(*PAIR_KEY, "times_bought_together")
    )


def _item_id() -> Column:
    """Hash stock code and description into a 64-bit surrogate key to keep pair shuffles small."""
    return F.xxhash64("stock_code", "description").alias("item")


def _basket_count(members: DataFrame) -> int:
    return members.select("basket").distinct().count()


def _top_k_count_lower_bound(members: DataFrame, items: DataFrame, k: int) -> int:
    """Return a lower bound on the top ``k`` pair counts: the ``k``-th highest among best sellers."""
    num_best_sellers = 6 * math.isqrt(k)
    best_sellers = (
        items.groupBy("stock_code")
        .agg(F.max(F.struct("support", "item")).alias("best"))
        .orderBy(F.desc("best"))
        .limit(num_best_sellers)
        .select("best.item")
    )
    counts = (
        members.join(F.broadcast(best_sellers), "item")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("first", F.explode("items"))
        .withColumn("second", F.explode("items"))
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .count()
    )
    return kth_highest(counts, F.col("count"), k, default=1).first()[0]
