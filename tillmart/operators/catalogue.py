"""Product catalogue analytics from invoices: name history, identity, ABC classes and affinity."""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, meets_share_threshold
from tillmart.operators.baskets import basket_members
from tillmart.operators.cleaning import coded_sales, dated_sales, valid_sales
from tillmart.operators.products import CORE_SHARE_PCT, pareto_curve
from tillmart.scale.graphs import connected_components, pagerank
from tillmart.scale.joins import key_row_count, lookup_join
from tillmart.scale.pairs import Baskets
from tillmart.scale.staging import materialize


def product_name_history(clean: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of product names.

    Each day uses the product's most frequent name, so a single mistyped line does not create a
    version. The per-product windows run over one row per calendar day.
    """
    name = F.col("description")
    day_window = Window.partitionBy("stock_code").orderBy("invoice_date")
    version_window = Window.partitionBy("stock_code").orderBy("version_no")
    return (
        dated_sales(clean)
        .dropna(subset=["stock_code", "description"])
        .groupBy("stock_code", "invoice_date", name)
        .count()
        .groupBy("stock_code", "invoice_date")
        .agg(F.max(F.struct("count", name))["description"].alias("description"))
        .withColumn("is_renamed", ~name.eqNullSafe(F.lag(name).over(day_window)))
        .withColumn("version_no", F.count_if("is_renamed").over(day_window).cast("int"))
        .groupBy("stock_code", "version_no", name)
        .agg(
            F.min("invoice_date").alias("valid_from"),
            F.count("*").alias("selling_days"),
        )
        .select(
            "stock_code",
            "version_no",
            name,
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "selling_days",
        )
    )


def long_tail_classes(
    clean: DataFrame, middle_share_pct: int = 95, dormant_days: int = 90
) -> DataFrame:
    """Classify products by revenue as core (A), middle (B) or tail (C), and flag dormant ones."""
    products = materialize(
        valid_sales(clean)
        .groupBy("stock_code")
        .agg(
            to_money(F.sum("line_revenue")).alias("sales_revenue"),
            F.max("invoice_date").alias("last_sale"),
        )
    )
    latest_sale = products.agg(F.max("last_sale")).scalar()
    preceding_revenue = F.col("cumulative_revenue") - F.col("sales_revenue")
    revenue_class = (
        F.when(
            meets_share_threshold(
                preceding_revenue, "total_revenue_all_products", middle_share_pct
            ),
            "C",
        )
        .when(
            meets_share_threshold(
                preceding_revenue, "total_revenue_all_products", CORE_SHARE_PCT
            ),
            "B",
        )
        .otherwise("A")
    )
    return (
        pareto_curve(products.filter(F.col("stock_code").isNotNull()))
        .select(
            "stock_code",
            "sales_revenue",
            revenue_class.alias("revenue_class"),
            F.datediff(latest_sale, "last_sale").alias("days_since_sale"),
        )
        .withColumn(
            "is_dormant",
            F.coalesce(F.col("days_since_sale") > dormant_days, F.lit(False)),
        )
    )


def product_identity_groups(clean: DataFrame) -> DataFrame:
    """Group stock codes into products by transitively matching normalized codes or names.

    Codes that share a match key are linked to the smallest code rather than pairwise, so even a
    name shared by the whole catalogue adds only one edge per code.
    """
    names = materialize(
        coded_sales(clean)
        .groupBy("stock_code", "description")
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    match_keys = (
        names.withColumns(
            {
                "code": _normalize_text("stock_code"),
                "name": _normalize_text("description"),
            }
        )
        .unpivot("stock_code", ["code", "name"], "kind", "text")
        .dropna()
    )
    min_codes = match_keys.groupBy("kind", "text").agg(
        F.min("stock_code").alias("second"), key_row_count()
    )
    edges = lookup_join(
        match_keys.withColumnRenamed("stock_code", "first"), min_codes, ["kind", "text"]
    )
    codes = names.groupBy("stock_code").agg(F.sum("revenue").alias("revenue"))
    codes = materialize(
        connected_components(codes, edges, "stock_code", "product_code")
    )
    products = codes.groupBy("product_code").agg(
        F.count("*").alias("n_codes"),
        to_money(F.sum("revenue")).alias("product_revenue"),
        key_row_count(),
    )
    return lookup_join(codes, products, ["product_code"]).select(
        "stock_code", "product_code", "n_codes", "product_revenue"
    )


def product_affinity_groups(
    clean: DataFrame, min_count: int = 3, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products to display together, as connected components of the co-purchase graph.

    Two products share an edge when at least ``min_count`` baskets contain both and the Jaccard
    similarity of their baskets is at least ``min_overlap``.
    """
    baskets = Baskets(materialize(basket_members(clean)))
    support = baskets.support
    intersection_size = F.col("together")
    union_size = F.col("first_support") + F.col("second_support") - intersection_size
    edges = materialize(
        baskets.supported_pairs(min_count, min_overlap)
        .filter(
            intersection_size * min_overlap.denominator
            >= union_size * min_overlap.numerator
        )
        .select("first", "second")
    )
    edges_by_item = edges.select(
        F.explode(F.array("first", "second")).alias("item")
    ).groupBy("item")
    components = materialize(connected_components(support, edges, "item", "group_code"))
    group_sizes = components.groupBy("group_code").agg(
        F.count("*").alias("group_size"), key_row_count()
    )
    return (
        lookup_join(components, group_sizes, ["group_code"])
        .join(edges_by_item.count(), "item", "left")
        .select(
            F.col("item").alias("stock_code"),
            "group_code",
            "group_size",
            F.zeroifnull("count").alias("n_links"),
        )
    )


def product_centrality(clean: DataFrame, min_count: int = 2) -> DataFrame:
    """Compute product PageRank with edges weighted by shared basket count. Scores sum to 1."""
    edges = Baskets(materialize(basket_members(clean))).frequent_pairs(min_count)
    return pagerank(edges, weight="together").toDF(
        "stock_code", "n_links", "centrality"
    )


def _normalize_text(col_name: str) -> Column:
    """Trim a text column and uppercase its ASCII letters. Accented letters keep their case."""
    return F.translate(F.trim(col_name), string.ascii_lowercase, string.ascii_uppercase)
