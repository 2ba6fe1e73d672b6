"""Infer product categories from descriptions and co-purchases, as the source data has none."""

from fractions import Fraction

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, pct
from tillmart.models.training import fit_kmeans
from tillmart.operators.baskets import attach_rules, basket_members
from tillmart.operators.cleaning import coded_sales
from tillmart.operators.products import product_subtotals, product_totals, return_share
from tillmart.scale.concurrency import stage_all
from tillmart.scale.joins import key_row_count, lookup_join
from tillmart.scale.ordering import top_rows_per_group
from tillmart.scale.pairs import Baskets
from tillmart.scale.staging import materialize

WORD_PATTERN = r"\p{L}{3,}"
# One embedding dimension for each bit of a word's hash.
DIMENSIONS = 64
# Minimum support and attach rate for a product to count as co-purchased with another.
MIN_BASKETS = 3
MIN_ATTACH_RATE = Fraction(1, 10)
# A word used by only one product says nothing about similarity, so it gets a negligible weight.
SINGLETON_WORD_WEIGHT = 1e-3
CATEGORY_NAME_WORDS = 3
UNCATEGORISED = 0


def product_words(clean: DataFrame) -> DataFrame:
    """Return distinct ``(item, word)`` pairs from each product's most common sales description."""
    return (
        coded_sales(clean)
        .groupBy(F.col("stock_code").alias("item"), "description")
        .agg(F.count("description").alias("lines"))
        .groupBy("item")
        .agg(F.max(F.struct("lines", "description"))["description"].alias("name"))
        .select("item", F.explode(_tokenize("name")).alias("word"))
    )


def product_categories(words: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Cluster products and return ``(item, category_id)`` rows, with ids starting at 1.

    Each word maps to a fixed random vector, weighted by inverse document frequency. A product's
    embedding is the sum of two unit vectors, one for its own words and one for those of its
    co-purchased products. Products are therefore close when they have similar descriptions or are
    bought with the same items. The embeddings are clustered with spherical k-means.

    A product is included only if it, or a co-purchased product, has at least one word.
    """
    n_products = words.select("item").distinct().count()
    doc_freq = F.count("*")
    idf = F.when(doc_freq > 1, F.log1p(n_products / doc_freq)).otherwise(
        SINGLETON_WORD_WEIGHT
    )
    weights = words.groupBy("word").agg(idf.alias("weight"), key_row_count())
    dims = F.sequence(F.lit(0), F.lit(DIMENSIONS - 1))
    signs = F.transform(dims, lambda dim: F.bit_get(F.xxhash64("word"), dim) * 2.0 - 1)
    text_vectors = materialize(
        lookup_join(words, weights, ["word"])
        .withColumn("features", array_to_vector(signs))
        .transform(_normalized_weighted_sum)
    )
    copurchase_vectors = (
        attach_rules(Baskets(members), MIN_BASKETS, MIN_ATTACH_RATE)
        .join(text_vectors.withColumnRenamed("item", "companion"), "companion")
        .withColumnRenamed("together", "weight")
        .transform(_normalized_weighted_sum)
    )
    embeddings = materialize(
        _normalized_weighted_sum(
            text_vectors.union(copurchase_vectors).withColumn("weight", F.lit(1))
        )
    )
    if embeddings.isEmpty():
        return embeddings.select("item", F.lit(UNCATEGORISED).alias("category_id"))
    model = fit_kmeans(embeddings, "item", k, distanceMeasure="cosine", tol=1e-3)
    return model.transform(embeddings).select(
        "item", (F.col("prediction") + 1).alias("category_id")
    )


def product_category_discovery(clean: DataFrame, k: int = 20) -> DataFrame:
    """Summarize revenue and returns for up to ``k`` inferred categories, named by top keywords.

    Products with no features go to category 0, so the totals cover all sales with a stock code.
    """
    words, members = stage_all([product_words(clean), basket_members(clean)])
    categories = materialize(product_categories(words, members, k))
    total_revenue = F.sum("sales_revenue").over(Window.partitionBy())
    return (
        product_totals(product_subtotals(clean))
        .join(categories.withColumnRenamed("item", "stock_code"), "stock_code", "left")
        .fillna(UNCATEGORISED, "category_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_products"),
            F.max(F.struct("sales_revenue", "stock_code"))["stock_code"].alias(
                "top_stock_code"
            ),
            to_money(F.sum("sales_revenue")).alias("sales_revenue"),
            F.sum("sales_quantity").alias("sales_quantity"),
            F.sum("returned_quantity").alias("returned_quantity"),
        )
        .join(F.broadcast(_category_names(words, categories)), "category_id", "left")
        .select(
            "category_id",
            F.coalesce("category_name", F.lit("uncategorised")).alias("category_name"),
            "n_products",
            "top_stock_code",
            "sales_revenue",
            pct("sales_revenue", total_revenue).alias("revenue_share_pct"),
            "sales_quantity",
            "returned_quantity",
            return_share().alias("return_share_pct"),
        )
    )


def _tokenize(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def _normalized_weighted_sum(rows: DataFrame) -> DataFrame:
    """Return the L2-normalized sum of ``features`` per ``item``, weighted by ``weight``."""
    total = Summarizer.sum(F.col("features"), F.col("weight").cast("double")).alias(
        "total"
    )
    totals = rows.groupBy("item").agg(total)
    nonzero = totals.filter(F.exists(vector_to_array("total"), lambda x: x != 0))
    return (
        Normalizer(inputCol="total", outputCol="features")
        .transform(nonzero)
        .drop("total")
    )


def _category_names(words: DataFrame, categories: DataFrame) -> DataFrame:
    """Name each category after the words that are most frequent in it and most specific to it."""
    specificity = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    counts = (
        words.join(categories, "item")
        .groupBy("category_id", "word")
        .count()
        .withColumn("telling", F.col("count") * specificity)
    )
    order = [F.desc("telling"), "word"]
    top_words = top_rows_per_group(
        counts, ["category_id"], order, CATEGORY_NAME_WORDS, "place"
    )
    keywords = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("category_id").agg(
        F.array_join(keywords, " / ").alias("category_name")
    )
