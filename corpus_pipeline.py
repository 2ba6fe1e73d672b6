"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including
extra ones, and avoid name collisions with intermediate columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    pii,
    queries,
    tasks,
)

# Below this score, no trained language covers a significant share of the text.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language is not among the corpus's language labels.

    Null and letterless texts are always dropped. If the corpus has no labels, all others are kept.
    """
    profiles = language_id.train(docs)
    df = docs.select(F.struct("*").alias("doc"), "text")
    df = language_id.identify_language(df, profiles, allow_unknown=True)
    min_score = MIN_LANGUAGE_SCORE if profiles.languages else 0
    is_known = (F.col("language.n_letters") > 0) & (
        F.col("language.score") >= min_score
    )
    return df.filter(is_known).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Rows with a null id are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` where the text changed. No rows are dropped."""
    df = docs.select(F.struct("*").alias("doc"), "text")
    pii_df = pii.find_personal_data(
        df, queries.train_corpus_tagger(docs), output="found"
    )
    masked_text = F.col("found.masked_text")
    n_chars = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
    masked_doc = (
        F.col("doc").withField("text", masked_text).withField("n_chars", n_chars)
    )
    return pii_df.select(
        F.when(masked_text.isNull(), F.col("doc")).otherwise(masked_doc).alias("doc")
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token pieces with their sequence positions and token ``ids``.

    A null or empty text yields a single end-of-text token. Use
    :func:`tillmart.llm.packing.build_sequences` to concatenate the pieces.
    """
    packed_df = packing.pack(queries.checksummed_pieces(docs))
    return packed_df.select(
        *[name for name in packed_df.columns if name != "ids"], "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = queries.read_table(spark, sf_dir)
    for _, cleaning_stage in cleaning_stages:
        docs = tasks.stage(cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
