"""Jobs that run each operator on a directory of tables with its production settings.

The directory holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). Every job except
packing returns one row per row of ``documents``. A document with a null id belongs to no fold: its
``held_out`` is null, and it is excluded from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    pii,
    pii_examples,
    quality,
    token_counts,
    winnowing,
)
from tillmart.llm.tasks import sanitize_text
from tillmart.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MIN_QUALITY = 0.3


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids."""
    pieces = packing.tokenize_into_pieces(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return packing.pack(checksummed_pieces(read_table(spark, data_dir)).drop("ids"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with notices formatted as ``license:start:end``."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir))
    return scanned.select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_max("notices.containment").alias("best_containment"),
        _format_spans("notices", "license").alias("notices"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the representative to keep."""
    groups = near_duplicates.duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from four of five folds."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(
        docs, quality.train(docs, labels, metadata=["n_chars"])
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out(7, 2))
    model, scored = language_model.train_and_score(
        docs, ~F.col("held_out"), ["doc_id", "held_out"]
    )
    train_tokens = (
        F.lit(model.vocabulary.counts.tokens).cast("bigint").alias("train_tokens")
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_corpus_tagger(docs: DataFrame) -> pii.Tagger:
    """Train a PII tagger on synthetic examples built from a bounded sample of the documents."""
    return pii.train(
        pii_examples.generate_synthetic_examples(pii_examples.sample_texts(docs))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a summary of pattern matches."""
    docs = read_table(spark, data_dir)
    tagged = pii.find_personal_data(docs, train_corpus_tagger(docs)).select(
        "doc_id", "personal_data.*"
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return tagged.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans("pattern_spans", "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained on three of four folds."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(4, 2)
    return language_id.identify_language(
        docs, language_id.train(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        _format_spans("language.spans", "lang").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    n_bytes = F.octet_length(sanitize_text("text")).cast("bigint")
    docs = read_table(spark, data_dir).withColumn("n_bytes", n_bytes)
    counts = token_counts.count_tokens(docs, COUNTING_TOKENIZER, ["doc_id", "n_bytes"])
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return winnowing.add_fingerprint_hashes(read_table(spark, data_dir)).select(
        "doc_id", "marks"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap and summarize the non-null matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlaps = decontamination.find_benchmark_passages(
        docs.select("doc_id", "text"), benchmark
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return overlaps.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def _format_spans(spans_col: str, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    formatted = F.transform(
        spans_col, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
