"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "the ing tion and er wh sh ly ould igh".split(),
    "de": "sch ung keit ein ich ße ver zu ach ü".split(),
    "ru": "про ств ова ние что ли ска ый же ра".split(),
}

# Names the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "key",
    "digest",
    "found",
    "score",
    "language",
    "overlap",
    "count",
    "size",
    "position",
    "node",
    "block",
    "kept",
    "component_id",
    "n_tokens",
    "offset",
    "_key",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text or "")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "x"),
    (5, "ÉTÉ İstanbul ΣΑΣ é    no break\x1c\x00 😀 日本語 I'll it's,'s. 1,5  \n\n"),
    (6, "a <|endoftext|>  <|endoftext|>b <|startoftext|> <|endoftext <|ENDOFTEXT|>  "),
    (7, "12345 !!! ..."),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(9, 60)),
    (9, generate_text(90, 60)),
    (None, generate_text(10, 60)),
    (None, None),
    (-(2**63), "la " * 3000),
    (2**63 - 1, "z" * 20_000),
    (11, generate_text(11, 30_000)),
]
"""Null, empty, unusual and very long texts; null, boundary and duplicate ids; duplicate rows."""


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = spark.createDataFrame(padded_rows, "doc_id bigint, text string, lang string")
    metadata = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return docs.coalesce(partitions).withColumns(metadata)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with those the operators use."""
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
