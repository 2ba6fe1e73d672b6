"""A quality classifier: a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics, and hashed metadata. Each feature
has a weight and a latent vector, and every pair of features contributes the dot product of their
vectors. The pairwise term equals half the difference between the square of the sum and the sum of
squares, so scoring is linear in the number of features.

The model is fitted on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillmart.llm import arrays, tasks
from tillmart.llm.words import NOT_SPACE, Words

HASHED_FEATURES = 2**18
# Character classes whose ratios are included in the text statistics.
CHARACTER_KINDS = (
    r"\p{Ll}",
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:?]",
    r"[^\p{L}\p{M}\p{N}.,;:?]",
)
STATISTICS = len(CHARACTER_KINDS) + 9


@dataclass(frozen=True)
class Features:
    """Sparse feature vectors, one per document. The first ``STATISTICS`` entries are statistics."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Features":
        lengths = np.diff(self.bounds)[doc_indices]
        indices = arrays.concat_ranges(self.bounds[doc_indices], lengths)
        return Features(
            self.ids[indices], self.values[indices], arrays.lengths_to_bounds(lengths)
        )

    def statistic_places(self) -> np.ndarray:
        """Return the indices of the text statistics in ``values``, one row per document."""
        return self.bounds[:-1, None] + np.arange(STATISTICS)


@dataclass(frozen=True)
class FactorisationMachine:
    """The fitted model returned by :func:`train`."""

    metadata: Sequence[str]
    centres: np.ndarray
    spreads: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    """Latent factors, with one row per dimension and one column per feature."""

    def standardized(self, features: Features) -> Features:
        values = features.values.copy()
        indices = features.statistic_places()
        values[indices] = np.clip(
            (values[indices] - self.centres) / self.spreads, -3, 3
        )
        return Features(features.ids, values, features.bounds)

    def logits(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's logit and its weighted factor sums (one row per dimension)."""
        linear = self.weights[features.ids] * features.values
        logits = self.bias + arrays.segment_sums(linear, features.bounds)
        factor_sums = np.empty((len(self.factors), len(logits)))
        for factor_sum, factor in zip(factor_sums, self.factors):
            terms = factor[features.ids] * features.values
            factor_sum[:] = arrays.segment_sums(terms, features.bounds)
            logits += (
                factor_sum**2 - arrays.segment_sums(terms**2, features.bounds)
            ) / 2
        return logits, factor_sums


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorisationMachine:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has the id and a ``label_col`` of 0 or 1. Rows where either is null are skipped, and
    multiple labels for a document are averaged. With no training examples, every score is 0.5.
    """
    hash_order = F.xxhash64("id"), "id"
    targets = (
        labels.select(id_col, F.col(label_col).cast("double"))
        .toDF("id", "target")
        .dropna()
    )
    mean_targets = (
        targets.groupBy("id").agg(F.avg("target").alias("target")).orderBy(*hash_order)
    )
    inputs = docs.select(id_col, text_col, _metadata_words(docs, metadata)).toDF(
        "id", "text", "metadata"
    )

    def featurize(texts: list[str], metadata_texts: list[str]) -> tasks.Columns:
        features = extract_features(texts, metadata_texts)
        return [
            arrays.to_bytes(array, features.bounds)
            for array in (features.ids, features.values)
        ]

    schema_ddl = "ids binary, values binary"
    features = tasks.map_texts(
        inputs.sparkSession, featurize, schema_ddl, "text", "metadata"
    )
    sample = (
        inputs.join(F.broadcast(mean_targets.limit(max_examples)), "id")
        .select("id", "target", features.alias("found"))
        .select("id", "target", "found.*")
        .orderBy(*hash_order, "values")
        .limit(max_examples)
        .toArrow()
    )
    ids, bounds = arrays.from_bytes(sample["ids"], np.int32)
    examples = Features(ids, arrays.from_bytes(sample["values"], np.float32)[0], bounds)
    return fit(examples, sample["target"].to_numpy(), metadata, rank)


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a scalar column with the probability that each document has label 1.

    Null or empty text is scored from its statistics and metadata. Null metadata is treated as a
    separate category.

    Long texts are not truncated, the row count is preserved, and only ``output_col`` is overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str], metadata_texts: list[str]) -> tasks.Columns:
        logits, _ = model_bc.value.logits(
            model_bc.value.standardized(extract_features(texts, metadata_texts))
        )
        return [_sigmoid(logits)]

    metadata_col = _metadata_words(docs, model.metadata)
    scored = tasks.map_texts(
        docs.sparkSession, score_batch, "score double", text_col, metadata_col
    )
    return docs.withColumn(output_col, scored["score"])


def fit(
    examples: Features,
    targets: np.ndarray,
    metadata: Sequence[str],
    rank: int,
    min_steps: int = 300,
    batch_size: int = 48,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.002,
) -> FactorisationMachine:
    """Minimize the logistic loss with AdaGrad, shuffling each epoch from a fixed seed.

    Runs enough full epochs to cover at least ``min_steps`` mini-batches.
    """
    rng = np.random.default_rng(0)
    bias = np.zeros(1)
    params = np.zeros((1 + rank, STATISTICS + HASHED_FEATURES), np.float32)
    if not len(targets):
        return FactorisationMachine(
            metadata, bias, bias + 1, bias, params[0], params[1:]
        )
    statistics = examples.values[examples.statistic_places()]
    means = statistics.mean(axis=0)
    stds = statistics.std(axis=0) + 0.01
    params[1:] = rng.normal(0, 0.01, params[1:].shape)
    model = FactorisationMachine(metadata, means, stds, bias, params[0], params[1:])
    examples = model.standardized(examples)
    bias_grad_sq_sum = 1.0
    grad_sq_sum = np.ones_like(params)
    epochs = math.ceil(min_steps * batch_size / len(targets))
    order = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
    for batch_indices in np.split(order, range(batch_size, len(order), batch_size)):
        batch = examples.take(batch_indices)
        logits, factor_sums = model.logits(batch)
        errors = _sigmoid(logits) - targets[batch_indices]
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)

        doc_indices = arrays.parent_indices(batch.bounds)
        active_ids, inverse, counts = np.unique(
            batch.ids, return_inverse=True, return_counts=True
        )
        linear_grad = errors[doc_indices] * batch.values
        cross_terms = (
            factor_sums[:, doc_indices] - model.factors[:, batch.ids] * batch.values
        )
        grad = np.stack(
            [
                np.bincount(inverse, row)
                for row in (linear_grad, *(cross_terms * linear_grad))
            ]
        )
        grad += (l2_penalty * counts + len(batch_indices) / len(targets)) * params[
            :, active_ids
        ]
        grad_sq_sum[:, active_ids] += grad**2
        params[:, active_ids] -= (
            learning_rate * grad / np.sqrt(grad_sq_sum[:, active_ids])
        )
    return model


def extract_features(texts: list[str], metadata: list[str]) -> Features:
    """Extract features from each text and its metadata. Word values are L2-normalized per text."""
    words = Words.split(texts, NOT_SPACE)
    metadata_words = Words.split(metadata, NOT_SPACE)
    word_docs, word_ids, counts = _hashed_counts(words.lower())
    metadata_docs, metadata_ids, _ = _hashed_counts(metadata_words)
    statistics = _text_statistics(texts, words, word_docs, counts)
    statistic_docs, statistic_ids = np.divmod(np.arange(statistics.size), STATISTICS)

    doc_indices = np.concatenate([statistic_docs, word_docs, metadata_docs])
    word_values = np.sqrt(counts / words.counts()[word_docs])
    values = [statistics.ravel(), word_values, np.ones(len(metadata_ids))]
    order = np.argsort(doc_indices, kind="stable")
    return Features(
        np.concatenate([statistic_ids, word_ids, metadata_ids]).astype(np.int32)[order],
        np.concatenate(values).astype(np.float32)[order],
        arrays.lengths_to_bounds(np.bincount(doc_indices)),
    )


def _hashed_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed term frequencies as parallel arrays of text index, feature id and count."""
    buckets = (words.distinct.hashes() % np.uint64(HASHED_FEATURES)).astype(np.int64)
    keys = arrays.parent_indices(words.bounds) * HASHED_FEATURES + buckets[words.codes]
    keys, counts = np.unique(keys, return_counts=True)
    return keys // HASHED_FEATURES, STATISTICS + keys % HASHED_FEATURES, counts


def _text_statistics(
    texts: list[str], words: Words, doc_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return one row per text: log-scaled sizes followed by square-root-scaled ratios."""

    def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(per_distinct_word[words.codes], words.bounds)

    n_words = np.maximum(words.counts(), 1)
    n_chars = np.maximum(sum_per_text(words.distinct.lengths()), 1)
    n_lines, duplicate_lines, punctuated_lines = np.array(
        [_line_counts(text) for text in texts]
    ).T
    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat[words.bounds[:-1][words.counts() > 0]] = False
    sizes = [words.counts(), n_chars / n_words, n_words / n_lines]
    ratios = [
        *[
            sum_per_text(words.distinct.count(pattern)) / n_chars
            for pattern in CHARACTER_KINDS
        ],
        sum_per_text(words.distinct.count(r"\p{L}") == 0) / n_words,
        np.bincount(doc_indices, minlength=len(texts)) / n_words,
        np.bincount(doc_indices, counts * (counts - 1.0), len(texts)) / n_words**2,
        arrays.segment_sums(is_repeat, words.bounds) / n_words,
        duplicate_lines / n_lines,
        punctuated_lines / n_lines,
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _line_counts(text: str) -> tuple[int, int, int]:
    """Count total lines (at least 1), duplicate lines, and lines with terminal punctuation."""
    lines = text.split("\n")
    n_punctuated = sum(line.rstrip().endswith((".", "!", "?", '"')) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_punctuated


def _metadata_words(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Encode each column as a ``<name>=value`` token, bucketing numbers on a signed log2 scale."""
    tokens = []
    for name in metadata:
        value = F.col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        tokens.append(
            F.concat_ws("=", F.lit(f"<{name}>"), F.url_encode(value.cast("string")))
        )
    return F.concat_ws(" ", *tokens)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
