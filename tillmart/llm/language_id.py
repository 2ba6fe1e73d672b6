"""Language identification for whole texts and for spans within mixed-language texts.

A word is a run of letters in a single script, and its candidates are the languages that use that
script. A naive Bayes model over hashed character n-grams scores the word for each candidate. Viterbi
decoding then finds the best language sequence, with a fixed penalty per language switch.

By default this returns the closest language, however poor the fit. An optional extra state models
unknown languages by scoring each n-gram at a floor derived from the training counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, tasks
from tillmart.llm.words import Strings, Words, character_classes

UNDETERMINED = "und"

# Supported Unicode scripts. Letters from any other script share one fallback class.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Gujarati",
    "Gurmukhi",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Kannada",
    "Katakana",
    "Khmer",
    "Lao",
    "Latin",
    "Malayalam",
    "Myanmar",
    "Sinhala",
    "Tamil",
    "Telugu",
    "Thai",
    "Tibetan",
)
LETTER = r"\p{L}"
SCRIPT_CLASSES = (
    *(rf"[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]" for name in SCRIPTS),
    LETTER,
)
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

MAX_NGRAM_LENGTH = 4
NGRAM_BUCKETS = 2**16
# Together with NGRAM_BUCKETS, this caps the model size at 64 MB.
MAX_LANGUAGES = 256

# Natural log units. A word's penalty for a candidate is capped at MAX_EVIDENCE, so a span in the
# middle of a text needs at least four words in another language, or one in another script.
SWITCH_PENALTY = 15.0
MAX_EVIDENCE = 8.0
EXCLUDED_SCORE = -1000.0

# Interpolation weight for a language's floor: 0 gives the mean log probability of random n-grams,
# and 1 gives that of its training n-grams.
MIN_FIT = 0.75

# Maximum number of scores (words x languages) that a task decodes per batch.
MAX_SCORES_PER_BATCH = 2**22

RESULT_SCHEMA = """lang string, score double, n_letters bigint,
    spans array<struct<start: bigint, end: bigint, lang: string>>"""


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters produced by :func:`train`."""

    languages: list[str]
    log_probabilities: np.ndarray
    """Log probability of each n-gram bucket (rows) in each language (columns)."""
    candidates: np.ndarray
    """Whether each script (rows) is used by each language (columns)."""

    def floors(self) -> np.ndarray:
        """Return each language's rejection threshold, as a mean n-gram log probability."""
        random_mean = self.log_probabilities.mean(axis=0, dtype=np.float64)
        training_mean = np.array(
            [np.exp(log_probs) @ log_probs for log_probs in self.log_probabilities.T]
        )
        return random_mean + MIN_FIT * (training_mean - random_mean)

    def word_scores(
        self, words: Strings, floors: np.ndarray | None = None
    ) -> np.ndarray:
        """Score each word (rows) in each language (columns), relative to its best language.

        If ``floors`` is given, append a column with the best language's floor minus its score.
        """
        ngrams = _ngram_buckets(words)
        scores = sum(
            arrays.segment_sums(self.log_probabilities[buckets], bounds)
            for buckets, bounds in ngrams
        )
        # N-grams of every length overlap, so each character has been counted several times.
        scores /= MAX_NGRAM_LENGTH
        candidates = self.candidates[_script_ids(words)]
        best_scores = scores.max(
            axis=1, where=candidates, initial=-np.inf, keepdims=True
        )
        rel_scores = np.where(
            candidates, np.maximum(scores - best_scores, -MAX_EVIDENCE), EXCLUDED_SCORE
        )
        if floors is not None:
            best_lang = rel_scores.argmax(axis=1)
            unknown_scores = (
                floors[best_lang] * (words.lengths() + 1)
                - scores[np.arange(len(words)), best_lang]
            )
            rel_scores = np.column_stack(
                [
                    rel_scores,
                    np.maximum(unknown_scores, -MAX_EVIDENCE, dtype=np.float32),
                ]
            )
        return rel_scores * candidates.any(axis=1, keepdims=True)


def train(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text"
) -> LanguageProfiles:
    """Train language profiles from n-gram and script counts, skipping null and ``und`` labels.

    Labels whose texts contain no letters are omitted. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labeled_df = docs.select(
        F.col(label_col).cast("string"), tasks.sanitize_text(text_col)
    ).toDF("lang", "text")
    n_features = NGRAM_BUCKETS + len(SCRIPT_CLASSES)

    def count_features(batch: pa.RecordBatch) -> tasks.Columns:
        labels = batch["lang"].dictionary_encode()
        flat_indices, counts = [], []
        for lang_id in range(len(labels.dictionary)):
            texts = (
                batch["text"].filter(labels.indices.to_numpy() == lang_id).to_pylist()
            )
            dense = _feature_counts(
                Words.split(texts, *SCRIPT_CLASSES).lower(), n_features
            )
            flat_indices.append(lang_id * n_features + np.flatnonzero(dense))
            counts.append(dense[dense > 0])
        lang_ids, feature_ids = np.divmod(np.concatenate(flat_indices), n_features)
        return labels.dictionary.take(lang_ids), feature_ids, np.concatenate(counts)

    schema = "lang string, feature int, count double"
    totals = (
        tasks.map_slices(
            labeled_df.filter(F.col("lang") != UNDETERMINED),
            count_features,
            schema,
            "text",
        )
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("feature", "count")).alias("cells"))
        .select("lang", "cells.feature", "cells.count")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_col} holds more than {MAX_LANGUAGES} languages."
        )
    counts = np.zeros((n_features, len(totals)))
    for lang_id, (features, values) in enumerate(
        zip(totals["feature"], totals["count"])
    ):
        counts[features.values.to_numpy(), lang_id] = values.values.to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=0) for part in np.split(counts, [NGRAM_BUCKETS])
    )
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    background = (ngram_probs.sum(axis=1, keepdims=True) + 1 / NGRAM_BUCKETS) / (
        len(totals) + 1
    )
    smoothed = np.log(0.99 * ngram_probs + 0.01 * background).astype(np.float32)
    return LanguageProfiles(
        totals["lang"].to_pylist(), smoothed, script_shares >= MIN_SCRIPT_SHARE
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = SWITCH_PENALTY,
    text_col: str = "text",
    output_col: str = "language",
    allow_unknown: bool = False,
) -> DataFrame:
    """Add a ``(lang, score, n_letters, spans)`` struct, where each span is ``(start, end, lang)``.

    ``lang`` is the language whose spans contain the most letters, with ties broken alphabetically.
    ``score`` is its fraction of the letters times the model's confidence in those spans. Letters
    in a script that no language uses are not attributed to any language. The result is ``und``
    with a score of 0 and no spans if the text is null or has no letters, or if the model is empty.

    With ``allow_unknown``, a span that fits no trained language is labelled ``und`` instead of the
    closest one, and its letters are not attributed to any language. A text with no other letters
    is ``und`` with a score of 0.

    Texts are not truncated, the row count is preserved, and only ``output_col`` is overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    floors = profiles.floors() if allow_unknown else None

    def classify_batch(texts: list[str]) -> tasks.Columns:
        words = Words.split(texts, *SCRIPT_CLASSES).lower()
        return _classify_texts(words, broadcast_profiles.value, switch_penalty, floors)

    # A word and its trailing separator typically take at least four bytes.
    slice_bytes = min(
        tasks.SLICE_BYTES, 4 * MAX_SCORES_PER_BATCH // max(len(profiles.languages), 1)
    )
    result = tasks.map_texts(
        docs.sparkSession,
        classify_batch,
        RESULT_SCHEMA,
        text_col,
        slice_bytes=slice_bytes,
    )
    return docs.withColumn(output_col, result)


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the label (column) of each word (row) on the best-scoring path through its text.

    Decoding is vectorised across texts: words are ordered by time step, longest text first, so
    that each step is a contiguous slice.
    """
    lengths = np.diff(bounds)
    text_ids = arrays.parent_indices(bounds)
    step = np.arange(len(text_ids)) - bounds[text_ids]
    step_bounds = arrays.lengths_to_bounds(np.bincount(step))
    positions = step_bounds[step] + np.argsort(np.argsort(-lengths))[text_ids]
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(
            step_bounds.tolist(), pairwise(step_bounds[1:].tolist())
        )
    ]

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, positions] = scores.T
    path_scores -= path_scores.max(axis=0)
    for previous, current in transitions:
        step_scores = path_scores[:, current]
        step_scores += np.maximum(path_scores[:, previous], -switch_penalty)
        step_scores -= step_scores.max(axis=0)

    path = path_scores.argmax(axis=0)
    columns = np.arange(len(positions))
    for previous, current in reversed(transitions):
        keep_label = path_scores[path[current], columns[previous]] >= -switch_penalty
        np.copyto(path[previous], path[current], where=keep_label)
    return path[positions]


def _classify_texts(
    words: Words,
    profiles: LanguageProfiles,
    switch_penalty: float,
    floors: np.ndarray | None,
) -> tasks.Columns:
    letter_counts = words.distinct.count(LETTER)[words.codes]
    n_letters = arrays.segment_sums(letter_counts, words.bounds)
    n_texts = len(n_letters)
    n_languages = len(profiles.languages)
    if not n_languages:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), n_letters, [[]] * n_texts
    scores = profiles.word_scores(words.distinct, floors)[words.codes]
    labels = viterbi(scores, words.bounds, switch_penalty)

    text_ids = arrays.parent_indices(words.bounds)
    is_known_script = profiles.candidates.any(axis=1)[_script_ids(words.distinct)][
        words.codes
    ]
    n_states = scores.shape[1]
    letters_by_lang = np.bincount(
        text_ids * n_states + labels,
        letter_counts * is_known_script,
        n_texts * n_states,
    )
    letters_by_lang = letters_by_lang.reshape(n_texts, n_states)[:, :n_languages]
    best_lang = letters_by_lang.argmax(axis=1)
    evidence = arrays.segment_sums(
        scores * (labels == best_lang[text_ids])[:, None], words.bounds
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True), dtype=np.float64)
    confidence = odds[np.arange(n_texts), best_lang] / odds.sum(axis=1)
    score = confidence * letters_by_lang.max(axis=1) / np.maximum(n_letters, 1)
    is_identified = (n_letters if floors is None else letters_by_lang.max(axis=1)) > 0

    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    runs = words.runs(labels)
    has_letters = n_letters[text_ids[runs[:-1]]] > 0
    first = runs[:-1][has_letters]
    last = runs[1:][has_letters] - 1
    spans = {
        "start": words.starts[first],
        "end": words.ends()[last],
        "lang": lang_names.take(labels[first]),
    }
    return (
        lang_names.take(np.where(is_identified, best_lang, n_languages)),
        score,
        n_letters,
        arrays.to_list_array(
            pa.record_batch(spans).to_struct_array(), first.searchsorted(words.bounds)
        ),
    )


def _feature_counts(words: Words, n_features: int) -> np.ndarray:
    """Return the count for each n-gram bucket, followed by the letter count for each script."""
    frequency = np.bincount(words.codes, minlength=len(words.distinct))
    letter_counts = words.distinct.count(LETTER)
    counts = np.zeros(n_features)
    counts += np.bincount(
        NGRAM_BUCKETS + _script_ids(words.distinct),
        frequency * letter_counts,
        n_features,
    )
    for buckets, bounds in _ngram_buckets(words.distinct):
        counts += np.bincount(
            buckets,
            np.repeat(frequency * (letter_counts > 0), np.diff(bounds)),
            n_features,
        )
    return counts


def _ngram_buckets(words: Strings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield ``(buckets, bounds)`` for n-grams ending at each character or trailing space."""
    padded = np.insert(words.points, words.bounds[1:], ord(" ")).astype(np.uint64)
    bounds = words.bounds + np.arange(len(words.bounds))
    hashes = np.zeros(len(padded), np.uint64)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes, 1)
        hashes[bounds[:-1]] = length
        hashes = arrays.mix64(hashes * arrays.GOLDEN + padded)
        yield hashes.view(np.int64) & (NGRAM_BUCKETS - 1), bounds


def _script_ids(words: Strings) -> np.ndarray:
    return (
        character_classes(*SCRIPT_CLASSES)[words.points[words.bounds[:-1]]].astype(
            np.int64
        )
        - 1
    )
