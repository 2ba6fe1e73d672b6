"""Text scoring with a corpus-wide trigram model stored in a sharded Elias-Fano trie.

The model interpolates trigram, bigram and add-one unigram estimates. For a context seen ``c`` times,
the lower-order estimate gets a pseudo-count of ``4 * c ** 0.75``. This is Witten-Bell smoothing, with
the number of distinct continuations estimated by Heaps' law. No n-grams are pruned.

The model grows with the corpus, so no executor loads all of it. Trigrams are sharded by their
leading bigram, and very frequent bigrams are salted across several shards. Each block of texts
sends each shard one batched request with its distinct trigrams, for counting or lookup.
Scores do not depend on the number of shards or blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm import arrays, ngram_trie, tasks
from tillmart.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    factorize_prefixes,
    quantise,
)
from tillmart.llm.vocabulary import (
    RunLengthCounts,
    TokenStream,
    Vocabulary,
    count_words,
    encode,
    decode_token_stream,
)
from tillmart.scale.partitions import shuffle_partitions, spread
from tillmart.scale.staging import scratch_folder
from tillmart.sources import files

PRIOR_STRENGTH = 4.0
HEAPS_EXPONENT = 0.75

SHARD_TOKENS = 2**20
LOOKUP_BYTES = 4 * 2**20
# Caps the size of the lookup table of bigrams that are salted across shards.
MAX_FREQUENT_BIGRAMS = 2**20
# Texts are scored in this many passes, each of which frees its shuffle files for the next.
SCORING_PASSES = 3

SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ShardLayout:
    """Model metadata needed by every task: the trigram-to-shard mapping and the word counts."""

    folder: str
    shards: int
    counts: RunLengthCounts
    frequent_pairs: np.ndarray
    """Sorted keys of bigrams seen more than ``part_size`` times, followed by a max-key sentinel."""
    frequent_counts: np.ndarray
    part_size: int

    def uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.arrow"

    def count_if_frequent(self, keys: np.ndarray) -> np.ndarray:
        indices = self.frequent_pairs.searchsorted(keys)
        return self.frequent_counts[indices] * (self.frequent_pairs[indices] == keys)

    def shard_of(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        keys = _bigram_keys(first, second)
        counts = self.count_if_frequent(keys)
        shard_keys = keys >> 1
        skewed = np.flatnonzero(counts > 0)
        shard_keys[skewed] += third[skewed] % (counts[skewed] // self.part_size + 1)
        return shard_keys % self.shards


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. Its files are stored in the shared folder, like any staged result."""

    vocabulary: Vocabulary
    layout: Broadcast
    trigrams: int
    size_in_bytes: int


def train(
    docs: DataFrame, text_col: str = "text", shard_tokens: int = SHARD_TOKENS
) -> TrigramModel:
    """Train on all rows, including duplicates. A null or empty text adds only an end token."""
    input_df = docs.select(
        F.lit(True).alias("is_training"), F.col(text_col).alias("text")
    )
    vocabulary = count_words(input_df)
    return _build_model(
        encode(input_df, vocabulary, ["is_training"]), vocabulary, shard_tokens
    )


def score(
    docs: DataFrame,
    model: TrigramModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row.

    A text's tokens are its words plus an end token, so a null or empty text has one. ``score`` is
    their log10 probability, and ``base_score`` is the same under the add-one unigram model alone.
    All out-of-vocabulary words map to one unknown token, so a model trained on no texts gives
    scores of 0. Each input row produces one output row, even if it is a duplicate or its
    ``keep_cols`` are null. Any ``keep_cols`` named like the four result columns are overwritten.
    """
    input_df = docs.select(
        F.struct(*keep_cols).alias("kept"), F.col(text_col).alias("text")
    )
    return _score(encode(input_df, model.vocabulary, ["kept"]), model.layout)


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[TrigramModel, DataFrame]:
    """:func:`train` where ``is_training`` is true and :func:`score` all rows, encoding only once."""
    input_df = docs.select(
        F.struct(*keep_cols), F.coalesce(is_training, F.lit(False)), text_col
    )
    input_df = input_df.toDF("kept", "is_training", "text")
    vocabulary = count_words(input_df.filter("is_training"))
    blocks = encode(input_df, vocabulary, ["kept", "is_training"])
    model = _build_model(blocks, vocabulary, shard_tokens)
    return model, _score(blocks, model.layout)


def prior_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-count given to the lower-order estimate for each context."""
    return PRIOR_STRENGTH * np.maximum(context_counts, 1) ** HEAPS_EXPONENT


def _build_model(
    blocks: DataFrame, vocabulary: Vocabulary, shard_tokens: int
) -> TrigramModel:
    spark = blocks.sparkSession
    counts = vocabulary.counts
    part_size = max(shard_tokens // 8, counts.tokens // MAX_FREQUENT_BIGRAMS, 1)
    layout = spark.sparkContext.broadcast(
        ShardLayout(
            files.get_qualified_uri(spark, scratch_folder(spark, "trie")),
            counts.tokens // shard_tokens + 1,
            counts,
            *_frequent_bigrams(blocks, counts, part_size),
            part_size,
        )
    )

    def count_trigrams(block: pa.RecordBatch) -> tasks.Columns:
        requests = _LookupRequests(
            decode_token_stream(block), layout.value, _is_training(block)
        )
        partial_counts = np.bincount(requests.places).astype(np.uint32)
        return (
            requests.shards,
            requests.contents(),
            arrays.to_bytes(partial_counts, requests.bounds),
        )

    def build_shard(requests: pa.Table) -> pa.Table:
        partial_counts, _ = arrays.from_bytes(requests["repeats"], np.uint32)
        trigrams = _decode_requests(requests["trigrams"], layout.value)
        sizes = _write_shard(
            requests["shard"][0].as_py(), trigrams, partial_counts, layout.value
        )
        return pa.table([[size] for size in sizes], names=["trigrams", "bytes"])

    # Add an empty request per shard so that shards with no trigrams are still written.
    placeholders = spark.range(layout.value.shards).select("id", F.lit(b""), F.lit(b""))
    requests = _map_blocks(
        blocks, count_trigrams, "shard bigint, trigrams binary, repeats binary"
    ).union(placeholders)
    by_shard = spread(requests, "shard").groupBy("shard")
    shard_stats = tasks.stage(
        by_shard.applyInArrow(build_shard, "trigrams bigint, bytes bigint")
    )
    return TrigramModel(
        vocabulary, layout, *shard_stats.agg(F.sum("trigrams"), F.sum("bytes")).first()
    )


def _frequent_bigrams(
    blocks: DataFrame, counts: RunLengthCounts, part_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of bigrams seen more than ``part_size`` times.

    Both words of such a bigram must also exceed the threshold, so only those pairs are counted.
    """

    def count_bigrams(block: pa.RecordBatch) -> tasks.Columns:
        stream = decode_token_stream(block)
        first, second = (
            stream.ids[slots] for slots in _ngrams(stream, 2, _is_training(block))
        )
        frequent_id_limit = counts.run_bounds[1:][counts.run_counts > part_size].max(
            initial=0
        )
        is_candidate = np.maximum(first, second) < frequent_id_limit
        return np.unique(
            _bigram_keys(first[is_candidate], second[is_candidate]), return_counts=True
        )

    totals = (
        _map_blocks(blocks, count_bigrams, "key bigint, count bigint")
        .groupBy("key")
        .sum("count")
    )
    frequent_df = tasks.stage(
        totals.toDF("key", "count").filter(F.col("count") > part_size)
    )
    keys, bigram_counts = np.array(
        [*sorted(frequent_df.collect()), (np.iinfo(np.int64).max, 0)]
    ).T.copy()
    return keys, bigram_counts


def _write_shard(
    shard: int,
    trigrams: Sequence[np.ndarray],
    partial_counts: np.ndarray,
    layout: ShardLayout,
) -> tuple[int, int]:
    """Count, smooth and write a shard's trigrams. Return the distinct count and size in bytes."""
    factorized = factorize_prefixes(trigrams)
    levels = []
    contexts = np.zeros(len(partial_counts), np.int64)
    n_contexts = 1
    for words, (unique_rows, prefixes) in zip(trigrams, factorized):
        levels.append(
            ngram_trie.encode_level(
                contexts[unique_rows], words[unique_rows], n_contexts
            )
        )
        contexts, n_contexts = prefixes, len(unique_rows)

    _, (unique_bigram_rows, bigram_ids), (unique_rows, trigram_ids) = factorized
    first, second = (words[unique_bigram_rows] for words in trigrams[:2])
    global_counts = layout.count_if_frequent(_bigram_keys(first, second))
    bigram_counts = np.maximum(np.bincount(bigram_ids, partial_counts), global_counts)
    bigram_mass = bigram_counts + prior_weight(bigram_counts)
    bigram, backoff = _bigram_codes(layout.counts.of(first), bigram_counts)
    trigram = quantise(
        np.bincount(trigram_ids, partial_counts) / bigram_mass[bigram_ids[unique_rows]]
    )
    codes = {"bigram": bigram, "backoff": backoff, "trigram": trigram}
    return len(unique_rows), ngram_trie.write_shard(layout.uri(shard), levels, codes)


def _bigram_codes(
    word_counts: np.ndarray, bigram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's discounted conditional probability and backoff weight, quantised."""
    prior = prior_weight(bigram_counts)
    discounted_probs = bigram_counts / (word_counts + prior_weight(word_counts))
    return quantise(discounted_probs), quantise(prior / (bigram_counts + prior))


def _score(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    pass_col = F.pmod(F.xxhash64("block"), SCORING_PASSES)
    pass_ids = [row[0] for row in blocks.select(pass_col).distinct().collect()] or [0]
    scored_dfs = [
        tasks.stage(_score_blocks(blocks.filter(pass_col == pass_id), layout))
        for pass_id in pass_ids
    ]
    row = F.col("row.kept")
    for name in scored_dfs[0].columns[1:]:
        row = row.withField(name, F.col(name))
    return reduce(DataFrame.union, scored_dfs).select(row.alias("row")).select("row.*")


def _score_blocks(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    """Return ``row`` and the :data:`SCORES_SCHEMA` columns for each text."""
    response_ddl = "block bigint, shard bigint, codes binary"
    output_ddl = f"{blocks.select(F.get('rows', 0).alias('row')).schema.toDDL()}, {SCORES_SCHEMA}"
    response_schema = tasks.arrow_schema(response_ddl)
    output_schema = tasks.arrow_schema(output_ddl)

    def build_requests(block: pa.RecordBatch) -> tasks.Columns:
        requests = _LookupRequests(decode_token_stream(block), layout.value)
        return (
            [block["block"][0].as_py()] * len(requests.shards),
            requests.shards,
            requests.contents(),
        )

    def serve_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = ngram_trie.Shard(layout.value.uri(key[0].as_py()))
        for batch in batches:
            for requests in tasks.slice_batch(batch, ["trigrams"], LOOKUP_BYTES):
                codes = _look_up_trigrams(shard, requests["trigrams"], layout.value)
                yield tasks.record_batch(
                    [requests["block"], requests["shard"], codes], response_schema
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        codes, _ = arrays.from_bytes(responses.sort_by("shard")["codes"], np.uint16)
        totals = _aggregate_scores(
            decode_token_stream(block), codes.reshape(-1, 3), layout.value
        )
        return pa.table(
            tasks.record_batch([block["rows"][0].values, *totals], output_schema)
        )

    # Salt the shard key so that a model with few shards does not leave tasks idle.
    n_salts = shuffle_partitions(blocks) // layout.value.shards + 1
    requests_df = _map_blocks(
        blocks, build_requests, "block bigint, shard bigint, trigrams binary"
    )
    requests_df = requests_df.withColumn("lane", F.pmod(F.hash("block"), n_salts))
    responses_df = requests_df.groupBy("shard", "lane").applyInArrow(
        serve_requests, response_ddl
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, output_ddl)
    )


def _look_up_trigrams(
    shard: ngram_trie.Shard, requests: pa.Array, layout: ShardLayout
) -> pa.Array:
    """Return the leading-bigram, backoff and trigram codes for each trigram in each request."""
    first, second, third = _decode_requests(requests, layout)
    _, bigram_nodes, trigram_nodes = shard.find([first, second, third])
    bigram = shard.codes("bigram", bigram_nodes, IMPOSSIBLE)
    backoff = shard.codes("backoff", bigram_nodes, CERTAIN)
    # A salted bigram is missing from any shard that received none of its continuations.
    counts = layout.count_if_frequent(_bigram_keys(first, second))
    missing = np.flatnonzero((bigram_nodes == ngram_trie.ABSENT) & (counts > 0))
    bigram[missing], backoff[missing] = _bigram_codes(
        layout.counts.of(first[missing]), counts[missing]
    )
    codes = bigram, backoff, shard.codes("trigram", trigram_nodes, IMPOSSIBLE)
    _, bounds = arrays.from_bytes(requests, layout.counts.id_type)
    return arrays.to_bytes(np.column_stack(codes), bounds // 3)


def _aggregate_scores(
    stream: TokenStream, codes: np.ndarray, layout: ShardLayout
) -> list[np.ndarray]:
    """Compute the :data:`SCORES_SCHEMA` columns for a block's texts from its lookup responses."""
    counts = layout.counts
    sizes = np.diff(stream.bounds) - 3
    bigram, backoff, trigram = codes.take(
        _LookupRequests(stream, layout).places, axis=0
    ).T
    word_counts = counts.of(stream.ids)
    p_unigram = (word_counts + 1) / (counts.tokens + counts.distinct + 1)
    prior = prior_weight(word_counts)
    # Each text has one more trigram than tokens; the last is only used to look up the final bigram.
    code_idx = arrays.concat_ranges(arrays.lengths_to_bounds(sizes + 1)[:-1], sizes)
    positions = arrays.concat_ranges(stream.bounds[:-1] + 2, sizes)
    token = stream.slots[positions]
    prev_token = stream.slots[positions - 1]
    unigram_term = (
        p_unigram[token] * prior[prev_token] / (word_counts + prior)[prev_token]
    )
    p_bigram = PROBABILITIES.take(bigram[code_idx + 1]) + unigram_term
    p_trigram = (
        PROBABILITIES.take(trigram[code_idx])
        + PROBABILITIES.take(backoff[code_idx]) * p_bigram
    )
    per_token = (
        (word_counts > 0)[token],
        np.log10(p_unigram)[token],
        np.log10(np.minimum(p_trigram, 1)),
    )
    return [
        sizes,
        *[
            arrays.segment_sums(values, arrays.lengths_to_bounds(sizes))
            for values in per_token
        ],
    ]


class _LookupRequests:
    """The distinct trigrams in a block's selected texts, grouped by shard."""

    def __init__(
        self,
        stream: TokenStream,
        layout: ShardLayout,
        text_mask: np.ndarray | bool = True,
    ) -> None:
        trigrams = _ngrams(stream, 3, text_mask)
        unique_rows, self._numbers = ngram_trie.factorize_ngrams(trigrams)
        self._distinct = [stream.ids[slots[unique_rows]] for slots in trigrams]
        # Downcast because NumPy uses radix sort for integers of up to 16 bits.
        shards = layout.shard_of(*self._distinct).astype(
            np.min_scalar_type(layout.shards)
        )
        self._order = np.argsort(shards, kind="stable")
        self._id_type = layout.counts.id_type
        shards = shards[self._order].astype(np.int64)
        self.bounds = np.flatnonzero(
            np.diff(shards, prepend=-1, append=layout.shards) != 0
        )
        self.shards = shards[self.bounds[:-1]]

    @cached_property
    def places(self) -> np.ndarray:
        """The index of each trigram occurrence in the shard-ordered distinct trigrams."""
        inverse_order = np.empty(len(self._order), np.int64)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return inverse_order[self._numbers]

    def contents(self) -> pa.Array:
        columns = [ids.astype(self._id_type)[self._order] for ids in self._distinct]
        return arrays.to_bytes(np.column_stack(columns), self.bounds)


def _decode_requests(
    requests: pa.Array | pa.ChunkedArray, layout: ShardLayout
) -> list[np.ndarray]:
    return list(arrays.from_bytes(requests, layout.counts.id_type)[0].reshape(-1, 3).T)


def _ngrams(
    stream: TokenStream, length: int, text_mask: np.ndarray | bool
) -> list[np.ndarray]:
    """Return the slots of the first ``length`` words of each trigram in the selected texts."""
    starts = arrays.concat_ranges(
        stream.bounds[:-1], (np.diff(stream.bounds) - 2) * text_mask
    )
    return [stream.slots[offset:][starts] for offset in range(length)]


def _is_training(block: pa.RecordBatch) -> np.ndarray:
    return block["rows"][0].values.field("is_training").to_numpy(zero_copy_only=False)


def _bigram_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash bigrams to keys that are collision-free for the four billion most frequent words."""
    return arrays.mix64((first.astype(np.int64) << 32) + second.astype(np.int64)).view(
        np.int64
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], tasks.Columns], schema: str
) -> DataFrame:
    return tasks.map_slices(blocks, func, schema, "slots", slice_bytes=1)
