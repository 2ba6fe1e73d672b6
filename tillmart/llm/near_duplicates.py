"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

Exact duplicates are first collapsed into one node. Nodes that share a :mod:`tillmart.llm.minhash`
key form a bucket, and every pair within the maximum signature distance shares at least one bucket.
Buckets of near duplicates are never expanded into all their pairs:

1. Each node is compared with one centre node from its buckets, which connects most clusters.
2. Only bucket members still in different components are then compared with each other. Pairs
   within a component cannot change the clustering, so they are safe to skip.

Comparisons run in bounded-size tiles, first on signatures and then on full shingle sets. A tile
emits candidate nodes, or just enough edges to connect them, but never all matching pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm import arrays, minhash, tasks
from tillmart.scale.graphs import connected_components
from tillmart.scale.joins import KEY_ROWS, join_staged, key_row_count
from tillmart.scale.partitions import spread

# A tile compares about TILE_SIDE x TILE_SIDE nodes, or fewer if their texts are long.
TILE_SIDE = 256
SHINGLES_PER_NODE = 1024
# Broadcast up to this many ids when filtering documents, to avoid shuffling the texts.
BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and signature length for near-duplicate detection.

    With the defaults, a pair exceeds the maximum signature distance with probability 2e-5 at
    exactly 75% similarity and 5e-9 at 80%; see :func:`tillmart.llm.minhash.miss_chance`.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 32

    def __post_init__(self) -> None:
        if minhash.miss_chance(self.chunks, self.min_percent / 100) > 0.01:
            raise ValueError(
                f"{self.chunks} chunks would miss pairs of {self.min_percent}%."
            )


def duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id)`` for each row.

    ``component_id`` is the smallest id in the row's connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. A null text or one without words has no shingles and matches nothing.
    A row with a null id also matches nothing and gets a null component. Rows with the same id
    share a component, built from the edges of all their texts. Long texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), tasks.sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    compute_signatures = partial(
        minhash.sign, shingle_words=rule.shingle_words, chunks=rule.chunks
    )
    schema = "n_shingles bigint, signature array<bigint>"
    sketch = tasks.map_texts(docs.sparkSession, compute_signatures, schema, "text")
    signatures = tasks.stage(
        texts.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*")
    )

    valid_docs = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    nodes = tasks.stage(
        valid_docs.groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), key_row_count())
        .withColumn("node", F.monotonically_increasing_id())
    )
    originals = nodes.select("digest", F.col("doc_id").alias("original"), KEY_ROWS)
    exact_matches = join_staged(
        valid_docs.select("digest", "doc_id"),
        originals,
        ["digest"],
        spread_by=["doc_id"],
    )
    edges = _find_duplicate_edges(nodes.drop(KEY_ROWS), texts, rule).union(
        exact_matches.select("doc_id", "original")
    )
    return connected_components(
        signatures.select("doc_id", "n_shingles"), edges, "doc_id", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`duplicate_groups` cluster, unchanged.

    Ties on id are broken by keeping one row with the greatest text. All null-id rows are kept.
    """
    is_original = F.col("doc_id") == F.col("component_id")
    duplicates = tasks.stage(
        duplicate_groups(docs, rule, doc_id, text)
        .groupBy("doc_id", is_original.alias("is_original"))
        .count()
        .filter(~F.col("is_original") | (F.col("count") > 1))
    )
    rows = docs.select(F.struct("*"), doc_id, tasks.sanitize_text(text)).toDF(
        "row", "doc_id", "text"
    )
    duplicate_ids = _broadcast_if_small(duplicates.select("doc_id"), duplicates)
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
    tied_ids = duplicates.filter("is_original").select("doc_id")
    if tied_ids.isEmpty():
        return unique_rows.select("row.*")
    tied_rows = rows.join(
        _broadcast_if_small(tied_ids, duplicates), "doc_id", "left_semi"
    )
    deduplicated_rows = tied_rows.groupBy("doc_id").agg(
        F.max_by("row", "text").alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough ``(first, second)`` id pairs to connect each near-duplicate cluster."""
    members = _bucket_members(nodes)
    singletons = nodes.withColumn("component", F.col("doc_id"))
    centre_edges = _confirmed(
        _centre_candidates(members, nodes, rule), singletons, texts, rule
    )
    clustered = tasks.stage(
        connected_components(nodes, centre_edges, "doc_id", "component")
    )
    cross_edges = _confirmed(
        _cross_component_candidates(members, clustered, rule), clustered, texts, rule
    )
    return cross_edges.union(clustered.select("doc_id", "component"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(key, node, centrality)`` for bucket keys shared by multiple nodes."""
    chunks = spread(nodes, "node").select(
        "node", F.posexplode("signature").alias("place", "chunk")
    )
    key = F.explode(minhash.chunk_keys(F.col("place"), F.col("chunk")))
    keys = chunks.select(key.alias("key"), "node")
    shared_keys = tasks.stage(
        keys.groupBy("key").agg(key_row_count()).filter(F.col(KEY_ROWS) > 1)
    )
    members = join_staged(
        keys, shared_keys.withColumn("size", F.col(KEY_ROWS)), ["key"]
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return tasks.stage(members.select("key", "node", centrality.alias("centrality")))


def _centre_candidates(
    members: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(group, node, side)`` for each bucket centre and the nodes assigned to it.

    Each node is assigned to its highest-centrality centre within the maximum signature distance.
    """
    centre = F.max(F.struct("centrality", F.col("node").alias("first"))).alias("centre")
    centres = tasks.stage(members.groupBy("key").agg(centre, key_row_count()))
    candidates = members.select("key", F.col("node").alias("second"))
    pairs = tasks.stage(
        join_staged(candidates, centres, ["key"], spread_by=["second"])
        .select("centre.*", "second")
        .filter(F.col("first") != F.col("second"))
        .distinct()
    )
    endpoints = pairs.select(F.explode(F.array("first", "second")).alias("node"))
    degrees = endpoints.groupBy("node").agg(key_row_count())
    signatures = tasks.stage(degrees.join(nodes.select("node", "signature"), "node"))
    for join_key, other_key in (("second", "first"), ("first", "second")):
        renamed = signatures.withColumnsRenamed(
            {"node": join_key, "signature": f"{join_key}_signature"}
        )
        pairs = join_staged(pairs, renamed, [join_key], spread_by=[other_key])
    is_close = minhash.within_max_distance(
        F.col("first_signature"), F.col("second_signature"), rule.chunks
    )
    return (
        pairs.filter(is_close)
        .groupBy("second")
        .agg(F.max(F.struct("centrality", "first"))["first"].alias("group"))
        .select("group", F.posexplode(F.array("group", "second")).alias("side", "node"))
        .distinct()
    )


def _cross_component_candidates(
    members: DataFrame, clustered: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(group, node, side)`` for both nodes of each candidate pair not yet connected.

    Candidates are grouped by bucket centre, which the many buckets of one cluster have in common.
    """

    def find_candidates(tile: pa.Table) -> Iterator[tuple]:
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        components = _component_codes(tile)
        is_close = np.zeros(len(tile), bool)
        chunk_index = minhash.chunk_index_from_key(tile["group"][0].as_py())
        for probe in np.flatnonzero(tile["is_outside"].to_numpy()):
            # A similar pair collides on many keys, so only count it for its first matching chunk.
            is_match = (
                minhash.first_matching_chunk(signatures[probe], signatures)
                == chunk_index
            )
            is_match &= components != components[probe]
            is_close |= is_match
            is_close[probe] |= is_match.any()
        if is_close.any():
            candidates = tile.select(["centre", "node", "component"]).filter(is_close)
            yield from zip(*candidates.to_pydict().values())

    sides = clustered.select("node", F.col("component").alias("side"))
    entries = members.withColumnRenamed("key", "group").join(sides, "node")
    schema = f"group bigint, {sides.schema.toDDL()}"
    node_attrs = clustered.select("node", "component", "signature")
    return _compare_in_tiles(
        entries.withColumn("load", F.lit(1)), node_attrs, find_candidates, schema
    ).distinct()


def _confirmed(
    entries: DataFrame, nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify each group's candidates by exact Jaccard similarity of their shingle sets.

    Returns ``(first, second)`` edges between the matching components.
    """

    def find_edges(tile: pa.Table) -> Iterator[tuple]:
        shingles, bounds = _shingle_sets(tile["text"].to_pylist(), rule.shingle_words)
        component_ids = tile["component"].to_pylist()
        components = _component_codes(tile)
        sizes = np.diff(bounds)
        for probe in np.flatnonzero(tile["is_outside"].to_numpy()):
            in_probe = np.zeros(len(shingles), bool)
            in_probe[shingles[bounds[probe] : bounds[probe + 1]]] = True
            overlap = arrays.segment_sums(in_probe[shingles], bounds)
            is_similar = 100 * overlap >= rule.min_percent * (
                sizes[probe] + sizes - overlap
            )
            for neighbour in np.flatnonzero(is_similar):
                if components[neighbour] != components[probe]:
                    components[components == components[neighbour]] = components[probe]
                    yield component_ids[probe], component_ids[neighbour]

    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_NODE).alias("load")
    node_metadata = nodes.select("node", "doc_id", "digest", "component", load)
    entries = tasks.stage(
        entries.join(node_metadata, "node").withColumn("centrality", F.lit(0))
    )
    edges = entries.select("component", "component").toDF("first", "second")
    if entries.isEmpty():
        return edges
    candidates = entries.select("node", "doc_id", "digest", "component").distinct()
    node_attrs = texts.join(
        _broadcast_if_small(candidates, entries), ["doc_id", "digest"]
    )
    node_attrs = node_attrs.select("node", "component", "text").dropDuplicates(["node"])
    entries = entries.drop("doc_id", "digest", "component")
    return tasks.stage(
        _compare_in_tiles(entries, node_attrs, find_edges, edges.schema.toDDL())
    )


def _compare_in_tiles(
    entries: DataFrame,
    node_attrs: DataFrame,
    compare: Callable[[pa.Table], Iterator],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every pair of nodes on different sides of a group.

    ``entries`` has columns ``(group, node, side, load, centrality)``. At least one node of each
    such pair is outside the group's largest side (``is_outside``). A tile therefore combines one
    block of those nodes with one block of all nodes, joined to ``node_attrs``, so the largest side
    is never compared with itself.
    """
    centre = F.max(F.struct("centrality", "node")).alias("centre")
    sides = entries.groupBy("group", "side").agg(F.sum("load").alias("load"), centre)
    groups = tasks.stage(
        sides.groupBy("group")
        .agg(F.sum("load"), F.max(F.struct("load", "side")), F.max("centre")["node"])
        .toDF("group", "total", "largest", "centre")
        .filter(F.col("total") > F.col("largest.load"))
        .withColumn(KEY_ROWS, F.col("total"))
    )
    is_outside = F.col("side") != F.col("largest.side")
    node_hash = F.xxhash64("node")
    n_rows = F.ceil((F.col("total") - F.col("largest.load")) / TILE_SIDE)
    n_cols = F.ceil(F.col("total") / TILE_SIDE)
    col_tiles = F.sequence(F.pmod(node_hash, n_cols), n_rows * n_cols - 1, n_cols)
    row_tiles = F.sequence(
        F.pmod(node_hash, n_rows) * n_cols, (F.pmod(node_hash, n_rows) + 1) * n_cols - 1
    )
    tiles = F.when(is_outside, F.array_union(row_tiles, col_tiles)).otherwise(col_tiles)
    tiled_entries = (
        join_staged(entries, groups, ["group"], spread_by=["node"])
        .select(
            "group",
            "node",
            "centre",
            is_outside.alias("is_outside"),
            tiles.alias("tile"),
        )
        .join(node_attrs, "node")
        .withColumn("tile", F.explode("tile"))
    )
    return tasks.map_groups(tiled_entries, ["group", "tile"], compare, schema)


def _component_codes(tile: pa.Table) -> np.ndarray:
    return (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )


def _shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as exact ids (not hashes), plus per-text bounds."""
    shingle_ids, id_sets = {}, []
    for words in (text.encode().lower().split() for text in texts):
        shingles = zip(*[words[start:] for start in range(min(size, len(words)))])
        id_sets.append(
            [
                *{
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                }
            ]
        )
    return np.concatenate(id_sets), arrays.lengths_to_bounds(
        [len(ids) for ids in id_sets]
    )


def _broadcast_if_small(ids: DataFrame, staged: DataFrame) -> DataFrame:
    """Broadcast ``ids`` if ``staged``, its source and an upper bound on its row count, is small."""
    return F.broadcast(ids) if staged.count() <= BROADCAST_IDS else ids
