"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017).

Level ``n`` lists the last word of every n-gram, grouped by context. Each word is stored as its id
plus the last value of the previous context, which makes the whole level a monotonically increasing
sequence. The pointers from each context to its first word are also monotonic, so both are
Elias-Fano encoded. A word lookup is a single successor search for its context's base plus its id.

A shard is an Arrow file with one binary value per sequence. It is memory-mapped and searched in
place.
"""

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tillmart.llm import arrays
from tillmart.llm.elias_fano import EliasFano, PackedInts

ABSENT = -1

# Probabilities are quantised as -log10 in steps of 1/64, for a relative error of at most 1.8%.
CODE_BITS = 10
STEPS_PER_DECADE = 64
CERTAIN, IMPOSSIBLE = 0, 2**CODE_BITS - 1
PROBABILITIES = np.append(10.0 ** (-np.arange(IMPOSSIBLE) / STEPS_PER_DECADE), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to codes that index into :data:`PROBABILITIES`."""
    codes = np.rint(-np.log10(probabilities) * STEPS_PER_DECADE)
    return np.clip(codes, CERTAIN, IMPOSSIBLE - 1).astype(np.uint16)


def factorize_prefixes(
    columns: Sequence[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Assign ids in sorted order to the distinct prefixes of n-grams given as one column per word.

    Returns, for each prefix length, the index of one n-gram per distinct prefix and the prefix id
    of every n-gram.
    """
    levels = []
    prefix_ids = np.zeros(len(columns[0]), np.int64)
    for words in columns:
        keys = prefix_ids * (int(words.max(initial=0)) + 1) + words.astype(np.int64)
        first_indices, prefix_ids = _factorize_keys(keys)
        levels.append((first_indices, prefix_ids))
    return levels


def factorize_ngrams(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute only the last level of :func:`factorize_prefixes`.

    Packs as many words as fit into each key to reduce the number of sorts.
    """
    keys = np.zeros(len(columns[0]), np.int64)
    key_limit = 2 ** (63 - len(keys).bit_length())
    for words in columns:
        radix = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > key_limit:
            _, keys = _factorize_keys(keys)
        keys *= radix
        keys += words.astype(np.int64, copy=False)
    return _factorize_keys(keys)


def encode_level(
    contexts: np.ndarray, words: np.ndarray, n_contexts: int
) -> tuple[bytes, bytes]:
    """Encode a trie level's pointers and words from its nodes' sorted contexts and last words."""
    pointers = arrays.lengths_to_bounds(np.bincount(contexts, minlength=n_contexts))
    offsets = words.astype(np.int64) + 1
    max_offsets = np.zeros(n_contexts, np.int64)
    np.maximum.at(max_offsets, contexts, offsets)
    # The leading zero is the base of the first context.
    values = np.append(0, arrays.lengths_to_bounds(max_offsets)[contexts] + offsets)
    return EliasFano.encode(pointers), EliasFano.encode(values)


def write_shard(
    uri: str, levels: Sequence[tuple[bytes, bytes]], codes: Mapping[str, np.ndarray]
) -> int:
    """Write the trie levels and named code arrays, and return their size in bytes.

    Writes to a temporary file and renames it on completion, so failed or duplicate task attempts
    are safe.
    """
    buffers = {
        name: PackedInts.encode(values, CODE_BITS) for name, values in codes.items()
    }
    for depth, (pointers, words) in enumerate(levels):
        buffers |= {f"pointers_{depth}": pointers, f"words_{depth}": words}
    table = pa.table(
        {name: pa.array([raw], pa.large_binary()) for name, raw in buffers.items()}
    )
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    file_system.move(temp_path, path)
    return table.nbytes


class Shard:
    """A stored shard, memory-mapped from a local file system or otherwise read into memory."""

    def __init__(self, uri: str) -> None:
        file_system, path = _resolve_uri(uri)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            self._parts = pa.ipc.open_file(source).get_batch(0)

    def find(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, per level, the node for each n-gram's prefix of that length, or ``ABSENT``.

        Distinct prefixes are looked up once in sorted order, so each level is read sequentially.
        """
        level_nodes = []
        nodes = np.zeros(1, np.int64)
        contexts = np.zeros(len(columns[0]), np.int64)
        for depth, (first_indices, prefix_ids) in enumerate(
            factorize_prefixes(columns)
        ):
            word_ids = columns[depth][first_indices].astype(np.int64)
            nodes = self._children(depth, nodes, contexts[first_indices], word_ids)
            contexts = prefix_ids
            level_nodes.append(nodes[prefix_ids])
        return level_nodes

    def codes(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        """Return each node's code from the named array, or ``default`` for ``ABSENT`` nodes."""
        stored_codes = PackedInts(self._raw(name))[np.maximum(nodes, 0)]
        return np.where(nodes == ABSENT, default, stored_codes).astype(np.uint16)

    def _children(
        self,
        depth: int,
        parents: np.ndarray,
        contexts: np.ndarray,
        word_ids: np.ndarray,
    ) -> np.ndarray:
        """Look up each word's child node under ``parents[context]``."""
        pointers = EliasFano(self._raw(f"pointers_{depth}"))
        words = EliasFano(self._raw(f"words_{depth}"))
        # An absent parent maps to the empty range [0, 0).
        start = pointers[np.maximum(parents, 0)]
        end = pointers[parents + 1]
        queries = np.flatnonzero((start < end)[contexts])
        positions, is_equal = words.successor(
            words[start][contexts[queries]] + word_ids[queries] + 1
        )
        nodes = np.full(len(word_ids), ABSENT)
        nodes[queries] = np.where(
            is_equal & (positions <= end[contexts[queries]]), positions - 1, ABSENT
        )
        return nodes

    def _raw(self, name: str) -> np.ndarray:
        return arrays.from_bytes(self._parts[name], np.uint8)[0]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices of the sorted distinct keys, and the inverse indices."""
    keys, order = arrays.sorted_with_order(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[np.flatnonzero(is_first)], inverse


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
