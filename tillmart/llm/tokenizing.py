"""Tokenize a corpus with a ``tokenizers`` file, once per distinct word instead of once per text.

Texts are split where whitespace begins and where punctuation follows a letter. A tokenizer that
pre-tokenizes text into words never merges across these boundaries, so each part can be tokenized
independently and the result cached. Other tokenizers are rejected.
"""

import os
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillmart.llm import arrays
from tillmart.llm.words import Strings, Words, character_classes

# Cache size limit per Python worker. Each entry takes about 150 bytes.
MAX_CACHED_WORDS = 600_000

# These are letters regardless of the Unicode version the tokenizer was built with.
LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ſ]"
NEVER_MATCH = "(?!)"
PROBE_TEXT = "It's 12 o'clock,  said\tDr. Öz!\n\n  The end. "


class CachingTokenizer:
    """A tokenizer that caches its results for recently seen words.

    When broadcast, the cache persists across tasks until the worker moves on to another job.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._library = Tokenizer.from_str(definition)
        if not self._library.pre_tokenizer:
            raise ValueError(
                "This tokenizer looks across words, as it does not split them."
            )
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._library.model.tokenize
        self._added = {
            token.content for token in self._library.get_added_tokens_decoder().values()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or NEVER_MATCH})")
        self._is_plain, self._spelling = self._learn_plain_words()
        self._ids: dict[str, bytes] = {}
        self._pre_tokens: dict[str, str] = {}
        probe = " ".join([PROBE_TEXT, *self._added, PROBE_TEXT])
        expected_ids = self._library.encode(probe, add_special_tokens=False).ids
        if self.encode([probe])[0].tolist() != expected_ids:
            raise ValueError(
                "This tokenizer looks across words, so they cannot be encoded alone."
            )

    def __reduce__(self) -> tuple:
        return CachingTokenizer, (self._definition,)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat uint32 token ids and per-text offsets, without adding special tokens."""
        words = _split_words(texts)
        cached = _get_or_compute(self._ids, words.distinct.to_list(), self._ids_of)
        indices, bounds = _gather_indices(
            words, np.fromiter(map(len, cached), np.int64, len(cached)) // 4
        )
        return np.frombuffer(b"".join(cached), np.uintc).astype("<u4")[indices], bounds

    def pre_tokenize(
        self, texts: Sequence[str]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return distinct pre-tokens, each occurrence's index into them, and per-text offsets."""
        words = _split_words(texts)
        cached = _get_or_compute(
            self._pre_tokens, words.distinct.to_list(), self._pre_tokens_of
        )
        indices, bounds = _gather_indices(
            words, np.array([joined.count(" ") for joined in cached], np.int64)
        )
        distinct, codes = Strings.of("".join(cached).split(" ")[:-1]).numbered()
        return distinct.to_list(), codes[indices], bounds

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token is split into."""
        return 1 if pre_token in self._added else len(self._merge(pre_token))

    def _ids_of(self, word: str) -> bytes:
        if self._is_plain(word):
            ids = [token.id for token in self._merge(word.translate(self._spelling))]
        else:
            ids = self._library.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _pre_tokens_of(self, word: str) -> str:
        """Return the word's space-terminated pre-tokens. The model's alphabet never has a space."""
        pre_tokens = (
            [word.translate(self._spelling)]
            if self._is_plain(word)
            else self._split(word)
        )
        return " ".join([*pre_tokens, ""])

    def _learn_plain_words(self) -> tuple[Callable[[str], object], dict[int, str]]:
        """Build a predicate for plain words and a translation table to the model's alphabet.

        A plain word is a run of Latin letters with an optional leading space. It translates
        character by character to a single pre-token, which skips the library's expensive alignment
        tracking. This fast path is disabled for tokenizers that would give a different result.
        """
        letters = re.findall(LATIN_LETTER, "".join(map(chr, range(0x180))))
        char_map = {
            char: parts[0] for char in letters if len(parts := self._split(char)) == 1
        }
        alphabet = "".join(char_map)
        char_map[" "] = "".join(self._split(" a")).removesuffix(char_map.get("a", ""))
        table = str.maketrans(char_map)
        samples = alphabet, f" {alphabet[::-1]}"
        is_consistent = all(
            self._split(sample) == [sample.translate(table)] for sample in samples
        )
        is_plain = re.compile(
            f" ?[{alphabet}]+" if is_consistent else NEVER_MATCH
        ).fullmatch
        return (
            re.compile(NEVER_MATCH).fullmatch
            if any(map(is_plain, self._added))
            else is_plain
        ), table

    def _split(self, word: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for part in self._around_added.split(word):
            if part in self._added:
                pre_tokens.append(part)
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pre_tokens += [
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast its definition to the executors.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(CachingTokenizer(definition))


def _get_or_compute(
    cache: dict, words: list[str], compute: Callable[[str], bytes | str]
) -> list:
    """Return each word's result, computing cache misses. Clear the cache first if it is too big."""
    if len(cache) > MAX_CACHED_WORDS:
        cache.clear()
    return [cache.get(word) or cache.setdefault(word, compute(word)) for word in words]


def _split_words(texts: Sequence[str]) -> Words:
    strings = Strings.of(texts)
    classes = character_classes(r"\p{White_Space}", LATIN_LETTER, "[.,;:!?]")[
        strings.points
    ]
    is_space, is_letter, is_punctuation = (
        classes == class_id for class_id in (1, 2, 3)
    )
    split_mask = (is_space[1:] & ~is_space[:-1]) | (is_punctuation[1:] & is_letter[:-1])
    return Words.cut(strings, split_mask, np.ones(len(classes), bool))


def _gather_indices(words: Words, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that gather the distinct words' values in text order, and per-text offsets."""
    lengths = sizes[words.codes]
    indices = arrays.concat_ranges(
        arrays.lengths_to_bounds(sizes)[words.codes], lengths
    )
    return indices, arrays.lengths_to_bounds(lengths)[words.bounds]
