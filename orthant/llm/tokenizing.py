"""Encode texts as token ids using a tokenizer from the ``tokenizers`` library."""

import string
from collections.abc import Callable, Container
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orthant.llm.arrays import lengths_to_bounds, look_up
from orthant.llm.planes import ID_TYPE
from orthant.llm.words import NOT_SPACE, Words, hash_words

# Cache size limit per Python worker, enough for about 1.5 million words.
_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 1000
_PROBE = " It's  a test,\n\n of 12 words\tand gaps: 3.5% x-y!! "


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    :param path: the path to a tokenizer JSON file. It is read only by the current process.
    :param by_word: encode each distinct word once and cache its ids, which is several times
        faster. This is exact for tokenizers that discard whitespace and split on whitespace and
        punctuation. Raises ``ValueError`` if a test string shows that the tokenizer does not.
    """

    def __init__(self, path: str | Path, end_id: int, *, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        self._memory = _WordCache()
        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._word_enders = _byte_table(
            set(string.punctuation) - set(f"_'{added_chars}")
        )
        probe = pa.array([_PROBE])
        if by_word and not np.array_equal(
            self._from_words(probe)[0], self._from_texts(probe)[0]
        ):
            raise ValueError(
                f"the ids of {path} depend on white space; leave by_word off"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Nulls are treated as empty."""
        ids, bounds = (
            self._from_words(texts) if self._by_word else self._from_texts(texts)
        )
        # The word cache reallocates as it grows, and Arrow's pool would retain the old buffers.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _from_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_bounds(
            list(map(len, ids))
        )

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts, NOT_SPACE)
        is_letter, is_delimiter = (
            np.frombuffer(words.data.translate(table), bool)
            for table in (_byte_table(string.ascii_letters), self._word_enders)
        )
        splits = 1 + np.flatnonzero(is_letter[:-1] & is_delimiter[1:])
        starts, ends = (
            np.sort(np.append(offsets, splits))
            for offsets in (words.starts, words.ends)
        )
        vocabulary, codes = words.distinct(starts, ends)
        ids = self._memory.ids_of(vocabulary, self._encode_words).take(codes)
        bounds = ids.offsets.to_numpy()[np.searchsorted(starts, words.text_starts)]
        return ids.values.to_numpy(), bounds.astype(np.int64)

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(bounds, np.array(encoding.ids, ID_TYPE))


def _byte_table(characters: Container[str]) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


class _WordCache:
    """Caches token ids by word in flat arrays, which use a fifth of the memory of a dict.

    Words are looked up by hash and compared by bytes to detect collisions. Row 0 is the empty word.
    """

    def __init__(self):
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def ids_of(
        self, words: list[bytes], encode: Callable[[list], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, calling ``encode`` on cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        hashes = hash_words(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        sorted_words = pa.array(words, pa.binary()).take(order)
        rows = look_up(self._hashes, self._rows, hashes)
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), sorted_words))

        rows[misses] = len(self._words) + np.arange(len(misses))
        uncached = [words[i] for i in order[misses].tolist()]
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(encode, batches)])
        self._words = pa.concat_arrays([self._words, sorted_words.take(misses)])
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._rows = np.insert(self._rows, insert_positions, rows[misses])

        rows[order] = rows.copy()
        return self._ids.take(rows)

    def _forget(self) -> None:
        """Evict the newest third of the cache, since frequent words tend to be cached early."""
        n_retained = max(1, len(self._words) * 2 // 3)
        self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        is_retained = self._rows < n_retained
        self._hashes, self._rows = self._hashes[is_retained], self._rows[is_retained]
