"""Vectorized word tokenization that avoids allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables marking which byte values are part of a word. Both include all non-ASCII bytes.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into their concatenated UTF-8 bytes.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words from ``bounds[i]`` up to
    but excluding ``bounds[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: bytes
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        """Tokenize each text into maximal runs of word bytes. Null texts produce no words."""
        data, text_starts = join_lines(texts)
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word's index into that list."""
        return self.distinct(self.starts, self.ends)

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode sorted, non-overlapping byte ranges, as in ``vocabulary``."""
        if not len(starts):
            return [], np.zeros(0, np.int32)
        offsets = np.column_stack([starts, ends]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return distinct_values, encoded.indices.to_numpy()

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return ``(text index, start, end)`` for each word range, with offsets in code points."""
        if not len(first):
            return []
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_ids = np.searchsorted(self.bounds, first, "right") - 1
        byte_offsets = np.stack(
            [self.text_starts[text_ids], self.starts[first], self.ends[last]]
        )
        base, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return list(
            zip(text_ids.tolist(), (start - base).tolist(), (end - base).tolist())
        )


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate ``texts`` as newline-terminated lines and return the bytes and line offsets."""
    empty = pa.scalar(b"", pa.large_binary())
    newline = pa.scalar(b"\n", pa.large_binary())
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    lines = pc.binary_join_element_wise(filled, empty, newline)
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def lowercase_words(words: list[bytes]) -> list[bytes]:
    """Lowercase each word using Unicode rules. Words must not contain whitespace."""
    return b" ".join(words).decode(errors="replace").lower().encode().split()
