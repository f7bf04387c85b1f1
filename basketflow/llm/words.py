"""Vectorized word tokenization for batches of texts, with words represented as UTF-8 byte offsets and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.arrays import (
    get_bytes_and_offsets,
    combined,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    mix64,
)

SPACE = ord(" ")
# A word is a run of anything but ASCII whitespace. This regex is the Spark SQL equivalent of `Words.of`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` up to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split the texts on ASCII whitespace, without normalization."""
        return cls._split(*get_bytes_and_offsets(_pad_texts(texts)))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Split the texts into lowercased runs of letters."""
        return cls._split(*normalize_letters(texts))

    @classmethod
    def _split(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes`. Different seeds give independent hashes."""
        sizes = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        salts = combined(
            combined(np.zeros(1, np.uint64), seed), np.arange(sizes.max(initial=0) + 1)
        )

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
                + salts[bytes_left]
            )

        hashes = hash_chunks(self.starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        hashes[long_indices] += segment_sums(
            hash_chunks(
                self.starts[word_indices] + byte_offsets,
                sizes[word_indices] - byte_offsets,
            ),
            sizes_to_offsets(extra_chunks),
        )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of n-grams (windows of `width` consecutive words) in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each n-gram of `width` words."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each n-gram of `width` words."""
        hashes, current_width = self.hashes(seed), 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combined(hashes[:-step], hashes[step:])
            current_width += step
        return hashes[self.window_starts(width)]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by `mask` with single spaces."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        selected = np.flatnonzero(mask)
        words_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(selected, self.offsets), words_and_gaps.take(2 * selected)
        )
        return pc.binary_join(words_per_text, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )


def normalize_letters(
    texts: pa.Array, spaces_after: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-letters with spaces and pad with spaces. Return the bytes and offsets."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    data, offsets = get_bytes_and_offsets(_pad_texts(lowercased, spaces_after))
    return _ASCII_LETTERS_ONLY.take(data), offsets


def _pad_texts(
    texts: pa.Array | pa.ChunkedArray, spaces_after: int = 1
) -> pa.Array | pa.ChunkedArray:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(
        empty, texts, *[empty] * spaces_after, space, null_handling="replace"
    )
