"""Vectorized tokenization, shingling and hashing of text batches, with no per-word Python loop."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.ragged import (
    bounded_ranges,
    from_blobs,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 21
BLANK = ord(" ")

_WHITESPACE_TO_SPACE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else BLANK for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``, with a space on either side.

    ``offsets`` delimits the words of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads + self.lengths.view(np.uint64) * _GOLDEN)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tails = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tails)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
        tails = (
            blocks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_ids] - byte_offsets, 8)]
        )
        hashes[long_words] += list_sums(
            mix64(tails + byte_offsets.view(np.uint64) * _MIX_1),
            lengths_to_offsets(n_tails),
        )
        return hashes

    def trigrams(self, bits: int, positions: np.ndarray | None = None) -> np.ndarray:
        """Hash the byte trigrams centred at ``positions`` in ``data``, by default all except the buffer edges."""
        blocks = np.ndarray(len(self.data) - 3, "<u4", self.data, strides=(1,))
        trigrams = (blocks if positions is None else blocks[positions - 1]) & np.uint32(
            0xFFFFFF
        )
        return (trigrams * np.uint32(_GOLDEN >> np.uint64(32))) >> np.uint32(32 - bits)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in text order, and the per-text offsets.

        A text with fewer than ``size`` words yields a single shingle; a text with no words yields none.
        """
        n_words = np.diff(self.offsets)
        text_starts = self.offsets[:-1] + (size - 1) * np.arange(len(n_words))
        n_positions = self.offsets[-1] + (size - 1) * len(n_words)
        padded = np.zeros(n_positions + size, np.uint64)
        padded[concat_ranges(text_starts, n_words)] = self.hashes()
        rolling_hashes = np.zeros(n_positions, np.uint64)
        for shift in range(size):
            rolling_hashes *= _MIX_2
            rolling_hashes += padded[shift : shift + n_positions]
        counts = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
        return mix64(
            rolling_hashes[concat_ranges(text_starts, counts)]
        ), lengths_to_offsets(counts)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing A-Z."""
    data, offsets = _translate_to_buffer(texts, _WHITESPACE_TO_SPACE)
    return _split_buffer(data, offsets)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, splitting on ASCII, Latin-1 and typographic punctuation."""
    data, offsets = _translate_to_buffer(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
    # In UTF-8, C2 is the prefix of U+0080 to U+00BF, and E2 80 is the prefix of U+2000 to U+203F.
    latin_starts = np.flatnonzero(data == 0xC2)
    typographic_starts = np.flatnonzero(data == 0xE2)
    data[latin_starts[:, None] + np.arange(2)] = BLANK
    data[
        typographic_starts[data[typographic_starts + 1] == 0x80, None] + np.arange(3)
    ] = BLANK
    return _split_buffer(data, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield size-bounded slices of a column that has no nulls. Individual texts are never split."""
    for start, end in bounded_ranges(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[start:end]


def batch_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices bounded by the size of the ``text`` column. Individual texts are never split."""
    for batch in batches:
        for start, end in bounded_ranges(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[start:end]


def _translate_to_buffer(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Translate all texts into one writable buffer, with a space before each text and eight trailing spaces."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = from_blobs(
        pc.binary_join_element_wise(empty, texts, space), np.uint8
    )
    buffer = bytearray(data) + b" " * 8
    return np.frombuffer(buffer.translate(translation_table), np.uint8), offsets


def _split_buffer(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    in_word = data != BLANK
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return Words(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, text_offsets),
    )
