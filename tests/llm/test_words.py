import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.ragged import bounded_ranges, from_blobs, to_blobs
from shelfcast.llm.words import split_alphanumeric, split_on_whitespace

TEXTS = st.lists(st.text("abAB é\t\n\x0b\x00.\u00a0", max_size=60), max_size=6)


def decode_words(words):
    decoded = [
        bytes(words.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths, strict=True)
    ]
    return [
        decoded[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@given(TEXTS)
def test_split_on_whitespace_matches_regex(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a").replace("B", "b"))
        for text in texts
    ]
    assert (
        decode_words(split_on_whitespace(pa.array(["ignored", *texts])[1:])) == expected
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    non_empty_docs = filter(None, decode_words(words))
    shingles = [
        tuple(doc_words[start : start + size])
        for doc_words in non_empty_docs
        for start in range(max(len(doc_words) - size + 1, 1))
    ]
    hashes, _ = words.shingles(size)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_long_words_are_hashed_in_full():
    stem = "x" * 100_000
    texts = [
        f"{stem}a {stem}b a{stem} {stem}a",
        "12345678abcdefghABCDEFGH12345678 1234567812345678abcdefghabcdefgh",
    ]
    assert len(set(split_on_whitespace(pa.array(texts)).hashes())) == 5


def test_split_alphanumeric_lowercases_and_strips_punctuation():
    assert decode_words(
        split_alphanumeric(pa.array(["“École” — N°5,\u00a0ÜBER!", "..."]))
    ) == [["école", "n", "5", "über"], []]


def test_oversized_item_gets_its_own_range():
    assert list(bounded_ranges(np.array([2, 2, 9, 0, 1, 4]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 6),
    ]


def test_blobs_round_trip_after_slicing():
    values, offsets = from_blobs(
        to_blobs(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 3, 5])
