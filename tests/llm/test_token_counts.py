from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.pretokens import Vocabulary, tokenizer_path
from shelfcast.llm.token_counts import count_tokens
from tests.llm.corpus import to_multiset, documents, generate_text

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_CHARS = [
    *" \n\t\x1c\x85\u00a0\u3000'.,|-<>1²aEéÉßİıΣЖ中😀\u0301\u0338\x00\uffff"
]
EDGE_CASE_CHARS += ["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request):
    path = tokenizer_path(request.param)
    return Vocabulary.from_file(path), Tokenizer.from_file(path)


def assert_same_token_ids(tokenizer_pair, texts):
    vocabulary, tokenizer = tokenizer_pair
    ids, offsets = vocabulary.ids(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(both, texts):
    assert_same_token_ids(both, texts)


def test_latin_and_cyrillic_tokenization_matches_reference_tokenizer(both):
    assert_same_token_ids(
        both, [f"{c} a{c} {c}a {c}. .{c} a.{c}" for c in map(chr, range(0x530))]
    )


@pytest.mark.parametrize(
    "name, frequent",
    [(TOKENIZER_FILES[0], 10**6), (TOKENIZER_FILES[0], 50), (TOKENIZER_FILES[1], 0)],
)
def test_counts_match_reference_tokenizer_for_any_join_split(spark, name, frequent):
    texts = [
        None,
        "",
        " \n",
        "".join(EDGE_CASE_CHARS),
        generate_text(1, 50_000, "de"),
        "x" * 5000,
        "It's 2024, isn't it?",
    ]
    rows = [*enumerate(texts), (6, texts[6]), (6, "other"), (None, "no id")]
    encode = partial(
        Tokenizer.from_file(tokenizer_path(name)).encode, add_special_tokens=False
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), tokenizer_path(name), frequent)
    ) == to_multiset(expected)


@pytest.mark.parametrize("texts, expected", [([], []), ([None], [(0, 0, 0)])])
def test_handles_empty_table_and_null_text(spark, texts, expected):
    assert (
        count_tokens(
            documents(spark, texts), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == expected
    )


def test_query_counts_match_reference_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    docs = queries.read_corpus_table(spark, tiny_dir, "documents").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(tokenizer.encode(row.text)))
        for row in docs
    ]
    assert to_multiset(queries.token_counts(spark, tiny_dir)) == to_multiset(
        (*row, row[2] > 2048) for row in counts
    )
