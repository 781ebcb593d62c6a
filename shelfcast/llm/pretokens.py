"""A tokenizer's two steps, taken apart: texts become pre-tokens, and each pre-token becomes pieces.

The second step depends on the pre-token alone, so a corpus needs it only once per distinct pre-token.
"""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.ragged import (
    from_blobs,
    list_sums,
    lengths_to_offsets,
    take_lists,
    to_blobs,
)

# The settings of lower-casing word tokenizers, whose pre-tokens never reach across white space.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Under those settings, such a word is its letters in lower case and then its marks.
_PUNCTUATION = '!"#$%&()*+,./:;?@|-'
_SIMPLE_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿА-я]*[{_PUNCTUATION}]*$"
# Added tokens stand among the pre-tokens behind a noncharacter and a space, as no other pre-token does.
_ADDED_TOKEN_MARKER = "\uffff "
_PRE_TOKEN_CACHE_SIZE = 400_000
_MAX_CACHED_LENGTH = 64


class PreTokens(NamedTuple):
    """Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Where a vocabulary file lies, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file of the ``tokenizers`` library. Its content travels with the tasks.

    Ids are the library's, with no begin or end token, truncation or padding. As by its default, the string
    of a special token inside a text is that token.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        added = settings.get("added_tokens") or []
        if any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ) or (
            settings.get("normalizer") and any(token["normalized"] for token in added)
        ):
            raise ValueError(
                "added tokens must match literally, whatever stands beside them"
            )
        self._splits_words = (settings.get("normalizer") or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and (
            (settings.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S*>", token["content"]) for token in added)
        )
        self._definition = definition
        self._added_ids = {
            _ADDED_TOKEN_MARKER + token["content"]: token["id"] for token in added
        }
        longest_first = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """The pre-tokens of texts without nulls."""
        if not self._splits_words:
            return _dictionary_encode(self._split_by_library(texts))
        words = _dictionary_encode(pc.ascii_split_whitespace(texts))
        parts = self._split_words(words.distinct)
        codes, lengths = take_lists(parts.codes, parts.offsets, words.codes)
        return PreTokens(
            parts.distinct, codes, lengths_to_offsets(list_sums(lengths, words.offsets))
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """The number of pieces of each pre-token."""
        pieces = self._pieces
        counts = (
            1 if word in self._added_ids else len(pieces(word))
            for word in _to_string_list(pre_tokens)
        )
        return np.fromiter(counts, np.int64, len(pre_tokens))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, and their offsets. A bounded cache remembers pre-tokens."""
        found = self.pre_tokens(texts)
        if len(self._known) > _PRE_TOKEN_CACHE_SIZE:
            self._known.clear()
        known = self._known.get
        packed = [
            known(word) or self._encode(word)
            for word in _to_string_list(found.distinct)
        ]
        limits = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        ids, lengths = take_lists(
            np.frombuffer(b"".join(packed), np.uint32), limits, found.codes
        )
        return ids, lengths_to_offsets(list_sums(lengths, found.offsets))

    def id_count(self) -> int:
        """One more than the largest id."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _pieces(self):
        """The function from a pre-token to its pieces. Words are mapped to byte characters only here."""
        tokenize = self._library.model.tokenize
        if not self._splits_words:
            return tokenize
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        stand_ins = {
            byte: 0x100 + place
            for place, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        return lambda word: tokenize(
            word.encode().decode("latin-1").translate(stand_ins)
        )

    def _encode(self, pre_token: str) -> bytes:
        added = self._added_ids.get(pre_token)
        packed = array(
            "I",
            (
                [piece.id for piece in self._pieces(pre_token)]
                if added is None
                else [added]
            ),
        ).tobytes()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self._known[pre_token] = packed
        return packed

    def _split_by_library(self, texts: pa.Array) -> pa.Array:
        normalizer, splitter = self._library.normalizer, self._library.pre_tokenizer
        splitter = splitter[0] if self._splits_words else splitter
        results = []
        for text in _to_string_list(texts):
            found = []
            for place, part in enumerate(self._added_pattern.split(text)):
                if place % 2:
                    found.append(_ADDED_TOKEN_MARKER + part)
                elif part:
                    normal = (
                        normalizer.normalize_str(part)
                        if normalizer is not None
                        else part
                    )
                    found += (
                        [normal]
                        if splitter is None
                        else [word for word, _ in splitter.pre_tokenize_str(normal)]
                    )
            results.append(found)
        return pa.array(results, pa.list_(texts.type))

    def _split_words(self, words: pa.Array) -> PreTokens:
        """Split the simple words with Arrow, and leave only the others to the library."""
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD).to_numpy(
            zero_copy_only=False
        )
        simple = words.filter(is_simple)
        others = self._split_by_library(words.filter(~is_simple))
        content, limits = from_blobs(simple, np.uint8)
        letters = pc.binary_length(pc.ascii_rtrim(simple, _PUNCTUATION)).to_numpy()
        halves = np.column_stack([letters, np.diff(limits) - letters])
        parts = pc.utf8_lower(
            to_blobs(content, lengths_to_offsets(halves[halves > 0])).cast(words.type)
        )

        encoded = pa.concat_arrays([parts, others.flatten()]).dictionary_encode()
        lengths = np.concatenate(
            [(halves > 0).sum(axis=1), others.value_lengths().to_numpy()]
        )
        places = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple) + np.cumsum(~is_simple)
            )
            - 1
        )
        codes, lengths = take_lists(
            encoded.indices.to_numpy(), lengths_to_offsets(lengths), places
        )
        return PreTokens(encoded.dictionary, codes, lengths_to_offsets(lengths))


def _dictionary_encode(lists: pa.Array) -> PreTokens:
    encoded = lists.flatten().dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )


def _to_string_list(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()
