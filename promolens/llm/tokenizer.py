"""Batch tokenization using a ``tokenizers`` BPE file.

Most words in a batch have been seen before. The encoder splits text into words at boundaries that
no token can span, looks them up in a cache and encodes only the cache misses.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from promolens.llm.arrays import RaggedArray, lengths_to_offsets
from promolens.llm.word_memory import WordTokenCache

# Maximum number of recent words whose token ids an encoder caches between batches.
_REMEMBERED_WORDS = 1 << 20
# The working arrays for this many words fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 16
# Plain words are short and use scripts that every Unicode version classifies, composes and lowercases
# identically: ASCII, Latin without the dotted capital I, Greek, Cyrillic, common punctuation and Han.
PLAIN_CHARACTERS = "!-~¡-įı-ɏΑ-ΡΣ-ώЀ-џ‐-‧一-龥"
_PLAIN_WORD = f"^[ \n]?[{PLAIN_CHARACTERS}]+$"
_PLAIN_WORD_BYTES = 128
_ID_LIST_TYPE = pa.list_(pa.int32())

# Patterns that the two supported tokenizer types use to split a plain word before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
_WORD_END_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SYMBOL, _LETTER, _SINGLE = range(3)
# The normalizer and pre-tokenizer steps that identify each type in a tokenizer file.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that gets each worker's cached encoder."""
    definition = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=2)
def _get_encoder(definition: bytes) -> "Encoder":
    return Encoder(definition)


def _matches_steps(spec: dict, expected: list[dict]) -> bool:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += spec[stage].get(sequence_key, [spec[stage]]) if spec[stage] else []
    return len(steps) == len(expected) and all(
        step | required == step for step, required in zip(steps, expected, strict=True)
    )


def _byte_symbols() -> dict[int, int]:
    """Map code points starting at U+0100 to the non-printable bytes they represent in a vocabulary, in order."""
    return dict(
        enumerate(
            (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
            start=256,
        )
    )


def _find_word_boundaries(text: RaggedArray) -> np.ndarray:
    """Return offsets that no token spans: text boundaries, and spaces or newlines not preceded by whitespace."""
    data = text.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table classifying each 16-bit code point as a letter, symbol or standalone character."""
    char_classes = np.full(1 << 16, _SYMBOL, np.uint8)
    characters = "".join(map(chr, range(1 << 16)))
    for char_class, pattern in ((_LETTER, r"\p{L}+"), (_SINGLE, r"[\p{N}\t]+")):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _mark_word_ends(words: str) -> str:
    """Insert a space after each tab and ``_WORD_END_SPLIT_PATTERN`` match in tab-terminated plain ``words``."""
    code_points = np.frombuffer(words.encode("utf-16-le"), "<u2")
    char_classes = _character_class_table().take(code_points)
    is_end = char_classes == _SINGLE
    is_end[:-1] |= char_classes[:-1] != char_classes[1:]
    for start, stop in map(re.Match.span, _CONTRACTION.finditer(words)):
        if char_classes[start - 1] != _SYMBOL:
            is_end[start], is_end[stop - 1] = False, True
    return (
        np.insert(code_points, np.flatnonzero(is_end) + 1, 32)
        .tobytes()
        .decode("utf-16-le")
    )


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Supports byte-level BPE, which is ``lossless``, and lowercasing BPE with an end-of-word suffix.
    """

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        self._word_end = model.get("end_of_word_suffix")
        tokens_supported = not any(
            any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
            or regex.search(r"\s", token["content"])
            or (token["normalized"] and self._word_end)
            for token in added_tokens
        )
        model_supported = (
            model["type"] == "BPE"
            and not model["dropout"]
            and not model["continuing_subword_prefix"]
        )
        expected_steps = _WORD_END_STEPS if self._word_end else _BYTE_LEVEL_STEPS
        if not (
            model_supported
            and tokens_supported
            and _matches_steps(spec, expected_steps)
        ):
            raise ValueError(
                "Only byte-level BPE and lower-casing BPE with word ends are supported."
            )
        merged_ids = (
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        )
        if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
            raise ValueError(
                "The vocabulary must number its tokens in the order of their merges."
            )

        self._definition = definition
        self.lossless = not self._word_end
        self.special_tokens = {token["content"]: token["id"] for token in added_tokens}
        self.size = 1 + max(*model["vocab"].values(), *self.special_tokens.values())
        self._memory = WordTokenCache(
            _REMEMBERED_WORDS, self.id_type(), self._encode_words
        )

    def id_type(self, *extra_ids: int) -> str:
        """Return the narrowest little-endian NumPy dtype that fits the vocabulary ids and ``extra_ids``."""
        return "<u2" if max([self.size - 1, *extra_ids]) < 1 << 16 else "<u4"

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by id, with the end-of-word suffix replaced by a space."""
        byte_decoder = _byte_symbols()
        bytes_by_id = [b""] * self.size
        for token, token_id in json.loads(self._definition)["model"]["vocab"].items():
            token_text = token.replace(self._word_end, " ") if self._word_end else token
            bytes_by_id[token_id] = token_text.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token, token_id in self.special_tokens.items():
            bytes_by_id[token_id] = token.encode()
        return pa.array(bytes_by_id, pa.binary())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """A tiktoken encoding that merges by resulting token rank, which matches pair rank in a trained vocabulary."""
        tokens = self.token_bytes.to_pylist()
        special_ids = set(self.special_tokens.values())
        ranks = {
            token: rank
            for rank, token in enumerate(tokens)
            if token and rank not in special_ids
        }
        pattern = "[^ ]+ " if self._word_end else _BYTE_LEVEL_SPLIT_PATTERN
        return tiktoken.Encoding(
            "plain-words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single short text."""
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id`` if given. Null text is treated as empty."""
        text_bytes = RaggedArray.from_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes)
        words = RaggedArray(text_bytes.values, boundaries)
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            ids_by_word = self._memory.ids_of(
                words.rows(start, start + _WORD_BATCH_SIZE)
            )
            ids.append(ids_by_word.values)
            counts.append(ids_by_word.lengths.astype(np.int32))
        values = np.concatenate(ids, dtype=np.int32)
        offsets = lengths_to_offsets(np.concatenate(counts))[
            np.searchsorted(boundaries, text_bytes.offsets)
        ]
        if end_id is None:
            return RaggedArray(values, offsets)
        return RaggedArray(
            np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD),
            pc.less_equal(pc.binary_length(words), _PLAIN_WORD_BYTES),
        )
        for token in self.special_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        fallback_ids = [
            self.encode_one(word)
            for word in words.filter(pc.invert(is_plain)).to_pylist()
        ]
        encoded = pa.concat_arrays(
            [
                pa.array(fallback_ids, _ID_LIST_TYPE),
                self._encode_plain(words.filter(is_plain)),
            ]
        )
        return encoded.take(
            np.argsort(pc.sort_indices(is_plain).to_numpy(), kind="stable")
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode all ``words`` in one call, appending a tab to each word to delimit its token ids."""
        if not len(words):
            return pa.array([], _ID_LIST_TYPE)
        word_bytes = RaggedArray.from_bytes(
            pc.utf8_lower(pc.ascii_ltrim_whitespace(words)) if self._word_end else words
        )
        joined = (
            np.insert(word_bytes.values, word_bytes.offsets[1:], 9).tobytes().decode()
        )
        delimiter = "\t"
        if self._word_end:
            joined, delimiter = _mark_word_ends(joined), "\t "
        ids = self._merger.encode_to_numpy(joined, disallowed_special=()).astype(
            np.int32
        )
        is_delimiter = ids == self._merger.encode_single_token(delimiter)
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return RaggedArray(
            ids[~is_delimiter], np.concatenate([[0], end_offsets])
        ).to_lists()
