from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from promolens.llm import tokenizer
from promolens.llm.arrays import RaggedArray
from promolens.llm.jobs import WORD_BPE
from promolens.llm.tokenizer import Encoder, resolve_tokenizer_path
from promolens.llm.word_memory import WordTokenCache
from tests.llm.corpus import reference_encode


def word_encoder() -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(WORD_BPE)).read_bytes())


def test_caches_new_word_after_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 100)
    cache_misses = []
    original_encode = Encoder._encode_words
    monkeypatch.setattr(
        Encoder,
        "_encode_words",
        lambda *args: cache_misses.extend(args[1].to_pylist())
        or original_encode(*args),
    )
    encoder = word_encoder()
    encoder.encode(pa.array([f"early{i}" for i in range(500)]))
    for _ in range(3):
        assert encoder.encode(pa.array(["late"]))[0].tolist() == reference_encode(
            WORD_BPE, "late"
        )
    assert cache_misses.count("late") == 1


@pytest.mark.parametrize("slots", [1, 7, 1000])
def test_cache_distinguishes_words_differing_in_one_byte_or_length(slots):
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(slots, "<u2", encode_as_bytes)
    for prefix_length in [*range(20)] * 2:
        words = [
            "a" * prefix_length + suffix
            for suffix in ("a", "b", "\0", "\0\0", "é", "a")
        ]
        ids = cache.ids_of(RaggedArray.from_bytes(pa.array(words)))
        assert [bytes(word_ids.tolist()).decode() for word_ids in ids] == words


def test_word_boundaries_match_reference_for_contractions_digits_and_symbols():
    texts = [
        "".join(parts)
        for parts in product(["'", "s", "RE", "l", "7", "!", " "], repeat=4)
    ]
    encoded = word_encoder().encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        reference_encode(WORD_BPE, text) for text in texts
    ]
