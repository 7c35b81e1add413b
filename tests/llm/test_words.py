"""Tests for word splitting and hashing, compared with Python's built-in splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import RecentKeyCache, batch_slices
from forecourt.llm.words import Words, ngram_hashes
from tests.llm.support import split_words


def spelled(words):
    return [
        word.decode()
        for word in words.strings(np.arange(len(words.starts))).to_pylist()
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x00\x1cé ", max_size=60), min_size=1))
def test_words_and_hashes_match_reference_split(texts):
    words = Words.between_spaces(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert spelled(words) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    assert spelled(Words.alphanumeric(pa.array(["«Ärger» isn’t 4u—OK?"]))) == [
        "ärger",
        "isn",
        "t",
        "4u",
        "ok",
    ]


def test_ngram_hashes_are_equal_iff_ngrams_are_equal():
    words = np.random.default_rng(0).choice(["a", "b"], 3000, p=[0.9, 0.1]).tolist()
    word_hashes = Words.between_spaces(pa.array([" ".join(words)])).hashes()
    for ngram_size in (1, 3, 5, 50):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        actual = ngram_hashes(word_hashes, ngram_size).tolist()
        assert (
            len(set(actual))
            == len(set(ngrams))
            == len(set(zip(actual, ngrams, strict=True)))
        )
    assert len(ngram_hashes(word_hashes[:7], 50)) == 0


def test_batch_slices_respect_limit_unless_single_element_exceeds_it():
    assert list(batch_slices(np.array([2, 3, 9, 1, 0, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


def test_recent_key_cache_may_evict_but_has_no_false_positives():
    cache = RecentKeyCache(slots=4)
    hits = [
        cache.add(np.array(keys)).tolist()
        for keys in ([0, 1, -1], [0, 5, -1], [1, 4, 5])
    ]
    assert hits == [[False, False, False], [True, False, True], [False, False, True]]
