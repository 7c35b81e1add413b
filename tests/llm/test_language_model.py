"""Test the compressed language model against a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import elias_fano, files
from forecourt.llm.language_model import TrigramModel
from forecourt.llm.ngram_trie import NgramTrie, count_paths, build_trie_arrays
from tests.llm.plain import END_TOKEN, ReferenceLanguageModel
from tests.llm.support import documents, make_edge_case_rows, random_words

INTEGER_LISTS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=200
) | st.lists(st.integers(0, 99))


@settings(database=None, deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_successor_match_uncompressed_array(
    values, extra_targets
):
    sorted_values = np.array(sorted(values), np.int64)
    targets = np.array(values + extra_targets, np.int64)
    encoded = elias_fano.EliasFano(elias_fano.encode(sorted_values))
    assert np.array_equal(encoded[np.arange(len(sorted_values))], sorted_values)
    positions, is_equal = encoded.successor(targets)
    assert np.array_equal(positions, np.searchsorted(sorted_values, targets))
    assert is_equal.tolist() == [target in values for target in values + extra_targets]


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(2**24, size=2**16))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 8 + 2.01


def test_trie_contains_exactly_the_input_paths():
    rng = np.random.default_rng(1)
    paths = rng.integers(12, size=(3, 150)) * 2**50
    queries = rng.integers(14, size=(3, 3000)) * 2**50
    vocabulary, levels = count_paths(paths, np.ones(150))
    trie = NgramTrie(
        build_trie_arrays(
            vocabulary, levels, [{"count": level.counts} for level in levels]
        )
    )
    for depth, nodes in enumerate(trie.walk(queries)):
        counts = Counter(map(tuple, paths[: depth + 1].T))
        assert trie.values("count", depth, nodes, 0).tolist() == [
            counts[tuple(path)] for path in queries[: depth + 1].T
        ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [" ".join(random_words(60, n, 25)) for n in range(9)], strength=3
    )
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("unknown", "w3"),
        ("w3", "unknown"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "common_share, shard_tokens",
    [(1e-7, 2**20), (0.001, 3000)],
    ids=["one shard", "rare words"],
)
def test_scores_match_reference_model_within_quantization_error(
    spark, tmp_path, common_share, shard_tokens
):
    rows = [
        (n, " ".join(random_words(n, n, 12) + random_words(n % 9, n, 400)).title())
        for n in range(100)
    ] + make_edge_case_rows()
    train_rows = [row for row in rows if row[0] % 4] + [(None, "w1 w2")]
    TrigramModel.train(
        documents(spark, train_rows), str(tmp_path), 5, common_share, shard_tokens
    )
    model = TrigramModel.load(spark, str(tmp_path))
    reference = ReferenceLanguageModel([text for _, text in train_rows], 5)
    assert model.train_tokens == reference.tokens
    shards = files.read_manifest(spark, str(tmp_path)).collect()
    assert sum(shard.bigrams for shard in shards) == sum(
        len(ngram) == 2 for ngram in reference.counts
    )

    actual = {
        row.doc_id: row[1:]
        for row in model.score(
            documents(spark, [*rows, *[(None, "w1 new")] * 2])
        ).collect()
    }
    expected = {n: reference.figures(text) for n, text in rows} | {
        None: tuple(2 * n for n in reference.figures("w1 new"))
    }
    assert actual.keys() == expected.keys()
    for doc_id, metrics in expected.items():
        assert actual[doc_id][:3] == pytest.approx(metrics[:3], rel=1e-12)
        assert actual[doc_id][3] == pytest.approx(
            metrics[3], abs=0.02 * math.sqrt(metrics[0]), rel=0.001
        )


@pytest.mark.parametrize(
    "common_share, shard_tokens", [(1e-7, 40), (0.1, 40), (0.1, 2**20), (1, 40)]
)
def test_known_words_are_scored_by_frequency_regardless_of_common_share(
    spark, tmp_path, common_share, shard_tokens
):
    texts = (
        ["the end"] * 60
        + ["the often"] * 12
        + ["thrice often thrice", "the thrice", "the once"]
    )
    model = TrigramModel.train(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        100,
        common_share,
        shard_tokens,
    )
    words = ("never", "once", "thrice", "often")
    contexts = ("end", "new", "", "the", "end the", "thrice")
    query_texts = [f"{context} {word}" for context in contexts for word in words]
    scores = [
        row.score
        for row in sorted(
            model.score(documents(spark, list(enumerate(query_texts)))).collect()
        )
    ]
    assert scores[0] < scores[1] < scores[2] < scores[3]
    reference = ReferenceLanguageModel(texts, 100)
    assert scores == pytest.approx(
        [reference.figures(text)[3] for text in query_texts], abs=0.01
    )


def test_hot_bigram_does_not_skew_shards_or_change_scores(spark, tmp_path):
    rows = [(n, " of the ".join(random_words(80, n, 4000))) for n in range(100)] + [
        (n, None) for n in range(100, 500)
    ]
    model = TrigramModel.train(
        documents(spark, rows), str(tmp_path), strength=5, shard_tokens=1000
    )
    reference = ReferenceLanguageModel([text for _, text in rows], 5)
    trigram_counts = [
        shard.trigrams for shard in files.read_manifest(spark, str(tmp_path)).collect()
    ]
    assert (
        max(trigram_counts)
        < 1000
        < sum(ngram[1:] == ("of", "the") for ngram in reference.counts) / 3
    )

    query_rows = [*rows[95:105], (-1, "new of the"), (-2, "of the of the")]
    actual = {
        row.doc_id: row[1:]
        for row in model.score(documents(spark, query_rows)).collect()
    }
    for doc_id, text in query_rows:
        assert actual[doc_id] == pytest.approx(
            reference.figures(text), abs=0.05, rel=0.001
        )


def test_hot_bigram_is_available_in_shards_without_its_trigrams(spark, tmp_path):
    texts = ["all rights reserved here"] * 600
    model = TrigramModel.train(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        strength=5,
        shard_tokens=100,
    )
    query_rows = [(n, f"w{n} rights reserved here") for n in range(20)]
    expected = ReferenceLanguageModel(texts, 5).figures(query_rows[0][1])
    assert [row[1:] for row in model.score(documents(spark, query_rows)).collect()] == [
        pytest.approx(expected)
    ] * 20


def test_word_order_affects_score_but_not_base_score(spark, tmp_path):
    model = TrigramModel.train(
        documents(spark, [(n, f"the cat sat on mat {n}") for n in range(300)]),
        str(tmp_path),
    )
    query_df = documents(spark, [(1, "the cat sat on mat"), (2, "on the mat sat cat")])
    fluent, shuffled = sorted(model.score(query_df).collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_handles_empty_inputs(spark, tmp_path):
    model = TrigramModel.train(documents(spark, []), str(tmp_path))
    scores = model.score(documents(spark, [(1, "a b"), (2, None)]))
    assert sorted(scores.collect()) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert model.score(documents(spark, [])).count() == 0
