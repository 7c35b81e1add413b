"""Test contamination detection on synthetic benchmark items against a brute-force sliding-window search."""

import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    find_contamination,
    without_leaks,
)
from forecourt.llm.simhash import HammingIndex
from forecourt.runtime import create_local_df
from tests.llm.support import documents, sort_rows, make_edge_case_rows, random_words

BENCHMARK_ITEMS = [
    random_words(size, f"item {size}") for size in (5, 14, 30, 60, 61, 90)
]


def make_benchmark_df(spark, extra_rows=()):
    return create_local_df(
        spark,
        [*enumerate(map(" ".join, BENCHMARK_ITEMS)), *extra_rows],
        "item_id long, text string",
    )


def best_similarity(text, item):
    def compute_shingle_weights(words):
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        return Counter(
            {
                shingle: count * sum(map(len, shingle))
                for shingle, count in Counter(shingles).items()
            }
        )

    words = re.findall(r"\w+", text.lower())
    item_weights = compute_shingle_weights(item)
    windows = (
        compute_shingle_weights(words[start : start + len(item)])
        for start in range(max(len(words) - len(item) + 1, 1))
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


@pytest.mark.parametrize("count, radius", [(300, 0), (300, 7), (300, 15), (5000, 11)])
def test_hamming_index_finds_all_matches_within_radius(count, radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=count, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 20]) for n in range(200)
    ]
    queries = fingerprints[:200] ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).within_radius(queries), expected
    )


def test_similarities_match_brute_force_and_default_radius_has_high_recall(spark):
    rows = []
    for n in range(90):
        words = list(BENCHMARK_ITEMS[n % 6])
        words[n * 7 % len(words) : n * 7 % len(words) + n % 4] = random_words(
            n % 5 // 2, n
        )
        rows.append(
            (
                n,
                " ".join(
                    random_words(n % 7 * 9, n) + words + random_words(n % 3 * 30, -n)
                ),
            )
        )
    similarities = {
        (n, item_id): best_similarity(text, BENCHMARK_ITEMS[item_id])
        for n, text in rows
        for item_id in range(len(BENCHMARK_ITEMS))
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    assert 20 < len(expected) < 70

    def collect_matches(config, **kwargs):
        matches_df = find_contamination(
            documents(spark, rows), make_benchmark_df(spark), config, **kwargs
        )
        return {
            (row.doc_id, row.item_id): row.similarity for row in matches_df.collect()
        }

    assert collect_matches(
        ContaminationConfig(radius=64), block_bytes=600
    ) == pytest.approx(expected)
    default_matches = collect_matches(ContaminationConfig())
    assert set(default_matches) <= set(expected) and len(default_matches) >= 0.95 * len(
        expected
    )


def test_matching_ignores_formatting_and_classifies_edge_case_rows_by_text(spark):
    reformatted = "Intro words: (" + ",\n".join(BENCHMARK_ITEMS[2]).upper() + ")."
    contaminated = [
        (1, reformatted),
        (1, reformatted),
        (None, " ".join(BENCHMARK_ITEMS[0] + BENCHMARK_ITEMS[1])),
    ]
    contaminated += [(2, " ".join(random_words(9000, 2) + BENCHMARK_ITEMS[3]))]
    clean = [
        (1, "another text under that id"),
        (None, "no id"),
        (3, " ".join(BENCHMARK_ITEMS[3][:30])),
    ]
    for row in make_edge_case_rows():
        (contaminated if row[1] == "one" else clean).append(row)
    docs_df = documents(spark, contaminated + clean)
    matches_df = find_contamination(
        docs_df,
        make_benchmark_df(
            spark,
            [(7, None), (8, ""), (None, "one"), (9, " ".join(BENCHMARK_ITEMS[2]))],
        ),
    )
    actual_spans = matches_df.select(
        "doc_id", "item_id", "first_word", "n_words"
    ).collect()
    expected_spans = [
        (1, 2, 2, 30),
        (None, 0, 0, 5),
        (None, 1, 5, 14),
        (2, 3, 9000, 60),
        (9003, None, 0, 1),
    ]
    assert sort_rows(actual_spans) == sort_rows(expected_spans)
    expected_report = [(n, True, 1 if n else 2, 1.0) for n, _ in contaminated] + [
        (n, False, 0, 0.0) for n, _ in clean
    ]
    assert sort_rows(contamination_report(docs_df, matches_df).collect()) == sort_rows(
        expected_report
    )
    clean_df = without_leaks(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and sort_rows(
        clean_df.select("doc_id", "text").collect()
    ) == sort_rows(clean)


def find_exact_matches(spark, texts, items):
    matches = find_contamination(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, enumerate(items, 10)),
    ).collect()
    assert all(row.similarity == 1 for row in matches)
    return sorted(
        (row.doc_id, row.item_id, row.first_word, row.n_words) for row in matches
    )


def test_items_shorter_than_a_shingle_require_exact_word_match(spark):
    # The items and texts are synthetic test data.
    items = ["Zorblat", "green comet", "seven tin rivers", "Name the blue moon.", "?!"]
    texts = [
        "zorblat",
        "A GREEN, comet; a green comet",
        "so name the blue moon of seven tin rivers",
    ]
    texts += [
        "zorblats comet green",
        "comet",
        "name the red moon",
        "seven tin",
        "rivers",
        "?!",
        None,
    ]
    assert find_exact_matches(spark, texts, items) == [
        (0, 10, 0, 1),
        (1, 11, 1, 2),
        (2, 12, 6, 3),
        (2, 13, 1, 4),
    ]


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The items and texts are synthetic test data.
    items = ["蓝色的月亮，有几条河流？", "あおいつき", "แมวบนดวงจันทร์", "𠮷野"]
    texts = [
        items[0],
        "请问蓝色的月亮有几条\n河流呢",
        "abcあおいつきです",
        "มีแมวบนดวงจันทร์ไหม",
        "𠮷𠮷野家",
    ]
    texts += ["蓝色的月亮没有山", "野𠮷"]
    expected = [
        (0, 10, 0, 10),
        (1, 10, 2, 10),
        (2, 11, 1, 5),
        (3, 12, 2, 14),
        (4, 13, 1, 2),
    ]
    assert find_exact_matches(spark, texts, items) == expected


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).count() == 0
    )
    assert (
        find_contamination(
            documents(spark, make_edge_case_rows()), make_benchmark_df(spark).limit(0)
        ).count()
        == 0
    )
