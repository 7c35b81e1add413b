"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import families, jaccard, tiles
from forecourt.llm.components import connected_components
from forecourt.llm.shingles import SimilarityConfig, ShingleSets
from forecourt.llm.tables import select_id_and_text, materialize
from forecourt.runtime import create_local_df
from tests.llm.support import (
    documents,
    sort_rows,
    lowercase_ascii,
    make_edge_case_rows,
    random_words,
    split_words,
)

SMALL_TASK_SIZES = jaccard.TaskSizes(shard_tokens=9000, slice_weight=8000)


def shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            yield min(id_a, id_b), max(id_a, id_b), overlap, len(set_a) + len(
                set_b
            ) - overlap


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng.randrange(3), rng.random()
        )
    return words


@pytest.fixture(scope="module")
def rows():
    """Return a cluster of near-duplicates, a chain of overlapping texts, and prefixes of increasing length."""
    texts = [apply_random_edits(random_words(90, "crowd"), n % 5, n) for n in range(90)]
    texts += [
        random_words(200, "chain")[start : start + 80] for start in range(0, 60, 4)
    ]
    texts += [random_words(50, "nested")[:size] for size in range(1, 50)] + [
        random_words(40, n, vocabulary=2) for n in range(10)
    ]
    ids = random.Random(1).sample(range(-50, 5000), len(texts))
    return [
        *zip(ids, map(" ".join, texts), strict=True),
        *make_edge_case_rows(),
        *make_edge_case_rows(9100),
        (9200, "ONE"),
    ]


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
    ids=str,
)
def test_join_finds_all_similar_pairs_of_distinct_sets(spark, rows, rule, monkeypatch):
    monkeypatch.setattr(families, "HOT_HOLDERS", 20)
    shingle_sets = {doc_id: shingles(text, rule.shingle_words) for doc_id, text in rows}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    actual = jaccard.similarity_join(documents(spark, rows), rule, SMALL_TASK_SIZES)
    assert sort_rows(actual.members.collect()) == sort_rows(
        (n, len(shingle_set), min_id_by_set.get(shingle_set, n))
        for n, shingle_set in shingle_sets.items()
    )
    representatives = [
        (doc_id, shingle_set) for shingle_set, doc_id in min_id_by_set.items()
    ]
    assert sort_rows(actual.links.collect()) == sort_rows(
        brute_force_similar_pairs(representatives, rule.percent)
    )


@pytest.mark.parametrize(
    "sizes",
    [SMALL_TASK_SIZES, jaccard.TaskSizes()],
    ids=["crowded cells", "one slice each"],
)
def test_near_duplicate_groups_match_connected_components(spark, rows, sizes):
    rows = [*rows, rows[0], (7000, rows[100][1]), (7000, rows[150][1])]
    shingle_sets = [(doc_id, shingles(text, 3)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for id_a, id_b, *_ in brute_force_similar_pairs(shingle_sets, 90):
        low, high = sorted([group_ids[id_a], group_ids[id_b]])
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    actual = jaccard.near_duplicate_groups(
        documents(spark, [*rows, (None, "one")]), SimilarityConfig(3, 90), sizes
    )
    assert sort_rows(actual.collect()) == sort_rows(
        [
            (None, 1, None),
            *[(n, len(shingle_set), group_ids[n]) for n, shingle_set in shingle_sets],
        ]
    )


def test_shared_boilerplate_produces_no_candidate_families(spark):
    rows = [
        (n, " ".join(random_words(60, "footer") + random_words(60, n)))
        for n in range(60)
    ]
    docs_df = select_id_and_text(documents(spark, rows)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sets_df = materialize(families.describe_sets(docs_df, SimilarityConfig()))
    assert (
        families.find_candidate_families(
            docs_df, sets_df, SimilarityConfig(), shard_tokens=2000
        ).count()
        == 0
    )


def test_bitmaps_upper_bound_overlap_and_prune_dissimilar_pairs(rows):
    texts = [text for _, text in rows[:120]]
    shingle_sets = ShingleSets.of(pa.array(texts), 3)
    reference_sets = [shingles(text, 3) for text in texts]
    bounds = tiles.overlap_bounds(
        tiles.bitmap_signatures(shingle_sets),
        shingle_sets.sizes,
        0,
        np.arange(len(texts)),
    )
    assert (
        bounds >= [len(reference_sets[0] & other) for other in reference_sets]
    ).all()
    assert (
        not SimilarityConfig(3, 90)
        .holds(bounds, shingle_sets.sizes + shingle_sets.sizes[0])[90:]
        .any()
    )


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(2).sample(range(100), 100)
    edges = [*pairwise(nodes[:60]), *pairwise(nodes[60:]), (500, 500)]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == {
        node: min(path)
        for path in (nodes[:60], nodes[60:])
        for node in path
        if node != min(path)
    }


def test_empty_input_produces_no_members_or_links(spark):
    actual = jaccard.similarity_join(documents(spark, []))
    assert (actual.members.collect(), actual.links.collect()) == ([], [])
