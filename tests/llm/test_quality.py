"""Tests for text features (against hand-computed values) and boosted trees (by held-out accuracy)."""

import math

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.boosting import BoostingParams, fit_trees
from forecourt.llm.quality import FEATURE_NAMES, fit_quality, extract_text_features
from forecourt.runtime import create_local_df
from tests.llm.support import documents, make_edge_case_rows, random_words


def test_extracts_features_from_short_null_and_empty_text():
    null_features, text_features, empty_features = extract_text_features(
        pa.array([None, "Go on.\nGo on.\n12345 $", ""])
    )
    expected = {
        "upper_case_share": 2 / 21,
        "digit_share": 5 / 21,
        "symbol_share": 1 / 21,
        "words": 6,
        "words_per_line": 2,
        "mean_word_length": 16 / 6,
        "short_word_share": 5 / 6,
        "wordlike_share": 4 / 6,
        "top_word_share": 2 / 6,
        "repeated_word_share": 2 / 6,
        "repeated_pair_share": 1 / 5,
        "repeated_five_share": 0,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: text_features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert (
        not null_features.any()
        and not empty_features.any()
        and not extract_text_features(pa.array([None], pa.string())).any()
    )


def test_trees_learn_feature_interaction_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 5))
    labels = (features[:, 0] > 0.3) != (features[:, 3] > -0.2)
    trees = fit_trees(features[:2000], labels[:2000], BoostingParams(trees=30))
    assert ((trees.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def get_leaf_value(tree, row, node=0):
        if node >= trees.features.shape[1]:
            return trees.leaves[tree, node - trees.features.shape[1]]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            ),
        )

    expected = [
        1
        / (
            1
            + math.exp(
                -trees.bias - sum(get_leaf_value(tree, row) for tree in range(30))
            )
        )
        for row in features[:50]
    ]
    assert trees.predict(features[:50]) == pytest.approx(expected)


def test_model_separates_low_quality_text_from_prose_on_held_out_rows(spark):
    def make_text(n):
        words = random_words(30 + n % 50, n)
        return [
            "$$ ".join(words),
            " ".join(words[:4] * 20),
            " ".join(words).upper(),
            *[" ".join(words)] * 4,
        ][n % 7]

    docs_df = documents(
        spark,
        [(n, make_text(n)) for n in range(420)]
        + make_edge_case_rows()
        + [(None, "x"), (3, make_text(3))],
    )
    labelled = [(n, int(n % 7 > 2)) for n in range(280)] + [
        (9000, 0),
        (9003, None),
        (None, 1),
        (3, 1),
    ]
    model = fit_quality(
        docs_df,
        create_local_df(spark, labelled, "doc_id long, label int"),
        max_labels=200,
    )
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert all((scores[n] >= 0.3) == (n % 7 > 2) for n in range(280, 420))
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9000] == scores[9001]
    )


@pytest.mark.parametrize(
    "labelled, low, high",
    [([], 0.5, 0.5), ([(9003, 1)], 0.6, 1)],
    ids=["none", "one class"],
)
def test_insufficient_labels_produce_constant_score(spark, labelled, low, high):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_quality(
        docs_df, create_local_df(spark, labelled, "doc_id long, label int")
    )
    ((score,),) = docs_df.select(model.score("text")).distinct().collect()
    assert low <= score <= high
