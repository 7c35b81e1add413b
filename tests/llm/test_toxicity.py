"""Tests for the toxicity clause grammar and learned lexicon. All abusive sentences are synthetic test data."""

import pyarrow as pa
import pytest

from forecourt.llm.toxicity import SEED_INSULTS, ToxicityModel, fit_toxicity
from forecourt.llm.transducers import Transducer
from forecourt.runtime import create_local_df
from tests.llm.support import documents, make_edge_case_rows, random_words

ABUSIVE = [
    "You are an IDIOT",
    "you're trash",
    "Stupid, that is what... no wait. How stupid you are!",
    "I will kill you",
    "we're going to hurt them",
    "That is not true. You moron.",
    'She said "hello". You are a worthless fool.',
    'A 12" record; you idiot',
]
HARMLESS = [
    "You are not an idiot",
    "you aren’t stupid",
    "I will never hurt you",
    "She said you are an idiot",
    "The note read “Go away. I will kill you.” and was handed in",
    "The trash is collected on Mondays",
    "This will kill the process",
    "Frost can kill your plants",
]


@pytest.fixture(scope="module")
def model():
    return ToxicityModel()


def test_transducer_composition_sums_weights_along_best_path():
    transducer = Transducer.from_rule(
        "a", 0, lambda state, symbol: [("x", 1.0, state), ("y", 3.0, state)]
    )

    def allow_single_y(seen_y, symbol):
        return (
            [] if seen_y and symbol == "y" else [(symbol, 0.5, seen_y or symbol == "y")]
        )

    composed = transducer.compose(
        Transducer.from_rule("xy", False, allow_single_y, is_final=bool)
    )
    assert [transducer.best_weight("aaa"), composed.best_weight("aaa")] == [9, 6.5]
    assert composed.best_weight("") is None and composed.best_weight("ab") is None


def test_scores_depend_on_clause_context(model):
    scores = dict(
        zip(
            ABUSIVE + HARMLESS,
            model.score_texts(pa.array(ABUSIVE + HARMLESS)),
            strict=True,
        )
    )
    assert [text for text, score in scores.items() if score >= 0.7] == ABUSIVE
    assert max(scores[text] for text in HARMLESS) < 0.5


def test_texts_are_scored_independently_without_truncation(model):
    texts = [
        "you are not",
        "idiot",
        None,
        "",
        '"',
        "idiot",
        '"',
        " ".join(random_words(400_000, 1)) + " idiot",
    ]
    insult_score = model.score_texts(pa.array(["idiot"]))[0]
    assert model.score_texts(pa.array(texts)).tolist() == [
        0,
        insult_score,
        0,
        0,
        0,
        insult_score,
        0,
        insult_score,
    ]


def test_fit_learns_foreign_insults_with_varying_suffixes(spark):
    def make_text(n):
        words = random_words(80, n, vocabulary=600)
        words[n % 80] = (
            f"zorblat{n}" if n % 8 == 0 else "clown" if n % 8 == 1 else "zorn"
        )
        return " ".join(words)

    docs_df = documents(
        spark,
        [(n, make_text(n)) for n in range(400)]
        + make_edge_case_rows()
        + [(None, "x"), (8, make_text(8))],
    )
    labelled = [(n, int(n % 8 == 0)) for n in range(240)] + [
        (9000, 1),
        (9001, 1),
        (9003, None),
        (None, 1),
        (8, 0),
    ]
    model = fit_toxicity(
        docs_df, create_local_df(spark, labelled, "doc_id long, label int")
    )
    assert model.insults[b"clown"] < 0.01
    flagged_ids = {
        row.doc_id for row in docs_df.filter(model.score("text") >= 0.7).collect()
    }
    assert flagged_ids == set(range(0, 400, 8))
    assert model.score_texts(pa.array(["you are not zorblatish"]))[0] < 0.5


def test_fit_without_labels_keeps_seed_lexicon(spark):
    model = fit_toxicity(
        documents(spark, []), create_local_df(spark, [], "doc_id long, label int")
    )
    assert model.insults == SEED_INSULTS
    assert documents(spark, []).select(model.score("text")).collect() == []
