"""End-to-end pipeline tests on synthetic documents, with a case targeting each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm.queries import SEQUENCE_TOKENS, training_vocabulary
from forecourt.llm.tables import SCHEMAS, materialize
from forecourt.llm.tokens import ID_TYPE
from forecourt.runtime import create_local_df
from tests.llm.plain import sequence_lengths
from tests.llm.support import documents, sort_rows, make_edge_case_rows, random_words


def text(word_count, seed):
    return " ".join(random_words(word_count, seed))


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "documents": [],
        "labels": [(3, 1, 0), (None, None, None)],
        "benchmark": [(1, text(20, "item"))],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean_rows = [
        (2, text(200, "a")),
        (4, text(90, "b") + " " + text(60, "shared")),
        (None, "no id"),
        *make_edge_case_rows(),
    ]
    toxic_row = (1, text(200, "a") + ". You idiot!")
    duplicate_rows = [(3, text(200, "a") + " and more"), clean_rows[1]]
    partial_overlap_row = (5, text(60, "shared") + "\n" + text(70, "c"))
    full_overlap_row = (6, text(60, "shared"))
    contaminated_row = (7, text(50, "d") + " " + text(20, "item"))
    trimmed_row = (5, text(70, "c"))
    expected_by_stage = [
        [
            *clean_rows,
            *duplicate_rows,
            partial_overlap_row,
            full_overlap_row,
            contaminated_row,
        ],
        [*clean_rows, partial_overlap_row, full_overlap_row, contaminated_row],
        [*clean_rows, trimmed_row, contaminated_row],
        [*clean_rows, trimmed_row],
    ]
    docs_df = documents(spark, [toxic_row, *expected_by_stage[0]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, run_stage), rows in zip(filter_stages, expected_by_stage, strict=True):
        input_df = docs_df
        docs_df = materialize(run_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, doc_text, None if doc_text is None else len(doc_text), "extra")
            for doc_id, doc_text in rows
        ]
        assert sort_rows(
            docs_df.select("doc_id", "text", "n_chars", "kept").collect()
        ) == sort_rows(expected)

    pieces = sorted(pack(spark, docs_df, data_dir).collect(), key=lambda row: row.piece)
    sequence_lengths(pieces, SEQUENCE_TOKENS)
    tokenizer = Tokenizer.from_str(training_vocabulary().definition)
    for doc_id, doc_text in expected_by_stage[-1]:
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), ID_TYPE
        )
        assert tokenizer.decode(ids[:-1].tolist()) == (doc_text or "")


def test_empty_input_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
