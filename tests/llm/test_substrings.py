"""Tests for substring deduplication, compared with a brute-force index of all word windows."""

import pytest
from pyspark.sql import functions as F

from forecourt.llm.count_min import CountMinConfig
from forecourt.llm.substrings import remove_repeated_passages, find_candidate_windows
from forecourt.llm.tables import select_id_and_text
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_words,
    split_words,
)


def brute_force_dedup_substrings(rows, window_size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    rows_by_id_desc = sorted((row for row in rows if None not in row), reverse=True)
    first_doc_ids = {
        ngram: doc_id for doc_id, text in rows_by_id_desc for ngram in get_ngrams(text)
    }
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(
            removed_positions
        ), remaining_words, sorted(removed_positions)


@pytest.mark.parametrize(
    "window, sketch",
    [
        (50, CountMinConfig()),
        (6, CountMinConfig(depth=2, shard_width=4096, keys_per_shard=3000)),
        (1, CountMinConfig()),
    ],
    ids=["long windows", "crowded shards", "single words"],
)
def test_deduplication_matches_brute_force(spark, window, sketch):
    passage = random_words(70, "passage")
    texts = [
        random_words(n, n) + passage[: 45 + n] + random_words(n % 3, -n)
        for n in range(1, 25)
    ]
    texts += [random_words(200, n, vocabulary=3) for n in range(10)] + [
        random_words(60, "own") * 3,
        ["la"] * 120,
        ["la"] * 51,
    ]
    rows = (
        [(100 - n, " \n"[n % 2].join(words)) for n, words in enumerate(texts)]
        + make_edge_case_rows()
        + make_edge_case_rows(9100)
    )
    rows += [
        rows[0],
        (80, " ".join(random_words(20, "same id") + passage)),
        (None, " ".join(passage)),
    ]

    deduplicated_rows = (
        remove_repeated_passages(documents(spark, rows), window, sketch=sketch)
        .select("doc_id", "kept.*")
        .collect()
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
            [n for span in row.spans for n in range(*span)],
        )
        for row in deduplicated_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup_substrings(rows, window))


def test_deduplication_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b\tc "),
        (2, "Ünder\n\na  b c then\tmore "),
        (3, "a b c"),
        (4, None),
        (5, "A b c"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df, 3)
    assert set(deduplicated_df.columns) == set(docs_df.columns)
    assert deduplicated_df.orderBy("doc_id").select("kept.text", "row").collect() == [
        (text, "extra")
        for text in (" a b\tc ", "Ünder\n\nthen\tmore ", "", None, "A b c")
    ]


def test_only_documents_with_repeated_passages_are_candidates(spark):
    rows = [
        (
            n,
            " ".join(
                random_words(300, n)
                + (random_words(60, "shared") if n in (0, 59) else [])
            ),
        )
        for n in range(60)
    ]
    candidates = find_candidate_windows(
        select_id_and_text(documents(spark, rows)), 50, CountMinConfig()
    ).collect()
    assert {row.doc_id for row in candidates} == {0, 59}
    assert all(11 <= sum(row.windows) <= 11 + 25 for row in candidates)


def test_merged_sketches_never_underestimate(spark):
    keys_df = (
        spark.range(3000, numPartitions=3)
        .select((F.col("id") % 1400).alias("n"))
        .withColumn("key", F.xxhash64("n"))
    )
    sketch = CountMinConfig(shard_width=4096, keys_per_shard=1000)
    frequent_values = {
        row.n
        for row in sketch.frequent(keys_df, keys_df.distinct(), at_least=3).collect()
    }
    assert set(range(200)) <= frequent_values and len(frequent_values) < 220


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
