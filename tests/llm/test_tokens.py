"""Tests that token ids match whole-text tokenization and round-trip exactly through PFOR blocks and files."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import pfor
from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.token_files import TokenFile, read_token_files, write_token_files
from forecourt.llm.tokens import ID_TYPE, Encoder, Vocabulary
from tests.llm.plain import build_reference_tokenizer
from tests.llm.support import documents, make_edge_case_rows, random_words

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,'!1aZéΣ字🙂́",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(file):
    vocabulary = Vocabulary.load(file, end_id=2)
    encoders = [Encoder(vocabulary), Encoder(replace(vocabulary, by_word=True))]
    tokenize = build_reference_tokenizer(vocabulary)

    @settings(database=None, deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        for encoder in encoders:
            ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
            assert [
                doc_tokens.tolist()
                for doc_tokens in np.split(ids, np.cumsum(token_counts)[:-1])
            ] == list(map(tokenize, texts))

    assert_matches_reference()


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2, by_word=True)
    texts = ["\n\n", ".", "a\n\n", None, "b"]
    ids, token_counts = Encoder(vocabulary).encode(pa.array(texts))
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(ids, np.cumsum(token_counts)[:-1])
    ] == [*map(build_reference_tokenizer(vocabulary), texts)]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=40
    ),
    st.integers(1, 20),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, repeats, percentile):
    encoded, block_sizes = pfor.encode(
        np.array(values * repeats, np.uint32), percentile
    )
    assert (
        pfor.decode(encoded, lengths_to_offsets(block_sizes)[:-1])[
            : len(values) * repeats
        ].tolist()
        == values * repeats
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 70_000 + np.arange(pfor.BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 99]] += 60_000
    encoded, _ = pfor.encode(values, 90)
    assert encoded[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (70_000, 3, 2, 2)
    ]
    assert len(encoded) == 7 + 3 * 16 + 2 * 3


def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, many_partitions
):
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)
    rows = [(None, "no id"), (-4, "twice"), (-4, "twice")]
    rows += [
        (n, " ".join(random_words(n, n))) for n in range(30)
    ] + make_edge_case_rows()
    write_token_files(documents(spark, rows[::-1]), str(tmp_path), vocabulary)

    expected = list(
        map(build_reference_tokenizer(vocabulary), [text for _, text in rows])
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path), ids_per_batch=200).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in actual] == expected
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()

    first_path, second_path, *_ = sorted(tmp_path.glob("*.pfor"))
    token_offset = TokenFile(str(first_path)).doc_starts[-1]
    token_file = TokenFile(str(second_path))
    assert (
        token_file.ids(3, 20).tolist()
        == sum(expected[:30], [])[token_offset + 3 : token_offset + 20]
    )
    with pytest.raises(IndexError):
        token_file.ids(0, token_file.doc_starts[-1] + 1)
    (tmp_path / "cut").write_bytes(first_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(str(tmp_path / "cut"))


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)
    rows = [(n, f"number {n} " + "the " * 200_000) for n in range(30)]
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, file_ids=300_000
    )
    assert (
        max(len(TokenFile(str(path)).doc_ids) for path in tmp_path.glob("*.pfor")) == 2
    )

    result_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "start", "doc_id", "n_tokens", "substr(ids, 1, 12)"
    )
    starts, doc_ids, token_counts, prefixes = zip(
        *sorted(result_df.collect()), strict=True
    )
    assert (list(doc_ids), list(starts)) == (
        list(range(30)),
        lengths_to_offsets(token_counts)[:-1].tolist(),
    )
    tokenize = build_reference_tokenizer(vocabulary)
    assert [np.frombuffer(prefix, ID_TYPE).tolist() for prefix in prefixes] == [
        tokenize(text[:30])[:3] for _, text in rows
    ]


def test_empty_input_round_trips_to_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load("word_bpe_49k.json", end_id=1),
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
