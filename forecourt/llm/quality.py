"""Text quality scoring with boosted trees over language-agnostic features that need no word list."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import from_lists, mix64, parent_indices, find_runs, to_lists
from forecourt.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from forecourt.llm.tables import select_id_and_text, sample_labels
from forecourt.llm.words import (
    Words,
    is_letter,
    ngram_hashes,
    text_batch_slices,
    utf8_bytes,
)

# Each byte class's share of the text is a feature. Unlisted ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()",
    "markup": b"<>{}[]|",
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_idx
                for class_idx, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

FEATURE_NAMES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "words",
    "words_per_line",
    "mean_word_length",
    "word_length_variance",
    "short_word_share",
    "long_word_share",
    "wordlike_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_five_share",
    "repeated_line_share",
    "finished_line_share",
)


def _repetition_ratios(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of hashes that repeat an earlier one and the most frequent hash's share."""
    index_bits = n_texts.bit_length()
    keys = np.sort(hashes << index_bits | text_idx.astype(np.uint64))
    starts, counts = find_runs(keys)
    run_text_idx = (keys[starts] & (1 << index_bits) - 1).astype(int)
    max_counts = np.zeros(n_texts, int)
    np.maximum.at(max_counts, run_text_idx, counts)
    total = np.maximum(np.bincount(run_text_idx, counts, n_texts), 1)
    return np.bincount(run_text_idx, counts - 1, n_texts) / total, max_counts / total


def _extract_batch_features(texts: pa.Array) -> np.ndarray:
    n_texts, (data, byte_offsets), words = (
        len(texts),
        utf8_bytes(texts),
        Words.between_spaces(texts),
    )
    bins = (
        np.repeat(np.arange(n_texts) * len(_BYTE_CLASSES), np.diff(byte_offsets))
        + _BYTE_CLASS_LOOKUP[data]
    )
    class_shares = np.bincount(bins, minlength=n_texts * len(_BYTE_CLASSES)).reshape(
        n_texts, -1
    ).T / np.maximum(np.diff(byte_offsets), 1)
    features = {
        f"{byte_class}_share": share
        for byte_class, share in zip(_BYTE_CLASSES, class_shares, strict=True)
    }

    text_idx = parent_indices(words.counts)
    hashes = words.hashes()
    lengths = words.lengths
    is_line_start = np.zeros(len(text_idx) + 1, bool)
    is_line_start[
        np.append(
            words.offsets,
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))),
        )
    ] = True
    line_starts = np.flatnonzero(is_line_start[:-1])
    line_ends = np.flatnonzero(is_line_start[1:])
    line_counts = np.maximum(np.bincount(text_idx[line_starts], minlength=n_texts), 1)
    first_bytes = data[words.starts]
    last_bytes = data[words.starts[line_ends] + lengths[line_ends] - 1]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, n_texts) / np.maximum(words.counts, 1)

    def repeated_ngram_share(n: int) -> np.ndarray:
        positions, ngram_text_idx = words.windows(n)
        return _repetition_ratios(
            ngram_hashes(hashes, n)[positions], ngram_text_idx, n_texts
        )[0]

    features["words"], features["words_per_line"] = (
        words.counts,
        words.counts / line_counts,
    )
    features["mean_word_length"] = mean_over_words(lengths)
    features["word_length_variance"] = (
        mean_over_words(lengths**2) - features["mean_word_length"] ** 2
    )
    features["short_word_share"], features["long_word_share"] = mean_over_words(
        lengths <= 3
    ), mean_over_words(lengths >= 20)
    features["wordlike_share"] = mean_over_words(
        is_letter(first_bytes) | (first_bytes >= 0x80)
    )
    features["repeated_word_share"], features["top_word_share"] = _repetition_ratios(
        hashes, text_idx, n_texts
    )
    features["repeated_pair_share"], features["repeated_five_share"] = (
        repeated_ngram_share(2),
        repeated_ngram_share(5),
    )
    features["repeated_line_share"] = _repetition_ratios(
        mix64(np.add.reduceat(hashes, line_starts)), text_idx[line_starts], n_texts
    )[0]
    features["finished_line_share"] = (
        np.bincount(text_idx[line_ends], np.isin(last_bytes, list(b'.!?"')), n_texts)
        / line_counts
    )
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, in ``FEATURE_NAMES`` order. Null or empty texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for rows in text_batch_slices(texts):
        features[rows] = _extract_batch_features(texts[rows])
    return features


@dataclass(frozen=True)
class QualityModel:
    """A boosted-tree quality classifier whose feature indices refer to ``FEATURE_NAMES``."""

    trees: BoostedTrees

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Uses only the text, so it works on any table; null counts as empty."""
        trees = self.trees

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(trees.predict(extract_text_features(texts)))

        return quality(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Train a quality model on at most ``max_labels`` documents, labelled by rows of ``doc_id`` and ``label``.

    Features are extracted on the executors, and one vector per labelled id is collected to the driver for training.
    For duplicate ids, the lexicographically greatest vector is used. Without labels every score is 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            extract_text_features(texts).ravel(),
            np.full(len(texts), len(FEATURE_NAMES)),
        )

    labelled_docs = select_id_and_text(docs).join(
        sample_labels(labels, max_labels), "doc_id"
    )
    doc_features = labelled_docs.select(
        "doc_id", "label", extract_features("text").alias("values")
    )
    training_data = (
        doc_features.groupBy("doc_id", "label")
        .agg(F.max("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = from_lists(training_data["values"])[0].reshape(
        -1, len(FEATURE_NAMES)
    )
    return QualityModel(
        fit_trees(feature_matrix, training_data["label"].to_numpy(), boosting_params)
    )
