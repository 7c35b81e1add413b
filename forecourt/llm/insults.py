"""Learn an insult lexicon from labelled documents in any language.

A *term* is a whole word, or a stem that matches all longer words with that prefix. Each distinct word in a document
counts as one *use* of its terms, and a term is a candidate if most of its uses are in toxic documents. Many terms
qualify by chance or by co-occurring with a real insult. To filter these out, each toxic document votes for its
highest-ranked candidate, and only terms with votes are kept.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    distinct,
    binary_search,
    is_run_start,
    mix64,
    parent_indices,
    dictionary_encode,
)
from forecourt.llm.tables import materialize
from forecourt.llm.words import Words, rebatch_by_text_size

STEM_BYTES = (4, 5, 6, 7, 8)
STEM_WILDCARD = b"*"

# Only this many top-ranked candidates are eligible for votes, which bounds the broadcast and model sizes.
MAX_CANDIDATE_TERMS = 100_000

_MIN_PRECISION = 0.75
_WILSON_Z_SCORE = 3
_MIN_DOCUMENTS = 3
_PRIOR_DOCUMENTS = 0.5
_COUNT_COLUMNS = ("documents", "toxic", "uses", "toxic_uses")


def extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index in the vocabulary of distinct words, and the term hashes for that vocabulary.

    Row 0 contains whole-word hashes. The remaining rows contain stem hashes, or 0 where the word is too short.
    """
    word_hashes, word_ids = dictionary_encode(words.hashes())
    positions = np.zeros(len(word_hashes), int)
    positions[word_ids] = np.arange(len(word_ids))
    vocab = Words(
        words.data,
        words.starts[positions],
        words.lengths[positions],
        np.array([0, len(positions)]),
    )
    stem_hashes = [
        mix64(vocab.hashes(np.full(len(positions), size))) * (vocab.lengths > size)
        for size in STEM_BYTES
    ]
    return word_ids, np.stack([word_hashes, *stem_hashes]).view(np.int64)


def hash_terms(terms: list[bytes]) -> np.ndarray:
    """Hash terms the same way as ``extract_terms``. A trailing asterisk marks a stem."""
    hashes = Words.between_spaces(
        pa.array([term.removesuffix(STEM_WILDCARD) for term in terms], pa.binary())
    ).hashes()
    return np.where(
        [term.endswith(STEM_WILDCARD) for term in terms], mix64(hashes), hashes
    ).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = Words.alphanumeric(batch["text"])
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        word_ids, hashes = extract_terms(words)
        word_idx, doc_idx = np.divmod(
            distinct(word_ids.astype(int) * len(batch) + parent_indices(words.counts)),
            len(batch),
        )
        for term_hashes in hashes:
            terms, word_to_term = np.unique(term_hashes, return_inverse=True)
            term_idx, term_doc_idx = np.divmod(
                distinct(word_to_term[word_idx] * len(batch) + doc_idx), len(batch)
            )
            occurrences = (
                term_idx,
                term_idx[is_toxic[term_doc_idx]],
                word_to_term[word_idx],
                word_to_term[word_idx[is_toxic[doc_idx]]],
            )
            counts = [
                np.bincount(indices, minlength=len(terms)) for indices in occurrences
            ]
            yield pa.record_batch([terms, *counts], ["term", *_COUNT_COLUMNS]).filter(
                terms != 0
            )


def _precision_lower_bound() -> Column:
    """Return the Wilson score lower bound for the fraction of a term's uses that are toxic."""
    toxic_uses = F.col("toxic_uses")
    uses = F.col("uses")
    z_squared = _WILSON_Z_SCORE**2
    return (
        toxic_uses
        + z_squared / 2
        - _WILSON_Z_SCORE * F.sqrt(toxic_uses * (1 - toxic_uses / uses) + z_squared / 4)
    ) / (uses + z_squared)


def _votes(toxic_texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Count one vote per document for the first term in ``candidates`` that it contains.

    Returns ``place`` (the index in ``candidates``), ``spelling`` and ``votes``.
    """
    order = np.argsort(candidates)
    sorted_candidates = candidates[order]
    ranks = np.append(order, len(candidates))

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.alphanumeric(batch["text"])
            word_ids, hashes = extract_terms(words)
            term_ranks = ranks[
                binary_search(sorted_candidates, hashes.ravel())
            ].reshape(hashes.shape)
            word_ranks = term_ranks.min(axis=0)[word_ids]
            doc_idx = parent_indices(words.counts)
            hits = np.flatnonzero(word_ranks < len(sorted_candidates))
            hits = hits[np.lexsort((word_ranks[hits], doc_idx[hits]))]
            best = hits[is_run_start(doc_idx[hits])]
            stem_sizes = np.array([0, *STEM_BYTES])[
                term_ranks[:, word_ids[best]].argmin(axis=0)
            ]
            spelling = words.strings(
                best, np.where(stem_sizes, stem_sizes, words.lengths[best])
            ).cast(pa.binary())
            yield pa.record_batch(
                [word_ranks[best], spelling, stem_sizes > 0],
                ["place", "spelling", "is_stem"],
            )

    doc_votes = toxic_texts.mapInArrow(
        emit_votes, "place long, spelling binary, is_stem boolean"
    )
    spelling = F.when(
        F.col("is_stem"), F.concat("spelling", F.lit(STEM_WILDCARD))
    ).otherwise(F.col("spelling"))
    return doc_votes.groupBy("place").agg(
        F.min(spelling).alias("spelling"), F.count("*").alias("votes")
    )


def fit_insult_lexicon(
    examples: DataFrame, seed_lexicon: Mapping[bytes, float]
) -> dict[bytes, float]:
    """Learn insult terms and the probability that a use of each is abusive.

    ``examples`` is a materialized table of ``text`` and ``label``. Terms in ``seed_lexicon`` are always kept; the
    labels only update their probabilities.
    """
    n_docs, n_toxic = examples.agg(F.count("*"), F.count_if("label")).first()
    if not 0 < n_toxic < n_docs:
        return dict(seed_lexicon)
    base_rate = n_toxic / n_docs
    seeds_by_hash = dict(
        zip(hash_terms(list(seed_lexicon)).tolist(), seed_lexicon, strict=True)
    )
    counts = examples.mapInArrow(
        _count_terms, ", ".join(f"{name} long" for name in ("term", *_COUNT_COLUMNS))
    )
    counts = counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    is_seed = F.col("term").isin(list(seeds_by_hash))
    is_precise = F.col("toxic_uses") >= _MIN_PRECISION * F.col("uses")
    is_candidate = (
        is_precise & (F.col("toxic") >= _MIN_DOCUMENTS) & (F.col("sure") > base_rate)
    )
    term_stats = materialize(
        counts.withColumn("sure", _precision_lower_bound()).filter(
            is_seed | is_candidate
        )
    )
    candidates = (
        term_stats.filter(is_precise)
        .orderBy(~is_seed, F.desc("sure"), "term")
        .limit(MAX_CANDIDATE_TERMS)
        .collect()
    )

    def estimate_probability(row: Row, prior: float) -> float:
        return (row.toxic + _PRIOR_DOCUMENTS * prior) / (
            row.documents + _PRIOR_DOCUMENTS
        )

    lexicon = dict(seed_lexicon)
    vote_counts = _votes(
        examples.filter("label"), np.array([row.term for row in candidates], int)
    )
    for rank, spelling, votes in vote_counts.collect():
        # One vote is enough if the term's precision lower bound is at least halfway from the base rate to 1.
        if votes >= _MIN_DOCUMENTS or candidates[rank].sure >= (1 + base_rate) / 2:
            lexicon[bytes(spelling)] = estimate_probability(candidates[rank], base_rate)
    for row in term_stats.filter(is_seed).collect():
        lexicon[seeds_by_hash[row.term]] = estimate_probability(
            row, seed_lexicon[seeds_by_hash[row.term]]
        )
    return lexicon
