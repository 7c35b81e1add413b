"""Score texts for toxicity based on their abusive clauses.

Words are mapped to the grammar's word classes (see ``toxicity_grammar``), and each clause with a candidate head
is scored by the grammar. A text is toxic if any of its clauses is. Scoring is a single pass with no shuffle.
"""

import math
import re
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import toxicity_grammar as grammar
from forecourt.llm.arrays import (
    distinct,
    binary_search,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from forecourt.llm.insults import fit_insult_lexicon, hash_terms, extract_terms
from forecourt.llm.tables import select_id_and_text, sample_labels, materialize
from forecourt.llm.words import Words, text_batch_slices
from forecourt.runtime import staging_scope

SEED_INSULTS = {
    word.encode(): prob
    for prob, words in grammar.INSULT_WORDS.items()
    for word in words.split()
}

_FILLER = bytes([grammar.OTHER]) * grammar.CUE_WINDOW
_LONG_FILLER = re.compile(re.escape(_FILLER) + b"+")
_ENDS_CLAUSE = np.isin(np.arange(256), list(b".!?;\n"))


def _quoted_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words enclosed by a pair of quotation marks on the same line."""
    quotes = np.flatnonzero(words.data == ord('"'))
    line_indices = np.searchsorted(np.flatnonzero(words.data == ord("\n")), quotes)
    is_opening = (
        np.arange(len(quotes)) - np.searchsorted(line_indices, line_indices)
    ) % 2 == 0
    opening = np.flatnonzero(is_opening[:-1] & (line_indices[:-1] == line_indices[1:]))
    starts = np.searchsorted(words.starts, quotes[opening])
    ends = np.searchsorted(words.starts, quotes[opening + 1])
    is_quoted = np.zeros(len(words.starts), bool)
    is_quoted[concat_ranges(starts, ends - starts)] = True
    return is_quoted


class ToxicityModel:
    """A clause grammar combined with a lexicon. ``insults`` maps words and stems (ending in ``*``) to probabilities."""

    def __init__(self, insults: Mapping[bytes, float] = SEED_INSULTS):
        self.insults = dict(insults)
        odds_by_term = {
            term: (prob + 1e-9) / (1 - prob + 1e-9) for term, prob in insults.items()
        }
        symbols = {
            term: grammar.insult_symbol(math.log(odds))
            for term, odds in odds_by_term.items()
        }
        symbols |= {
            word.encode(): symbol
            for symbol, words in grammar.CUE_WORDS.items()
            for word in words.split()
        }
        hashes = hash_terms(list(symbols))
        self._terms = np.sort(hashes)
        self._symbols = np.append(
            np.array(list(symbols.values()))[np.argsort(hashes)], grammar.OTHER
        ).astype(np.uint8)
        self._grammar = grammar.build_clause_grammar()

    def _clauses(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Return the text index and symbol sequence of each clause that contains an insult or a harm verb."""
        normalized = pc.replace_substring_regex(texts.cast(pa.string()), "[“”„«»]", '"')
        # Append a newline to each text so that clauses and quotations cannot span texts.
        lines = pc.binary_join_element_wise(normalized, "", "\n")
        words = Words.alphanumeric(lines)
        term_indices, hashes = extract_terms(words)
        # A whole-word match takes precedence over stem matches.
        term_symbols = self._symbols[
            binary_search(self._terms, hashes.ravel())
        ].reshape(hashes.shape)
        symbols = np.where(term_symbols[0], term_symbols[0], term_symbols.max(axis=0))[
            term_indices
        ]

        bounds = distinct(
            np.append(
                0,
                np.searchsorted(words.starts, np.flatnonzero(_ENDS_CLAUSE[words.data])),
            )
        )
        heads = np.flatnonzero(
            (symbols == grammar.HARM) | (symbols >= grammar.FIRST_INSULT)
        )
        clauses = distinct(np.searchsorted(bounds, heads, "right") - 1)
        starts = bounds[clauses]
        sizes = np.diff(bounds)[clauses]
        word_indices = concat_ranges(starts, sizes)
        clause_indices = parent_indices(sizes)
        # A quotation can span several clauses, so reopen it at the start of each one.
        is_quoted = _quoted_word_mask(words)[word_indices]
        quotes = np.flatnonzero(
            is_quoted
            != (np.roll(is_quoted, 1) & (word_indices != starts[clause_indices]))
        )
        symbol_bytes = np.insert(symbols[word_indices], quotes, grammar.QUOTE).tobytes()
        offsets = lengths_to_offsets(
            sizes + np.bincount(clause_indices[quotes], minlength=len(sizes))
        ).tolist()
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        return text_indices, [
            symbol_bytes[start:end] for start, end in pairwise(offsets)
        ]

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of containing an abusive clause, or 0 if it is null or has no candidates."""

        @lru_cache(maxsize=2**16)
        def log_prob_non_toxic(clause: bytes) -> float:
            weight = self._grammar.best_weight(clause)
            return 0.0 if weight is None else -math.log1p(math.exp(weight))

        scores = np.zeros(len(texts))
        for rows in text_batch_slices(texts):
            text_indices, clauses = self._clauses(texts[rows])
            log_probs = [
                log_prob_non_toxic(_LONG_FILLER.sub(_FILLER, clause.strip(_FILLER)))
                for clause in clauses
            ]
            scores[rows] -= np.expm1(
                np.bincount(text_indices, log_probs, rows.stop - rows.start)
            )
        return scores

    def score(self, text: Column | str) -> Column:
        """Apply ``score_texts`` as a column expression. It depends only on the text, so it works on any table."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> ToxicityModel:
    """Fit the lexicon on the documents matching at most ``max_labels`` rows of ``labels`` (``doc_id``, ``label``).

    Examples are deduplicated by text and label. Unless both classes are present, the seed lexicon is unchanged.
    """
    labelled_df = select_id_and_text(docs).join(
        sample_labels(labels, max_labels), "doc_id"
    )
    with staging_scope(docs.sparkSession):
        examples_df = materialize(labelled_df.select("text", "label").distinct())
        return ToxicityModel(fit_insult_lexicon(examples_df, SEED_INSULTS))
