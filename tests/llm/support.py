"""Synthetic documents and helpers for the corpus tests."""

import random
import re

from pyspark.sql import functions as F

from forecourt.runtime import create_local_df

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = "row kept key hash length score label count family cell number first text_hash payload digest".split()


def random_words(count, seed, vocabulary=5000):
    """Return a reproducible list of ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def make_edge_case_rows(first_id=9000):
    """Return rows with edge-case texts: null, empty, blank, short, non-ASCII, one very long word, and very long."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ÄÖ Ünï ço 字字 🙂\x00x",
        "z" * 70_000,
        " ".join(random_words(30_000, "long")),
    ]
    return list(enumerate(texts, first_id))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
