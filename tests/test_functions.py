"""Test column expressions against plain Python, using synthetic and deliberately malformed strings."""

import csv
import hashlib
import itertools
import random
from datetime import date, datetime

import pytest

from forecourt.functions.csv_fields import (
    NULL_TOKENS,
    has_odd_quotes,
    split_fields,
    without_null_word,
)
from forecourt.functions.dates import parse_date, parse_free_form, parse_timestamp
from forecourt.functions.hashing import percent_bucket, row_hash, uniform
from forecourt.functions.text import WHITE_SPACE, category_case, fold, strip
from tests.support import evaluate_column_function


def random_texts(alphabet, longest=9, count=3000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    texts = random_texts(WHITE_SPACE + "aé~\N{ZERO WIDTH SPACE}" * 5)
    assert evaluate_column_function(spark, strip, [*texts, None]) == [
        *[text.strip() for text in texts],
        None,
    ]


def test_fold_preserves_accents_and_internal_whitespace(spark):
    assert evaluate_column_function(spark, fold, ["\xa0ÉLAN  Cars\t", " "]) == [
        "élan  cars",
        "",
    ]


def test_category_case_applies_title_case_except_to_short_acronyms(spark):
    texts = [
        "o'rell",
        "4zo",
        "VXQ450",
        "CNG",
        "cng",
        "NORTH",
        *random_texts("abABéÉжЖ 1-'\n$\\"),
    ]
    expected = [
        text if text.isupper() and len(text) <= 4 else text.title() for text in texts
    ]
    assert evaluate_column_function(spark, category_case, texts) == expected


def test_text_functions_do_not_truncate_long_values(spark):
    text = "Some Words, " * 50_000
    assert evaluate_column_function(spark, category_case, [text, text + "x"]) == [
        text,
        text + "X",
    ]
    assert evaluate_column_function(
        spark, split_fields, ['"' + 'a""' * 100_000 + '",b']
    ) == [['a"' * 100_000, "b"]]


@pytest.mark.parametrize("day_first", [False, True])
def test_parse_date_uses_first_format_that_yields_valid_date(spark, day_first):
    templates = ["%m{0}%d{0}%Y", "%d{0}%m{0}%Y"][:: -1 if day_first else 1]
    date_formats = [
        "%Y-%m-%d",
        *[template.format(sep) for template in templates for sep in "-/"],
    ]

    def reference_parse(text):
        for date_format in date_formats:
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
        return None

    input_templates = [
        "{0:02}-{1:02}-{2:04}",
        "{0:02}/{1:02}/{2:04}",
        "{2:04}-{0:02}-{1:02}",
        "{0:02}-{1:02}/{2:04}",
    ]
    date_parts = itertools.product(range(33), range(33), (0, 2024, 2025))
    texts = [
        template.format(*parts) for parts in date_parts for template in input_templates
    ]
    assert evaluate_column_function(
        spark, lambda text: parse_date(text, day_first), texts
    ) == list(map(reference_parse, texts))


def test_parse_date_requires_exact_format_match(spark):
    texts = [
        "\t2025-04-09\xa0",
        "2025-4-9",
        "9-4-2025",
        "09-04-25",
        "09-04-20255",
        "2025-04-09 10:00:00",
        "",
        None,
    ]
    assert evaluate_column_function(spark, parse_date, texts) == [
        date(2025, 4, 9),
        *[None] * 7,
    ]


def test_parse_timestamp_accepts_only_valid_times(spark):
    texts = [
        "23/04/2025 23:59:59",
        "2025-04-23",
        "2025-04-23 24:00:00",
        "2025-04-23 10:00:60",
        "2025-04-23 10:00",
    ]
    expected = [
        datetime(2025, 4, 23, 23, 59, 59),
        datetime(2025, 4, 23),
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, parse_timestamp, texts) == expected


FREE_FORM_DATES = {
    datetime(2025, 3, 7): [
        "2025-03-07",
        "2025/3/7",
        "2025.03.07",
        "20250307",
        "07 Mar 2025",
        "7-mar-25",
        "07MAR2025",
        "March 07, 2025",
        "Mar. 7th 2025",
        "Friday, 7th of March 2025",
        "2025 March 7",
        "3/7/25",
        "03.07.2025",
        "7 March '25",
        " 7.\xa0March 2025 ",
    ],
    datetime(2025, 9, 29): ["29.09.25", "29 Sept 2025", "Mon 29/9/2025", "9 29 2025"],
    datetime(1969, 12, 31): ["12/31/69"],
    datetime(2025, 8, 1): ["August 2025", "2025-08", "1st August 2025"],
    datetime(2025, 3, 7, 14, 5): [
        "2025-03-07T14:05",
        "7 Mar 2025 at 2:05 pm",
        "3/7/2025 14:05:00 +05:30",
    ],
    datetime(2025, 3, 7, 0, 30, 9, 250_000): [
        "2025-03-07T00:30:09.25Z",
        "March 7, 2025 12:30:09.25AM",
    ],
    datetime(2025, 3, 7, 12): ["7 March 2025, 12pm"],
    None: [
        None,
        "",
        "pending",
        "??",
        "31 Feb 2025",
        "7 Marzipan 2025",
        "13/13/25",
        "00/00/0000",
        "2025",
        "12345678901",
        "7 Mar 2025 25:00",
        "7 Mar 2025 13:00 pm",
        "7 Mar 2025 5",
        "7 Mar 2025 or later",
        "7 Mar 202",
    ],
}


def test_free_form_dates(spark):
    expected = {
        text: timestamp
        for timestamp, texts in FREE_FORM_DATES.items()
        for text in texts
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, parse_free_form, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_free_form_dates_apply_day_first_only_when_ambiguous(spark):
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_free_form(text, day_first=True),
        ["3.7.25", "3.17.25", "Mar 7 25"],
    )
    assert parsed == [datetime(2025, 7, 3), datetime(2025, 3, 17), datetime(2025, 3, 7)]


def test_split_fields_matches_csv_module(spark):
    lines = [line for line in random_texts('ab ,,""\\', longest=12) if line]
    assert evaluate_column_function(spark, split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]
    assert evaluate_column_function(spark, has_odd_quotes, lines) == [
        line.count('"') % 2 == 1 for line in lines
    ]


def test_only_exact_null_tokens_become_null(spark):
    non_null_values = ["na", " NA", "none", " "]
    assert (
        evaluate_column_function(
            spark, without_null_word, [*NULL_TOKENS, *non_null_values]
        )
        == [None] * len(NULL_TOKENS) + non_null_values
    )


def test_percent_bucket_matches_hashlib_md5(spark):
    keys = random_texts("Sé0123456789", count=200)
    expected = [
        int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 for key in keys
    ]
    assert evaluate_column_function(spark, percent_bucket, keys) == expected


def test_uniform_is_evenly_distributed_and_independent_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        uniform("id", seed=1).alias("a"), uniform("id", seed=2).alias("b")
    )
    low, high, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 < low < high < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02)


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.sql("SELECT * FROM VALUES ('x', NULL), (NULL, 'x') AS rows(a, b)")
    assert df.select(row_hash("a", "b")).distinct().count() == 2
