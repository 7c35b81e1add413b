"""Parsing of individual CSV lines whose field count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that exports use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")

INTEGER = r"\A-?\d+\z"
PLAIN_DECIMAL = r"\A-?\d+(\.\d+)?\z"

# Patterns for column type inference, narrowest type first. Anything else is treated as text.
FIELD_TYPES = {
    "boolean": r"\A(?i:true|false)\z",
    "integer": r"\A[-+]?\d+\z",
    "decimal": r"\A[-+]?(\d++(\.\d*)?|\.\d+)([eE][-+]?\d+)?\z",
}

# Possessive quantifiers keep matching time linear and stack depth constant for lines of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)'
_QUOTES = rf'\A"({_QUOTED_TEXT})"?'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(F.regexp_extract(field, _QUOTES, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_replace(field, _QUOTES, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A quote that does not open a field is treated as a literal character."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def has_odd_quotes(line: Column) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def without_null_word(field: Column) -> Column:
    """Replace empty strings and the other ``NULL_TOKENS`` with null."""
    return F.when(~F.array_contains(F.expr(f"array{NULL_TOKENS}"), field), field)
