"""Trimming, case folding and title casing that run entirely in Spark's generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# An uppercase value of up to this many characters, such as CNG, is treated as an acronym.
ACRONYM_LENGTH = 4

# Values that title casing leaves unchanged: short acronyms and already capitalised words.
_NEEDS_NO_CASING = rf"\A(?:(?:[A-Z]\p{{Ll}}*+(?!\p{{L}})|\P{{L}}++)*+|\P{{Ll}}{{1,{ACRONYM_LENGTH}}})\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces.

    Most values begin and end with a visible ASCII character, and checking for that is much cheaper than trimming.
    """
    text = F.col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and lowercasing it."""
    return F.lower(strip(text))


def category_case(text: Column) -> Column:
    """Title-case text, preserving short acronyms like ``CNG``: ``o'rell`` -> ``O'Rell``, ``4zo`` -> ``4Zo``.

    Every run of letters counts as a word. ``initcap`` only splits words on spaces, so a temporary
    space is inserted before each run and removed afterwards.
    """
    padded = F.regexp_replace(text, r"\p{L}+", " $0")
    title_cased = F.regexp_replace(F.initcap(padded), r" (?=\p{L})", "")
    return F.when(text.rlike(_NEEDS_NO_CASING), text).otherwise(title_cased)
