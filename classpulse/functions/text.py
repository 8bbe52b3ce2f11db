"""Text helpers: null tokens, word counts and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing, as a pandas CSV reader does by default.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A word is a maximal run of characters that are not white space in the
# Unicode sense (as Python's str.split sees it): ASCII and Unicode
# separators, plus the information separators 0x1C-0x1F and NEL.
WORD_PATTERN = r"[^\s\p{Z}\x0B\x1C-\x1F\x85]+"


def null_if_token(c: Column) -> Column:
    """Null for a field that is exactly one of the null tokens."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def word_count(c: Column) -> Column:
    """Number of white-space separated words; 0 for an empty text."""
    return F.coalesce(F.regexp_count(c, F.lit(WORD_PATTERN)), F.lit(0))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$", "")



def display_name(c: Column) -> Column:
    """Readable name of an instructor.

    An address gives its local part split on dots, each piece capitalised
    and joined by spaces; any other text is title-cased, a letter being
    upper-cased at the start or after a non-letter.
    """
    local = F.substring_index(c, "@", 1)
    dotted = F.array_join(
        F.transform(F.split(local, r"\."),
                    lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        " ")
    titled = F.array_join(
        F.transform(F.split(c, r"(?<=\P{L})"),
                    lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "")
    return F.when(c.contains("@"), dotted).otherwise(titled)


def parse_decimal(c: Column) -> Column:
    """Trimmed decimal-number text as double; anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))
