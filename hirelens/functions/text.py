"""Column expressions for text cleaning and keyword-based labelling."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The ASCII file, group, record and unit separators, which exports leave around fields.
SEPARATOR_CHARS = "\x1c\x1d\x1e\x1f"
# The placeholder produced when an upstream tool converts a missing value to a string.
MISSING_TEXT = "nan"


def clean_string(text: Column | str) -> Column:
    """Trim whitespace and separator characters, and convert the missing-value placeholder to null."""
    return F.nullif(
        F.btrim(text, F.lit(WHITESPACE_CHARS + SEPARATOR_CHARS)), F.lit(MISSING_TEXT)
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens in ``text``, or an empty array for null."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``keywords`` as a literal substring, ignoring word boundaries."""
    return (
        reduce(operator.or_, map(text.contains, keywords)) if keywords else F.lit(False)
    )


def first_matching_label(
    text: Column, rules: Mapping[str, Sequence[str]], default: Column | str
) -> Column:
    """Return the first label in ``rules`` with a keyword in ``text``. Precedence is by rule order, not match position."""
    labels = [
        F.when(contains_any(text, keywords), label) for label, keywords in rules.items()
    ]
    return F.coalesce(*labels, F.lit(default))
