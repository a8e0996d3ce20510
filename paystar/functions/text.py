"""Text rules with the semantics of Python string methods, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, like Python's str.strip and str.split.
_EDGE_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s+"


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs included)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def collapse_whitespace(c: Column) -> Column:
    """Strip, then turn every inner whitespace run into one space."""
    return F.regexp_replace(strip(c), _ANY_WS, " ")


def delete_whitespace(c: Column) -> Column:
    """Remove every whitespace character."""
    return F.regexp_replace(c, _ANY_WS, "")


def title_case(c: Column) -> Column:
    """Python ``str.title``: a letter after a non-letter (or at the start) is upper
    case, every other letter lower case. ``non-ferrous (big)`` -> ``Non-Ferrous (Big)``.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def is_upper_word(w: Column) -> Column:
    """Python ``str.isupper``: has a cased letter and no lower-case one."""
    return (w == F.upper(w)) & (w != F.lower(w))


def title_upper_words(c: Column) -> Column:
    """Collapse whitespace and title-case only the all-uppercase words.

    ``12 OAK  lane NW`` -> ``12 Oak lane Nw``; ``5TH McCoy`` -> ``5Th McCoy``.
    """
    words = F.split(strip(c), _ANY_WS)
    cased = F.transform(words, lambda w: F.when(is_upper_word(w), title_case(w)).otherwise(w))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, " "))
