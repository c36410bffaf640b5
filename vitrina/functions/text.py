"""Text helpers built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces).
_EDGE_WS = r"(?U)^\s+|\s+$"
ALNUM_BOUNDARY = r"[^\p{L}\p{N}]"
LETTER_BOUNDARY = r"[^\p{L}]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def trimmed_or_null(c: Column) -> Column:
    """SQL-style trim of spaces, with an empty result as null."""
    return F.nullif(F.trim(c), F.lit(""))


def capitalize_words(c: Column, boundary: str = ALNUM_BOUNDARY) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    A word starts after any character matching `boundary`: with the default, any
    non-alphanumeric character (`cr-v` -> `Cr-V`, `4RUNNER` -> `4runner`); with
    LETTER_BOUNDARY, any non-letter (`4runner` -> `4Runner`).  Spark's initcap
    only starts words after spaces, so a space is inserted after every boundary
    character, initcap applied, and exactly those spaces removed again.
    """
    spaced = F.regexp_replace(c, f"({boundary})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"({boundary}) ", "$1")


def uuid_from_md5(c: Column) -> Column:
    """MD5 hex digest of `c` laid out as an 8-4-4-4-12 UUID."""
    h = F.md5(c)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def first_digit_segment(url: Column) -> Column:
    """Numeric advert id: the first path segment made only of digits
    (`/cars/2008/31` -> 2008).  Query and fragment don't belong to the path."""
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*|[?#](?s:.*)$", "")
    return F.nullif(F.regexp_extract(path, r"/([0-9]+)(?:/|$)", 1), F.lit("")).try_cast("bigint")
