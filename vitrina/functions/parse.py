"""Parsers from scraped text to typed values, as native column expressions.

A value that cannot be read becomes null; none of these throws on any input
string.  All are JVM-side, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina import config
from vitrina.functions.text import capitalize_words, LETTER_BOUNDARY, strip_ws


def parse_price(raw: Column) -> Column:
    """Asking price in dollars from text such as `$15,500` or `15.500,00`.

    Only digits, dots and commas are kept.  With both marks, the one that
    appears first is the thousands mark.  Commas alone are thousands marks when
    the last group has exactly three digits, else decimal points.  Values
    outside the accepted price range are null; the rest are rounded half-even
    to cents.
    """
    s = F.regexp_replace(raw, r"[^0-9.,]", "")
    dot = F.instr(s, ".")
    comma = F.instr(s, ",")
    number = (
        F.when((dot > 0) & (comma > 0),
               F.when(comma < dot, F.regexp_replace(s, ",", ""))
               .otherwise(F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")))
        .when(comma > 0,
              F.when(F.length(F.substring_index(s, ",", -1)) == 3, F.regexp_replace(s, ",", ""))
              .otherwise(F.translate(s, ",", ".")))
        .otherwise(s)
    )
    value = F.nullif(number, F.lit("")).try_cast("double")
    return F.when(value.between(config.PRICE_MIN, config.PRICE_MAX), F.bround(value, 2))


def parse_mileage(raw: Column) -> Column:
    """Whole kilometres: the first number followed by `km`, else the first run
    of digits and separators, with every comma and dot removed."""
    near_km = F.regexp_extract(raw, r"(?iU)([0-9][,.0-9]*)\s*km", 1)
    any_number = F.regexp_extract(raw, r"([0-9,.]+)", 1)
    digits = F.regexp_replace(F.when(near_km != "", near_km).otherwise(any_number), r"[,.]", "")
    value = F.nullif(digits, F.lit("")).try_cast("bigint")
    return F.when(value.between(0, config.MILEAGE_MAX_KM), value.cast("int"))


def parse_year(raw: Column, max_year: int) -> Column:
    """Model year: the first four digits if within 1990..max_year, else the
    first two-digit word 00..30 read as 20xx."""
    four = F.nullif(F.regexp_extract(raw, r"([0-9]{4})", 1), F.lit("")).try_cast("int")
    two = F.nullif(F.regexp_extract(raw, r"(?U)\b([0-9]{2})\b", 1), F.lit("")).try_cast("int")
    return (F.when(four.between(config.CLEANSE_MIN_YEAR, max_year), four)
            .when(two.between(0, 30), two + 2000)
            .cast("int"))


def normalize_condition(raw: Column) -> Column:
    """`nuev` gives Nuevo; `usad` or `semi` gives Usado; else unchanged."""
    low = F.lower(raw)
    return (F.when(low.contains("nuev"), F.lit("Nuevo"))
            .when(low.contains("usad") | low.contains("semi"), F.lit("Usado"))
            .otherwise(raw))


def normalize_transmission(raw: Column) -> Column:
    """Blank is null; `auto`, `manual`, `cvt` (tested in that order) map to
    Automatico, Manual, CVT; anything else is unchanged."""
    low = F.lower(raw)
    return (F.when(raw.isNull() | (strip_ws(raw) == ""), F.lit(None).cast("string"))
            .when(low.contains("auto"), F.lit("Automatico"))
            .when(low.contains("manual"), F.lit("Manual"))
            .when(low.contains("cvt"), F.lit("CVT"))
            .otherwise(raw))


def normalize_brand(raw: Column, aliases=None) -> Column:
    """Canonical brand from free text.

    The value is trimmed and lower-cased (blank is null).  An exact alias wins;
    else the first alias, in list order, that contains the value or is
    contained in it; else the value in title case.
    """
    aliases = aliases or config.CLEANSE_BRAND_ALIASES
    key = F.lower(strip_ws(raw))
    exact = F.create_map(*[F.lit(x) for pair in aliases for x in pair])
    ordered = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).alias("v")) for k, v in aliases])
    partial = F.get(
        F.filter(ordered, lambda a: (F.instr(key, a["k"]) > 0) | (F.instr(a["k"], key) > 0)),
        0,
    )["v"]
    titled = capitalize_words(strip_ws(raw), LETTER_BOUNDARY)
    return F.when(key != "", F.coalesce(F.try_element_at(exact, key), partial, titled))


def fingerprint(brand: Column, model: Column, year: Column, price: Column, mileage: Column) -> Column:
    """Cross-site vehicle key: SHA-256 of lower brand|model|year|price|mileage.

    Null and zero parts are empty; the price is written in its shortest double
    form with at least one fractional digit (`15500.0`).
    """
    def part(c: Column) -> Column:
        return F.coalesce(F.when(c != 0, c.cast("string")), F.lit(""))

    text = F.concat_ws(
        "|",
        F.coalesce(strip_ws(F.lower(brand)), F.lit("")),
        F.coalesce(strip_ws(F.lower(model)), F.lit("")),
        part(year),
        part(price.cast("double")),
        part(mileage),
    )
    return F.sha2(text, 256)
