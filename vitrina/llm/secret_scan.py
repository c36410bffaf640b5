"""Secrets in texts, by fixed patterns and by how random a string looks.

Fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Every other long run of token characters is judged by two
character Markov models, one of random strings and one of ordinary identifiers:
it is a secret if the first explains it far better.  Both models are trained on
strings that the fixed patterns have labelled.  All work is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Strings that the models judge; shorter ones carry too little evidence.
RUN = r"[A-Za-z0-9+/_-]{12,}"
# Least log-likelihood ratio of a random string: odds of about 22,000 to 1.
LEAST_RATIO = 10.0
# Training strings of each label.
SAMPLE_PER_CLASS = 20_000
# Characters from + to z are numbered from 1; 0 stands before the first one.
_BEFORE_FIRST, _WIDTH, _SYMBOLS = ord("+") - 1, ord("z") - ord("+") + 2, 66
_SMOOTHING = 0.5
_SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def _long_enough(kind: str, match: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6
    return F.length(match) >= (20 if kind == "access" else 24)


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Kept matches of `pattern`, with offsets counted in code points.

    The text between the matches gives their places.  It is only cut up when
    there is a match to keep.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))

    def walk(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.coalesce(F.length(step["m"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["m"].alias("value"))
        kept = F.when(step["m"].isNotNull() & keep(step["m"]), F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(kept, seen["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), walk, lambda seen: seen["spans"])
    return F.when(F.exists(matches, keep), found).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """What the fixed patterns find in `text`, which must not be null."""
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
    return F.concat(*[_spans(text, p, kind, partial(_long_enough, kind)) for kind, p in patterns.items()])


def labelled_strings(docs: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """(value, secret) of at most `per_class` distinct strings of each label.

    Strings that a fixed pattern finds in `docs(text)` are secrets, all other
    runs of token characters are ordinary.  The choice follows a hash of the
    string, so it is the same on every run.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), 2), lambda v: F.length(v) >= 6)
    others = [F.filter(F.regexp_extract_all(text, F.lit(p), 0), partial(_long_enough, kind))
              for kind, p in (("access", ACCESS), ("hex", HEX))]
    label = lambda values, secret: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(secret).alias("secret")))
    runs = F.regexp_extract_all(text, F.lit(RUN), 0)
    strings = docs.select(F.explode(F.concat(label(F.concat(assigned, *others), 1), label(runs, 0))).alias("s"))
    distinct = strings.filter(F.col("s.value").rlike(f"^{RUN}$")).groupBy("s.value").agg(F.max("s.secret").alias("secret"))
    order = (F.xxhash64("value"), "value")
    return distinct.filter("secret = 1").orderBy(*order).limit(per_class).union(
        distinct.filter("secret = 0").orderBy(*order).limit(per_class)
    )


def _codes(value: Column) -> Column:
    return F.concat(F.array(F.lit(0)), F.transform(F.split(value, ""), lambda c: F.ascii(c) - _BEFORE_FIRST))


def _steps(value: Column) -> Column:
    """Each character of a run with the one before, as one number."""
    codes = _codes(value)
    return F.zip_with(F.slice(codes, 1, F.length(value)), F.slice(codes, 2, F.length(value)), lambda a, b: a * _WIDTH + b)


def train_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character after every other, from
    `strings(value, secret)` with secret 1 for random strings and 0 for
    ordinary ones.

    Steps that a model has not seen share a little probability; a model without
    any string takes all characters as equally likely.
    """
    steps = strings.select("secret", F.explode(_steps(F.col("value"))).alias("step")).groupBy("secret", "step").count()
    counts = {(r["secret"], r["step"]): r["count"] for r in steps.collect()}  # at most one per pair of characters
    totals: dict[tuple[int, int], int] = {}
    for (secret, step), n in counts.items():
        totals[secret, step // _WIDTH] = totals.get((secret, step // _WIDTH), 0) + n

    def chance(secret: int, step: int) -> float:
        rows = totals.get((secret, step // _WIDTH), 0)
        return log((counts.get((secret, step), 0) + _SMOOTHING) / (rows + _SMOOTHING * _SYMBOLS))

    return [round(chance(1, s) - chance(0, s), 3) for s in range(_WIDTH * _WIDTH)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a run: above zero if it looks random."""
    known = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(known, step))


def scan_secrets(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """`docs` as `row`, with `found`: the secrets of its whole text.

    Each one has start, kind (its place in `KINDS`), end and value; offsets are
    code points, the end is exclusive.  They are sorted by start, then kind.
    Random strings that touch a fixed pattern's match are left to it.  Null
    texts count as empty and have none; an empty table gives an empty result,
    and repeated rows are scanned one by one.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumns({
        "fixed": pattern_spans(text), "random": _spans(text, RUN, "random", lambda m: randomness(m, ratios) >= least),
    })
    apart = F.filter("random", lambda r: ~F.exists("fixed", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return rows.select("row", F.array_sort(F.concat("fixed", apart)).alias("found"))


def _listed(spans: Column) -> Column:
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds secrets, with counts per fixed pattern."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_ratios(labelled_strings(docs)))
    sizes = [F.size("found") - F.size(F.array_remove(F.col("found.kind"), i)) for i in range(len(KINDS))]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(sizes, KINDS)]
    fixed = F.filter("found", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "row.doc_id", *counts[:3], F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), counts[3]
    )
