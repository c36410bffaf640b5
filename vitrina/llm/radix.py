"""Global ranks by a distributed radix sort, least significant digit first.

Every pass is a stable counting sort.  Rows stand in blocks of consecutive
places.  The pass counts each digit in each block, and sums the counts up over
all smaller digits and earlier blocks.  That gives every row its new place, and
no task ever needs more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import saved

DIGIT_BITS = 8
BLOCK_BITS = 14
# monotonically_increasing_id() counts rows in its lower bits, partitions above them.
_ROW_BITS = 33
_SIGN = -(1 << 63)


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """`rows` in their order after a stable sort by `digit`."""
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    up_to_here = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # one row per digit
    starts = digits.select("digit", (F.sum("n").over(up_to_here.orderBy("digit")) - F.col("n")).alias("start"))
    earlier = F.sum("n").over(up_to_here.partitionBy("digit").orderBy("block")) - F.col("n")
    offsets = counts.select("digit", "block", earlier.alias("earlier")).join(F.broadcast(starts), "digit")
    nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    moved = rows.withColumn("nth", nth).join(offsets, ["digit", "block"])
    place = F.col("start") + F.col("earlier") + F.col("nth")
    kept = [c for c in rows.columns if c not in ("digit", "block", "place")]
    return moved.select(*kept, place.alias("place"), F.shiftright(place, BLOCK_BITS).alias("block"))


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` with `rank`: 1, 2, 3... in ascending order of the long columns
    `keys`, the first one weighing most.

    Keys must not be null, and the names place, block, digit, nth, start and
    earlier must be free.  Rows with equal keys stand next to each other in any
    order.  Digits in which all keys agree are skipped.
    """
    differing = [(F.bit_or(k).bitwiseXOR(F.bit_and(k))).alias(k) for k in keys]
    spread = rows.agg(*differing).first()
    digits = []
    for key in reversed(keys):
        bits = (spread[key] or 0) % (1 << 64)
        while bits:
            shift = (bits & -bits).bit_length() - 1
            unsigned = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(_SIGN)), shift)
            digits.append(unsigned.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
            bits = bits >> shift + DIGIT_BITS << shift + DIGIT_BITS
    numbered = rows.withColumn("place", F.monotonically_increasing_id())
    placed = saved(numbered.withColumn("block", F.shiftright("place", _ROW_BITS)), "radix")
    for digit in digits or [F.lit(0)]:
        placed = saved(_counting_pass(placed, digit), "radix")
    return placed.select(*rows.columns, (F.col("place") + 1).alias("rank"))
