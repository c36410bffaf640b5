"""Exact medians against Python's, with one group that holds most of the rows."""

import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from vitrina.operators.medians import exact_median


@pytest.mark.parametrize("width", [1, 7.5, 1000, 10**6])
def test_medians_match_python(spark, width):
    rng = random.Random(3)
    rows = [("hot", i % 2, Decimal(rng.randint(-50_000, 5_000_000)) / 100) for i in range(3000)]
    rows += [(f"g{rng.randint(0, 400)}", 0, rng.choice([None, Decimal("999.99"), Decimal(1000), Decimal(rng.randint(1, 3000))])) for _ in range(1200)]
    groups = defaultdict(list)
    for name, part, value in rows:
        if value is not None:
            groups[name, part].append(value)
    frame = spark.createDataFrame(rows, "name string, part int, value decimal(10,2)")
    found = {(r.name, r.part): r.m for r in exact_median(frame, ["name", "part"], "value", width, "m").collect()}
    assert found == {k: float(median(v)) for k, v in groups.items()}
