"""Data tests day by day: the same verdicts as one test of everything, although
each run reads its own days only."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from vitrina.plans.data_tests import CheckedTable, results_by_day, run_data_tests

DAYS = [dt.date(2024, 4, d) for d in range(1, 6)]
# (day, id, url); ids repeat within a day, on the next day, and long after
ROWS = [(1, 5, "a"), (1, 6, "b"), (1, 6, "b"), (2, 7, "a"), (2, 5, None), (2, None, "c"), (4, 5, "a"), (4, 6, "d"), (4, 100, "d"),
        (5, 100, "e"), (5, 100, "e"), (5, 7, "e"), (5, -3, "f")]


def failures_by(rows, day):
    landed = [r for r in rows if r[0] <= day]
    repeated = lambda values: sum(n > 1 for n in Counter(values).values())
    return {
        "not_null_t_id": sum(i is None for _, i, _ in landed), "not_null_t_url": sum(u is None for *_, u in landed),
        "unique_t_id": repeated(i for _, i, _ in landed if i is not None),
        "unique_t_url_day": repeated((u, d) for d, _, u in landed if u is not None),
    }


def checked(spark, rows):
    made = [(dt.date(2024, 4, d), i, u) for d, i, u in rows]
    frame = spark.createDataFrame(made, "day date, id long, url string")
    return [CheckedTable("t", frame, F.col("day"), ["id", "url"], [["id"], ["url", "day"]])]


def verdicts(spark, root):
    found = {}
    for r in results_by_day(spark, root).collect():
        assert r.status == ("fail" if r.failures else "pass")
        found.setdefault(r.day.day, {})[r.rule] = r.failures
    return found


def test_single_days_add_up_to_the_full_test(spark, tmp_path):
    expected = {d.day: failures_by(ROWS, d.day) for d in DAYS}
    run_data_tests(spark, f"{tmp_path}/whole", checked(spark, ROWS), DAYS)
    assert verdicts(spark, f"{tmp_path}/whole") == expected
    for day in DAYS:  # only the new day's rows are there to be read
        run_data_tests(spark, f"{tmp_path}/daily", checked(spark, [r for r in ROWS if r[0] == day.day]), [day])
    assert verdicts(spark, f"{tmp_path}/daily") == expected
    mended = [r for r in ROWS if r[0] < 5] + [(5, 8, "e")]
    run_data_tests(spark, f"{tmp_path}/daily", checked(spark, mended), DAYS[4:])
    assert verdicts(spark, f"{tmp_path}/daily") == {d.day: failures_by(mended, d.day) for d in DAYS}
