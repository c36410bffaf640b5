"""Every job that ships a SQL statement returns the same rows as it, on the
regular tables and on the small tables with nulls, repeats and odd values."""

import os

import pytest

from tests.compare import assert_same_rows, duck_rows, duck_tables, spark_rows
from vitrina import checksql, jobs

NAMES = sorted(checksql.statements())
FOLDERS = ["sf0.01", "odd"]
_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck_tables(folder)
    return _cons[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(name, folder, spark, data_root):
    base = os.path.join(str(data_root), folder)
    df = getattr(jobs, name)(spark, base)
    cols, got = spark_rows(df)
    want = duck_rows(_con(base), checksql.statement(name), cols)
    assert_same_rows(got, want, f"{name}@{folder}")
