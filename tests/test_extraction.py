"""Embedded product data of stored pages against a plain-Python reading of the
same script blocks, on the stored tables and on made-up edge pages."""

import json
import os
import re

import pytest

from vitrina import jobs

BLOCK = re.compile(r"<script[^>]*application/ld\+json[^>]*>(.*?)</script>", re.I | re.S)
TYPES = {"Car", "Vehicle", "Product", "Offer"}


def _reject(name):
    raise ValueError(f"{name} is not JSON")


def first_vehicle_object(html):
    """Brute force: the first block that is valid JSON, an array standing for
    its first element, whose @type is one of TYPES."""
    if html is None:
        return None
    for block in BLOCK.findall(html):
        try:
            obj = json.loads(block, parse_constant=_reject)
        except ValueError:
            continue
        if isinstance(obj, list):
            if not obj:
                continue
            obj = obj[0]
        if isinstance(obj, dict) and obj.get("@type") in TYPES:
            return obj
    return None


def _compare(rows, html_of):
    for r in rows:
        got = json.loads(r.json_ld) if r.json_ld is not None else None
        assert got == first_vehicle_object(html_of(r)), r.request_url


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jsonld_matches_python_reading(spark, data_root, folder):
    base = os.path.join(str(data_root), folder)
    pages = {(r.request_url, r.fetched_at): r.html
             for r in spark.read.parquet(f"{base}/listing_pages.parquet").filter("kind = 'detail'").collect()}
    rows = jobs.jsonld_entities(spark, base).collect()
    assert sum(r.json_ld is not None for r in rows) > 0
    _compare(rows, lambda r: pages[(r.request_url, r.fetched_at)])


SITE = "https://www.mercadoauto.example"
