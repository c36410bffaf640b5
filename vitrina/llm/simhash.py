"""Near duplicates by SimHash with a byte-position inverted index.

A fingerprint has eight bytes, so two that differ in at most four bits agree
in at least four byte positions.  The index posts every distinct fingerprint
under three positional bytes at a time, for a set of position triples of which
any four agreeing positions contain at least one.  Fingerprints that meet in a
list have their shared positional bytes tallied; those that reach the
guaranteed minimum are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import saved, table
from vitrina.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
BYTES = 8
_BLOCK = 255 * 256


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if most shingle hashes set it.

    Words are split at ASCII white space after A-Z is lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    counts = np.zeros((8, 8), np.int64)
    lanes = np.uint64(0x0101010101010101)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])], np.uint64)
        hashes = np.concatenate((hashes, np.zeros(-len(hashes) % 255, np.uint64))).reshape(-1, 255)
        for bit in range(8):
            sums = ((hashes >> np.uint64(bit)) & lanes).sum(axis=1, dtype=np.uint64)
            counts[:, bit] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    majority = counts * 2 > n
    return int.from_bytes(np.packbits(majority, axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the signed 64-bit fingerprint of every row's whole text."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(batches, "doc_id long, fp long")


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions, one inside any four positions.

    Positions fall into three classes.  A triple is used if it lies in one
    class, or if two of it lie in one class and the third in the next.
    """
    kind = [p % 3 for p in range(BYTES)]
    used = []
    for triple in combinations(range(BYTES), 3):
        counts = [sum(kind[p] == k for p in triple) for k in range(3)]
        if 3 in counts or any(counts[k] == 2 and counts[(k + 1) % 3] == 1 for k in range(3)):
            used.append(triple)
    return used


def posting_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of one posting list that connect all its fingerprints within reach.

    Every fingerprint is compared only with those not reached so far, so a
    dense list of near copies gives one link per member, not one per pair.
    """
    links, rest = [], fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            apart = rest ^ one
            tally = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (tally >= BYTES - max_bits) & (np.bitwise_count(apart) <= max_bits)
            if near.any():
                found = rest[near]
                links += [(one, other) for other in found]
                front += list(found)
                rest = rest[~near]
    return links


def _with_end(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None, so that a reader can finish what it still holds."""
    yield from parts
    yield None


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `max_bits` apart.

    `distinct` has one column `fp` without repeats.  `max_bits` may be 4 at most,
    as far as the position triples reach.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    masks = [sum(0xFF << (8 * p) for p in triple) for triple in position_triples()]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    posts = F.array(*[F.struct(F.lit(i).alias("place"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    lists = distinct.select("fp", F.explode(posts).alias("p")).select("p.place", "p.bytes", "fp")

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for part in _with_end(parts):
            if part is not None:
                rows = np.column_stack([part.column(i).to_numpy().astype(np.int64) for i in range(3)])
                held = np.concatenate((held, rows))
            if not len(held):
                continue
            breaks = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate(([0], breaks, [len(held)]))
            if part is not None:  # the last list may go on in the next batch
                bounds = bounds[:-1]
            found = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                found += posting_links(held[bounds[k] : bounds[k + 1], 2].copy().view(np.uint64), max_bits)
            held = held[bounds[-1] :]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        lists.repartition("place", "bytes").sortWithinPartitions("place", "bytes")
        .mapInArrow(linked, "a long, b long").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of `docs(doc_id, text)`.

    component_id is the smallest doc_id reachable over links of at most
    `max_bits` differing bits.  Texts without words share fingerprint 0 and are
    linked like any other.  Rows with a null doc_id get a group too; it is null
    only if no member has an id.  An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    found = saved(connected_components(fingerprint_links(distinct.select("fp"), max_bits)), "simhash")
    linked = found.join(distinct, found["node"] == distinct["fp"]).select("node", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = found.join(smallest, "root").select(F.col("node").alias("fp"), "group_id")
    labels = saved(
        distinct.join(groups, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id")), "simhash"
    )
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document per near-duplicate group: the smallest doc_id.

    Rows without an id are kept, since nothing names them as the copy of
    another.  Rows that repeat a kept doc_id stay.
    """
    copies = near_duplicate_groups(docs, shingle, max_bits).filter("doc_id != component_id").select(F.col("doc_id").alias("copy_id"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(copies, F.col("row.doc_id") == F.col("copy_id"), "left_anti").select("row.*")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate documents by SimHash: fingerprint and group of each."""
    found = near_duplicate_groups(table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
