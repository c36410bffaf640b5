"""Removal of passages that earlier documents already hold, down to the byte.

The work is a suffix sort of the collection by columns.  Documents are first
cut into short overlapping strings around sampled positions (the smallest hash
in each 50-byte window), so that equal passages always give strings with the
same anchor.  Anchors seen in one document only are dropped.  The strings of a
group of anchors are then sorted from their last column to their first: each
round reads the transform, which is the symbol in front of every suffix in
sorted order, and inserts that symbol.  Neighbours whose common prefix reaches
50 bytes are copies of one passage.  An anchor with very many different strings
would fill its group; those strings are cut into single passages, which are
dealt over all groups.  Groups travel in the shuffle's sequential files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import saved, table

PASSAGE = 50
# Bytes hashed for an anchor; a passage holds PASSAGE - ANCHOR + 1 of them.
ANCHOR = 24
_WINDOW = PASSAGE - ANCHOR + 1
_BLOCK = 1 << 16
# Anchors of about this many bytes of text are handled by one group.
GROUP_BYTES = 13_000_000
# Anchors with about this many different strings are spread over all groups.
CROWDED = 20_000
# One block of text in this many is read to find them.
_SAMPLE = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest of every `width` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[:-rest], values[rest:]) if rest else values


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes that start at each position."""
    part, have, out, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    factor = np.uint64(0x100000001B3)
    with np.errstate(over="ignore"):
        while True:
            if ANCHOR & have:
                size = len(data) - done - have + 1
                out = part[:size].copy() if out is None else out[:size] * factor + part[done : done + size]
                done += have
            if have * 2 > ANCHOR:
                break
            part = part[:-have] * factor + part[have:]
            factor, have = factor * factor, have * 2
        out ^= out >> np.uint64(29)
        out *= _ODD
        return out ^ (out >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the sampled positions, at least one in any passage.

    Long texts are read in blocks that overlap by what a choice depends on.
    """
    if len(text) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    data, reach = np.frombuffer(text, np.uint8), _WINDOW - 1
    places, found, last = [], [], len(text) - ANCHOR + 1
    for start in range(0, last, _BLOCK):
        low, high = max(0, start - reach), min(last, start + _BLOCK + reach)
        hashes = _hashes(data[low : high + ANCHOR - 1])
        smallest = _sliding(hashes, _WINDOW, np.minimum) if len(hashes) >= _WINDOW else np.empty(0, np.uint64)
        padded = np.concatenate((np.zeros(reach, np.uint64), smallest, np.zeros(reach, np.uint64)))
        chosen = np.flatnonzero(_sliding(padded, _WINDOW, np.maximum) == hashes)
        chosen = chosen[(chosen + low >= start) & (chosen + low < start + _BLOCK)]
        places.append(chosen + low)
        found.append(hashes[chosen])
    return np.concatenate(places), np.concatenate(found)


def _pack(numbers: np.ndarray, width: int = 8) -> bytes:
    """The low `width` bytes of all numbers, plane by plane, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(planes: bytes, width: int = 8) -> np.ndarray:
    found = np.frombuffer(planes, np.uint8).reshape(width, -1)
    out = np.zeros((found.shape[1], 8), np.uint8)
    out[:, :width] = found.T
    return out.reshape(-1).view("<u8")


def _later(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys repeats the one before it."""
    return np.concatenate(([False], keys[1:] == keys[:-1]))


def shared_anchors(docs: DataFrame, groups: int) -> DataFrame:
    """(doc_id, places): positions whose anchor occurs in another place as well.

    `docs` has doc_id, text as bytes, its hash `check`, and `copies`, the hashes
    of texts that an earlier document holds whole, which are passed over.  Keys
    are cut to 39 bits: groups do not grow, so few anchors meet by accident, and
    those cost only a comparison later.

    Of the anchors that repeat within a batch of documents one is sent on to be
    compared with other batches; the rest are known to be shared and are dealt
    over all groups, so a common anchor does not fill one of them.
    """

    def collect(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, texts, checks, copies = (part.column(i) for i in range(4))
            ids = ids.to_numpy()
            each = [anchors(b"" if check in (skip or ()) else text.as_py())
                    for text, check, skip in zip(texts, checks.to_pylist(), copies.to_pylist())]
            sizes = [len(p) for p, _ in each]
            if not sum(sizes):
                continue
            place, key = np.concatenate([p for p, _ in each]), np.concatenate([h for _, h in each])
            owner = np.repeat(ids, sizes)
            order = np.argsort(key, kind="stable")
            place, key, owner = place[order], key[order], owner[order]
            again = _later(key)
            known = again | np.concatenate((again[1:], [False]))
            group = (key % np.uint64(groups)).astype(np.int64)
            group[again] = (owner[again].view(np.uint64) * _ODD >> np.uint64(8)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            rows = [(int(group[at[0]]), _pack(key[at] >> np.uint64(25) | known[at].astype(np.uint64) << np.uint64(39), 5),
                     _pack(owner[at].view(np.uint64)), _pack(place[at])) for at in np.split(order, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "owners", "places"])

    def compare(rows: pa.Table) -> pa.Table:
        key, owner, place = (np.concatenate([_unpack(b.as_py(), width) for b in rows.column(c)])
                             for c, width in (("keys", 5), ("owners", 8), ("places", 8)))
        known, key = key >> np.uint64(39) == 1, key & np.uint64((1 << 39) - 1)
        order = np.argsort(key, kind="stable")
        again = _later(key[order])
        shared = np.zeros(len(key), bool)
        shared[order] = again | np.concatenate((again[1:], [False]))
        shared |= known
        owner, place = owner[shared].view(np.int64), place[shared]
        order = np.argsort(owner, kind="stable")
        cuts = np.flatnonzero(np.diff(owner[order])) + 1
        pieces = np.split(order, cuts) if len(order) else []
        return pa.table({"doc_id": pa.array([int(owner[p[0]]) for p in pieces], pa.int64()),
                         "places": pa.array([place[p].astype("<u4").tobytes() for p in pieces], pa.binary())})

    sent = docs.mapInArrow(collect, "part long, keys binary, owners binary, places binary")
    return sent.groupBy("part").applyInArrow(compare, "doc_id long, places binary")


def first_owners(pieces: list[bytes], owner: np.ndarray) -> list[np.ndarray]:
    """For each string, the smallest owner of the passage at each of its offsets.

    Strings are lined up at their anchors, and equal passages sit at the same
    distance from theirs, so each round compares one column of suffixes.  Round
    by round, from the last column to the first, one symbol per string is put in
    front of the suffixes sorted so far, which a stable sort by that symbol
    brings into their new order.
    """
    reach = _WINDOW - 1
    sizes = np.array([len(p) - 1 for p in pieces])
    left = np.array([reach - p[0] for p in pieces])
    rows = np.repeat(np.arange(len(pieces)), sizes)
    columns = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - left, sizes)
    lined = np.zeros((len(pieces), PASSAGE + reach), np.uint8)
    lined[rows, columns] = np.frombuffer(b"".join(p[1:] for p in pieces), np.uint8)
    by_column = np.ascontiguousarray(lined.T)
    least = np.repeat(owner[:, None], reach + 1, axis=1)
    order = np.arange(len(pieces))
    for column in range(PASSAGE + reach - 1, -1, -1):
        order = order[np.argsort(by_column[column][order], kind="stable")]
        if column <= reach:
            whole = order[(left[order] <= column) & (left[order] + sizes[order] >= column + PASSAGE)]
            if len(whole):
                passage = lined[whole, column : column + PASSAGE]
                heads = np.concatenate(([0], np.flatnonzero((passage[1:] != passage[:-1]).any(axis=1)) + 1))
                counts = np.diff(np.concatenate((heads, [len(whole)])))
                least[whole, column] = np.repeat(np.minimum.reduceat(owner[whole], heads), counts)
    return [least[i, a : a + n - PASSAGE + 1] for i, (a, n) in enumerate(zip(left.tolist(), sizes.tolist()))]


def _place_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hashes of `_hashes` at a few places only."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate(([1], np.full(ANCHOR - 1, 0x100000001B3))).astype(np.uint64))[::-1]
        out = ((data[places[:, None] + np.arange(ANCHOR)].astype(np.uint64) + np.uint64(1)) * powers).sum(axis=1, dtype=np.uint64)
        out ^= out >> np.uint64(29)
        out *= _ODD
        return out ^ (out >> np.uint64(32))


def _strings(text: bytes, places: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
    """(string, offset, hash) around every shared anchor, cut to the document.

    A string covers the passages in which its anchor has the smallest hash.
    The first byte of a string says where its anchor is; the rest is text.
    """
    places = np.unique(places[places + ANCHOR <= len(text)]).astype(np.int64)
    hashes, reach = _place_hashes(np.frombuffer(text, np.uint8), places), _WINDOW - 1
    low, high = np.maximum(0, places - reach), np.minimum(places, len(text) - PASSAGE)
    for k in range(1, len(places)):
        close = places[k:] - places[:-k] <= reach
        if not close.any():
            break
        smaller = np.where(close & (hashes[:-k] < hashes[k:]), places[:-k] + 1, 0)
        low[k:] = np.maximum(low[k:], smaller)
        bound = np.where(close & (hashes[k:] < hashes[:-k]), places[k:] - _WINDOW, len(text))
        high[:-k] = np.minimum(high[:-k], bound)
    for p, a, b, h in zip(places.tolist(), low.tolist(), high.tolist(), hashes.tolist()):
        if a <= b:
            yield bytes([p - a]) + text[a : b + PASSAGE], a, h


def _anchor(piece: bytes) -> bytes:
    return piece[1 + piece[0] : 1 + piece[0] + ANCHOR]


def crowded_anchors(docs: DataFrame, limit: int, sample: int = _SAMPLE) -> set[int]:
    """Hashes of anchors with about `limit` different strings around them, or more.

    The count is an estimate from one block of text in `sample`.  It decides only
    how strings are compared, not what is found.
    """

    def look(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            seen = set()
            for text in part.column(0):
                text = text.as_py()
                for start in range(0, len(text), _BLOCK):
                    block = text[start : start + _BLOCK]
                    if zlib.crc32(block) % sample == 0 and len(places := anchors(block)[0]):
                        seen.update((anchor, zlib.crc32(piece)) for piece, _, anchor in _strings(block, places))
            if seen:
                found, pieces = zip(*seen)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64)), pa.array(pieces, pa.int64())], ["anchor", "piece"])

    strings = docs.select("text").mapInArrow(look, "anchor long, piece long").distinct()
    many = strings.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * sample >= limit)
    return {row.anchor % (1 << 64) for row in many.select("anchor").collect()}


def _single_passages(piece: bytes, low: int) -> Iterator[tuple[bytes, int]]:
    """The passages of a string, each as a string of its own with its offset."""
    for i in range(len(piece) - PASSAGE):
        yield bytes([piece[0] - i]) + piece[1 + i : 1 + i + PASSAGE], low + i


def whole_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, copies): hashes of the texts under an id that an earlier id holds too."""
    texts = saved(docs.select("doc_id", F.md5("text").alias("digest"), F.xxhash64("text").alias("check")), "passages")
    first = saved(texts.groupBy("digest").agg(F.min("doc_id").alias("first")), "passages")
    copied = texts.join(first, "digest").filter("doc_id > first")
    return saved(copied.groupBy("doc_id").agg(F.collect_set("check").alias("copies")), "passages")


def repeated_runs(docs: DataFrame, copies: DataFrame, groups: int, crowded: set[int]) -> DataFrame:
    """(doc_id, runs): starts of passages that an earlier document holds.

    `docs` has doc_id and text as bytes, `copies` is its `whole_copies`; those
    get no runs.  `crowded` are its `crowded_anchors`.  Each run carries the hash of its text,
    which tells rows that repeat a doc_id with another text apart.
    """
    checked = docs.join(copies, "doc_id", "left").select("doc_id", "text", F.xxhash64("text").alias("check"), "copies")
    marks = shared_anchors(checked, groups).groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    marked = docs.join(marks, "doc_id").select("doc_id", "text", F.xxhash64("text").alias("check"), "places")
    schema = "part long, piece binary, doc_id long, check long, low int, whole int"

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            seen: dict[bytes, int] = {}
            rows = []
            for doc_id, text, check, places in zip(*(part.column(i).to_pylist() for i in range(4))):
                for piece, low, anchor in _strings(text, np.frombuffer(b"".join(places), "<u4")):
                    single = anchor in crowded
                    for piece, low in _single_passages(piece, low) if single else ((piece, low),):
                        rows.append((piece, doc_id, check, low, zlib.crc32(piece) if single else anchor, int(single)))
                        if seen.setdefault(piece, doc_id) > doc_id:
                            seen[piece] = doc_id
            out, run = [], None
            for piece, doc_id, check, low, home, single in rows:
                if seen[piece] == doc_id:
                    out.append((home % groups, piece, doc_id, check, low, single))
                    continue
                end = low + len(piece) - PASSAGE  # a copy of an earlier string needs no comparison
                if run and run[:2] == [doc_id, check] and run[2] <= low <= run[3] + 1:
                    run[3] = max(run[3], end)
                else:
                    run = [doc_id, check, low, end]
                    out.append(run)
            out = [o if type(o) is tuple else (i % groups, None, *o[:3], o[3] - o[2]) for i, o in enumerate(out)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], _NAMES)

    def settle(rows: pa.Table) -> pa.Table:
        frame = rows.select(_NAMES[1:]).to_pandas()
        isna = frame["piece"].isna()
        found = list(frame.loc[isna, ["doc_id", "check", "low", "whole"]].itertuples(index=False, name=None))
        rest = frame[~isna]
        if len(rest):
            code, pieces = pd.factorize(rest["piece"])
            owner = rest["doc_id"].groupby(code).min().to_numpy()
            single = rest["whole"].groupby(code).max().tolist()
            anchor = pd.factorize(np.array([p if alone else _anchor(p) for p, alone in zip(pieces, single)], object))[0]
            at = np.flatnonzero(np.bincount(anchor)[anchor] > 1)  # only these can share part of a string
            least = dict(zip(at.tolist(), first_owners([pieces[i] for i in at], owner[at]) if len(at) else []))
            for c, doc_id, check, low, first in zip(code.tolist(), *(rest[n].tolist() for n in ("doc_id", "check", "low")), owner[code].tolist()):
                if first < doc_id:
                    found.append((doc_id, check, low, len(pieces[c]) - PASSAGE))
                elif c in least:
                    edges = np.flatnonzero(np.diff(least[c] < doc_id, prepend=False, append=False)).tolist()
                    found += [(doc_id, check, low + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
        columns = list(zip(*found)) or [[], [], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "check", "at", "n"), columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))})

    runs = marked.mapInArrow(cut, schema).groupBy("part").applyInArrow(settle, "doc_id long, check long, at int, n int")
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("check", "at", "n")).alias("runs"))


_NAMES = ["part", "piece", "doc_id", "check", "low", "whole"]
_TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]


def group_count(docs: DataFrame) -> int:
    """Groups for the anchors of `docs`, by size, so that long texts don't overfill them."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(64, -(-size // GROUP_BYTES))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """What is left of every row of `docs(doc_id long, text)` without earlier passages.

    Columns: doc_id, n_bytes, n_removed, n_spans and `kept`, the remaining bytes
    joined.  Each byte goes that lies in a 50-byte string which also starts in a
    document with a smaller id.  Null texts count as empty.  Rows without an id
    are neither searched nor cut; rows that repeat an id do not cut each other.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    known = texts.filter("doc_id is not null")
    groups = group_count(known)
    copies = whole_copies(known)
    # Both joins of the texts use one exchange: each has the plain texts on its left.
    gone = repeated_runs(known, copies, groups, crowded_anchors(known, CROWDED)).join(copies, "doc_id", "full")
    nameless = texts.filter("doc_id is null")
    joined = known.join(gone, "doc_id", "left").unionByName(nameless, allowMissingColumns=True).select(
        "doc_id", "text", F.xxhash64("text").alias("check"), "copies", "runs")

    def trim(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for doc_id, text, check, copies, found in zip(*(part.column(i).to_pylist() for i in range(5))):
                spans, kept, upto = 0, [], 0
                runs = sorted((r["at"], r["n"]) for r in found or () if r["check"] == check)
                if check in (copies or ()) and len(text) >= PASSAGE:
                    runs = [(0, len(text) - PASSAGE + 1)]
                for at, n in runs:
                    if at > upto or not spans:
                        spans += 1
                        kept.append(text[upto:at])
                    upto = max(upto, at + n + PASSAGE - 1)
                kept = b"".join([*kept, text[upto:]])
                out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(trim, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    found = keep_first_passages(table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
