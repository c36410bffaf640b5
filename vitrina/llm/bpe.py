"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is serialised straight from a rank file: every vocabulary entry
becomes a piece whose bytes are mapped to one character each, and whose score
is its negative rank, so pairs merge in rank order.  Nothing is normalised.
Texts are cut by the vocabulary's split pattern and each cut is encoded on its
own; ids are decoded by looking up their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character 0x100 + b, none of which is white space.
_FIRST = 0x100
_BYTE_CHARS = {b: _FIRST + b for b in range(256)}
_CACHE_PIECES = 500_000
# Encoded rows leave a task in batches of about this many ids.
_BATCH_IDS = 1 << 18
_BPE, _NORMAL, _UNKNOWN = 2, 1, 2


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(place: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-prefixed value."""
    if isinstance(value, int):
        return _number(place << 3) + _number(value)
    if isinstance(value, float):
        return _number(place << 3 | 5) + struct.pack("<f", value)
    return _number(place << 3 | 2) + _number(len(value)) + value


def serialised_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of `vocabulary`."""
    pieces = [
        _field(1, p.decode("latin-1").translate(_BYTE_CHARS).encode()) + _field(2, -float(rank)) + _field(3, _NORMAL)
        for rank, p in enumerate(vocabulary)
    ]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)
    trainer = _field(3, _BPE) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, normaliser)


class ByteBPE:
    """Encoder and decoder of one vocabulary; travels to tasks as its model bytes."""

    def __init__(self, vocabulary: list[bytes], pattern: str = PATTERN, model: bytes | None = None):
        self.vocabulary, self.pattern = vocabulary, pattern
        self.model = model or serialised_model(vocabulary)
        self._split = regex.compile(pattern).findall
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self._known: dict[str, list[int]] = {}

    def __reduce__(self):
        return ByteBPE, (self.vocabulary, self.pattern, self.model)

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text; none for a null or empty one."""
        cuts = self._split(text or "")
        fresh = [c for c in set(cuts) if c not in self._known]
        if fresh:
            if len(self._known) + len(fresh) > _CACHE_PIECES:
                self._known.clear()
                fresh = list(set(cuts))
            mapped = [c.encode().decode("latin-1").translate(_BYTE_CHARS) for c in fresh]
            self._known.update(zip(fresh, self._encoder.encode(mapped, num_threads=1)))
        return list(chain.from_iterable(map(self._known.__getitem__, cuts)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


def encode_documents(docs: DataFrame, coder: ByteBPE) -> DataFrame:
    """`docs` as `row`, with `ids array<int>` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.encode(t) for t in texts])

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), ids(docs["text"]).alias("ids"))


def decode_documents(encoded: DataFrame, coder: ByteBPE, ids: str = "ids") -> DataFrame:
    """`encoded` with `decoded`, the bytes that column `ids` stands for."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder)

    @F.pandas_udf("binary")
    def decoded(lists: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode([] if i is None else i) for i in lists])

    return encoded.withColumn("decoded", decoded(F.col(ids)))


def encode_checked(docs: DataFrame, coder: ByteBPE) -> DataFrame:
    """(doc_id, source, n_tokens, ids, intact) per row of `docs(doc_id, source, text)`.

    Each whole text is encoded once; `intact` tells whether its ids decode to
    its bytes again.  Null texts count as empty and have no ids.  Rows leave
    the task in small batches, so a batch of long texts takes little memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    schema = "doc_id long, source string, n_tokens int, ids array<int>, intact boolean"

    def packed(rows: pa.RecordBatch, ids: list[np.ndarray], intact: list[bool]) -> pa.RecordBatch:
        sizes = np.array([len(i) for i in ids], np.int32)
        lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()).astype(np.int32), np.concatenate(ids))
        columns = [rows.column(0), rows.column(1), pa.array(sizes), lists, pa.array(intact)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "n_tokens", "ids", "intact"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            start, ids, intact, held = 0, [], [], 0
            for i, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                found = coder.encode(text)
                intact.append(coder.decode(found) == text.encode())
                ids.append(np.array(found, np.int32))
                held += len(found)
                if held >= _BATCH_IDS or i == batch.num_rows - 1:
                    yield packed(batch.slice(start, len(ids)), ids, intact)
                    start, ids, intact, held = i + 1, [], [], 0

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(encode, schema)


def token_digests(docs: DataFrame, coder: ByteBPE) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of `docs(doc_id, text)`.

    The ids are hashed as decimals joined by commas, the decoded bytes as they
    are.  Ids stay inside the task, so only digests leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = shared.value
        decimals = [str(i) for i in range(len(coder.vocabulary))]
        for part in parts:
            rows = []
            for text in part["text"]:
                ids = coder.encode(text)
                listed = ",".join(map(decimals.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(digests, schema)


def open_coder(folder: str | None = None) -> ByteBPE:
    """The coder of the rank file in `folder`, by default in $TOKENIZER_DIR."""
    return ByteBPE(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and their decoding."""
    return token_digests(table(spark, base, "documents"), open_coder())
