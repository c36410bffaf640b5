"""Byte-level BPE: same ids as the reference encoder, exact round trip."""

import hashlib

import pytest
import tiktoken

from vitrina.llm import bpe

# Made-up texts: nulls, long runs, odd white space, special-token spellings, rare scripts.
TEXTS = [None, "", " ", "The cats' toys aren't here.", "a" * 4000, "  \n\n\tx  ", "<|endoftext|>", "ñandú 日本語 🙂▁ ",
         "\x00\x01�", "12345 67,8!!", "word " * 3000, "the same", "the same"]


@pytest.fixture(scope="module")
def coder():
    return bpe.open_coder()


def test_ids_equal_another_encoder_and_decode_to_the_text(coder):
    ranks = {piece: rank for rank, piece in enumerate(coder.vocabulary)}
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS:
        ids = coder.encode(text)
        assert ids == other.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_digests_and_columns_in_spark(spark, coder):
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int")
    found = {r.doc_id: r for r in bpe.token_digests(docs, coder).collect()}
    for doc_id, text, *_ in rows:
        ids = coder.encode(text)
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    both = bpe.decode_documents(bpe.encode_documents(docs, coder), coder).select("row.text", "decoded").collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in both)
    assert bpe.token_digests(docs.limit(0), coder).count() == 0
