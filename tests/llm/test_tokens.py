"""Tokenization, token counts and packing against the public tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendwalk.llm import byte_pairs, packing, token_counts
from friendwalk.llm.texts import read_documents
from tests.conftest import tables
from tests.llm.rows import odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name):
    return os.path.join(FOLDER, name)


@pytest.fixture(params=["odd rows", "documents"])
def documents(spark, request):
    return odd_documents(spark) if request.param == "odd rows" else read_documents(spark, tables("sf0.001"))


def test_byte_pairs_match_the_library_and_decode(documents):
    path = file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.encode_and_decode(documents, path).collect():
        text = row["text"] or ""
        ids = np.array(library.encode_ordinary(text), "<u4").tobytes()
        assert row["n_tokens"] == len(ids) // 4, text[:80]
        assert row["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_decoded_text_equals_the_original(spark):
    path = file("byte_bpe_multi_50k.tiktoken")
    rows = odd_documents(spark).where("text is not null").withColumnRenamed("text", "original")
    encoded = byte_pairs.with_token_ids(rows.withColumn("text", rows["original"]), path).drop("text")
    assert all(r["text"] == r["original"] for r in byte_pairs.with_decoded_text(encoded, path).collect())


def test_parts_of_texts_decode_from_their_slices(spark):
    path = file("byte_bpe_multi_50k.tiktoken")
    rows = odd_documents(spark).withColumn("original", F.coalesce("text", F.lit("")))
    encoded = byte_pairs.with_token_ids(rows, path)
    places = F.array(*[F.struct(F.floor(F.rand(k) * (F.length("original") + 3) - 1).alias("a"),
                                F.floor(F.rand(k + 50) * 40 - 2).alias("n")) for k in range(20)])
    asked = (encoded.select("*", F.explode(places).alias("at")).select("*", "at.a", (F.col("at.a") + F.col("at.n")).alias("b"))
             .unionByName(encoded.select("*", F.lit(0).alias("a"), F.length("original").alias("b")), True)
             .unionByName(encoded.select("*", F.lit(0).alias("a"), F.lit(None).cast("long").alias("b")), True))
    found = byte_pairs.with_decoded_part(asked, path, F.col("a"), F.col("b")).select("original", "a", "b", "part").collect()
    assert len(found) == 22 * rows.count()
    for text, a, b, part in found:
        assert part == (None if b is None else text[max(a, 0):max(b, 0)]), (text[:80], a, b)


def test_token_counts_match_the_library(documents):
    path = file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(documents, path, max_tokens=100).collect():
        text = row["text"] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()), expected, expected > 100), text[:80]


def test_packed_pieces_cover_every_document_once(spark, documents, workdir):
    path = file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    documents = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(documents, path, workdir, lane_tokens=20_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    rows = documents.collect()
    assert set(by_doc) == {r["doc_id"] for r in rows}
    for r in rows:
        ids = np.array(library.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        own = sorted(by_doc[r["doc_id"]], key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == ids, (r["text"] or "")[:80]
        assert [p["start"] for p in own] == list(np.cumsum([0] + [len(p["ids"]) // 4 for p in own])[:-1])
        assert {p["doc_tokens"] for p in own} == {len(ids) // 4}
    lengths = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([len(p["ids"]) // 4 for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    lanes = {k >> 32 for k in by_sequence}
    assert max(lengths) <= 2048 and sum(n < 2048 for n in lengths) <= len(lanes)


def test_windows_follow_the_target_mixture():
    from collections import deque

    queues = {s: deque((f"{s}{k}", np.zeros(700, "<u4"), 0) for k in range(300)) for s in "abc"}
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    served = dict.fromkeys(shares, 0)
    for _, source, _, ids, _, number, _ in packing.fill_windows(queues, shares, {"c": 900.0}, 2048, 512):
        if number < 100:
            served[source] += len(ids) // 4
    total = sum(served.values())
    # The queue that starts in credit is served that much more; all others follow their share.
    assert all(abs(served[s] - shares[s] * total) < 900 + 2 * 512 for s in shares)
    assert served["c"] > shares["c"] * total


def test_empty_tables(spark, workdir):
    none = odd_documents(spark).limit(0)
    assert byte_pairs.encode_and_decode(none, file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(none, file("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(none, file("byte_bpe_50k.json"), workdir).count() == 0


@pytest.mark.parametrize("block", [3, 4096])
def test_credit_carries_over_all_earlier_lanes(spark, block):
    rng = np.random.default_rng(1)
    counts = {(lane, source): int(rng.integers(1, 90)) for lane in range(20) for source in "abc" if rng.random() < 0.7}
    lanes = spark.createDataFrame([(*k, n) for k, n in counts.items()], "lane int, source string, n long")
    shares = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = packing.with_carried_credit(lanes, spark.createDataFrame(list(shares.items()), "source string, share double"),
                                       block).collect()
    assert len(rows) == len(counts)
    for row in rows:
        earlier = [(source, n) for (lane, source), n in counts.items() if lane < row["lane"]]
        owed = shares[row["source"]] * sum(n for _, n in earlier) - sum(n for s, n in earlier if s == row["source"])
        assert row["credit"] == pytest.approx(owed)
