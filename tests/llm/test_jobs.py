"""Every column that the document jobs return, against plain Python, on whole tables with and without odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from friendwalk.llm import jobs
from friendwalk.llm.byte_pairs import load_ranks
from friendwalk.llm.packing import BYTE_PATTERN
from friendwalk.llm.texts import read_documents
from friendwalk.llm.token_counts import tokenizer_file
from tests.conftest import tables
from tests.llm.test_personal_data import PLAIN, plain_spans


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    """A folder of tables, and its documents' texts by id (null as empty)."""
    rows = read_documents(spark, tables(request.param)).select("doc_id", "text").collect()
    return tables(request.param), {r["doc_id"]: r["text"] or "" for r in rows}


def found(job, spark, folder, texts):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r.asDict() for r in rows}


def little_endian(ids):
    return b"".join(k.to_bytes(4, "little") for k in ids)


def test_personal_data_counts(spark, case):
    folder, texts = case
    total = 0
    for doc_id, r in found(jobs.personal_data_spans, spark, folder, texts).items():
        spans = sorted(plain_spans(texts[doc_id]))
        counts = Counter(rank for _, rank, _ in spans)
        assert [r[f"n_{name}"] for name, _, _ in PLAIN] == [counts[k] for k in range(4)]
        written = ",".join(f"{PLAIN[k][0]}:{start}:{end}" for start, k, end in spans)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(r["spans"].split(","))
        total += len(spans)
    assert total > 5


def test_quality_rule_columns(spark, case):
    folder, texts = case
    for doc_id, r in found(jobs.quality_rules, spark, folder, texts).items():
        text = texts[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
            len(repeated), failed)
        assert not (failed and r["kept"])


def test_quality_class_columns(spark, case):
    folder, texts = case
    for doc_id, r in found(jobs.quality_classes, spark, folder, texts).items():
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)


def test_token_count_columns(spark, case):
    folder, texts = case
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, r in found(jobs.document_tokens, spark, folder, texts).items():
        n = len(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[doc_id].encode()), n, n > 2048)


def test_shard_columns(spark, case):
    folder, texts = case
    slots, sizes = defaultdict(list), Counter()
    for doc_id, r in found(jobs.document_shards, spark, folder, texts).items():
        data = texts[doc_id].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    largest = max(len(t.encode()) + 1 for t in texts.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_phrase_fingerprint_columns(spark, case):
    folder, texts = case
    order = sorted(texts)
    rows = found(jobs.phrase_fingerprints, spark, folder, texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, r = texts[doc_id], rows[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        if text == texts[following]:
            assert r["near_next"] == 1
    by_text = defaultdict(set)
    for d, r in rows.items():
        by_text[texts[d]].add(r["fingerprint"])
    assert all(len(p) == 1 for p in by_text.values())


def test_byte_pair_columns(spark, case):
    folder, texts = case
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=BYTE_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    for doc_id, r in found(jobs.byte_pair_round_trip, spark, folder, texts).items():
        ids = encoding.encode_ordinary(texts[doc_id])
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), hashlib.sha256(texts[doc_id].encode()).hexdigest())


def test_packed_sequence_columns(spark, case):
    folder, texts = case
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(parts, key=lambda r: r["start"]):
            part = ids[at:at + r["length"]]
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(little_endian(part)), len(ids))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_documents_without_repeats_columns(spark, case):
    folder, texts = case
    seen = set()
    rows = found(jobs.documents_without_repeats, spark, folder, texts)
    for doc_id in sorted(texts):
        left = Counter((rows[doc_id]["text"] or "").split())
        assert left <= Counter(texts[doc_id].split())
        # A copy of an earlier long text loses all of its whole passages.
        if texts[doc_id] in seen and len(texts[doc_id].split()) >= 50 and texts[doc_id].count("\n") > 3:
            assert sum(left.values()) < len(texts[doc_id].split()) / 2
        seen.add(texts[doc_id])
