"""Periodic runs, collocations and best-fit packing against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from friendwalk.llm import best_fit, collocations, periodic_runs
from friendwalk.llm.texts import read_documents
from friendwalk.llm.token_counts import tokenizer_file
from friendwalk.llm.word_tokens import id_kind, word_encoder
from tests.conftest import tables
from tests.llm.rows import ODD_TEXTS, SCHEMA, odd_documents


def plain_runs(words):
    """Every (start, length, period), by looking at each lag."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            length = at - start + lag
            if at > start and length >= max(6, 4 * lag):
                found.setdefault((start, length), lag)
            at += at == start
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_text(rng):
    words = []
    while len(words) < rng.randrange(1, 200):
        unit = [rng.choice("abcde"[:rng.randrange(1, 6)]) for _ in range(rng.randrange(1, 14))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 100)]
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_runs_match_a_search_of_every_lag(spark):
    rng = random.Random(5)
    rows = [(k, periodic_text(rng), None, None, None) for k in range(1500)]
    documents = odd_documents(spark).unionByName(spark.createDataFrame(rows, SCHEMA)).withColumnRenamed("source", "runs")
    found, n = periodic_runs.with_periodic_runs(documents).collect(), 0
    assert len(found) == documents.count()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [(x["start"], x["length"], x["period"]) for x in r["runs"]]
        if len(words) < 5000:
            assert runs == plain_runs(words)
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        assert r["collapsed_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        n += len(runs)
    assert n > 1000


def test_most_repeated_run(spark):
    rows = [([(5, 8, 2), (9, 12, 3), (1, 6, 2)],), ([(0, 9, 2), (3, 10, 2), (7, 5, 1), (9, 5, 1)],), ([],)]
    found = spark.createDataFrame(rows, f"runs {periodic_runs.RUNS}").select(periodic_runs.most_repeated("runs").alias("r")).collect()
    assert [r["r"] and tuple(r["r"]) for r in found] == [(5, 8, 2), (3, 10, 2), None]


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[s:s + n] for p, a in chosen.items() for n in range(2, len(p)) for s in range(len(p) - n + 1)
                   if 100 * a >= 80 * chosen[p[s:s + n]]}
        scored = []
        for p, a in chosen.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in dropped:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("folder, least, top", [("sf0.001", 4, 50), ("odd", 3, 2000), (None, 2, 2000)])
def test_collocations_match_plain_counts(spark, workdir, monkeypatch, folder, least, top):
    monkeypatch.setattr(collocations, "FILTER_ROWS", 500)  # so that filters are handed on early
    documents = read_documents(spark, tables(folder)) if folder else odd_documents(spark)
    found = collocations.mine_collocations(documents, workdir, least=least, top=top).collect()
    expected = plain_collocations([(r["lang"], r["text"]) for r in documents.select("lang", "text").collect()], least, top)
    assert len(expected) > 20 and sorted(map(tuple, found)) == expected


def test_packed_phrases_are_restored():
    rng = np.random.default_rng(1)
    ids = [rng.integers(0, 1 << 64, 1000, np.uint64) for _ in range(5)]
    quotient = collocations.quotient_of(ids[0], ids[1:])
    assert (collocations.first_of(quotient, ids[0], ids[2:]) == ids[1]).all()


def plain_best_fit(lengths, size):
    """Room left in each sequence, placing one piece at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = size
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return sorted(rooms)


def test_plan_equals_placing_one_piece_at_a_time():
    for seed in range(200):
        rng = random.Random(seed)
        size = rng.choice([1, 7, 20, 64])
        counts, rooms = Counter(rng.randint(1, size) for _ in range(rng.randrange(150))), defaultdict(lambda: size)
        plan = best_fit.plan_sequences(counts, size)
        for length, n in sorted(counts.items(), reverse=True):
            for k in range(n):
                _, first, each, sequence, offset = [r for r in plan if r[0] == length and r[1] <= k][-1]
                at = sequence + (k - first) // each
                assert size - rooms[at] == offset + (k - first) % each * length
                rooms[at] -= length
        assert sorted(rooms.values()) == plain_best_fit(counts.elements(), size)


@pytest.mark.parametrize("folder, size", [("sf0.001", 2048), (None, 300)])
def test_best_fit_packing_keeps_every_token(spark, workdir, folder, size):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, kind = Tokenizer.from_file(path), id_kind(path)
    documents = read_documents(spark, tables(folder)) if folder else odd_documents(spark)
    pieces = best_fit.pack_best_fit(documents.repartition(5), path, workdir, size=size).collect()
    expected = Counter((r["doc_id"], k // size, tuple(ids[k:k + size])) for r in documents.collect()
                       for ids in [tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]]
                       for k in range(0, len(ids), size))
    assert Counter((p["doc_id"], p["piece"], tuple(np.frombuffer(p["ids"], kind).tolist())) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(np.frombuffer(p["ids"], kind).astype("<u4").tobytes())
        assert p["start"] == p["piece"] * size and p["length"] == len(p["ids"]) // np.dtype(kind).itemsize
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert sorted(size - sum(n for _, n in s) for s in sequences.values()) == plain_best_fit([p["length"] for p in pieces], size)


def test_new_operators_take_an_empty_table(spark, workdir):
    none = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.with_periodic_runs(none).count() == 0
    assert collocations.mine_collocations(none, f"{workdir}/phrases").count() == 0
    assert best_fit.pack_best_fit(none, tokenizer_file("word_bpe_49k.json"), f"{workdir}/packing").count() == 0


def test_word_ids_equal_the_tokenizers():
    rng = random.Random(2)
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, encode, kind = Tokenizer.from_file(path), word_encoder(path), id_kind(path)
    ranges = [(32, 127), (0xA0, 0x600), (0x600, 0xD7FF), (0xE000, 0x32000), (9, 33)]
    made = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(30)) for _ in range(5000)]
    for text in [t or "" for t in ODD_TEXTS] + made:
        assert np.frombuffer(encode(text), kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
