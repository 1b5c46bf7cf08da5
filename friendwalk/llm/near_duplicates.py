"""Near-duplicate groups by SimHash, with unequal thresholds for groups of bits.

Two 64-bit fingerprints link when they differ in few bits. If the bits are
dealt into parts, and part i is allowed t_i differences with
``sum(t_i + 1) = distance + 1``, then two linked fingerprints are within t_i
in at least one part (the generalised pigeonhole principle). Bits that vary
together share a part, so that the parts' values spread out, and a dynamic
programme picks the thresholds with the fewest expected rows, estimated on a
bounded sample of fingerprints.

Probing puts every fingerprint into the buckets of its parts; only
fingerprints that meet another one in a bucket are candidates. Candidates
are verified exactly and without listing pairs: two fingerprints are within
two bits if and only if some value is within one bit of both. Such a value
has at most 65 fingerprints around it, so no group grows with the data, and
the work is in proportion to the number of different fingerprints, however
large a family of near copies is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendwalk.llm.texts import with_text_columns
from friendwalk.plans.components import connected_components
from friendwalk.session import materialize

BITS = 64


def simhash(text: str, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if set in over half of the hashes of the word shingles.

    ASCII letters count as lower case. A text with fewer words than a shingle
    is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``documents`` plus ``fingerprint`` (long) of each whole text."""
    def make():
        return lambda texts: [[simhash(t, shingle_words) for t in texts]]

    return with_text_columns(documents, "fingerprint long", make)


@dataclass(frozen=True)
class Part:
    """A group of bits and how many of them may differ; -1 leaves the part out."""

    bits: tuple[int, ...]
    threshold: int


def group_bits(sample: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Deal the 64 bits into equal parts so that bits which vary together share one."""
    if len(sample) < 2:
        return [tuple(map(int, x)) for x in np.array_split(np.arange(BITS), n_parts)]
    related = np.abs(np.nan_to_num(np.corrcoef(sample.T + np.zeros((BITS, 1)))))
    free, parts = set(range(BITS)), []
    for k in range(n_parts):
        size = BITS // n_parts + (k < BITS % n_parts)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < size:
            best = max(sorted(free), key=lambda b: related[b, part].sum())
            part.append(best)
            free.discard(best)
        parts.append(tuple(sorted(part)))
    return parts


def plan_parts(sample: np.ndarray, n_fingerprints: int, distance: int) -> list[Part]:
    """Parts and thresholds with the fewest expected rows for ``n_fingerprints``.

    ``sample`` holds different fingerprints as rows of 64 bits. For each number
    of parts a dynamic programme shares out ``distance + 1`` over the parts,
    where a threshold costs its probes, which are shuffled twice, and the
    candidates they are expected to find, each of which is verified with one
    row per possible meeting value. Sampled pairs that are close in all bits
    count for no part, as every choice finds them.
    """
    best: tuple[float, list[Part]] = (float("inf"), [])
    ones = sample.astype(np.int32)
    unlike = ones.sum(1)[:, None] + ones.sum(1)[None] - 2 * ones @ ones.T > 4 * distance + 4
    for n_parts in range(1, distance + 2):
        parts = group_bits(sample, n_parts)
        costs = []
        for bits in parts:
            packed = sample[:, bits].astype(np.int32)
            apart = packed.sum(1)[:, None] + packed.sum(1)[None] - 2 * packed @ packed.T
            near = [((apart <= t) & unlike).sum() / max(len(sample) * (len(sample) - 1), 1)
                    for t in range(distance + 1)]
            by_chance = [sum(comb(len(bits), k) for k in range(t + 1)) / 2**len(bits) for t in range(distance + 1)]
            found = [min(1.0, n_fingerprints * max(x, y)) for x, y in zip(near, by_chance)]
            costs.append([0.0] + [2 * sum(comb(len(bits), k) for k in range(t + 1)) + found[t] * (BITS + 1)
                                  for t in range(distance + 1)])
        # reached[s]: least cost of sharing out s, with the shares of the parts so far
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, shares) in reached.items():
                for share in range(distance + 2 - spent):
                    total = so_far + cost[share]
                    if total < step.get(spent + share, (float("inf"),))[0]:
                        step[spent + share] = (total, [*shares, share])
            reached = step
        total, shares = reached[distance + 1]
        if total < best[0]:
            best = (total, [Part(bits, share - 1) for bits, share in zip(parts, shares)])
    return best[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flipped(value: Column, bits: tuple[int, ...], flips: int) -> Column:
    """Array of ``value`` with every choice of at most ``flips`` of ``bits`` flipped; ``value`` itself first."""
    masks = [_signed(c) for k in range(flips + 1) for c in combinations(bits, k)]
    return F.array(*[value.bitwiseXOR(F.lit(m).cast("long")) for m in masks])


def probe(fingerprints: DataFrame, parts: list[Part]) -> DataFrame:
    """The fingerprints that come within a part's threshold of another one, each once."""
    buckets = None
    for k, part in enumerate(parts):
        if part.threshold < 0:
            continue
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(part.bits)).cast("long"))
        rows = fingerprints.select(
            "fingerprint", F.lit(k).alias("part"), F.posexplode(_flipped(value, part.bits, part.threshold)))
        rows = rows.select("fingerprint", "part", F.col("col").alias("value"), (F.col("pos") == 0).alias("own"))
        buckets = rows if buckets is None else buckets.unionByName(rows)
    shared = (buckets.groupBy("part", "value")
              .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.max("own").alias("own"))
              .where(F.col("own") & (F.col("a") < F.col("b"))).select("part", "value"))
    # The shared buckets grow with the table, so they are never broadcast.
    return buckets.join(shared.hint("merge"), ["part", "value"], "left_semi").select("fingerprint").distinct()


def verify(candidates: DataFrame, distance: int) -> DataFrame:
    """Links ``src, dst`` that connect all candidates within ``distance`` bits of each other, and no others.

    For an even distance, each candidate is listed under every value within
    half of it; those under one value are linked to the smallest. For an odd
    distance, one bit is left out in turn.
    """
    rest = F.col("fingerprint")
    rows = candidates
    if distance % 2:
        rows = rows.withColumn("without", F.explode(F.array(*map(F.lit, range(BITS)))))
        one = F.expr("shiftleft(1L, without)")
        rest = rest.bitwiseAND(F.bitwise_not(one))
        rows = rows.withColumn("rest", rest)
        rest = F.col("rest")
    else:
        rows = rows.withColumn("without", F.lit(-1))
    rows = rows.select("fingerprint", "without", F.explode(_flipped(rest, tuple(range(BITS)), distance // 2)).alias("at"))
    around = Window.partitionBy("without", "at")
    return (rows.withColumn("dst", F.min("fingerprint").over(around))
            .where(F.col("dst") < F.col("fingerprint"))
            .select(F.col("fingerprint").alias("src"), "dst").distinct())


def near_duplicate_groups(documents: DataFrame, work_path: str, *, shingle_words: int = 3, max_distance: int = 2,
                          sample_size: int = 2_000, planned_size: int = 100_000_000) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, root`` per row of ``documents``.

    Documents whose fingerprints differ in at most ``max_distance`` bits (0 to
    3) link; ``component_id`` is the smallest doc_id reachable over links.
    The parts are chosen for at least ``planned_size`` fingerprints, so that the
    work per document is the same for smaller tables.
    Equal fingerprints always link, also those of texts without words. Rows
    with a null doc_id get the smallest other id of their component, or null;
    ``root``, a fingerprint of the component, names it in any case.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = materialize(with_simhash(hashed, shingle_words).select("doc_id", "text_hash", "fingerprint"),
                         f"{work_path}/fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{work_path}/classes")
    rows = classes.orderBy(F.xxhash64("fingerprint")).limit(sample_size).select("fingerprint").collect()
    sample = np.array([r[0] for r in rows], "<i8").view(np.uint8).reshape(-1, 8)
    parts = plan_parts(np.unpackbits(sample, axis=1, bitorder="little"), max(classes.count(), planned_size),
                       max_distance)
    links = verify(probe(classes.select("fingerprint"), parts), max_distance)
    groups = connected_components(materialize(links, f"{work_path}/links"), f"{work_path}/components")
    roots = (classes.join(groups, classes["fingerprint"] == groups["id"], "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def keep_one_of_each_group(documents: DataFrame, work_path: str, **options) -> DataFrame:
    """``documents`` with one row of every near-duplicate group: that with the smallest doc_id.

    A null doc_id comes last, and of several texts under one doc_id the one
    with the smallest hash is kept. Exactly repeated rows become one. Takes the
    options of ``near_duplicate_groups``.
    """
    row = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_hash").alias("_hash")]
    order = F.struct(F.col("doc_id").isNull(), *row)
    first = (near_duplicate_groups(documents, work_path, **options)
             .groupBy("root").agg(F.min(order).alias("first")).select("first._id", "first._hash"))
    keyed = documents.select(F.struct("*").alias("row"), row[0], F.xxhash64("text").alias("_hash"))
    return keyed.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")
