"""Document fingerprints from locally consistent parsing.

A text is parsed into phrases, the phrases into longer ones, and so on. Where
a phrase ends depends only on a few neighbouring symbols: deterministic coin
tossing turns any row of symbols, of which no two neighbours are equal, into
labels below six, of which again no two neighbours are equal, and phrases
start at the labels' local maxima. A phrase is named by a hash of its
symbols. So a passage gets the same phrases and names wherever it stands,
save for a few at its edges. The fingerprint is a fixed-size sketch of the
names on the last level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.llm.texts import range_of, sliced

LEVELS = 3
SLOTS = 128
_TOGETHER = 1 << 16  # characters parsed at once
_BIT_NUMBERS = np.zeros(67, np.uint64)
_BIT_NUMBERS[[pow(2, k, 67) for k in range(64)]] = np.arange(64, dtype=np.uint64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six, different for neighbours, from symbols that differ from their neighbours.

    Each round keeps the number and value of the lowest bit in which a symbol
    differs from the one before it. ``first`` marks where a text starts.
    """
    for _ in range(4):
        before = np.empty_like(symbols)
        before[0], before[1:] = 0, symbols[:-1]
        before[first] = ~symbols[first]
        differs = symbols ^ before
        lowest = differs & (~differs + np.uint64(1))
        symbols = _BIT_NUMBERS[lowest % np.uint64(67)] * np.uint64(2) + ((symbols & lowest) != 0)
    return symbols


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases made of ``names``, and which of them start a text."""
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    names, first = names[starts], first[starts]
    repeated = lengths > 1
    names[repeated] = _mixed(names[repeated] + lengths[repeated] * np.uint64(0x9E3779B97F4A7C15))
    labels = _tossed(names, first).astype(np.int8)
    rises = np.ones(len(labels), bool)
    rises[1:] = labels[1:] > labels[:-1]
    falls = np.ones(len(labels), bool)
    falls[:-1] = (labels[:-1] > labels[1:]) | first[1:]
    starts = np.flatnonzero(first | (rises & falls))
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    return _mixed(np.add.reduceat(_mixed(names) * _PLACES[place & 63], starts)), first[starts]


def sketch_texts(texts: list[str]) -> np.ndarray:
    """One row of 128 numbers below 65,536 per text: the least name in each slot, 0 for a slot without names."""
    out = np.zeros((len(texts), SLOTS), np.uint16)
    filled = [k for k, t in enumerate(texts) if t]
    while filled:
        group, size = [], 0
        while filled and (not group or size + len(texts[filled[-1]]) <= _TOGETHER):
            group.append(filled.pop())
            size += len(texts[group[-1]])
        points = np.frombuffer("".join(texts[k] for k in group).encode("utf-32-le", "surrogatepass"), "<u4")
        names, first = points.astype(np.uint64), np.zeros(len(points), bool)
        first[np.cumsum([0] + [len(texts[k]) for k in group[:-1]])] = True
        for _ in range(LEVELS):
            names, first = parse_level(names, first)
        row = np.array(group)[np.cumsum(first) - 1]
        order = np.argsort(names)[::-1]  # the least name of a slot is written last
        least = names[order]
        out[row[order], (least % np.uint64(SLOTS)).astype(np.int64)] = (
            (least >> np.uint64(7)) % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of phrases that two rows of sketches have in common, 0 to 1; texts without phrases are alike."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, 2 * same / np.maximum(used + same, 1))


def as_hex(sketches: np.ndarray) -> list[str]:
    return [x.tobytes().hex() for x in sketches.astype(">u2")]


def with_next_text(documents: DataFrame, compute, fields: str, range_bytes: int = 256 << 20) -> DataFrame:
    """``doc_id`` and the ``fields`` that ``compute(texts, next_texts)`` gives for documents in id order.

    The document after the last is the first. Ids are cut into ranges at
    approximate quantiles, at least 1000 and one for every ``range_bytes`` of text; each range also gets a copy of the next range's
    first document, so every range is worked off by itself, as a stream of
    rows. Null texts are empty, null ids come first, and rows with the same id
    follow each other by text.
    """
    ids = F.coalesce("doc_id", F.lit(-(1 << 63)))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(1000, -(-size // range_bytes))
    low, cuts = documents.select(ids.alias("id")).agg(
        F.min("id"), F.percentile_approx("id", [k / n_ranges for k in range(1, n_ranges)], 10 * n_ranges)).first()
    firsts = sorted({low, *(cuts or [])} - {None})
    n = max(len(firsts), 1)
    table = F.from_json(F.lit(str(firsts)), "array<bigint>")
    placed = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), ids.alias("id"))
              .withColumn("range", range_of(F.col("id"), firsts, "bigint") - 1))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("ahead"))
    ahead = F.struct(((F.col("range") + n - 1) % n).cast("int").alias("range"), F.lit(True).alias("ahead"))
    rows = (placed.withColumn("at", F.explode(
        F.when(F.get(table, F.col("range")) == F.col("id"), F.array(own, ahead)).otherwise(F.array(own))))
        .select("doc_id", "text", "id", F.col("at.range").alias("range"), F.col("at.ahead").alias("ahead"))
        .repartition("range").sortWithinPartitions("range", "ahead", "id", "text")
        .select("doc_id", "text", "range", "ahead"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row whose next text has not come yet
        for batch in sliced(batches):
            ids_out, texts, following = [], [], []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[2] == row[2]:
                    ids_out.append(waiting[0])
                    texts.append(waiting[1])
                    following.append(row[1])
                waiting = None if row[3] else row
            if texts:
                yield pa.RecordBatch.from_arrays([pa.array(ids_out, pa.int64()), *compute(texts, following)],
                                                 names=names)

    schema = f"doc_id long, {fields}"
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.mapInArrow(run, schema)


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of a copy whose second half comes from the next document.

    Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next``. The last ``n_chars // 2`` characters of the copy
    are the next text's first ones, as many as it has.
    """
    def compute(texts: list[str], following: list[str]) -> list:
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
        # In id order the next text's sketch is mostly the next row of the batch.
        ends = [k for k in range(len(texts)) if k + 1 == len(texts) or texts[k + 1] is not following[k]]
        own, changed = sketch_texts(texts), sketch_texts(edited)
        after = np.concatenate([own[1:], own[-1:]])
        after[ends] = sketch_texts([following[k] for k in ends])
        return [pa.array([len(t) for t in texts], pa.int64()), pa.array(edited), pa.array(as_hex(own)),
                pa.array(as_hex(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after))]

    return with_next_text(documents, compute,
                          "n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                          "near_edited double, near_next double")
