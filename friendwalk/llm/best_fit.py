"""Best-fit decreasing packing of whole documents into sequences of fixed length.

Pieces go to sequences from the longest to the shortest, each into the open
sequence with the least room that still takes it. Pieces of one length are
alike, and so are sequences filled alike, so the plan is made over counts:
how many pieces there are of each length, and how many open sequences of each
room. A segment tree over the rooms finds the tightest one in logarithmic
time. The plan is the same as for one piece at a time, and its size depends on
the sequence length alone.

Documents then find their places in parallel: pieces of a length are numbered
by lane (the task that encoded them) and place in the lane.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendwalk.llm.texts import sliced
from friendwalk.llm.word_tokens import id_kind, word_encoder
from friendwalk.session import materialize

PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, lane int, place long"
RUNS = "length int, first long, per_sequence long, sequence long, offset long"


class OpenRooms:
    """Segment tree over rooms 0 to ``size``: which of them some open sequence has."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open room of at least ``least``."""
        node = self.leaves + least
        while not self.any[node]:
            while node % 2:  # a right child: what follows it lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``, by best-fit decreasing.

    Each row ``(length, first, per_sequence, sequence, offset)`` says that the
    pieces of this length from number ``first`` on go to the sequences from
    ``sequence`` on, ``per_sequence`` to each, end to end from ``offset``.
    """
    rooms, rows, used = OpenRooms(size), [], 0
    groups: dict[int, deque] = defaultdict(deque)  # by room: (first sequence, number of sequences)

    def add(room: int, first: int, number: int) -> None:
        if number and room:
            groups[room].append((first, number))
            rooms.set(room, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, each = size, size // length
                sequence, number = used, -(-left // each)
                used += number
            else:
                each = room // length
                sequence, number = groups[room].popleft()
                if not groups[room]:
                    rooms.set(room, False)
            full = min(number, left // each)
            rest = left - full * each if full < number else 0
            rows.append((length, first, each, sequence, size - room))
            add(room - each * length, sequence, full)
            if rest:
                add(room - rest * length, sequence + full, 1)
            add(room, sequence + full + bool(rest), number - full - bool(rest))
            first, left = first + full * each + rest, left - full * each - rest
    return rows


def encode_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Documents as ids, closed by ``end_id`` and cut only where longer than ``size``; ``PIECES`` with a number per length."""
    kind = id_kind(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lane, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end, width = np.array([end_id], kind).tobytes(), np.dtype(kind).itemsize
        for batch in sliced(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), size * width)):
                    part = ids[at:at + size * width]
                    length = len(part) // width
                    checksum = zlib.crc32(np.frombuffer(part, kind).astype("<u4").tobytes())
                    rows.append((doc_id, piece, at // width, length, part, checksum, lane, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack_best_fit(documents: DataFrame, tokenizer: str, work_path: str, *, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of every document lies: ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the path of a lower-casing word tokenizer's ``.json`` file;
    ``ids`` are little-endian numbers of its ``id_kind``, and ``ids_crc32`` is the
    checksum of the same ids as 32-bit numbers. Only documents longer
    than ``size`` tokens are cut. A null or empty text is one closing token.
    Rows with equal or null ids are documents of their own; other columns are
    not read. An empty table gives no piece.
    """
    pieces = materialize(encode_pieces(documents, tokenizer, size, end_id), f"{work_path}/pieces")
    lanes = materialize(pieces.groupBy("length", "lane").agg(F.count(F.lit(1)).alias("n")), f"{work_path}/lanes")
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in lanes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = documents.sparkSession.createDataFrame(plan_sequences(counts, size), RUNS)
    plan = runs.groupBy("length").agg(F.array_sort(F.collect_list(F.struct(
        "first", "per_sequence", "sequence", "offset"))).alias("runs"))

    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.select("length", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place")
    placed = (pieces.join(starts, ["length", "lane"]).join(F.broadcast(plan), "length").withColumn("number", number)
              .withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("number")), -1)))
    within = F.col("number") - F.col("run.first")
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
        (F.col("run.sequence") + F.floor(within / F.col("run.per_sequence"))).alias("sequence_id"),
        (F.col("run.offset") + within % F.col("run.per_sequence") * F.col("length")).alias("offset"))
