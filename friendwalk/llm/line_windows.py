"""Removal of passages that repeat an earlier one, by windows of sentences.

A line end closes a sentence, and so does a full stop, question or exclamation
mark before white space. A passage is three or more consecutive sentences with
20 words or more, one or two with 50 words or more, or three lines of any
length; it may start and end inside a line. The shortest such runs from and to
every sentence are hashed, and together they cover every longer one.

A window that occurs more than once in the whole table is kept where it occurs first, by
doc_id and sentence, and its sentences are removed everywhere else; overlapping
windows merge into one removed passage. The first occurrence of any sentence is
never removed, so no content is lost. White space after a sentence makes no
difference.

Sentences without a word (a character other than white space) belong to no
window and stay.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from friendwalk.llm.texts import sliced
from friendwalk.session import materialize

WINDOW = 3
LEAST_WORDS = 20  # so that short common sentences stay
LONG_WORDS = 50  # fewer sentences than a window are a passage if they hold so many words
MOST_COMMON = 100_000  # fewer windows than this can each hold more than this part of all occurrences
SENTENCE_END = re.compile(rb"""[.!?\n](?:(?<=\n)|["')\]]?[ \t\r]+\n?)""")


def sentences_of(text: str) -> list[bytes]:
    """The sentences of a text, each with the white space after it; joined they are the text."""
    data = text.encode("utf-8", "surrogatepass")
    return [data[a:b] for a, b in pairwise([0, *(m.end() for m in SENTENCE_END.finditer(data)), len(data)])]


def windows_of(words: list[int], lines: list[int]) -> list[tuple[int, int]]:
    """First sentence and end of each window, given the words of every sentence that has any and where lines start."""
    total, n = [0, *accumulate(words)], len(words)
    found = set()
    for k in range(n):
        if (end := max(k + WINDOW, bisect_left(total, total[k] + LEAST_WORDS))) <= n:
            found.add((k, end))
        if (start := min(k + 1 - WINDOW, bisect_right(total, total[k + 1] - LEAST_WORDS) - 1)) >= 0:
            found.add((start, k + 1))
        for end in range(k + 1, min(k + WINDOW, n + 1)):
            if total[end] - total[k] >= LONG_WORDS:
                found.add((k, end))
    found.update((a, b) for a, b in zip(lines, [*lines, n][WINDOW:]) if total[b] - total[a] < LEAST_WORDS)
    return sorted(found)


def window_hashes(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """First sentence of each window, its number of sentences, and 96 bits of its hash in two signed parts.

    Only sentences with a word count.
    """
    hashes, words, lines, new_line = [], [], [], True
    for sentence in sentences_of(text):
        if n := len(sentence.split()):
            if new_line:
                lines.append(len(words))
            words.append(n)
            hashes.append(xxhash.xxh3_128_digest(sentence.rstrip()))
            new_line = False
        new_line = new_line or sentence.endswith(b"\n")
    windows = windows_of(words, lines)
    joined = b"".join([xxhash.xxh3_128_digest(b"".join(hashes[a:b])) for a, b in windows])
    parts = np.frombuffer(joined, [("low", "<i8"), ("high", "<i4"), ("rest", "<i4")])
    return [a for a, _ in windows], [b - a for a, b in windows], parts["low"].tolist(), parts["high"].tolist()


def remove_sentences(text: str, windows: list[dict]) -> tuple[str, int]:
    """``text`` without the sentences of the given windows (``start, size``), and how many whole lines went."""
    gone = {k for w in windows for k in range(w["start"], w["start"] + w["size"])}
    lines, line, place, cut, n_removed = [], [], 0, False, 0
    sentences = sentences_of(text)
    for k, sentence in enumerate(sentences):
        used = bool(sentence.strip())
        if used and place in gone:
            cut = True
        else:
            line.append(sentence)
        place += used
        if sentence.endswith(b"\n") or k == len(sentences) - 1:
            kept = b"".join(line)
            if not cut:
                lines.append(kept.removesuffix(b"\n"))
            elif kept.strip():
                lines.append(kept.rstrip())
            else:
                n_removed += 1
            line, cut = [], False
    return b"\n".join(lines).decode("utf-8", "surrogatepass"), n_removed


def repeated_windows(documents: DataFrame, work_path: str) -> DataFrame:
    """``doc_id, text_crc, windows``: the windows that occur earlier in the table, per document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [window_hashes(t) for t in texts]
            counts = [len(f[0]) for f in found]
            crcs = [zlib.crc32(t.encode("utf-8", "surrogatepass")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(texts)), counts))),
                 pa.array(np.repeat(np.array(crcs, np.int64), counts)),
                 *(pa.array([x for f in found for x in f[k]], t)
                   for k, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.int32())))],
                names=["doc_id", "text_crc", "start", "size", "low", "high"])

    rows = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, text_crc long, start int, size int, low long, high int")
    # One number orders the places, so that the first place of a very common window is found where its rows are.
    place = (F.coalesce("doc_id", F.lit(-(1 << 63))).cast("decimal(20,0)") * F.lit(1 << 58).cast("decimal(18,0)")
             + (F.col("text_crc") % (1 << 27) * (1 << 31) + F.col("start")).cast("decimal(20,0)")).cast("decimal(38,0)")
    rows = materialize(rows, f"{work_path}/rows")
    window = ["low", "high"]
    first = materialize(rows.groupBy(*window).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1"), f"{work_path}/first")
    # Only repeated windows meet again: common ones by broadcast, so that no task gets all rows of one.
    is_common = F.col("n") * MOST_COMMON > rows.count()
    common = F.broadcast(first.where(is_common).drop("n"))
    others = rows.join(common, window, "left_anti").join(first.where(~is_common).drop("n"), window)
    later = rows.join(common, window).unionByName(others).where(place != F.col("first"))
    found = later.groupBy("doc_id", "text_crc").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    return materialize(found, f"{work_path}/windows")


def remove_repeated_passages(documents: DataFrame, work_path: str) -> DataFrame:
    """``documents`` with repeated passages removed from ``text``, plus ``n_removed_lines``.

    All rows stay; a text that repeats earlier ones throughout becomes empty.
    Null texts stay as they are, and so do those too short for a window. Exactly
    repeated rows count as one document. ``n_removed_lines`` counts the lines that
    went whole; an existing column of that name is replaced.
    """
    found = repeated_windows(documents, work_path).select(
        F.col("doc_id").alias("_id"), F.col("text_crc").alias("_crc"), F.col("windows").alias("_windows"))
    kept = [f for f in documents.schema.fields if f.name.lower() != "n_removed_lines"]
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    joined = (documents.join(found, documents["doc_id"].eqNullSafe(found["_id"]) & (crc == found["_crc"]), "left")
              .select(*[documents[f"`{f.name}`"] for f in kept], found["_windows"]))
    at = [f.name for f in kept].index("text")
    schema = T.StructType([*kept, T.StructField("n_removed_lines", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            windows = batch.column(len(kept)).to_pylist()
            texts, removed = batch.column(at).to_pylist(), [0] * len(windows)
            for k, found in enumerate(windows):
                if found:
                    texts[k], removed[k] = remove_sentences(texts[k], found)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names=schema.fieldNames())

    return joined.mapInArrow(run, schema)
