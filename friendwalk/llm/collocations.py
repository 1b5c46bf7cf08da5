"""Phrases whose words occur together far more often than apart, counted exactly.

Phrases are counted level by level, from single words to ``longest`` words. A
phrase can only be frequent if the two phrases it leaves without its last or
first word are, so each level counts what the one before left over. Tasks know
the frequent phrases of the level before from a bit set of fixed size, which
lets a few others pass but misses none.

Counts live in counting quotient filters. A phrase is packed as its words'
64-bit ids. An invertible step turns them into a quotient, which spreads evenly
and orders the filter, and a remainder, which holds the rest in full: the
phrase follows from both, so nothing is lost to collisions. Each task fills a
sorted filter of its own, and equal entries of all tasks are added up.

Word ids are hashes. They are checked over all words of the table: while two
words of one language share an id, all ids are drawn anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendwalk.llm.texts import sliced
from friendwalk.session import materialize

BREAK = b"\xff"  # no byte of UTF-8; stands for what ends a piece of text
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_PIECES = bytes.maketrans(PIECE_ENDS + bytes(range(65, 91)), BREAK * len(PIECE_ENDS) + bytes(range(97, 123)))
SET_BITS = 26  # the bit set of frequent phrases has 2 ** 26 bits, 8 MB
FILTER_ROWS = 500_000  # entries that a task's filter holds before it is handed on
FREQUENT = "lang string, phrase binary, n long"


def pieces_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, with a ``BREAK`` where a piece ends."""
    return [*text.encode("utf-8", "replace").translate(TO_PIECES).replace(BREAK, b" \xff ").split(), BREAK]


def _mixed(ids: np.ndarray) -> np.ndarray:
    ids = (ids ^ (ids >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ids ^ (ids >> np.uint64(29))


def _offset(lang: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
    """What the quotient adds to the first word's id; it depends on the language and the other words."""
    return reduce(lambda total, ids: _mixed(total + ids), rest, _mixed(lang))


def quotient_of(lang: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
    return ids[0] + _offset(lang, ids[1:])


def first_of(quotient: np.ndarray, lang: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
    """The first word's id, from the quotient and the remainder."""
    return quotient - _offset(lang, rest)


def lang_ids(langs: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)


class QuotientFilter:
    """Counts of phrases, sorted by quotient. ``rows``: quotient, language id, the other words' ids, count."""

    def __init__(self, width: int):
        self.rows = np.zeros((width + 2, 0), np.uint64)
        self.pending: list[np.ndarray] = []

    def add(self, columns: list[np.ndarray]) -> None:
        self.pending.append(np.stack([*columns, np.ones(len(columns[0]), np.uint64)]))
        if sum(p.shape[1] for p in self.pending) > FILTER_ROWS:
            self.merge()

    def merge(self) -> None:
        """Sort what is new into the filter and add up equal entries."""
        rows = np.concatenate([self.rows, *self.pending], axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        new = np.append(True, (rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))[:rows.shape[1]]
        first = np.flatnonzero(new)
        self.rows = rows[:, first]
        if len(first):
            self.rows[-1] = np.add.reduceat(rows[-1], first)
        self.pending = []


def _tokens(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, list[str]]:
    """Distinct tokens of a batch (``lang, text``), then token number and language number per token, and the languages."""
    texts = [pieces_of(t or "") for t in batch.column(1).to_pylist()]
    langs = [x if x is not None else "und" for x in batch.column(0).to_pylist()]
    names = sorted(set(langs))
    number = {x: k for k, x in enumerate(names)}
    coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    return (coded.dictionary, coded.indices.to_numpy(),
            np.repeat(np.array([number[x] for x in langs], np.int64), [len(t) for t in texts]), names)


def _ids(words: pa.Array, seed: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)


def count_words(documents: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, n`` for every distinct word of a language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words, codes, lang, names = _tokens(batch)
            keys, counts = np.unique(lang * len(words) + codes, return_counts=True)
            word = keys % max(len(words), 1)
            used = np.array([w != BREAK for w in words.to_pylist()], bool)[word]
            word, lang, counts = word[used], keys[used] // max(len(words), 1), counts[used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(lang)), words.take(pa.array(word)).cast(pa.string()),
                 pa.array(_ids(words, seed)[word].view(np.int64)), pa.array(counts, pa.int64())],
                names=["lang", "word", "id", "n"])

    return (documents.select("lang", "text").mapInArrow(run, "lang string, word string, id long, n long")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def _places(quotient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a phrase in the bit set."""
    mask = np.uint64((1 << SET_BITS) - 1)
    return quotient & mask, (quotient >> np.uint64(32)) & mask


def bit_set(frequent: DataFrame) -> np.ndarray:
    """The frequent phrases of one level as a bit set; at most ``2 ** SET_BITS`` bits reach the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u8").astype(np.uint64).reshape(batch.num_rows, -1)
                places = np.concatenate(_places(quotient_of(lang_ids(batch.column(0).to_pylist()), list(ids.T))))
                yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64))], names=["place"])

    words = (frequent.select("lang", "phrase").mapInArrow(run, "place long")
             .groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
             .toArrow())
    found = np.zeros(1 << (SET_BITS - 6), np.int64)
    found[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return found.view(np.uint64)


def count_phrases(documents: DataFrame, width: int, seed: int, frequent: list) -> DataFrame:
    """``lang, phrase, n`` for phrases of ``width`` words; ``frequent`` has the broadcast bit sets of all shorter widths."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, langs = QuotientFilter(width), {}
        sets = [f.value for f in frequent]

        def entries() -> Iterator[pa.RecordBatch]:
            for at in range(0, counted.rows.shape[1], 100_000):
                quotient, lang, *rest, n = counted.rows[:, at:at + 100_000]
                phrase = np.stack([first_of(quotient, lang, rest), *rest], axis=1).astype(">u8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[x] for x in lang.tolist()], pa.string()),
                     pa.array([phrase[k:k + 8 * width] for k in range(0, len(phrase), 8 * width)], pa.binary()),
                     pa.array(n.astype(np.int64))], names=["lang", "phrase", "n"])

        for batch in sliced(batches):
            words, codes, lang, names = _tokens(batch)
            hashed = lang_ids(names)
            langs.update(zip(hashed.tolist(), names))
            ids, lang = _ids(words, seed)[codes], hashed[lang]
            is_break = np.array([w == BREAK for w in words.to_pylist()], bool)[codes]
            starts = np.flatnonzero(~is_break)
            for size, bits in enumerate(sets, 1):
                # A phrase one word longer needs a frequent one here and at the next word.
                one, two = _places(quotient_of(lang[starts], [ids[starts + k] for k in range(size)]))
                known = [(bits[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) for p in (one, two)]
                starts = starts[(known[0] & known[1]).astype(bool)]
                starts = starts[:-1][np.diff(starts) == 1]
            if len(starts):
                phrase = [ids[starts + k] for k in range(width)]
                counted.add([quotient_of(lang[starts], phrase), lang[starts], *phrase[1:]])
            if counted.rows.shape[1] > FILTER_ROWS:
                yield from entries()
                counted = QuotientFilter(width)
        counted.merge()
        yield from entries()

    return documents.select("lang", "text").mapInArrow(run, FREQUENT).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def score_phrases(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of frequent phrases of two or more words, without those inside an equally common longer one.

    The score is 2,000,000 times the phrase's count a over the counts l and r
    of the two parts at its weakest cut, rounded down. A phrase goes if a
    longer one that holds it is at least 0.8 times as frequent.
    """
    size = F.floor(F.octet_length("phrase") / 8).cast("int")
    phrases = frequent.withColumn("size", size).where("size > 1")
    part = frequent.select(F.col("lang"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = phrases.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left = cuts.withColumn("part", F.expr("substring(phrase, 1, 8 * k)")).join(part, ["lang", "part"]).withColumnRenamed("part_n", "l")
    both = (left.drop("part").withColumn("part", F.expr("substring(phrase, 8 * k + 1)")).join(part, ["lang", "part"])
            .withColumnRenamed("part_n", "r"))
    score = F.expr("(cast(n as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = both.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = phrases.where("size > 2").select("lang", "n", "phrase", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inside = inside.select("lang", "n", "phrase", "k", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("k"))).alias("at"))
    longer = inside.groupBy("lang", F.expr("substring(phrase, 8 * at + 1, 8 * k)").alias("phrase")).agg(F.max("n").alias("longer"))
    covered = F.expr("cast(longer as decimal(20, 0)) * 100 >= cast(n as decimal(20, 0)) * 80")
    return (weakest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)
            .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))


def mine_collocations(documents: DataFrame, work_path: str, *, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score`` (see ``score_phrases``).

    Phrases have 2 to ``longest`` words and occur at least ``least`` times
    within pieces of text, which end at punctuation and line ends. ``n`` is the
    number of words in the language. Equal scores are ranked by count, then by
    phrase. A null language is ``und``; null and empty texts have no words,
    repeated rows count each time, and an empty table gives no phrase.
    """
    spark, seed = documents.sparkSession, 0
    while True:
        words = materialize(count_words(documents, seed), f"{work_path}/words-{seed}")
        if words.groupBy("lang", "id").count().where("count > 1").isEmpty():
            break
        seed += 1
    known = words.where(F.col("n") >= least)
    levels = [materialize(known.select("lang", F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("phrase"), "n"), f"{work_path}/level-1")]
    sets = []
    for width in range(2, longest + 1):
        sets.append(spark.sparkContext.broadcast(bit_set(levels[-1])))
        counted = count_phrases(documents, width, seed, sets).where(F.col("n") >= least)
        levels.append(materialize(counted, f"{work_path}/level-{width}"))
    scored = score_phrases(reduce(DataFrame.unionByName, levels))

    # Those that may be among the first, ties included, get their words back.
    order = [F.desc("score"), F.desc("a")]
    first = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank")
    first = materialize(first, f"{work_path}/first")
    spelled = (first.select("lang", "phrase", F.posexplode(F.expr(
                   "transform(sequence(1, octet_length(phrase), 8), k -> substring(phrase, cast(k as int), 8))")).alias("at", "word_id"))
               .join(known.select("lang", "word", F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("word_id")), ["lang", "word_id"])
               .groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", "phrase", F.array_join("words.word", " ").alias("text")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = (first.join(spelled, ["lang", "phrase"])
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text"))).where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
