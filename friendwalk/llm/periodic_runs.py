"""Stretches of a text in which the same few words repeat over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) and at least four periods and six words long, that no neighbouring
word extends. Runs are found by seed and extend on diagonals, where diagonal
q pairs every word with the one q further on:

* In a run of period q, at least ``max(5, 3 q)`` pairs in a row are equal. So
  for periods from Q to 2 Q, every run shares a seed of that many words with
  itself, one period on (``seed_length``).
* A seed is as long as a period or longer, so inside a run its next occurrence
  is exactly one period away. It is enough to pair each occurrence with the
  next one, and a word that fills a whole text gives no more pairs than others.
* A table keeps how far each diagonal is covered, so that the many seeds of
  one run lead to one extension.

Seeds are compared by exact names, not hashes: the name of a stretch of 2 k
words is the number of its pair of k-word names. What occurs once in its text
gets no name and is not looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.llm.texts import with_text_columns

LEAST_PERIODS, LEAST_WORDS = 4, 6
BATCH_WORDS = 500_000  # texts are searched together up to so many words
RUNS = "array<struct<start:long,length:long,period:long>>"


def seed_length(shortest: int) -> int:
    """Equal pairs in a row that a run has on its diagonal at least, for periods from ``shortest`` to twice that."""
    return max(LEAST_WORDS - shortest if shortest == 1 else LEAST_WORDS, (LEAST_PERIODS - 1) * shortest)


def repeated_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each distinct pair that occurs more than once; -1 for the others and those with a -1."""
    names = np.full(len(first), -1)
    alive = np.flatnonzero((first >= 0) & (second >= 0))
    if len(alive):
        _, inverse, counts = np.unique(first[alive] * (second.max() + 1) + second[alive], return_inverse=True, return_counts=True)
        names[alive] = np.where(counts[inverse] > 1, inverse, -1)
    return names


def shifted(names: np.ndarray, by: int) -> np.ndarray:
    """The names ``by`` places further on; -1 beyond the end."""
    return np.concatenate([names[by:], np.full(min(by, len(names)), -1)])


def equal_from(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words in a row from ``at``, going by ``step`` (1 or -1), equal the ones ``lag`` further on."""
    count, block = 0, 64
    while True:
        low, high = (at, min(at + block, len(words) - lag)) if step > 0 else (max(at - block + 1, 0), at + 1)
        if low >= high:
            return count
        differs = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differs):
            return count + int(differs[0] if step > 0 else high - low - 1 - differs[-1])
        count, at, block = count + high - low, at + step * (high - low), block * 2


def find_runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers.

    Different texts in the array must not share a number; ``longest`` is the
    number of words of the longest one.
    """
    names, width, shortest = repeated_names(words, np.zeros_like(words)), 1, 1
    while LEAST_PERIODS * shortest <= longest and longest >= LEAST_WORDS:
        length = seed_length(shortest)
        while 2 * width <= length:
            names, width = repeated_names(names, shifted(names, width)), 2 * width
        seeds = repeated_names(names, shifted(names, length - width))
        places = np.flatnonzero(seeds >= 0)
        if not len(places):
            return
        places = places[np.argsort(seeds[places], kind="stable")]
        here, following = places[:-1], places[1:]
        lags = following - here
        paired = (seeds[here] == seeds[following]) & (lags >= shortest) & (lags < 2 * shortest)
        here, lags = here[paired], lags[paired]
        order = np.lexsort((here, lags))
        here, lags = here[order], lags[order]
        # A seed one word after another on its diagonal lies in the same extension.
        heads = np.append(True, (np.diff(here) != 1) | (np.diff(lags) != 0))[:len(here)]
        covered: dict[int, int] = {}  # by lag: end of the last extension
        for at, lag in zip(here[heads].tolist(), lags[heads].tolist()):
            if at < covered.get(lag, 0):
                continue
            start = at - equal_from(words, at - 1, lag, -1)
            end = at + equal_from(words, at, lag, 1)
            covered[lag] = end
            if end - start + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                yield start, end - start + lag, lag
        shortest *= 2


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text (a list of words), by start and period."""
    counts = np.array([len(t) for t in texts])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if counts.sum():
        codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        text_of, firsts = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
        own = codes + text_of * (codes.max() + 1)  # so that texts share no number
        for start, length, period in find_runs(own, int(counts.max())):
            text = text_of[start]
            found[text].append((int(start - firsts[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept)]).decode("utf-8", "replace")


def with_periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` plus ``runs`` (start, length, period in words, by start) and ``collapsed_text``.

    Words are what lies between ASCII white space. A null or empty text has
    no runs and an empty ``collapsed_text``. All rows stay, repeated ones too,
    and every row is looked at by itself. Existing columns of these names are
    replaced.
    """
    def make():
        def compute(texts: list[str]) -> list:
            runs, collapsed, group, n_words = [], [], [], 0
            for k, text in enumerate(texts):
                group.append(text.encode("utf-8", "surrogatepass").split())
                n_words += len(group[-1])
                if n_words >= BATCH_WORDS or k == len(texts) - 1:
                    found = _search(group)
                    runs += [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found]
                    collapsed += [collapse(w, r) for w, r in zip(group, found)]
                    group, n_words = [], 0
            return [runs, collapsed]
        return compute

    return with_text_columns(documents, f"runs {RUNS}, collapsed_text string", make)


def most_repeated(runs):
    """The run with the most periods, compared exactly; among equals the first by start, then by period. Null without runs."""
    def better(best, run):
        # Lengths are word counts, so the products stay far below 64 bits.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
