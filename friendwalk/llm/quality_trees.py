"""Quality rules: hard rules first, then boosted trees over document statistics.

Every whole text is reduced to a row of statistics. Two fixed rules reject
very short texts and texts made mostly of repeated phrases. The rest is
judged by gradient-boosted trees, trained here on a bounded sample of
labelled documents and flattened into numpy node arrays, so a batch of
documents walks all trees at once. For chosen statistics the trees are
monotonic: more symbols, repeated lines or shouting can never raise a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendwalk.llm.texts import labelled_sample, with_text_columns

# Statistics of one text, and the direction in which each may move the score (0: either).
STATISTICS = {
    "n_words": 0, "mean_word": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "mark_share": 0, "digit_share": 0, "distinct_share": 0, "words_a_line": 0,
}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_MARKS = b"!?;:()[]{}=_/\\\"'~^@+"


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur twice or more, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(words) < 4:
        return 0, len(numbers)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 2_000_000:  # the product of three ids would overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum()), len(numbers)


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The five counts and the tree statistics of one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    size = max(len(data), 1)

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    word_chars = len(text) - count(_SPACES)
    symbols = count(_SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeats, distinct = repeated_words(words)
    per_word = 1 / max(n, 1)
    return [n, word_chars, symbols, dup_lines, repeats], [
        n, word_chars * per_word, symbols / size, dup_lines / max(len(lines), 1), repeats * per_word,
        count(_UPPER) / size, count(_MARKS) / size, count(_DIGITS) / size, distinct * per_word,
        n / max(len(lines), 1)]


@dataclass
class Trees:
    """Boosted trees as flat arrays: node k of tree t lies at ``roots[t] + k``; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            goes_left = rows[line, self.feature[at]] <= self.threshold[at]
            at = np.where(goes_left, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def train_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], *, n_trees: int = 60,
                depth: int = 4, rate: float = 0.2, bins: int = 48, ridge: float = 2.0) -> Trees:
    """Gradient boosting on the logistic loss over binned statistics, with monotonic constraints.

    A split on a constrained statistic is taken only if its two sides keep the
    wanted order, and the midpoint then bounds all leaves below either side.
    With one label, or no rows, the score is constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1) if len(rows) else rows
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, margin = [], np.full(len(labels), base)

    def grow(members: np.ndarray, grad: np.ndarray, hess: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = grad[members].sum(), hess[members].sum()
        at = len(nodes)
        nodes.append([0, 0.0, at, at, float(np.clip(-g / (h + ridge), low, high)) * rate])
        if level == 0:
            return at
        best = (1e-3, None)
        for f, direction in enumerate(directions):
            if not len(edges[f]):
                continue
            gl = np.bincount(binned[members, f], grad[members], len(edges[f]) + 1).cumsum()[:-1]
            hl = np.bincount(binned[members, f], hess[members], len(edges[f]) + 1).cumsum()[:-1]
            lo, hi = -gl / (hl + ridge), -(g - gl) / (h - hl + ridge)
            gain = gl**2 / (hl + ridge) + (g - gl)**2 / (h - hl + ridge) - g**2 / (h + ridge)
            gain[(hl < 1) | (h - hl < 1) | (direction * (hi - lo) < 0)] = 0
            if (k := int(gain.argmax())) is not None and gain[k] > best[0]:
                best = (gain[k], (f, k, np.clip((lo[k] + hi[k]) / 2, low, high)))
        if best[1] is None:
            return at
        f, k, middle = best[1]
        goes_left = binned[members, f] <= k
        up, down = (middle, middle) if directions[f] else (None, None)
        falls = directions[f] < 0
        left = grow(members[goes_left], grad, hess, level - 1,
                    up if up is not None and falls else low, down if down is not None and not falls else high)
        right = grow(members[~goes_left], grad, hess, level - 1,
                     up if up is not None and not falls else low, down if down is not None and falls else high)
        nodes[at][:4] = [f, edges[f][k], left, right]
        return at

    for _ in range(n_trees if 0 < labels.sum() < len(labels) else 0):
        p = 1 / (1 + np.exp(-margin))
        first = len(nodes)
        roots.append(grow(np.arange(len(labels)), p - labels, p * (1 - p), depth, -np.inf, np.inf))
        flat = _flat(nodes, [first], depth, 0.0)
        at = np.full(len(rows), first)
        for _ in range(depth):
            at = np.where(rows[np.arange(len(rows)), flat.feature[at]] <= flat.threshold[at], flat.left[at],
                          flat.right[at])
        margin = margin + flat.value[at]
    return _flat(nodes, roots, depth, base)


def _flat(nodes: list[list[float]], roots: list[int], depth: int, base: float) -> Trees:
    table = np.array(nodes, float).reshape(-1, 5)
    feature, left, right = (table[:, k].astype(np.int64) for k in (0, 2, 3))
    return Trees(feature, table[:, 1], left, right, table[:, 4], np.array(roots, np.int64), depth, base)


def fit_quality_trees(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Train on at most ``max_rows`` labelled documents (``labels``: doc_id, quality) outside the held-out fold.

    Only the sample's statistics, ten numbers a document, reach the driver.
    """
    def make():
        return lambda texts: [[text_statistics(t)[1] for t in texts]]

    sample = labelled_sample(documents, labels, "quality", max_rows)
    rows = with_text_columns(sample, "statistics array<double>", make).select("label", "statistics").toPandas()
    values = np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return train_trees(values, rows["label"].to_numpy(float), list(STATISTICS.values()))


def apply_quality_rules(documents: DataFrame, trees: Trees, *, min_words: int = 50,
                        max_repeat_percent: int = 50, min_score: float = 0.5) -> DataFrame:
    """``documents`` plus its counts, ``base_failed``, ``quality_score`` and ``kept``.

    A null or empty text has no words and fails the fixed rules. Repeated rows
    get equal results, and columns named like a result are replaced.
    """
    def make():
        def compute(texts: list[str]) -> list:
            found = [text_statistics(t) for t in texts]
            counts = list(zip(*(f[0] for f in found))) or [()] * 5
            rows = np.array([f[1] for f in found], float).reshape(-1, len(STATISTICS))
            return [*counts, trees.score(rows)]
        return compute

    scored = with_text_columns(documents, f"{COUNTS}, quality_score double", make)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)))
