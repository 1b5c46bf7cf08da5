"""Quality rules and the quality classifier: exact counts, monotonic trees, held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from friendwalk.llm import quality_trees, quality_words
from friendwalk.llm.texts import read_documents, read_labels
from tests.conftest import tables
from tests.llm.rows import odd_documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_counts_match_a_plain_reading(spark):
    texts = {r["text"] or "" for r in odd_documents(spark).collect()}
    texts |= {r["text"] or "" for r in read_documents(spark, tables("sf0.001")).collect()}
    for text in texts:
        assert quality_trees.text_statistics(text)[0] == plain_counts(text), text[:80]


def test_trees_never_rise_with_a_constrained_statistic():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.2, 3000)) < 0.6).astype(float)
    trees = quality_trees.train_trees(rows, labels, [-1, 0, 1])
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.8
    for column, direction in ((0, -1), (2, 1)):
        line = np.repeat(rng.random((50, 3)), 40, axis=0)
        line[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(trees.score(line).reshape(50, 40), axis=1) * direction
        assert steps.min() >= -1e-12


@pytest.mark.parametrize("operator", ["trees", "words"])
def test_held_out_accuracy(spark, operator):
    folder = tables("sf0.1")
    documents, labels = read_documents(spark, folder), read_labels(spark, folder)
    if operator == "trees":
        trees = quality_trees.fit_quality_trees(documents, labels)
        found = quality_trees.apply_quality_rules(documents, trees).selectExpr("doc_id", "quality_score score")
    else:
        found = quality_words.score_quality(documents, quality_words.fit_quality_words(documents, labels))
    rows = found.join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 4 = 2").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    assert np.mean(np.array(good) >= 0.5) > 0.97 and np.mean(np.array(bad) < 0.5) > 0.8


def test_odd_rows_and_empty_tables(spark):
    documents = odd_documents(spark).selectExpr("*", "text as score")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    trees = quality_trees.fit_quality_trees(documents, labels)
    judged = quality_trees.apply_quality_rules(documents, trees).collect()
    assert len(judged) == documents.count() and all(not r["kept"] for r in judged if not r["text"])
    words = quality_words.fit_quality_words(documents, labels)
    scored = quality_words.score_quality(documents, words).collect()
    assert len(scored) == len(judged) and all(0 <= r["score"] <= 1 for r in scored)
    nothing = quality_words.fit_quality_words(documents.limit(0), labels)
    assert {r["score"] for r in quality_words.score_quality(documents, nothing).collect()} == {0.5}
    constant = quality_trees.fit_quality_trees(documents.limit(0), labels)
    assert quality_trees.apply_quality_rules(documents.limit(0), constant).count() == 0
