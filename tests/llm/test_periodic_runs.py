"""Periodic runs against a plain search of every start and period."""

import hashlib
import random
import re

import numpy as np
import pytest

from asterion.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every maximal stretch by its smallest period, found period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    # A stretch with a shorter period is the same run, seen again at a multiple of it.
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts():
    """Made-up texts: repeats of many periods and lengths, nested, side by side, and across the borders of tiles."""
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = []
        while len(words) < draw.choice((5, 30, 300)):
            part = [f"w{draw.randrange(draw.choice((2, 3, 900)))}" for _ in range(draw.choice((1, 2, 3, 5, 8, 17, 40)))]
            words += part * draw.choice((1, 2, 3, 4, 5, 9)) + part[: draw.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    return texts + ["a b " * 3 + "a b a c", "x " * 5, "x " * 6, "A a " * 9]


def summary_of(text):
    words = WORD.findall(text or "")
    runs = plain_runs(words)
    best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return (len(runs), *best, runs and 1000 * best[1] // best[2] or None, digest("".join("%d,%d,%d\n" % run for run in runs)),
            digest(plain_collapse(words, runs)))


@pytest.mark.parametrize("table", ["odd_docs", "documents", "made_up"])
def test_summary(spark, table, request):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string") if table == "made_up" \
        else request.getfixturevalue(table)
    if table == "documents":
        docs = docs.filter("length(text) < 9000")  # the plain search takes a time that grows with the square of the length
    found = {row.doc_id: tuple(row)[1:] for row in periodic_runs.summary(docs).collect()}
    assert found == {row.doc_id: summary_of(row.text) for row in docs.collect()}


def test_empty_and_repeated_rows(spark, no_docs):
    assert not periodic_runs.summary(no_docs).count()
    docs = spark.createDataFrame([(1, "a " * 8), (1, "a " * 8), (None, "b")], "doc_id long, text string")
    assert sorted(row.n_runs for row in periodic_runs.collapse(docs).selectExpr("size(runs) n_runs").collect()) == [0, 1, 1]


def test_long_runs_are_stitched(spark):
    """Made-up runs many tiles long, of short and of long periods."""
    own = np.random.default_rng(1)
    head = [f"h{i}" for i in range(5000)]
    rows, wanted = [], {}
    for doc, (period, length) in enumerate([(1, 30_000), (7, 20_001), (1000, 31_234), (3000, 12_000), (2500, 9_999)]):
        root = [f"r{i}" for i in own.permutation(period)]
        rows.append((doc, " ".join(head + [root[i % period] for i in range(length)] + ["end"])))
        wanted[doc] = [(5000, length, period)] if length >= 4 * period else []
    found = periodic_runs.collapse(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: [tuple(run) for run in row.runs] for row in found} == wanted
