"""Ranked search against scores of every document for every query."""

import math
import re
from collections import Counter

import pytest

from asterion.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries):
    counts = [(doc, Counter(terms_of(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, words = sum(size > 0 for size in sizes), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    found = {}
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(terms_of(text))}
        scored = []
        for (doc, c), size in zip(counts, sizes):
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size * n // words))) for t, w in weights.items() if c[t])
            if score > 0:
                scored.append((-score, doc))
        found |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:50], 1)}
    return found


@pytest.mark.parametrize("cells", [1 << 24, 1 << 9])
@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_best_documents(spark, table, cells, request, small_dir, monkeypatch):
    docs = request.getfixturevalue(table)
    queries = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "Été LINE text, of; a x y"), (-4, "w two"), (-5, "no such terms")], queries.schema)
    queries = queries.unionByName(odd)
    monkeypatch.setattr(ranked_search, "LEAF", 3 if cells < 1 << 20 else 48)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 300 if cells < 1 << 20 else 1 << 17)
    found = {(r.item_id, r.rank): (r.doc_id, r.score) for r in ranked_search.search(docs, queries).collect()}
    wanted = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()])
    assert found == wanted and found


def test_nothing_to_search(spark, no_docs, odd_docs):
    queries = spark.createDataFrame([(1, "line")], "item_id long, text string")
    assert not ranked_search.search(no_docs, queries).count()
    assert not ranked_search.search(odd_docs, queries.limit(0)).count()
