"""Quality rules and source mixing against plain Python versions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from asterion.llm import mixing, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_measurements(table, request):
    docs = request.getfixturevalue(table)
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in quality_rules.ledger(docs).collect():
        assert measured(texts[row.doc_id]) == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def test_policies_and_ablation_agree(documents):
    ledger = quality_rules.ledger(documents).cache()
    rejected = {name: ledger.filter(~quality_rules.passes([name])).count() for name in quality_rules.RULES}
    kept = ledger.filter(quality_rules.passes(2)).count()
    for row in quality_rules.ablation(ledger, 2).collect():
        without = [name for name in quality_rules.RULES if name != row.rule]
        assert row.rejected == rejected[row.rule]
        assert row.rejected_alone == ledger.filter(quality_rules.passes(without)).count() - kept
    assert quality_rules.keep_passing(documents).count() == kept


def water_fill(sizes, weights, epochs=3):
    """Hold sources at their limits one after another until the rest fits."""
    held = set()
    while True:
        free = [s for s in sizes if s not in held]
        left = sum(sizes.values()) - sum(epochs * sizes[s] for s in held)
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > epochs * sizes[s]}
        if not over:
            return share | {s: epochs * sizes[s] for s in held}
        held |= over


def test_targets_and_taken_words(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i * 7 % 40), "abcdz"[min(i % 23, 4)] if i % 11 else None) for i in range(600)],
                                 "doc_id long, text string, source string")
    rows = mixing.taken_words(docs).join(docs, "doc_id").collect()
    assert len(rows) == 600 and sorted(rows) == sorted(mixing.taken_words(docs).join(docs, "doc_id").collect())
    names = sorted({r.source for r in rows if r.source}) + [None]
    wanted = water_fill({s: sum(r["size"] for r in rows if r.source == s) for s in names}, {s: i % 3 + 1 for i, s in enumerate(names)})
    for name in names:
        own = [r for r in rows if r.source == name]
        assert own[0].target == pytest.approx(wanted[name])
        assert abs(sum(r.taken for r in own) - wanted[name]) <= 40
        assert all(r.taken <= 3 * r["size"] for r in own)


def test_a_source_at_its_limit_may_hold_the_lowest_draws(spark):
    low = [r.id for r in spark.range(300_000).filter(mixing.draw(F.col("id")) < -(2**63) + 2**52).collect()]
    assert len(low) > 30
    docs = spark.createDataFrame([(i, "w w w", "b") for i in low] + [(-i, "w " * 90, "a") for i in range(1, 200)],
                                 "doc_id long, text string, source string")
    rows = mixing.taken_words(docs).filter("source_size = target / 3").collect()
    assert len(rows) == len(low) and all(r.taken == 9 for r in rows)
    assert mixing.mix(docs).filter("source = 'b'").count() == 3 * len(low)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert mixing.taken_words(odd_docs).count() == 10
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and not mixed.filter("doc_id <= 3").count()
    assert not mixing.taken_words(no_docs).count() + mixing.mix(no_docs).count() + quality_rules.ledger(no_docs).count()
    assert quality_rules.keep_passing(odd_docs).columns == odd_docs.columns
