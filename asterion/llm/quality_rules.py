"""Quality rules kept as a ledger of bits, so that policies can change without a new scan.

Every rule is evaluated once per document. The ledger holds the measurements and one bit
per failed rule; a policy is a set of rules, so applying one, or counting what each of its
rules rejects alone, is arithmetic on those bits. Everything runs as column expressions:
there is no shuffle before the ablation's sums and no Python on the executors.

Defined cases: a null or empty text has no words, and fails `few_words`. Texts are measured
whole. Repeated rows are judged one by one, each alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.llm.text_sql import let, words

REPEAT_WINDOW = 8

# Rule names in bit order: append new rules, never reorder, or stored ledgers change meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_words")
POLICIES = {1: BASE, 2: tuple(RULES)}
LATEST_POLICY = 2


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur twice or more in the text."""
    hashed = F.transform(tokens, lambda word: F.xxhash64(word))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WINDOW))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))

        def repeats(pairs: Column) -> Column:
            return F.filter(pairs, lambda pair, i: (pair.value == F.get(pairs, i - 1).value).eqNullSafe(True)
                            | (pair.value == F.get(pairs, i + 1).value).eqNullSafe(True))

        starts = F.sort_array(F.transform(let(placed, repeats), lambda pair: pair["at"]))
        none = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WINDOW).alias("last"))
        return F.aggregate(starts, none, lambda done, at: F.struct(
            (done.total + F.least(at - done["last"], F.lit(REPEAT_WINDOW))).alias("total"), at.alias("last")),
            lambda done: done.total)

    return let(let(hashed, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))


def _count_outside(text: Column, characters: str) -> Column:
    """How many characters are left when every run of the given class of characters is taken out."""
    return F.length(F.regexp_replace(text, characters, "")).cast("long")


def _measured(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    of_words = let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"), _repeat_words(tokens).cast("long").alias("n_repeat_words")))
    of_lines = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda found: F.struct(
        found.words.n_words.alias("n_words"),
        _count_outside(text, r"[ \t\n\x0B\f\r]+").alias("word_chars"),
        _count_outside(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        found["lines"].n_dup_lines.alias("n_dup_lines"),
        found.words.n_repeat_words.alias("n_repeat_words"),
        found["lines"].n_lines.alias("n_lines"),
        _count_outside(text, r"\P{Lu}+").alias("n_capitals")))


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct of long fields, computed once however many fields are read."""
    return let(F.coalesce(text, F.lit("")), _measured)


def failed_rules() -> Column:
    """A bit for each rule that a row of measurements fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def policy_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, every measurement, and `failed_rules`, a bit per failed rule."""
    measured = docs.select(F.col(doc_id).alias("doc_id"), measurements(F.col(text)).alias("measured"))
    return measured.select("doc_id", "measured.*").withColumn("failed_rules", failed_rules())


def passes(policy: int | Iterable[str], failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row fails no rule of a policy, given by version or by rule names."""
    rules = POLICIES[policy] if isinstance(policy, int) else policy
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(rows: DataFrame, policy: int | Iterable[str] = LATEST_POLICY) -> DataFrame:
    """What each rule of a policy rejects: in all, and alone, so what dropping the rule would let back in.

    An empty ledger gives zero for every rule.
    """
    rules = list(POLICIES[policy] if isinstance(policy, int) else policy)
    seen = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules)))
    sums = rows.groupBy().agg(*(F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(seen.bitwiseAND(F.lit(policy_mask([rule]))) != 0).alias("rejected"),
        F.count_if(seen == policy_mask([rule])).alias("rejected_alone")).alias(rule) for rule in rules))
    return sums.select(F.inline(F.array(*rules)))


def keep_passing(docs: DataFrame, policy: int | Iterable[str] = LATEST_POLICY, text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns only, whatever their names."""
    own = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
                      measurements(F.col(f"`{text}`")).alias("measured"))
    judged = own.select("doc", "measured.*").withColumn("failed_rules", failed_rules())
    return judged.filter(passes(policy)).select("doc.*")
