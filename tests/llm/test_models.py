"""Tokens against the tokenizers library, and models by what they get right on held-out rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from asterion.llm import bpe, language, likelihood, quality_model
from asterion.llm.blocks import text_blocks


@pytest.mark.parametrize("table", ["odd_docs", "documents", "no_docs"])
def test_tokens(table, request):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    docs = request.getfixturevalue(table)
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    vocabulary = bpe.read_vocabulary()
    tokens = bpe.with_tokens(docs, vocabulary)
    found = {row.doc_id: row.tokens for row in tokens.collect()}
    assert found == {doc: known.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}
    assert {row.doc_id: row.text for row in bpe.decoded(tokens, vocabulary).collect()} == texts


def test_languages(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    network = language.learn(docs.filter(~held_out))
    rows = language.predict(docs.filter(held_out), network).join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    of_odd = {row.doc_id: row.lang_pred for row in language.predict(odd_docs, network).collect()}
    assert [of_odd[i] for i in (1, 2, 3)] == ["und"] * 3 and of_odd[4] != "und"
    assert language.learn(no_docs) is None and not language.predict(no_docs, network).count()


def test_quality(spark, data_root, odd_docs, no_docs):
    docs = quality_model.described(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    forest = quality_model.learn(docs, labels.filter("doc_id % 3 != 1"))
    rows = quality_model.score(docs, forest).join(labels.filter("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([(row.score >= 0.5) == row.quality for row in rows]) > 0.95
    assert all(0 <= row.score <= 1 for row in quality_model.score(quality_model.described(odd_docs), forest).collect())
    assert not quality_model.score(quality_model.described(no_docs), forest).count()


def test_likelihood_prefers_known_order(spark, odd_docs, no_docs):
    draw = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(50)])
    runs = [" ".join(words[(start + np.arange(300)) % 50]) for start in range(60)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(runs)], "doc_id long, text string")
    counts = likelihood.word_counts(docs)
    known = likelihood.Vocabulary(likelihood.frequent_words(counts))
    weights = likelihood.learn(docs, known)
    mixed = spark.createDataFrame([(0, runs[0]), (1, " ".join(draw.permutation(runs[0].split())))], "doc_id long, text string")
    mean = {row.doc_id: row.mean_log_likelihood for row in likelihood.score(mixed, counts, known, weights).collect()}
    assert mean[0] > mean[1] + 0.5
    odd = {row.doc_id: row for row in likelihood.score(odd_docs, counts, known, weights).collect()}
    assert odd[1].n_words == 0 and odd[1].mean_log_likelihood is None and len(odd) == 10
    assert not likelihood.score(no_docs, counts, known, weights).count()
    likelihood.learn(no_docs, likelihood.Vocabulary(likelihood.frequent_words(likelihood.word_counts(no_docs))))


def test_rare_words_that_share_a_place_keep_their_own_probability(spark):
    """Made-up words: many more than have places of their own, some counted 4 times, most once."""
    words = np.array([f"w{i}" for i in range(9000)])
    texts = [" ".join(words[start:start + 500]) for start in range(0, 9000, 500)] + [" ".join(words[:3600])] * 3
    counts = likelihood.word_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    known = likelihood.Vocabulary(likelihood.frequent_words(counts))
    times = {row.word: row.times for row in counts.collect()}
    hashes = likelihood._hashes(next(text_blocks(pa.array([" ".join(words)]))))[0]
    ranks, seen = known.ranks(hashes), np.array([times[word] for word in hashes.tolist()])
    often = next(i for i in np.flatnonzero((ranks >= likelihood.FREQUENT) & (seen == 4)) if (seen[ranks == ranks[i]] == 1).any())
    once = np.flatnonzero((ranks == ranks[often]) & (seen == 1))[0]
    alone = spark.createDataFrame([(1, words[often].item()), (1, words[once].item()), (2, "never counted")], "doc_id long, text string")
    rows = likelihood.score(alone, counts, known, likelihood.fresh_weights()).collect()
    one, other = sorted(row.log_likelihood for row in rows if row.doc_id == 1)
    assert len(rows) == 3 and other - one == pytest.approx(np.log(4))
