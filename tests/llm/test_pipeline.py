"""The corpus pipeline on small tables: every stage takes effect, and its token ids give the texts back."""

import corpus_pipeline
from asterion.llm import bpe, quality_rules


def test_stages_from_documents_to_token_ids(spark, documents, small_dir):
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).cache()
        kept[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == documents.columns
    passing = quality_rules.keep_passing(documents).count()
    assert documents.count() > passing == kept["quality rules"].count() == kept["repeated lines"].count()
    assert kept["near copies"].count() == kept["near copies"].select("doc_id").distinct().count() < passing
    texts = {row.doc_id: row.text for row in kept["source mix"].collect()}
    back = bpe.decoded(docs, bpe.read_vocabulary()).collect()
    assert len(back) == kept["source mix"].count() and all(row.text == texts[row.doc_id] for row in back)


def test_odd_and_empty_tables(spark, odd_docs, no_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/odd/documents.parquet")
    no_docs.write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/odd").columns == ["doc_id", "source", "tokens"]
    assert not corpus_pipeline.run(spark, f"{scratch}/none").count()
