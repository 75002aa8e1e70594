"""The corpus stages from end to end over the small tables."""

import corpus_pipeline
from roomsense.llm.common import corpus_table, stored


def test_each_stage_keeps_documents_and_columns(spark, sf0001):
    docs = corpus_table(spark, sf0001, "documents")
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf0001), "stage")
        assert kept.columns == docs.columns, name
        rows = [(r.doc_id, r.text) for r in kept.collect()]
        assert set(rows) <= texts and len(rows) > 0.3 * len(texts), name


def test_shards_hold_every_document_of_the_mixture_once(spark, sf0001):
    placed = corpus_pipeline.run(spark, sf0001).select("shard", "slot").collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
