from __future__ import annotations

import os

import corpus_pipeline
from tablecraft.llm.tables import read, saved


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_on_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
