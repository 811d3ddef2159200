"""The whole preparation of a corpus, on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline
from linesift.llm import simhash
from tests.conftest import data_root


def test_stages_keep_columns_and_drop_copies(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []

    def watched(stage):
        def run(session, before, data_dir):
            results.append(before)
            return stage(session, before, data_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    encoded = corpus_pipeline.run(spark, folder)
    assert all(before.columns == docs.columns for before in results)
    kept = [{r["doc_id"] for r in table.select("doc_id").collect()} for table in [*results, encoded]]
    assert all(after <= before for before, after in zip(kept, kept[1:], strict=False)) and kept[-1]
    # What near-duplicate removal leaves has no two documents in one group.
    mixed = results[3]
    assert simhash.with_component(mixed).select("component_id").distinct().count() == mixed.count()
    assert "piece_ids" in encoded.columns
