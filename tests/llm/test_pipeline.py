"""The corpus pipeline on real-shaped, odd and empty documents."""

from __future__ import annotations

import corpus_pipeline
from friendwalk.llm.texts import read_documents
from tests.conftest import tables


def test_stages_keep_the_columns_and_pack_what_is_left(spark, workdir):
    for name in ("sf0.001", "odd"):
        folder = tables(name)
        docs = read_documents(spark, folder)
        columns = docs.columns
        for k, (stage, function) in enumerate(corpus_pipeline.STAGES):
            before = docs
            function(spark, docs, folder).write.parquet(f"{workdir}/{name}/{k}")
            docs = spark.read.parquet(f"{workdir}/{name}/{k}")
            if stage != "packing":
                assert docs.columns == columns
                assert docs.count() <= before.count()
            if stage in ("line_dedup", "personal_data"):
                assert docs.where("n_chars <> length(text)").isEmpty()
        assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_empty_documents_pass_through_every_stage(spark, workdir):
    folder = tables("sf0.001")
    docs = read_documents(spark, folder).limit(0)
    for k, (_, function) in enumerate(corpus_pipeline.STAGES):
        function(spark, docs, folder).write.parquet(f"{workdir}/{k}")
        docs = spark.read.parquet(f"{workdir}/{k}")
        assert docs.count() == 0
