"""The corpus pipeline over the smallest tables and the odd ones."""

import pytest

import corpus_pipeline
from stratus.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir, folder):
    docs = jobs.documents(spark, f"{data_dir}/{folder}")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, f"{data_dir}/{folder}").cache()
        assert after.dtypes == docs.dtypes
        assert 0 < after.count() < left, name
        docs, left = after, after.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/{folder}")
    assert packed.select("doc_id").distinct().count() == left


def test_run_packs_documents(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 100
