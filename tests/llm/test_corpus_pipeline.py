"""The pipeline's stages one after the other."""

import pytest

from corpus_pipeline import STAGES, run


@pytest.fixture(scope="module")
def data_dir(spark, corpus, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    corpus.write.parquet(f"{root}/documents.parquet")
    corpus.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_stages_keep_the_columns(spark, corpus, odd_corpus, empty_corpus, data_dir):
    for docs in (corpus, odd_corpus, empty_corpus):
        for _, stage in STAGES[:-1]:
            out = stage(spark, docs, data_dir)
            assert out.dtypes == docs.dtypes
            out.collect()


def test_all_stages_run(spark, data_dir):
    packed = run(spark, data_dir)
    assert packed.count() > 0 and packed.where("length > 2048").count() == 0
