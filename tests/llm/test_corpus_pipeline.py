import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, medium_dir):
    docs = corpus_pipeline.read(spark, medium_dir, "documents")
    columns, left = docs.dtypes, docs.count()
    labels = corpus_pipeline.read(spark, medium_dir, "labels")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium_dir).checkpoint()
        assert docs.dtypes == columns and 0.5 * left < docs.count() <= left, name
        left = docs.count()
    assert docs.join(labels.where("quality = 0"), "doc_id").count() <= 0.02 * left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
    assert packed.select("doc_id").distinct().count() == left


def test_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("length > 0").count() > 0
    assert packed.where("ids IS NULL OR size(ids) <> length").count() == 0


@pytest.mark.parametrize("rows", [0, 6])
def test_stages_take_odd_documents(spark, small_dir, rows):
    """Null and empty texts, null keys, repeated rows, a column named like a helper, and no rows at all."""
    text = " ".join(f"word{i}" for i in range(40))
    # Made up for the test.
    odd = [(1, text, "a"), (1, text, "a"), (2, None, "b"), (3, "", None), (None, text, "c"), (4, "short", "d")]
    docs = spark.createDataFrame([(k, t, None, None, len(t or ""), label) for k, t, label in odd[:rows]],
                                 "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, label STRING")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.dtypes == docs.dtypes, name
        assert left.count() <= rows, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.where("start = 0").count() == rows
