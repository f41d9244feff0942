"""The corpus pipeline, stage by stage, on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir, work_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("kept", F.lit("mine"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "42")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    before = docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        out.write.parquet(f"{work_dir}/{number}")
        docs = spark.read.parquet(f"{work_dir}/{number}")
        if not number:
            assert docs.count() == before - 3
    assert 0.5 * before < docs.count() < before
    assert docs.where("n_chars <> char_length(text) or kept <> 'mine'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_each_shared_line_stays_in_some_document(spark):
    # invented texts: near copies under several ids, one row twice, and one id with two texts
    body = " ".join(f"word{i}" for i in range(20_000))
    line = "A line that all of these documents share."
    rows = [(i, f"{body} {i}\n{line}") for i in (1, 2, 3, 3)] + [(3, "another text of its own"), (None, body)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    out = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.drop_common_lines(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(3, "another text of its own"), (3, f"{body} 3\n{line}")]
