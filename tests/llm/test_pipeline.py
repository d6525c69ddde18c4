"""The corpus pipeline, stage by stage and as a whole."""

import corpus_pipeline
from revisit.llm.decontamination import contaminated


def test_every_stage_takes_effect(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    left = {}
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, tables).cache()
        left[name] = [r.doc_id for r in after.select("doc_id").collect()]
        assert set(left[name]) <= {r.doc_id for r in before.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
        if name == "near_duplicates":
            texts = [r.text for r in after.where("length(text) > 0").select("text").collect()]
            assert len(texts) == len(set(texts)) < before.count()
        if name == "decontamination":
            assert contaminated(after, spark.read.parquet(f"{tables}/benchmark.parquet")).count() == 0
        before = after
    assert len(toxic & set(left["toxicity"])) < 0.2 * len(toxic)
    assert len(left["sharding"]) == len(left["mixing"]) and "shard" in before.columns


def test_the_whole_pipeline(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert out.count() > 0 and {"doc_id", "text", "shard", "shard_bytes"} <= set(out.columns)


def test_near_copies_with_repeated_and_missing_ids(spark):
    rows = [(i, "the same few words in every one of these rows") for i in (1, 1, 2, None, None)]
    docs = spark.createDataFrame([*rows, (3, "other words altogether stand in this row")], "doc_id long, text string")
    left = [r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == [1, 1, 3, None, None]
