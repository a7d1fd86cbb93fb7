"""What each stage of the corpus pipeline keeps, on texts made up for the test."""

import random

import corpus_pipeline
from tablespoon.session import new_run_folder

SCHEMA = "doc_id long, text string, source string, quality_score string, text_key string, shard string"


def sentence(rng, n=12):
    words = "the old river runs past our small town where people meet to talk about weather work and music".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", f"{rng.randint(0, 99)}th"]) for _ in range(n)).capitalize() + "."


def test_stages_drop_what_they_should_and_nothing_else(spark):
    rng = random.Random(8)
    good = {i: "\n".join(sentence(rng) for _ in range(8)) for i in range(300)}
    junk = {i: "\n".join("$$$ >>> click !!! ### 0x00 ||| @@@" for _ in range(8)) + f" {i}" for i in range(300, 360)}
    copies = {i: good[i - 400] + " End." for i in range(400, 420)}
    passage = " ".join(sentence(rng) for _ in range(4))
    leaks = {i: f"{good[i - 400][:150]}\n{passage}\n{sentence(rng)}" for i in range(500, 505)}
    texts = good | junk | copies | leaks
    folder = new_run_folder(spark, "pipeline-test")
    rows = [(i, text, "ab"[i % 2], "own", "own", "own") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)

    def kept(name, docs):
        left = stages[name](spark, docs, folder)
        assert left.columns == docs.columns and left.where("quality_score = 'own' and text_key = 'own' and shard = 'own'").count() == left.count()
        return {r["doc_id"] for r in left.select("doc_id").collect()}

    accepted = kept("quality", docs)
    assert not accepted & set(junk) and set(good) <= accepted
    assert kept("near_duplicates", docs.where("doc_id < 300 or doc_id >= 400")) & (set(good) | set(copies)) == set(good)
    assert kept("benchmark_leaks", docs) == set(texts) - set(leaks)
    assert kept("source_mix", docs) <= set(texts)

    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard_"]
    ids = {r["doc_id"] for r in result.collect()}
    assert ids and ids <= set(good)
