"""Training-corpus pipeline: from raw documents to sharded, mixed training data.

Each stage takes what the one before it kept. ``run`` writes every stage's rows as Parquet
below ``spark.checkpoint.dir`` and reads them back, so a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.llm.benchmark_leaks import without_leaks
from tablespoon.llm.columns import free_name
from tablespoon.llm.jobs import GOOD_ENOUGH
from tablespoon.llm.line_quality import learn_quality, with_quality_score
from tablespoon.llm.mixing import mixed_documents
from tablespoon.llm.near_duplicates import one_of_each_group
from tablespoon.llm.sharding import with_shard
from tablespoon.llm.stored import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    field = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "quality_score")
    return with_quality_score(docs, field, score).where(F.col(score) >= GOOD_ENOUGH).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix; a document taken more than once is repeated."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard."""
    return with_shard(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
