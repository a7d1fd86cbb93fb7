import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tablespoon.llm.sharding import assign_shards, rendezvous_shard

SCHEMA = "doc_id long, text string, shard string"


def test_shards_slots_and_growth(spark):
    rows = [(i, f"text {i} é", "own") for i in range(50_000)]
    rows += [(7, "text 7 é", "own")] * 3 + [(None, None, None), (None, "", None), (None, "a", "b"), (8, None, None)]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 8)
    assert set(slots) == set(range(8))
    for taken in slots.values():
        assert sorted(taken) == list(range(len(taken)))
        assert 0.9 < len(taken) * 8 / len(rows) < 1.1
    moved = sum(r["grown_shard"] == 8 for r in got)
    assert 0.9 < moved * 9 / len(rows) < 1.1
    texts = {r["doc_id"]: r for r in got}
    assert texts[5]["text_crc32"] == zlib.crc32("text 5 é".encode()) and texts[5]["size"] == 10


def test_weights_set_shares(spark):
    shard = rendezvous_shard(F.xxhash64("id"), [1.0, 0.0, 3.0])
    got = dict(spark.range(40_000).select(shard.alias("s")).groupBy("s").count().collect())
    assert set(got) == {0, 2} and 0.23 < got[0] / 40_000 < 0.27


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []
