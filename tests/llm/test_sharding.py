import zlib

import numpy as np
from pyspark.sql import functions as F

from routehouse.llm.sharding import shard_by_size


def check(spark, rows, shards):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    got = shard_by_size(docs, shards).toPandas()
    text = dict(rows)
    assert sorted(got.doc_id) == sorted(text)
    for r in got.itertuples():
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    return got


def test_sizes_are_nearly_equal_with_hot_and_long_texts(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "w" * int(n)) for k, n in enumerate(rng.integers(0, 900, 3000))]
    rows += [(5000 + k, "the same text" * 20) for k in range(1500)] + [(9000, "long" * 15_000), (9001, None), (9002, "é")]
    got = check(spark, rows, 8)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= sizes.mean() * .05


def test_equal_texts_share_a_shard(spark):
    rows = [(k, f"text {k % 700} " * 5) for k in range(2100)]
    got = check(spark, rows, 4)
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_only_a_text_too_large_for_a_shard_is_split(spark):
    rows = [(k, f"text {k % 900} " * 12) for k in range(2700)] + [(5000 + k, "the same text" * 10) for k in range(1400)]
    rows += [(9000 + k, "long" * 3_000) for k in range(2)]
    got = check(spark, rows, 10)
    spread = got.groupby("text_crc32")["shard"].nunique()
    hot = zlib.crc32(b"the same text" * 10)
    assert (spread.drop(hot) == 1).all()
    assert spread[hot] == -(-got[got.text_crc32 == hot]["size"].sum() * 10 // got["size"].sum())
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= sizes.mean() * .05


def test_few_or_no_records(spark):
    check(spark, [(1, "a"), (2, "b")], 5)
    assert shard_by_size(spark.createDataFrame([], "doc_id long, text string"), 5).collect() == []
