"""The stages on small corpora; the last one is tested with the packing itself."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", source, len(text or "")) for k, text, source in rows], SCHEMA)


def kept(df):
    return sorted((r.doc_id, r.text) for r in df.collect())


def words(k, n=40):
    return " ".join(f"w{k}x{i}" for i in range(n))


def test_each_stage_takes_repeated_rows_once(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(k, words(k), "a") for k in range(6)]
    docs = documents(spark, rows + [rows[2], rows[2], (3, "shorter", "a"), (None, "no id", "a")])
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert kept(found) == [(k, text) for k, text, _ in rows], name


def test_copies_and_near_copies_leave_one(spark, tmp_path):
    long = words(1, 200)
    rows = [(5, long, "a"), (4, long.replace(" ", "  "), "a"), (6, long + " end", "a"), (7, words(7), "b"), (8, None, "b"), (9, " ", "b")]
    distinct = corpus_pipeline.distinct_documents(spark, documents(spark, rows), "")
    assert [k for k, _ in kept(distinct)] == [4, 6, 7, 9]
    assert [k for k, _ in kept(corpus_pipeline.dissimilar_documents(spark, distinct, ""))] == [4, 7, 9]


def test_mix_repeats_and_leaves_out_whole_documents(spark):
    rows = [(k, words(k, 10), "large" if k < 80 else "small") for k in range(100)]
    found = kept(corpus_pipeline.mixed_documents(spark, documents(spark, rows + [(100, None, "small")]), ""))
    assert {t for _, t in found} <= {t for _, t, _ in rows} and abs(len(found) - 100) <= 2
    counts = [sum(k == j for j, _ in found) for k in range(101)]
    assert max(counts[80:]) <= 3 and max(counts[:80]) <= 3


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
