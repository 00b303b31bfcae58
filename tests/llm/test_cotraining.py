from routehouse.llm.common import read_corpus
from routehouse.llm.cotraining import score_documents, train


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = read_corpus(spark, folder), read_corpus(spark, folder, "labels")
    held_out = labels.where("doc_id % 3 = 0")
    scored = score_documents(docs, train(docs, labels.where("doc_id % 3 != 0"))).join(held_out, "doc_id").collect()
    right = sum(r.kept == (r.quality == 1) for r in scored)
    assert len(scored) > 100 and right >= 0.95 * len(scored)


def test_without_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert sorted(map(tuple, score_documents(docs, train(docs, labels)).collect())) == [(1, None, True), (2, None, True)]


def test_empty_corpus_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string, lang string, good int, score double"
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 21)], "doc_id long, quality int")
    empty = spark.createDataFrame([], schema)
    assert score_documents(empty, train(empty, labels)).count() == 0
    # Made-up rows with columns named like the results; every document stands twice.
    rows = [(k, "plain words about rivers" if k % 2 else "$$$ 111 $$$", None, "en", 5, 5.0) for k in range(1, 21)] * 2
    docs = spark.createDataFrame(rows, schema)
    scored = score_documents(docs, train(docs, labels)).collect()
    assert len(scored) == 40 and all(r.kept == (r.doc_id % 2 == 1) for r in scored)


def test_rare_bad_labels_are_all_used(spark):
    # Made-up texts; one in a hundred is bad.
    rows = [(k, f"$$$ {k} 111 $$$" if k % 100 == 0 else f"plain words about river {k}", None, "en") for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 100 != 0)) for k in range(800)], "doc_id long, quality int")
    scored = score_documents(docs, train(docs, labels, 40)).collect()
    assert {r.doc_id for r in scored if not r.kept} == set(range(0, 800, 100))
