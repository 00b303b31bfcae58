from routehouse.llm.token_rollup import TokenRollup, count_tokens, signed_changes

SCHEMA = "doc_id long, text string, source string, lang string"


def test_changes_equal_a_recount_and_commits_repeat_safely(spark, tmp_path):
    before = count_tokens(spark.createDataFrame([(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, "de"),
                                                 (4, "gone for good", "b", "en")], SCHEMA))
    after = count_tokens(spark.createDataFrame([(1, "one two and more", "a", "en"), (2, "three", "c", "en"), (3, None, None, "de"),
                                                (5, "", "a", None)], SCHEMA))
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("first", signed_changes(None, before))
    for _ in range(2):
        rollup.commit("second", signed_changes(before, after))
    recount = after.groupBy("source", "lang", "tokenizer").agg({"doc_id": "count", "tokens": "sum"})
    rows = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert rows(rollup.totals()) == rows(recount.select("source", "lang", "tokenizer", "count(doc_id)", "sum(tokens)"))


def test_empty_corpus_and_deleted_groups(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("nothing", signed_changes(None, count_tokens(spark.createDataFrame([], SCHEMA))))
    assert rollup.totals().count() == 0
    docs = count_tokens(spark.createDataFrame([(1, "one", None, None), (2, "two", "a", None)], SCHEMA))
    rollup.commit("in", signed_changes(None, docs))
    rollup.commit("out", signed_changes(docs, docs.where("source = 'a'")))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", None, "byte_bpe_50k", 1, 1)]
