import corpus_pipeline


def test_copies_with_two_changed_words_in_a_hundred_go(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [*words[:30], "other", *words[31:70], "another", *words[71:]]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(reversed(words)))]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 2 and 3 in {r.doc_id for r in kept}


def test_benchmark_passages_go_whatever_the_id(spark, tmp_path):
    passage = " ".join(f"item{i * i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {passage} after"), (7, passage), (7, "a clean text with the same id"), (None, "a clean text without one")]
    kept = corpus_pipeline.drop_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == set(rows[2:])
