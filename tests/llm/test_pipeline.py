"""Each stage drops what it names, keeps the rest and copes with odd rows."""

import corpus_pipeline as pipeline

LABELLED = 990


def test_stages_on_made_up_documents(spark, rng, tmp_dir):
    word = lambda: f"w{rng.randrange(5000)}"
    text = lambda n: " ".join(word() for _ in range(n))
    clean, copied, passage, leak = text(90), text(90), text(50), text(15)
    rows = [(i, text(60), "en", "s", 0) for i in range(LABELLED)]
    rows = [(i, t + (" snarg blorp" if i % 5 == 0 else ""), *rest) for i, t, *rest in rows]  # made-up insults
    rows += [(1000, clean, "en", "s", 5), (1001, copied, "en", "s", 5), (1002, copied, None, None, None), (None, copied, "en", "s", 5),
             (1003, text(40) + "\n" + passage, "en", "s", 5), (1004, passage + " " + text(70), "en", "s", 5), (1005, text(9) + " " + leak, "en", "s", 5),
             (1006, "", None, None, None), (1007, None, None, None, None), (1000, clean, "en", "s", 5), (1008, text(30_000), "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, batch long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(LABELLED)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: r for r in pipeline.run(spark, tmp_dir).collect()}
    assert sum(i % 5 == 0 for i in rows if i < LABELLED) <= LABELLED // 100 and sum(i % 5 > 0 for i in rows if i < LABELLED) >= 0.77 * LABELLED
    assert set(rows) - set(range(LABELLED)) == {1000, 1001, 1003, 1004, 1006, 1008}
    assert rows[1000].text == clean and len(rows[1003].text.split()) == 40 and len(rows[1004].text.split()) == 70
    assert len(rows[1008].text.split()) == 30_000 and rows[1008].batch is not None
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tmp_dir).count() == 0
