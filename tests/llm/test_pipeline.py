import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    """Invented texts, one for each decision."""
    english = ["the house and the garden with water", "we go to the old town by the river", "she reads a book in the evening light"]
    german = ["das haus und der garten mit wasser", "wir gehen in die alte stadt am fluss", "sie liest ein buch im licht am abend"]
    leaked = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(k, f"{t} {k}", lang) for lang, texts in (("en", english * 8), ("de", german * 8)) for k, t in enumerate(texts, 100 * (lang == "de"))]
    long = " ".join(f"the{k} house" for k in range(60))
    rows += [(900, long, "en"), (901, long, "en"), (902, long + " and", None), (903, f"the house {leaked} and", "en"),
             (904, "the house of a@b.example and the garden", None), (905, "123", "en"), (906, None, "en"), (907, "", None),
             (None, "the old house by the river in the evening", "en"), (900, long, "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    tokens = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i in tokens if i is None or i >= 900} == {900, 904, None}
    assert {i for i in tokens if i is not None and i < 900} == {r[0] for r in rows if r[0] is not None and r[0] < 900}
    assert all(r["decodes"] and r["n_tokens"] for r in tokens.values())
    assert tokens[904]["lang"] == "en" and tokens[904]["n_chars"] == len("the house of <email> and the garden")


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
