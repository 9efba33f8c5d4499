import corpus_pipeline

# invented prose, benchmark item and address
PROSE = "the river runs slowly past the old mill where nobody has worked since the last long winter of the war {} "
ITEM = "which of these seven small towns lies furthest from the northern coast of the island and why is that so"


def test_stages_keep_clean_documents(spark, tmp_path):
    words = ["stone", "garden", "cloud", "bread", "lamp", "horse", "paper", "song"]
    clean = {k: " ".join(f"{w}{k} {v}" for w in words for v in words) for k in range(1, 5)}
    texts = [*clean.items(), (5, clean[2]), (6, None), (7, "123 !!"), (8, PROSE.format(8) + ITEM), (9, "write to a.b@mail.example.com " + clean[4][::-1]),
             (1, clean[1]), (None, "a nameless text of its own")]
    rows = [(k, t, None if k == 3 else "en", "s", len(t or ""), "x") for k, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns, name
    got = {r.doc_id: r for r in at.collect()}
    assert set(got) == {1, 2, 3, 4, 9, None} and at.count() == 6
    assert got[3].lang == "en" and got[9].text.startswith("write to <email> ") and got[9].n_chars == len(got[9].text)
    assert all(got[k].text == clean[k] for k in clean)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in tokens.collect()) == [0, 1, 2, 3, 4, 9]


def test_different_texts_with_one_id_both_stay(spark):
    # invented texts
    one, two = (" ".join(f"{w}{k}" for k in range(60)) for w in ("stone", "cloud"))
    rows = [(1, one), (1, two), (1, one), (2, two), (3, one), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, one), (1, two), (0, one)])
