"""The whole corpus pipeline on a small made-up corpus."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    clean = " ".join(f"word{i} and the other" for i in range(300))
    rows = [(1, clean, "en"), (2, clean.upper(), "en"), (3, clean + " end", "en"), (4, None, None), (5, "12 34", "en"),
            (6, "You are an idiot.", "en"), (7, "the cat and the dog", "en"), (8, "der Hund und die Katze", "de")]
    docs = spark.createDataFrame([(*r, "src", 0) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 6, 7, 8], [1, 2, 3, 7, 8], [2, 3, 7, 8], [2, 7, 8]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {2, 7, 8}
