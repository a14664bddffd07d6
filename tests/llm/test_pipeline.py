import random

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, tmp_path, prose):
    item = prose(50, 900)
    rows = [(i, prose(120, i)) for i in range(40)]
    rows += [(50, prose(120, 0) + " more"), (51, prose(60, 1000) + " " + item), (52, " ".join(w + "$$$" for w in prose(90, 52).split())), (53, None)]
    rows += [(54, prose(100, 54) + ' token = "' + "".join(random.Random(1).choice("0123456789abcdef") for _ in range(40)) + '"')]  # made up
    docs = spark.createDataFrame([(*r, "en", "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r.doc_id: r.text for r in kept.collect()}
    assert set(kept) == set(range(40)) | {54}
    assert all(kept[i] == rows[i][1] for i in range(40)) and "[secret]" in kept[54]
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == set(kept)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0
