"""Stages of the corpus pipeline on rows that share an id or have none."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string"


def prose(rnd, n):
    return " ".join(f"w{rnd.randrange(500)}" for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    rnd = random.Random(2)
    a, b, c, d = (prose(rnd, 50) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (5, b, "x"), (3, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (1, d, "y")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a, "x"), (3, b, "x"), (None, c, "x"), (1, d, "y")], key=str)


def test_benchmark_text_without_an_id_is_dropped(spark, tmp_path):
    rnd = random.Random(3)
    item, clean, other = (prose(rnd, 30) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item, "x"), (None, clean, "x"), (4, item + " end", "x"), (4, other, "x"), (5, None, "x")], COLUMNS)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (4, other), (5, None)}


def test_personal_data_is_masked_in_its_own_row(spark):
    # Made-up numbers; rows share an id or have none.
    texts = [f"please call me on +1 202 555 01{i:02d} today" for i in range(20)] + ["please call me on 555019999 today", "nothing to hide in this text"]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t, "x") for t in texts], COLUMNS).selectExpr("*", "cast(length(text) as bigint) n_chars")
        kept = corpus_pipeline.mask_personal_data(spark, docs, "")
        assert sorted(r.text for r in kept.collect()) == [texts[-1]] + ["please call me on [phone] today"] * 21
