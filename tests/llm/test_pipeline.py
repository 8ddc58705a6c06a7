"""The stages from documents to sequences, on rows whose ids are null or repeated."""

import random

import corpus_pipeline
import pytest


def _text(rnd, n=60):
    return " ".join("".join(rnd.choices("aeinrst", k=rnd.randint(2, 7))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string")


def test_quality_keeps_clean_rows_whatever_their_ids(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(i, _text(rnd), "en", "clean") for i in range(200)]
    # Made-up odd text, once without an id and once with that of a clean row.
    odd = "%$#| " * 50
    rows += [(None, rows[0][1], "en", "clean"), (1, rows[1][1], "en", "clean"), (300, rows[2][1], "en", "clean"), (300, odd, "en", "odd"), (None, odd, "en", "odd")]
    spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _docs(spark, rows)
    got = corpus_pipeline.accept_quality(spark, docs, str(tmp_path))
    kept = [tuple(r) for r in got.collect()]
    assert got.columns == docs.columns
    assert (None, rows[0][1], "en", "clean") in kept and kept.count(rows[1]) == 2
    assert (300, rows[2][1], "en", "clean") in kept and not any(r[3] == "odd" for r in kept)


def test_near_duplicates_keep_one_row_of_a_group(spark, tmp_path):
    rnd = random.Random(2)
    a, b, c, d = (_text(rnd) for _ in range(4))
    rows = [(None, a, "en", "x"), (7, a, "en", "x"), (7, a, "en", "x"), (9, a, "en", "x"), (None, b, "en", "x"), (None, b, "en", "x"),
            (None, c, "en", "x"), (7, d, "en", "x"), (None, None, "en", "x"), (None, None, "en", "x")]
    got = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), str(tmp_path)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted(
        [("7", a), ("None", b), ("None", c), ("7", d), ("None", "None"), ("None", "None")])


def test_benchmark_items_are_dropped_row_by_row(spark, tmp_path):
    rnd = random.Random(3)
    item, clean = _text(rnd, 30), _text(rnd)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{clean} {item}", "en", "x"), (None, clean, "en", "x"), (5, item, "en", "x"), (5, clean, "en", "x")]
    got = corpus_pipeline.drop_benchmark_items(spark, _docs(spark, rows), str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in got) == ["5", "None"] and {r.text for r in got} == {clean}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_python_takes_few_texts_at_a_time_unless_another_number_is_set(spark, tmp_path, stage):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, before = _docs(spark, [(1, "some text", "en", "x")]), spark.conf.get(key)
    try:
        for given, used in (("10000", "1000"), ("300", "300")):
            spark.conf.set(key, given)
            stage(spark, docs, str(tmp_path))
            assert spark.conf.get(key) == used
    finally:
        spark.conf.set(key, before)
