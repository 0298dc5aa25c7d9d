from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_work_on_what_is_left(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    rows, kept = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data).checkpoint()
        assert rows.columns == docs.columns
        kept.append(rows.count())
    assert kept[0] > kept[1] >= kept[2] >= kept[3] == kept[4] > 0
    packed = corpus_pipeline.run(spark, data)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} == {row["doc_id"] for row in rows.collect()}


def test_stages_take_odd_rows_and_empty_tables(spark, data_root):
    data = f"{data_root}/sf0.001"
    schema = "doc_id long, text string, lang string, source string, n_chars long, id long, hash string, `key` int"
    good = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [
        (1, good, None, None, None, None, None, None),
        (2, good, "en", "s", 5, 2, "x", 3),
        (3, None, None, None, None, None, None, None),
        (4, "", "", "", 0, 0, "", 0),
        (5, " ".join(f"other{i}" for i in range(60_000)), "en", "s", 5, 5, "x", 5),
    ]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, data).checkpoint()
            assert docs.columns == [part.split()[0].strip("`") for part in schema.split(", ")]
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, data)
        assert {row["doc_id"] for row in packed.collect()} == ({1, 5} if given else set())
