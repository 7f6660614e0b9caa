"""The stages of the corpus pipeline on small documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(7, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"),
            (5, "quite another text about something else", "a"),
            (5, "a second row with the same id but its own words", "a"),
            (None, "only this row says so and it has no id", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], *rows[4:]], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 0


def test_columns_with_clashing_names_stay(spark):
    passage = "\n".join(" ".join(f"line{i} word{i} more{i} and{i}" for _ in range(3)) for i in range(12))
    rows = [(1, passage + "\nfirst end", "k1", "r1"), (2, passage + "\nanother end here", "k2", None), (3, "its own few words", None, "r3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, removed_lines string")
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    got = {r.doc_id: r for r in cut.collect()}
    assert {i: (r.key, r.removed_lines) for i, r in got.items()} == {1: ("k1", "r1"), 2: ("k2", None), 3: (None, "r3")}
    assert got[1].text == rows[0][1] and got[2].text == "another end here"
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows)


def test_python_gets_few_texts_at_a_time(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, "a")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    seen, before = [], spark.conf.get(corpus_pipeline.BATCH_SIZE)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("look", lambda spark, docs, _: seen.append(spark.conf.get(corpus_pipeline.BATCH_SIZE)) or docs)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert seen == ["1000"] and spark.conf.get(corpus_pipeline.BATCH_SIZE) == before
