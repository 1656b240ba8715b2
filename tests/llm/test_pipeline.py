"""The corpus pipeline over a small made-up table with repeated, empty and NULL rows and clashing columns."""

from __future__ import annotations

import corpus_pipeline

EN = "the people of the town said that they had never seen so much rain in the spring and the river rose over the old bridge"
ES = "la gente del pueblo dijo que nunca había visto tanta lluvia en la primavera y el río subió por encima del puente viejo"
SECRET = "q7Zp2Lx9Vt4Rb8Nw3Kd6"  # made up for the test

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, secrets string, language string"


def made_up_documents():
    rows = []
    for i in range(60):
        text, lang = (EN, "en") if i % 2 else (ES, "es")
        words = text.split()
        text = " ".join(words[(i * k) % len(words)] for k in range(1, 40 + i))
        rows.append((i, text, lang, "ab"[i % 2], len(text)))
    rows += [(100, rows[1][1], "en", "a", 1), (101, f"{rows[3][1]} password: {SECRET}", "en", "b", 1)]
    rows += [(102, None, None, None, None), (103, "", "en", "a", 0), (None, rows[5][1] + " by night", None, "b", 1)]
    return [(*r, "c", "s", "l") for r in rows]


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA).repartition(4)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        before, kept = kept, spark.read.parquet(path)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("copies", "secrets", "language").distinct().collect()} <= {("c", "s", "l")}
        ids = {r.doc_id for r in kept.collect()}
        if name == "language":
            assert set(range(60)) <= ids and 102 not in ids and 103 not in ids
        if name == "near_duplicates":
            assert 100 not in ids and {1, 3, 5} <= ids
        if name == "secrets":
            assert kept.where(f"contains(text, '{SECRET}')").count() == 0 and kept.count() == before.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert tokens.count() == kept.count() and tokens.where("not round_trip").count() == 0


def test_a_whole_run_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/some").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
