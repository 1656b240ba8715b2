"""Language identification on small made-up texts, with and without each kind of evidence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeprep.llm import language

WORDS = {
    "en": "the of and to in is that it was for on are with as they be at this have from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
}


def rows(n=300):
    rng = random.Random(7)
    for i in range(n):
        code = rng.choice(list(WORDS))
        text = " ".join(rng.choices(WORDS[code].split(), k=rng.randrange(8, 60)))
        declared = code if rng.random() < 0.9 else rng.choice([None, "en", "de-AT", "??"])
        yield i, text, declared, f"www{i % 5}.{code}-site.example.{code if code != 'en' else 'com'}", code


def test_texts_are_told_apart_although_some_declarations_are_wrong(spark):
    table = spark.createDataFrame(list(rows()), "doc_id long, text string, lang string, host string, truth string")
    got = language.identify(table, declared="lang", host=F.col("host")).collect()
    assert len(got) == 300
    assert sum(r.language == r.truth and r.identified for r in got) >= 297


def test_host_suffix_and_declaration_decide_where_the_text_does_not(spark):
    odd = [
        (1000, "xq", None, "www1.de-site.example.de", "de"),
        (1001, "xq", "fr-CA", None, "fr"),
        (1002, "xq", None, "new.example.fr", "fr"),
        (1003, None, "en", "www1.de-site.example.de", None),
        (1004, "", "en", None, None),
        (1005, "12 34 --", "en", None, None),
        (1006, "the of and " * 20000, None, "", "en"),
        (1006, "the of and " * 20000, None, "", "en"),
    ]
    table = spark.createDataFrame(list(rows()) + odd, "doc_id long, text string, lang string, host string, truth string")
    got = language.identify(table, declared="lang", host=F.col("host")).where("doc_id >= 1000").collect()
    assert len(got) == len(odd)
    for r in got:
        assert r.language == r.truth, r
        assert r.identified == (r.truth is not None)


def test_without_declarations_or_rows_nothing_is_identified(spark):
    table = spark.createDataFrame([(1, "the of", None), (2, None, None)], "language long, text string, lang string")
    assert [r.identified for r in language.identify(table, declared="lang").collect()] == [False, False]
    assert language.identify(table.limit(0), declared="lang").count() == 0


def test_unknown_languages_are_not_identified_but_short_texts_are(spark):
    rng = random.Random(3)
    # Made-up noise, and one sentence in a language that no text declares.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=n)) for n in (60, 200, 5000)]
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах"
    clean = ["the of and", "der die und", "il est pour", "the 4111 1111 +++ for %%% you 0x99", "that was it"]
    odd = [(1000 + i, t, None, None, None) for i, t in enumerate([*noise, russian, *clean])]
    table = spark.createDataFrame(list(rows()) + odd, "doc_id long, text string, lang string, host string, truth string")
    got = language.identify(table, declared="lang").where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [r.identified for r in got] == [False] * 4 + [True] * 5
