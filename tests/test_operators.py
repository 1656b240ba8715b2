"""Operators on small hand-made tables: NULLs, repeats, ties and name clashes included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeprep.operators import (
    distinct_rows,
    drop_columns,
    drop_sparse_columns,
    fill_from_columns,
    group_sum,
    lookup_join,
    null_counts,
    rank_top_k,
    rename_columns,
    select_columns,
    share_of_total,
    suffix_collisions,
    top_k,
)


def test_drop_columns_ignores_case_absent_and_repeated_names(spark):
    df = spark.createDataFrame([(1, "u", "x")], "id long, URL string, keep string")
    out = drop_columns(df, ["url", "nope", "url"])
    assert out.columns == ["id", "keep"]
    assert out.collect()[0].asDict() == {"id": 1, "keep": "x"}


def test_select_columns_by_substring_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "fecha_a long, FECHA_b long, x long")
    assert select_columns(df, containing="fecha").columns == ["fecha_a"]


def test_rename_rejects_an_existing_target(spark):
    df = spark.createDataFrame([("a", "b")], "localidad string, provincia string")
    with pytest.raises(ValueError, match="localidad.*provincia"):
        rename_columns(df, {"localidad": "provincia"})
    assert rename_columns(df, {"absent": "x"}).columns == ["localidad", "provincia"]
    assert rename_columns(df.drop("provincia"), {"localidad": "provincia"}).columns == ["provincia"]


def _nulls_table(spark, rows, nulls):
    return spark.createDataFrame([(i, None if i < nulls else "v") for i in range(rows)], "id long, c string")


@pytest.mark.parametrize(
    ("rows", "nulls", "dropped"),
    [(10, 7, True), (10, 6, False), (12630, 8841, True), (12630, 8840, False)],
)
def test_sparse_threshold_is_inclusive_and_exact(spark, rows, nulls, dropped):
    out = drop_sparse_columns(_nulls_table(spark, rows, nulls), 70.0)
    assert ("c" not in out.columns) == dropped


def test_sparse_keeps_protected_columns_and_empty_tables(spark):
    all_null = spark.createDataFrame([(1, None), (2, None)], "id long, c string")
    assert drop_sparse_columns(all_null, 70.0, keep=["c"]).columns == ["id", "c"]
    empty = spark.createDataFrame([], "id long, c string")
    assert drop_sparse_columns(empty, 70.0).columns == ["id", "c"]


def test_null_counts_count_only_null(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), ("x", 1.0)], "s string, d double")
    got = {r["column_name"]: (r["nulls"], r["rows"]) for r in null_counts(df).collect()}
    assert got == {"s": (1, 3), "d": (1, 3)}


def test_distinct_rows_treats_null_as_equal_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A")], "id long, s string")
    once = distinct_rows(df)
    assert once.count() == 3
    assert distinct_rows(once).count() == 3


def test_suffix_collisions_compare_case_insensitively_and_always_suffix_the_key(spark):
    dim = spark.createDataFrame([(1, "e", "n")], "id long, Email string, nombre string")
    out = suffix_collisions(dim, ["email", "monto"], "_X", always=["id"])
    assert out.columns == ["id_X", "Email_X", "nombre"]


def test_fill_from_columns(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), (None, None)], "email string, email_T string")
    out = fill_from_columns(df, ["email"], "_T")
    assert out.columns == ["email"]
    assert [r[0] for r in out.collect()] == ["a", "b", None]


@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_join_keeps_every_fact_row(spark, broadcast):
    fact = spark.createDataFrame(
        [(1, None, "c1"), (2, 9, "c2"), (3, 5, None), (4, 7, "c4")], "id long, fk long, email string"
    )
    dim = spark.createDataFrame(
        [(5, "e5", "x"), (7, "e7a", "y"), (7, "e7b", "z")], "id long, email string, label string"
    )
    out = lookup_join(fact, dim, "fk", "_D", merge=["email"], broadcast=broadcast)
    assert out.columns == ["id", "fk", "email", "id_D", "label"]
    rows = sorted((r["id"], r["email"], r["id_D"], r["label"]) for r in out.collect())
    assert rows == [
        (1, "c1", None, None),
        (2, "c2", None, None),
        (3, "e5", 5, "x"),
        (4, "c4", 7, "y"),
        (4, "c4", 7, "z"),
    ]


def test_rank_top_k_breaks_ties_by_id_and_puts_nulls_last(spark):
    values = [(i, v) for i, v in enumerate([5, None, 9, 9, 3, None, 9, 1, 7, 7])]
    random.Random(7).shuffle(values)
    df = spark.createDataFrame(values, "id long, v long").repartition(4)
    got = [(r["rank"], r["id"], r["v"]) for r in rank_top_k(df, "v", 8, tie_break=["id"]).collect()]
    assert got == [(1, 2, 9), (2, 3, 9), (3, 6, 9), (4, 8, 7), (5, 9, 7), (6, 0, 5), (7, 4, 3), (8, 7, 1)]
    assert [r["id"] for r in rank_top_k(df, "v", 10, tie_break=["id"]).collect()][-2:] == [1, 5]


def test_top_k_plans_no_global_sort(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 17)
    plan = top_k(df, "v", 5, tie_break=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_group_sum_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 0.5005), (2, None)], "k long, m double")
    assert {r["k"]: r["m"] for r in group_sum(df, "k", "m").collect()} == {1: 0.501, 2: None}


def test_share_of_total_counts_null_as_a_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    got = {r["k"]: (r["count"], r["porcentaje"]) for r in share_of_total(df, "k").collect()}
    assert got == {"a": (2, 50.0), None: (1, 25.0), "b": (1, 25.0)}


def test_salted_join_spreads_hot_and_null_keys_without_changing_rows(spark):
    from lakeprep.operators.joins import hot_keys

    # Made-up skewed facts: key 1 holds a third of the rows, and a sixth have no key.
    facts = [(i, 1 if i % 3 == 0 else (None if i % 6 == 1 else i % 50 + 2)) for i in range(600)]
    fact = spark.createDataFrame(facts, "id long, fk long")
    dim = spark.createDataFrame([(1, "hot"), (1, "hot twin"), (7, "seven"), (None, "no key")], "id long, label string")
    salts = hot_keys(fact, "fk", 40)
    assert salts[1] == 5 and salts[None] == 3
    salted = lookup_join(fact, dim, "fk", "_D", broadcast=False, salts=salts)
    plain = lookup_join(fact, dim, "fk", "_D", broadcast=False)
    assert salted.columns == plain.columns == ["id", "fk", "id_D", "label"]
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.count() == 600 + 200


def test_size_bound_stops_early_for_tables_over_the_cap(spark):
    from lakeprep.operators.joins import size_bound_bytes

    df = spark.range(10000).selectExpr("id", "cast(id as string) as s")
    exact = size_bound_bytes(df)
    assert exact >= 10000 * 32
    assert size_bound_bytes(df, cap=exact) == exact
    assert size_bound_bytes(df, cap=1000) == 1001
