"""Physical-plan properties: pushed filters, pruned scans, no Python evaluation, no global sort."""

from __future__ import annotations

from lakeprep import jobs
from lakeprep.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paid_filter_reaches_the_parquet_scan(spark, small_folder):
    wide = jobs.parquet_scan(spark, small_folder)
    plan = _plan(reports.top_campaigns(wide))
    assert "PushedFilters: [IsNotNull(estado_ShEstp), EqualTo(estado_ShEstp,Pago)]" in plan


def test_reports_read_only_the_columns_they_use(spark, small_folder):
    plan = _plan(reports.top_payment_methods(jobs.parquet_scan(spark, small_folder)))
    assert "ReadSchema: struct<formapago:string>" in plan


def test_wide_table_plan_has_no_python_evaluation(spark, small_folder):
    plan = _plan(jobs.shop_lake(spark, small_folder).wide())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_rankings_use_a_bounded_top_k(spark, small_folder):
    wide = jobs.parquet_scan(spark, small_folder)
    for df in (reports.top_purchases_by_amount(wide), reports.top_customers_by_amount(wide)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan


def test_wide_table_without_broadcasts_salts_and_merges_to_the_same_rows(spark, small_folder):
    from lakeprep.plans.wide import ShopLake

    broadcast_rows = ShopLake.from_folder(spark, small_folder).wide().collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wide = ShopLake.from_folder(spark, small_folder).wide()
        plan = _plan(wide)
        shuffled_rows = wide.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Dimensions are sort-merge joined on key and salt; only the small hot-key tables are broadcast.
    assert "SortMergeJoin" in plan and "_dim_salt" in plan
    assert sorted(map(tuple, broadcast_rows), key=repr) == sorted(map(tuple, shuffled_rows), key=repr)


def test_publishing_the_wide_table_sorts_no_rows(spark, small_folder, monkeypatch):
    from lakeprep.plans import wide
    from lakeprep.session import new_work_dir
    from lakeprep.sources.layout import Layout

    plans = []
    write = wide.write_parquet
    monkeypatch.setattr(
        wide, "write_parquet", lambda df, path: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, path))
    )
    wide.ShopLake.from_folder(spark, small_folder).publish(Layout(new_work_dir(spark, "test-unsorted")))
    assert len(plans) == 1 and "Join LeftOuter" in plans[0] and "Sort [" not in plans[0]
