"""The wide table by day: refreshes equal a full rebuild and leave the files of other days alone."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lakeprep.plans import daily
from lakeprep.plans.shop import CARTS
from lakeprep.session import new_work_dir


def files(path):
    """Data files of each day, with the time of their last change."""
    root = path.removeprefix("file://").removeprefix("file:")
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/fecha=*/*.parquet")}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_changed_days_are_written(spark, small_folder):
    def wide(change):
        read = lambda t: spark.read.parquet(f"{small_folder}/{t}.parquet")
        return daily.steady_wide_table(spark, lambda t: change(read(t)) if t == CARTS else read(t))

    path = new_work_dir(spark, "test-days") + "/wide"
    first = wide(lambda carts: carts.where("id % 50 <> 1"))
    days = [r[0] for r in first.where("fecha is not null and monto is not null").select("fecha").distinct().orderBy("fecha").collect()]
    day, empty = days[100], days[200]
    daily.refresh_days(first, path)
    assert same_rows(daily.read_days(spark, path, first), first)
    before = files(path)
    assert daily.refresh_days(first, path) == [] and files(path) == before

    # One day's amounts change, carts without a day come to an end, and another day loses all of its carts.
    on = lambda d: F.coalesce(F.to_date(F.timestamp_seconds("fecha_unix")) == F.lit(d), F.lit(False))
    changed = wide(
        lambda carts: carts.where("id % 50 <> 1 and fecha_unix is not null")
        .where(~on(empty))
        .withColumn("monto", F.when(on(day), F.col("monto") + 1).otherwise(F.col("monto")))
    )
    written = daily.refresh_days(changed, path)
    assert set(written) == {day, empty, None}
    assert same_rows(daily.read_days(spark, path, changed), changed)
    kept = {f: t for f, t in before.items() if not any(f"fecha={d}/" in f for d in (*written, "__HIVE_DEFAULT_PARTITION__"))}
    assert kept.items() <= files(path).items() and len(kept) > 100

    # A stopped refresh has lost a day; repeating it brings the day back.
    lost = next(f for f in files(path) if f"fecha={day}" in f)
    os.remove(lost)
    assert daily.refresh_days(changed, path) == [day]
    assert same_rows(daily.read_days(spark, path, changed), changed)


def test_first_publication_writes_each_row_once_and_leaves_nothing_to_refresh(spark, small_folder, monkeypatch):
    read = lambda t: spark.read.parquet(f"{small_folder}/{t}.parquet")
    path = new_work_dir(spark, "test-first-days") + "/wide"
    plans = []
    write = daily._write_days
    monkeypatch.setattr(daily, "_write_days", lambda rows, to: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), write(rows, to)))
    daily.publish_days(spark, read, path)

    # The rows are dealt to their days below the joins: an inner node of the plan is indented further.
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = plans[0].splitlines()
    dealt = [depth(x) for x in lines if "RebalancePartitions" in x]
    joins = [depth(x) for x in lines if x.lstrip(" :+-").startswith("Join LeftOuter")]
    assert len(dealt) == 1 and len(joins) == 6 and dealt[0] > max(joins)

    wide = daily.steady_wide_table(spark, read)
    before = files(path)
    assert same_rows(daily.read_days(spark, path, wide), wide)
    assert daily.refresh_days(wide, path) == [] and files(path) == before


def test_columns_do_not_depend_on_how_empty_they_are(spark, small_folder):
    def read(t):
        rows = spark.read.parquet(f"{small_folder}/{t}.parquet")
        return rows.withColumn("fecha_pago", F.lit(None).cast("long")) if t == CARTS else rows

    assert daily.steady_wide_table(spark, read).columns == list(daily.COLUMNS)
