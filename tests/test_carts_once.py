"""Reports that count carts, on a made-up shop whose carts repeat; results worked out by hand."""

from __future__ import annotations

import datetime as dt
import shutil

from lakeprep import jobs
from lakeprep.plans import reports
from lakeprep.session import new_work_dir

DAY = dt.date(2020, 1, 1)


def test_coupon_effect_counts_each_cart_by_its_latest_version(spark):
    carts = spark.createDataFrame(
        [
            (1, 10, 2, 1, None, "C", 5.0), (1, 20, 1, 1, 15, "C", 5.0), (1, 20, 1, 1, 15, "C", 5.0),
            (2, 10, 1, 1, 12, None, 8.0), (3, 10, 2, 1, None, None, 9.0),
        ],
        "id long, estado_fecha long, estado_pago long, estado long, fecha_pago long, codigo_cupon string, monto_DLS double",
    )
    statuses = spark.createDataFrame([(1, "Pago"), (2, "Pendiente")], "id long, estado string")
    got = {r.with_coupon: (r.carts, r.paid, r.paid_pct, float(r.avg_paid_usd)) for r in reports.coupon_effect(carts, statuses).collect()}
    assert got == {True: (1, 1, 100.0, 5.0), False: (2, 1, 50.0, 8.0)}


def test_paid_reports_count_repeated_rows_once(spark):
    later = DAY + dt.timedelta(days=4)
    rows = [(1, 7, 7, DAY, later, "card", "Pago", 10.0)] * 3 + [(2, 7, 7, DAY, DAY, "card", "Pago", 1.5)]
    wide = spark.createDataFrame(
        rows,
        "id long, id_cliente long, id_ShCli long, fecha date, fecha_pago date, formapago string, estado_ShEstp string, monto_DLS double",
    )
    delay = reports.payment_delay_by_method(wide).collect()
    assert [(r.carts, r.avg_days, r.min_days, r.max_days) for r in delay] == [(2, 2.0, 0, 4)]
    customers = spark.createDataFrame([(7, dt.datetime(2020, 1, 1)), (7, dt.datetime(2020, 1, 1))], "id long, created timestamp")
    value = reports.customer_lifetime_value(wide, customers).collect()
    assert [(r.customers, r.buyers, r.usd) for r in value] == [(1, 1, 11.5)]


def test_reports_follow_changed_files(spark, small_folder, tmp_path):
    folder = shutil.copytree(small_folder, tmp_path / "shop")
    before = jobs.payment_status_share(spark, str(folder)).groupBy().sum("count").first()[0]
    half = spark.read.parquet(f"{small_folder}/shop_carrito.parquet").where("id % 2 = 0")
    path = new_work_dir(spark, "half") + "/carts"
    half.coalesce(1).write.parquet(path)
    (folder / "shop_carrito.parquet").chmod(0o644)
    part = next(p for p in map(str, spark.read.parquet(path).inputFiles()))
    shutil.copyfile(part.removeprefix("file://").removeprefix("file:"), folder / "shop_carrito.parquet")
    after = jobs.payment_status_share(spark, str(folder)).groupBy().sum("count").first()[0]
    assert 0 < after < 0.7 * before
    assert jobs.build_wide_table(spark, str(folder)).count() == after
