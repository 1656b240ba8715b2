"""Properties: normalisers are idempotent, unique-key joins keep the row count, and results do
not depend on how rows are partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep import jobs
from lakeprep.functions import normalize_email, title_case, upper_case, upper_trim
from lakeprep.operators import distinct_rows, lookup_join
from lakeprep.plans import reports

TEXT = st.lists(st.one_of(st.none(), st.text(alphabet=" aAbBñÑéÉ@.'-\t", max_size=12)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXT)
def test_normalisers_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (upper_trim, upper_case, title_case, normalize_email):
        once = df.select(fn("v").alias("v"))
        twice = once.select(fn("v").alias("v"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=60))
def test_unique_key_joins_keep_every_fact_row_once(spark, keys):
    fact = spark.createDataFrame(list(enumerate(keys)), "id long, fk long")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 10, 2)], "id long, label string")
    for broadcast in (True, False):
        joined = lookup_join(fact, dim, "fk", "_D", broadcast=broadcast)
        assert joined.count() == len(keys)
        assert joined.select("id").distinct().count() == len(keys)


def test_distinct_and_reports_do_not_depend_on_partitioning(spark, small_folder):
    wide = jobs.parquet_scan(spark, small_folder)
    shuffled = wide.repartition(7, F.rand(3))
    for report in (reports.payment_status_share, reports.top_campaigns, reports.top_customers_by_amount):
        assert sorted(map(tuple, report(wide).collect()), key=repr) == sorted(map(tuple, report(shuffled).collect()), key=repr)
    assert distinct_rows(wide).count() == distinct_rows(shuffled.coalesce(2)).count()
