"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from lakeprep import jobs
from lakeprep.__main__ import main
from lakeprep.session import new_work_dir


def test_run_writes_the_result(spark, small_folder):
    out = new_work_dir(spark, "test-cli")
    main(["run", "carts_by_gender", "--tables", small_folder, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["sexo", "cant"]
    assert written.groupBy().sum("cant").first()[0] == jobs.parquet_scan(spark, small_folder).count()
