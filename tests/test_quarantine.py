"""Damaged records of an export: each is in the quarantine with its reason, all others in the raw layer."""

from __future__ import annotations

from pyspark.sql import types as T

from lakeprep.plans.quarantine import land_with_quarantine
from lakeprep.session import new_work_dir
from lakeprep.sources.csv import read_csv

SCHEMA = T.StructType().add("id", "long").add("nota", "string").add("monto", "double").add("estado", "long")

# Made-up records, some of them damaged on purpose.
EXPORT = '''id;nota;monto;estado
1;bien;1.50;2
2;"con ; y ""comillas"" y
otra línea";;
3;" ";7;
4;corto
5;"corto; ""x""";3
6;largo;1;2;x
7;"largo;";1;2;
8;tipo;12,5;x
9;tipo;1;2.5
9;tipo;1;2.5
x;"a;b";1;2
'''


def test_every_record_is_in_one_of_both(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT, encoding="utf-8")
    root = new_work_dir(spark, "test-quarantine")
    for _ in range(2):
        damaged = land_with_quarantine(spark, str(tmp_path / "export.csv"), f"{root}/raw", f"{root}/bad", SCHEMA)
    assert sorted(map(tuple, damaged.collect()), key=str) == sorted(
        [
            (4, "faltan campos", None, "4;corto"),
            (5, "faltan campos", None, '5;"corto; ""x""";3'),
            (6, "sobran campos", None, "6;largo;1;2;x"),
            (7, "sobran campos", None, '7;"largo;";1;2;'),
            (8, "tipo", "monto", "8;tipo;12,5;x"),
            (9, "tipo", "estado", "9;tipo;1;2.5"),
            (9, "tipo", "estado", "9;tipo;1;2.5"),
            (None, "tipo", "id", 'x;"a;b";1;2'),
        ],
        key=str,
    )
    raw = read_csv(spark, f"{root}/raw", multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    assert sorted(map(tuple, raw.collect())) == [
        ("1", "bien", "1.50", "2"),
        ("2", 'con ; y "comillas" y\notra línea', None, None),
        ("3", " ", "7", None),
    ]


def test_header_only(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id;nota;monto;estado\n", encoding="utf-8")
    root = new_work_dir(spark, "test-quarantine")
    assert land_with_quarantine(spark, str(tmp_path), f"{root}/raw", f"{root}/bad", SCHEMA).count() == 0
