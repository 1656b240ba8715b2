"""lakeprep: clean, join and report on an online shop's carts with PySpark.

The package is organised by layer:

* ``sources``   – reading and writing CSV / Parquet, SQL views, the lake layout.
* ``functions`` – column expressions (text, dates, numbers) built from Spark built-ins.
* ``operators`` – reusable DataFrame -> DataFrame steps (drop, de-duplicate, profile, join, rank…).
* ``plans``     – the shop's table recipes, the wide table and the reports over it.
* ``streaming`` – Structured Streaming versions of landing, cleaning, counting and upserting.
* ``jobs``      – one ``(spark, folder)`` function per published result.
"""

__version__ = "0.1.0"
