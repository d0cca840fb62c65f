"""martforge: an online shop's analytics warehouse as PySpark jobs.

Raw Parquet tables of customers, orders, order lines, products and payments
are staged, joined into order-grain facts and customer and product
dimensions, rolled up into daily and monthly revenue, kept incrementally,
tracked as type-2 history and checked for quality.  Every step is a plain
DataFrame function, so Spark plans and runs all of it.

Layout:

- ``functions``  Column expressions: exact money, text cleaning, dates.
- ``sources``    Reading raw tables, typed loads, the status lookup and the
                 stored-table commit log used by every writer.
- ``operators``  Table operators: staging, aggregates, joins, marts, reports,
                 checks, history and incremental merge.
- ``plans``      Runnable jobs of ``(spark, location)`` that compose the
                 operators over a folder of raw tables.
- ``streaming``  Structured Streaming versions of the staging, payment and
                 daily revenue jobs.
- ``session``    The session settings the jobs are designed for: adaptive,
                 skew-splitting execution, ANSI arithmetic, UTC, RocksDB state.
"""

__version__ = "0.1.0"
