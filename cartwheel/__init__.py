"""cartwheel: retail change data and click events as Spark DataFrame jobs.

The library turns database full loads and insert/update/delete change logs into
a versioned (type 2) user dimension and an enriched order fact table, turns
at-least-once click events into hourly session metrics, and derives revenue,
churn, funnel, quality and operational reports from them.

Layout:

* ``functions``  column expressions (money and time parsing, safe ratios)
* ``sources``    readers for Parquet tables, CSV exports and JSON event files
* ``sinks``      day-partitioned table writers (append, safe replace)
* ``operators``  DataFrame-to-DataFrame building blocks (change logs, history,
                 facts, clicks, row-level changes, quality rules, funnels)
* ``plans``      the named reports and jobs, each a function of
                 ``(spark, tables_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming variants of the batch jobs
"""

__version__ = "0.1.0"
