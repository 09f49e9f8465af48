"""tillroll: retail order and clickstream analytics on Apache Spark.

The library turns raw shop extracts (product catalogue, customer master, order
headers, order lines and a web event log) into an audited revenue ledger and
the analyses built on it: growth decomposition, RFM segments, cohort
retention, funnels, product portfolio, discount profitability, lifetime value
and churn, time series, adjusted comparisons and a checked monthly KPI report.

Layout:

* ``tillroll.sources``    declared schemas and readers for the raw tables
* ``tillroll.functions``  column expressions and distributed helpers
                          (elapsed days, bins, global positions, quantiles)
* ``tillroll.operators``  DataFrame -> DataFrame analyses, one module per topic
* ``tillroll.plans``      runnable jobs of ``(spark, data_dir)`` that read the
                          raw tables, wire operators together and write results
* ``tillroll.streaming``  incremental versions of the log pipelines
"""

__version__ = "0.1.0"
