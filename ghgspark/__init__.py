"""Greenhouse-gas inventory analytics on Apache Spark.

The package compares national and modelled emissions inventories and serves
the tables behind an emissions dashboard, all as DataFrame jobs:

* ``sources``   – declared schemas, table readers, ingest jobs and report sinks.
* ``functions`` – column expressions shared by the operators (sums with the
  right null rules, number labels, clean-up of non-finite values).
* ``operators`` – DataFrame-to-DataFrame building blocks: normalisation,
  crosswalks, aggregate-up comparison, subtract-out reconciliation and the
  dashboard analytics.
* ``streaming`` – Structured Streaming versions of the ingest and roll-up jobs.
* ``plans``     – end-to-end jobs that read a folder of tables and return the
  finished result, one per report.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
