"""ovenworks: batch and streaming sales analytics for a chain of pizza shops, on Spark.

The library turns the raw exports of the shops' tills and head office (order lines, order
headers, products and product types, raw till CSV text) into a clean, denormalised sales fact,
stores it as Parquet partitioned by year and month, and reports on it.

Every operator is a function from DataFrame to DataFrame (or Column to Column) built from
Spark's own expressions, so Catalyst can push filters and projections into the scans and keep
the work inside whole-stage code generation.  Package layout:

* ``functions``  column expressions: text normalisation, strict parsing, money sums
* ``sources``    raw tables with declared schemas, till CSV parsing, the stored fact
* ``operators``  cleaning, the fact join, reports, profiling, feed checks, baskets, graphs
* ``plans``      the jobs: ETL, analysis, incremental loading, and one entry point per query
* ``streaming``  Structured Streaming versions of the fact build and its live reports
"""

from ovenworks.model import CleaningRules, DEFAULT_RULES

__all__ = ["CleaningRules", "DEFAULT_RULES"]
