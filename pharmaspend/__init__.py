"""Procurement analytics over priced purchase lines, built on Spark DataFrames.

Every analysis is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job: filters and column pruning reach the Parquet scan, aggregations combine
map-side, and adaptive execution picks join strategies at run time.

Subpackages:

* ``sources``   reading tables and raw CSV exports, merging fixes, writing outputs
* ``functions`` column helpers, gapless numbering and exact quantiles
* ``operators`` the analyses: spend, vendors, sourcing, decisions, graph, models
* ``plans``     page-level jobs that combine operators, one per business view
* ``streaming`` Structured Streaming versions of the ingest, fix and alert jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
