"""Operators the jobs are built from.

- ``sinks``: partitioned Parquet writes, shuffled by key first.
- ``catalog``: databases, external partitioned tables, create-as-select,
  append by name, registration and partition repair.
- ``checks``: row counts, non-empty and catalog-against-files reports, and
  ``require`` to fail a job on a failed report.
- ``summaries``: per-partition row, ordinal and amount summaries.
- ``generate``: reproducible sample batches.
- ``joins``: broadcast a join side only after measuring it.
- ``asof``: as-of join without pairs, spread over time buckets.
- ``chains``: walk parent links to roots by pointer jumping.
- ``versions``: versioned repositories (branches, writes, commits, publish).
"""
