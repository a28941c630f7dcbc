"""lakeloom: load, catalog, check and version time-partitioned Parquet tables on Spark.

The package is organised by role:

- ``functions``: column expressions (partition keys, reproducible random values,
  amounts, validation rules).
- ``sources``: readers for plain tables and partitioned Parquet trees.
- ``operators``: sinks, catalog maintenance, checks, summaries, and the
  relational building blocks the jobs share (as-of join, chain walking,
  versioned repositories).
- ``plans``: the jobs themselves, each a function of ``(spark, data_dir)``
  that reads the input tables and returns a DataFrame.
- ``streaming``: the exactly-once streaming append into a catalog table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
