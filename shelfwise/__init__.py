"""shelfwise: rating-data cleaning, recommendation and tabular prediction on Spark.

The package is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``sources``   - declared-schema readers and writers (Parquet, quoted dumps, CSV,
                  text lines) and run-versioned output folders.
* ``functions`` - column expressions (location parsing, year casting, split buckets).
* ``operators`` - reusable relational operators (dense numbering, top-n per group,
                  profiling, sketches, error metrics).
* ``plans``     - the jobs: cleaning, reports, splits, item-mean baseline, matrix
                  factorization, rating regression and income classification.
* ``streaming`` - Structured Streaming jobs over the rating feed.
* ``jobs``      - one function per named job, taking ``(spark, data_dir)``;
                  ``python -m shelfwise`` runs any of them from the command line.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
