"""assay: table exploration, staging, reconciliation and model checks as Spark DataFrame jobs.

The package is organised by role:

* ``sources``    reading input tables and writing scratch, bucketed and appended tables;
* ``functions``  column expressions (bounded casts, day arithmetic, database-style null ordering);
* ``operators``  DataFrame-to-DataFrame building blocks (exploration, staging snapshots, key and
                 constraint audits, reconciliation, surrogate keys);
* ``plans``      the jobs composed from them, one function per job taking ``(spark, data_dir)``;
* ``streaming``  the incremental snapshot merge driven by Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
