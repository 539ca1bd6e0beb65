"""verdant: table analytics and species classification on Spark.

The library reads and writes common file formats, projects, filters, joins,
aggregates and sorts tables, controls layout (partitioning, caching, skew,
bucketing, checkpoints), prepares features, and trains, tunes, compares, saves
and applies classifiers. Everything is expressed with the DataFrame API, Spark
SQL, ``pyspark.ml`` and Structured Streaming, so the data stays distributed.

Subpackages:

- ``sources``: readers and writers (CSV, Parquet, JSON Lines, ORC, JDBC,
  partitioned layouts, schema inference reports).
- ``functions``: column expressions (argmax over measures, numeric text,
  safe literal coercion, word membership).
- ``operators``: joins (size-checked broadcast, salted, heavy-key split,
  bucketed), skew-safe aggregation, row replication, layout tools, data
  quality rules and upserts.
- ``ml``: repeatable splits, feature stages, the four classifier families
  (including a distributed softmax tree booster), scoring, evaluation and
  tuning.
- ``streaming``: stream ingestion with de-duplication, running counts and
  stream scoring.
- ``plans``: ready-made jobs over the measurement, housing, passenger,
  roster and employee tables. Each takes ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
