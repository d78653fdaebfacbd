"""snapfeed: versioned Parquet snapshot tables and delimited-feed integrity checks on Spark.

Subpackages:

* ``functions`` - column expressions for raw delimited text;
* ``sources`` - readers and writers (delimited text, required-field Parquet,
  catalog tables, file listings);
* ``operators`` - versioned tables, corrections, feed structure, integrity
  rules, history and profiling operators;
* ``plans`` - ready jobs taking ``(spark, data_dir)`` over a folder of tables;
* ``streaming`` - Structured Streaming jobs for arriving files and changes.
"""

__version__ = "0.1.0"
