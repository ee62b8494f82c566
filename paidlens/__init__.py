"""paidlens: Spark-native analytics and regression over periodic payment tables.

Subpackages:

* ``functions``  column expressions (periods, codes, features, keyed hashing)
* ``sources``    checked Parquet readers, CSV report sink, shared storage
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs and their ``(spark, data_dir)`` entry points
* ``streaming``  Structured Streaming ingest and incremental reports
"""

__version__ = "0.1.0"
