"""tessera: batch and streaming analytics on sparse matrices, graphs and staff tables.

Every operator takes and returns Spark DataFrames and is written with Spark's
built-in expressions, joins, aggregates and windows, so Catalyst plans the work
and it scales with the cluster. The caller owns the SparkSession.

Packages:

- ``tessera.sources``   readers for delimited text, validated line parsers, catalog tables
- ``tessera.functions`` column expressions shared by readers, writers and operators
- ``tessera.operators`` matrix products, label propagation, distances, joins, sketches
- ``tessera.plans``     per-round saved state for iterative jobs (resume after a stop)
- ``tessera.streaming`` Structured Streaming jobs over arriving edges and matrix entries
- ``tessera.jobs``      whole jobs over a folder of Parquet tables, one function per job
"""

__version__ = "0.1.0"
