"""fraudlens: fraud-labelled payment analytics on Spark.

Card and bank feeds arrive in different shapes. This library brings them into
one canonical transaction schema, ingests their JSON messages with restartable
Structured Streaming jobs that store detail rows and per-batch summaries, and
computes fraud rates, amount distributions and cross-source comparisons as
ordinary DataFrames built from Spark's own operators.

Subpackages:

* ``functions``  column expressions: JSON codec, canonical fields, formatting
* ``operators``  DataFrame -> DataFrame transforms and aggregates
* ``sources``    reading and writing feeds, message logs and the store
* ``plans``      whole jobs composed from the above, addressed by name
* ``streaming``  the ingest stream, running totals and console preview
"""

__version__ = "0.1.0"
