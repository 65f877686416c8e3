"""twinpages: near-duplicate detection for large text collections on Apache Spark.

The library reads MediaWiki dumps (as XML files or as a table of page rows) or
any table of texts, turns documents into token sets and MinHash signatures and
finds close pairs by Jaccard distance, either approximately with a banded
locality-sensitive hashing join or exactly with a prefix-filtered set join.
Every operation is a function from DataFrame to DataFrame (or Column to
Column), so the work stays inside Spark's optimizer and scales with the
cluster.
"""

__version__ = "0.1.0"
