"""streamtally: log, clickstream, message-feed and word-count analytics on Apache Spark.

Every operation is a plain ``DataFrame -> DataFrame`` function built from Spark column
expressions, so the same code serves batch tables and Structured Streaming queries.

Layout:

* ``functions``  column expressions (tokenizing, log grammar, lenient times, JSON numbers,
  window bounds, text rendering)
* ``sources``    readers for the raw tables, text folders and Kafka topics
* ``operators``  the analytics themselves (counts, windows, ranking, screens, sketches,
  running totals)
* ``streaming``  streaming jobs with checkpoints, exactly-once tables
* ``plans``      ready-made jobs over a folder of the raw tables, one per named query
"""

__version__ = "0.1.0"
