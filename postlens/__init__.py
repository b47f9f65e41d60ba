"""postlens: social-post analytics as Spark DataFrame and Structured Streaming jobs.

Layout:

- ``sources``   readers and writers: parquet tables, the headerless Latin-1 CSV
                archive, JSON messages, and the message feed decoder.
- ``functions`` column expressions: text patterns and cleaning chains, the
                Porter2 stemmer as array expressions, size-checked word lookups.
- ``operators`` DataFrame -> DataFrame building blocks (posts, entities,
                cleaning, sentiment, keywords, topics, sketches, classifier).
- ``plans``     end-to-end jobs ``(spark, folder) -> DataFrame`` that read the
                named tables in a folder and compose the operators.
- ``streaming`` the feed read as a stream, with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
