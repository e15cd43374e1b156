"""moodgauge: sentiment tallies for streams and tables of short social posts, on Spark.

Posts arrive as JSON records on a topic.  The library validates and decodes
them, labels each post with one of five sentiment classes, counts negative,
positive and neutral posts in 10-second event-time windows (overall, per
author and per first hashtag), keeps those counts in a revisable window
table, and answers trailing day / month / year questions from that table.

Every transformation is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so the same code serves batch
jobs and Structured Streaming queries.
"""

__all__ = ["schemas"]
