"""stancetide: opinion tracking over short social posts on Spark.

Reads posts from landed message logs, post files and stored search pages;
validates, de-duplicates and cleans them; labels them with a pluggable
sentiment classifier; keeps fault-tolerant running totals per subject; and
turns those totals into head-to-head popularity shares and timelines, in
batch and with Structured Streaming.
"""

__version__ = "0.1.0"
