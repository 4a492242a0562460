"""cartflow: purchase-event analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for decoding, validating and
aggregating purchase events, on stored tables and on Structured Streaming
streams alike, plus the jobs that read the shop's tables and write reports.
"""

__version__ = "0.1.0"
