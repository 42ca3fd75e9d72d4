"""taxilens: taxi-trip analytics on Spark.

Loads raw trip feeds and untidy CSV lookups into typed DataFrames, answers
questions about distance, revenue, payments, tips, duration and locations,
computes statistics and map summaries as distributed jobs, and publishes and
consumes integer message topics with Structured Streaming.

Every public function maps DataFrames to DataFrames (or starts a streaming
query); nothing pulls a table through the Spark driver.
"""

__version__ = "0.1.0"
