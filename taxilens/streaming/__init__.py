"""Structured Streaming jobs over trip feeds and integer topics.

Sources are either Spark's Kafka source (``transport="kafka"``, which needs
the spark-sql-kafka package on the classpath) or a folder of Parquet files
holding records with the Kafka record schema (``transport="file"``). Every
query keeps a checkpoint, so a restart resumes where the last run stopped.
"""
