"""Continuous jobs over landing folders, on Structured Streaming.

Each raw table lands as Parquet files under ``<landing>/<table>/batch_date=<day>/``, one
day after the other. Streams read those folders with the tables' declared schemas. Sinks
are exactly-once: ``foreachBatch`` handlers write each micro-batch's output and state under
its epoch id with overwrite, so a micro-batch replayed after a restart rewrites the same
files, and Spark's checkpoint decides where a restarted query resumes.
"""
