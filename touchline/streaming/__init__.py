"""Continuous versions of the ingest, first-touch, rollup and publish jobs.

Each job holds its running state in Spark's state store under a checkpoint
folder and writes through ``foreachBatch`` into partitioned Parquet tables
by replacing keys. A replayed micro-batch replaces the same keys with the
same rows, so a restart from the checkpoint neither loses nor repeats rows.
"""
