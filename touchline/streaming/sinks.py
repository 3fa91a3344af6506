"""Tables that streams append to.

A micro-batch writes its own rows and nothing else, so its cost doesn't grow
with the table. Readers reduce the rows to the current state by a rule that
repeated rows don't change (``distinct``, first or maximum per key), so a
micro-batch that Spark runs again after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sources.warehouse import path_exists


def append_rows(batch: DataFrame, path: str, schema: T.StructType) -> None:
    """Add the rows of a micro-batch to the table at ``path``, as few files (``rebalance``)."""
    batch.select(*schema.fieldNames()).hint("rebalance").write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All appended rows, or none when nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
