"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new path in the folder that all executors share.

    That is ``spark.checkpoint.dir``, or the warehouse where it is not set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    The rows are computed once, later steps do not repeat the work above
    them, and a lost executor costs no more than a second read.
    """
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
