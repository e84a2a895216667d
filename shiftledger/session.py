"""Session defaults and the shared working folder for written tables.

Every job in this package is a lazy DataFrame plan; the settings here make the
plans behave the same everywhere:

* wall-clock times are parsed and shown in UTC, so a timestamp without a zone
  keeps its digits;
* adaptive execution re-plans joins and aggregations from runtime sizes,
  coalesces small shuffle partitions and splits skewed join partitions;
* generated code stays in methods of at most 8000 bytes, since the JVM only
  interprets larger ones, such as a whole timecard line's parsing;
* tables written by a job land under one shared folder, taken from the
  ``shiftledger.output.dir`` setting, else from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shiftledger.output.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "shiftledger",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, pass the master through ``spark-submit`` instead and set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names, or one in its warehouse, which executors share as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shiftledger-checkpoints"
    sc.setCheckpointDir(conf_value)
    return sc.getCheckpointDir() or conf_value


def materialize(df):
    """Compute ``df`` once into a table under the checkpoint folder and read it back.

    Used for data that several branches of a plan read (the daily hours
    behind a report grid, the parsed lines of the chosen extract files),
    which Spark would otherwise recompute per branch.  Writing a table
    computes it exactly once (a reliable RDD checkpoint would compute it a
    second time to save it) and cuts the lineage, so a lost executor
    re-reads the table instead of recomputing the pipeline.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "tables").rstrip("/")


def table_path(spark: SparkSession, name: str, *identity: object) -> str:
    """A stable location for a job's output table.

    The same job over the same inputs and parameters always writes to the
    same place, so a rerun after a stop replaces the partial output instead
    of leaving a second copy.
    """
    digest = hashlib.sha1("|".join(str(part) for part in identity).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{digest}"
