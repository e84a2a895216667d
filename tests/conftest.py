"""One local Spark session for all tests."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from shiftledger.session import OUTPUT_DIR_CONF, SESSION_DEFAULTS

    scratch = tempfile.mkdtemp(prefix="shiftledger-test-")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config(OUTPUT_DIR_CONF, os.path.join(scratch, "tables")))
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(OUTPUT_DIR_CONF, os.path.join(scratch, "tables"))
    yield session
