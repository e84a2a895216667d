"""Tables that stay readable while they are replaced.

Every write goes to a folder of its own. A small pointer file then names the
folders that make up the table, and appears under its final name by one rename.
So a reader sees the table before or after a change and never between, a stop
at any point leaves the table as it was, and whoever read an earlier state can
go on reading it: no folder is changed or removed once it is written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTERS, DATA = "pointers", "data"
#: The part of rows whose column to split by is null.
NO_VALUE = "none"


class PublishedTable:
    """A table under ``path``, whole or in parts by the values of one column (such as a month)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _storage(self, path: str):
        """The storage that holds ``path``, and ``path`` as it names it."""
        named = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return named.getFileSystem(self.spark._jsc.hadoopConfiguration()), named

    def _state(self) -> dict:
        """What the newest pointer says: its number, the table's schema and the folder of each part."""
        storage, pointers = self._storage(f"{self.path}/{POINTERS}")
        names = [status.getPath().getName() for status in storage.listStatus(pointers)] if storage.exists(pointers) else []
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return {"number": 0, "parts": {}}
        stream = storage.open(self._storage(f"{self.path}/{POINTERS}/{max(numbers):010d}.json")[1])
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _point_to(self, state: dict) -> None:
        """Make ``state`` the table's newest; fails if another writer has taken its number meanwhile."""
        name = f"{self.path}/{POINTERS}/{state['number']:010d}.json"
        storage, draft = self._storage(f"{self.path}/{POINTERS}/{uuid.uuid4().hex}.draft")
        stream = storage.create(draft)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        final = self._storage(name)[1]
        if storage.exists(final) or not storage.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another writer")

    def exists(self) -> bool:
        return self._state()["number"] > 0

    def read(self, parts: list[str | None] | None = None) -> DataFrame:
        """The current rows, of the whole table or of some parts; later writes do not touch them."""
        state = self._state()
        if not state["number"]:
            raise FileNotFoundError(f"no table was published at {self.path}")
        wanted = state["parts"] if parts is None else {NO_VALUE if part is None else part for part in parts}
        return self._rows(StructType.fromJson(state["schema"]), [folder for part, folder in state["parts"].items() if part in wanted])

    def _rows(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{DATA}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _written(self, rows: DataFrame, column: str | None) -> dict[str, str]:
        """Write ``rows`` to a new folder, and name the folder of each part."""
        folder = uuid.uuid4().hex
        target = f"{self.path}/{DATA}/{folder}"
        if column is None:
            rows.write.parquet(target)
            return {"": folder}
        part = F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))
        rows.withColumn("part", part).write.partitionBy("part").parquet(target)
        storage, written = self._storage(target)
        names = [status.getPath().getName() for status in storage.listStatus(written)]
        return {unquote(name.removeprefix("part=")): f"{folder}/{name}" for name in names if name.startswith("part=")}

    def _publish(self, rows: DataFrame, column: str | None, keep: bool) -> DataFrame:
        before = self._state()
        parts = self._written(rows, column)
        self._point_to({"number": before["number"] + 1, "schema": rows.schema.jsonValue(), "parts": (before["parts"] if keep else {}) | parts})
        return self._rows(rows.schema, parts.values())

    def replace(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        """Publish ``rows`` as the whole table, in parts by ``column`` if it is given, and read back just these."""
        return self._publish(rows, column, keep=False)

    def replace_parts(self, rows: DataFrame, column: str) -> DataFrame:
        """Publish ``rows`` in place of all parts whose value of ``column`` occurs in them, and read back just these.

        Other parts stay. The column should have few values, since each becomes a folder.
        """
        return self._publish(rows, column, keep=True)

    def superseded(self) -> list[str]:
        """Folders that the current table no longer uses, for whoever decides how long old results stay readable."""
        storage, data = self._storage(f"{self.path}/{DATA}")
        used = {folder.split("/")[0] for folder in self._state()["parts"].values()}
        names = [status.getPath().getName() for status in storage.listStatus(data)] if storage.exists(data) else []
        return [f"{self.path}/{DATA}/{name}" for name in sorted(names) if name not in used]
