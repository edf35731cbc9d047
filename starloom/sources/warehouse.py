"""Catalog tables of the star schema, stored as ORC.

Works with Spark's own catalog, with or without Hive support.  ``replace``
gives readers either the old or the new content, never a mix: rows go to a
fresh folder first, and the table is pointed at that folder in one metadata
step.  A write that dies halfway leaves only an unreferenced folder behind.
``replace_all`` does the same for several tables that only make sense together.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column types of the six star tables, in insert order.
STAR_TABLES: dict[str, dict[str, str]] = {
    "Accidents": {
        "Accidents_id": "string", "Time_id": "bigint", "Poi_id": "bigint", "Weather_id": "bigint",
        "Localization_id": "bigint", "Day_id": "bigint", "Accident_duration": "double",
    },
    "Poi": {
        "Poi_id": "int", "Object_poi_count": "int", "Calming_poi_count": "int",
        "Road_poi_count": "int", "Sign_poi_count": "int",
    },
    "Weather": {
        "Weather_id": "int", "Temperature": "float", "Humidity": "float",
        "Visibility": "float", "Weather_condition": "string",
    },
    "Time": {"Time_id": "int", "Interval": "int", "Day": "int", "Month": "int", "Year": "int"},
    "Localization": {
        "Localization_id": "int", "Zip_code": "string", "Street": "string", "City": "string",
        "County": "string", "State": "string", "Country": "string", "Timezone": "string",
    },
    "Day": {
        "Day_id": "int", "Sunrise_Sunset": "string", "Civil_Twilight": "string",
        "Nautical_Twilight": "string", "Astronomical_Twilight": "string",
    },
}


# Database property that names the old folders of tables while they are being switched together.
_SWITCH = "starloom.switch"


def _ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def _schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A database of ORC tables in the session catalog."""

    def __init__(self, spark: SparkSession, database: str = "star", location: str | None = None):
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        self._written: dict[str, set[str]] = {}  # table -> version folders written by this object

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The table's rows; while tables are being switched together, those before the switch."""
        before = self._unfinished_switch().get(table)
        return self.spark.read.orc(before) if before else self.spark.table(self.name(table))

    def drop(self, table: str) -> None:
        """Remove a table from the catalog; no error when it is missing.

        Tables live in folders of their own versions, so dropping one only
        unregisters it: no folder written by an earlier run is deleted.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def create(self, table: str, columns: Mapping[str, str]) -> None:
        """Create an empty, typed ORC table at a fresh folder (nothing if it exists)."""
        if self.exists(table):
            return
        path = self._version_path(table)
        self.spark.createDataFrame([], _ddl(columns)).write.orc(path)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(columns)}) USING orc LOCATION '{path}'")

    def recreate_star(self) -> None:
        """Drop and create the six star tables, empty."""
        for table, columns in STAR_TABLES.items():
            self.drop(table)
            self.create(table, columns)

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows, matching the table's columns by name and converting to its types."""
        target = self.read(table).schema
        df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(
            self.name(table)
        )

    def _version_path(self, table: str) -> str:
        version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        return f"{self.location}/{table.lower()}_versions/{version}"

    def point(self, table: str, path: str, schema: StructType) -> DataFrame:
        """Make ``table`` read the ORC files already written at ``path`` (metadata only)."""
        if self.exists(table) and [(f.name, f.dataType) for f in self.read(table).schema] == [(f.name, f.dataType) for f in schema]:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
        else:  # a new table, or one whose columns or types have changed
            self.drop(table)
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({_schema_ddl(schema)}) USING orc LOCATION '{path}'")
        return self.read(table)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Atomically replace a table's rows (creating it if needed) and return them.

        The rows are written to a new folder; only after the write succeeded
        is the table switched to it.  A failed attempt is never visible, and
        running the same replacement again gives the same rows.
        """
        return self.point(table, self.write_version(df, table), df.schema)

    def write_version(self, df: DataFrame, table: str) -> str:
        """Write rows for ``table`` to a new folder and return it; the table stays as it is."""
        path = self._version_path(table)
        df.write.mode("errorifexists").orc(path)
        self._written.setdefault(table, set()).add(path)
        return path

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables as one update: all of them change, or none does."""
        return self.switch({t: (self.write_version(df, t), df.schema) for t, df in tables.items()})

    def switch(self, versions: Mapping[str, tuple[str, StructType]]) -> dict[str, DataFrame]:
        """Make several tables read the version folders already written for them, all or none.

        The folders in use are noted in the database first and the note is cleared
        last, which completes the update.  Until then ``read`` gives the old
        rows.  An error puts the old folders back at once; after a lost session the next
        ``switch`` or ``undo_unfinished_switch`` does.  One writer at a time may switch tables.
        """
        self.undo_unfinished_switch()
        self._note_switch({table: self._folder(table) if self.exists(table) else None for table in versions})
        try:
            for table, (path, schema) in versions.items():
                self.point(table, path, schema)
        except BaseException:
            self.undo_unfinished_switch()
            raise
        self._note_switch({})
        return {table: self.read(table) for table in versions}

    def undo_unfinished_switch(self) -> None:
        """Put back the folders that tables had before a switch that did not finish."""
        before = self._unfinished_switch()
        for table, path in before.items():
            if path is None:
                self.drop(table)
            elif not self.exists(table) or self._folder(table) != path:
                self.point(table, path, self.spark.read.orc(path).schema)
        if before:
            self._note_switch({})

    def _note_switch(self, folders: dict[str, str | None]) -> None:
        self.spark.sql(f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ('{_SWITCH}' = '{json.dumps(folders)}')")

    def _unfinished_switch(self) -> dict[str, str | None]:
        described = dict(self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").collect())
        noted = re.search(re.escape(_SWITCH) + r",(\{.*?\})\)", described.get("Properties") or "")
        return json.loads(noted[1]) if noted else {}

    def _folder(self, table: str) -> str:
        """The folder that the catalog table reads."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return [r.data_type for r in rows if r.col_name == "Location"][-1]

    def remove_replaced(self, table: str) -> int:
        """Delete the versions of ``table`` that this object wrote and the table no longer reads.

        Returns the bytes freed.  Folders written by other sessions are never touched,
        since those may still be filling or reading them; a load that cleans up after itself
        leaves none.  Call it once no query reads the old rows any more.
        """
        current, freed = self._path(self._folder(table)), 0
        for path in sorted(self._written.get(table, ())):
            folder = self._path(path)
            if folder.toUri().getPath() != current.toUri().getPath():
                files = folder.getFileSystem(self._hadoop())
                freed += files.getContentSummary(folder).getLength()
                if not files.delete(folder, True):
                    raise OSError(f"could not delete {path}")
                self._written[table].discard(path)
        return freed

    def replaced_files(self, table: str) -> int:
        """Number of files in storage that belong to replaced versions of ``table``, whoever wrote them."""
        current = self._path(self._folder(table))
        versions = self._path(f"{self.location}/{table.lower()}_versions")
        files = versions.getFileSystem(self._hadoop())
        if not files.exists(versions):
            return 0
        count = files.getContentSummary(versions).getFileCount()
        inside = current.getParent().toUri().getPath() == versions.toUri().getPath()
        return count - (files.getContentSummary(current).getFileCount() if inside else 0)

    def _hadoop(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
