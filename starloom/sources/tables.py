"""Read the named tables of a folder lazily, so scans keep pushdown and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Tables stored as ``<root>/<name>.<format>`` (Parquet by default).

    ``tables.accident_rows`` or ``tables["accident_rows"]`` returns a lazy
    DataFrame; nothing is read until an action runs, so a job that selects
    two columns reads two columns.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def stream(self, name: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
        """The table as a file stream, in batches of up to ``bytes_per_batch`` bytes of files.

        Every batch has a fixed cost, so their number follows the data, however many
        files it comes in.  A larger file is a batch of its own.

        The path is given as a one-character glob so that it names the table
        whether it is stored as one file or as a folder of files (a file
        stream otherwise insists on a folder).
        """
        schema = self[name].schema
        path = self.path(name)
        pattern = f"{path[:-1]}[{path[-1]}]"
        return (
            self.spark.readStream.schema(schema)
            .format(self.fmt)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .load(pattern)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
