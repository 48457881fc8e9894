"""Parquet tables kept as numbered, complete versions.

Parquet has no transactions, and Spark cannot overwrite a folder it is reading
from.  Each full write therefore lands in a new folder ``<root>/<table>/v<NNNNNN>``;
Spark's commit protocol drops ``_SUCCESS`` there once every task has committed,
and readers take the newest folder that has it.  A failed write leaves the
previous version readable, and a rerun never sees half a table.  Insert-only
changes (new addresses, new geocodes) are appended to the newest version
instead of rewriting it.  Old versions are kept; retention is left to the
operator of the warehouse.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regatlas.session import warehouse_root

_VERSION = re.compile(r"^v(\d{6,})$")


class TableStore:
    """Versioned tables under one root folder (a warehouse on shared storage)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_folders(self, name: str) -> list[tuple[int, bool]]:
        path = self._Path(self.table_dir(name))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            match = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and match:
                done = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                found.append((int(match.group(1)), done))
        return sorted(found)

    def latest_path(self, name: str) -> str | None:
        done = [v for v, ok in self._version_folders(name) if ok]
        return f"{self.table_dir(name)}/v{done[-1]:06d}" if done else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The newest complete version, or an empty frame of ``schema`` (None without one)."""
        path = self.latest_path(name)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the newest version of ``name`` (creating it when absent).

        Spark's commit protocol moves the new files into the version folder
        only when every task has finished, so readers see all of the appended
        rows or none; rows already stored are not rewritten.
        """
        self.add(name, df)
        return self.read(name)

    def add(self, name: str, df: DataFrame) -> None:
        """As :meth:`append`, without listing the table's files to read it back."""
        path = self.latest_path(name)
        if path is None:
            self.replace(name, df)
        else:
            df.write.mode("append").parquet(path)

    def next_path(self, name: str) -> str:
        """Folder for the next version of ``name`` (for writers other than DataFrames, e.g. models)."""
        folders = self._version_folders(name)
        version = (folders[-1][0] + 1) if folders else 1
        return f"{self.table_dir(name)}/v{version:06d}"

    def replace(self, name: str, df: DataFrame, attempts: int = 3, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the new complete version of ``name`` and return it read back.

        Two writers racing for the same version number cannot overwrite each
        other: the loser finds the folder taken and moves on to the next number.
        """
        for attempt in range(attempts):
            path = self.next_path(name)
            try:
                df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
                return self.spark.read.parquet(path)
            except AnalysisException as err:
                if "already exists" not in str(err) or attempt == attempts - 1:
                    raise
        raise RuntimeError("unreachable")
