"""Reading a source and writing a target by name: Parquet paths, catalog tables, or JDBC.

A source or target is written as ``parquet:<path>`` (or a bare path),
``table:<catalog name>`` or ``jdbc:<url>#<table>``.  JDBC reads are split
into ``partitions`` range queries over a numeric or date column so that many
executors read in parallel instead of one connection pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.session import warehouse_root
from regatlas.sources.tables import TableStore


def _split(spec: str) -> tuple[str, str]:
    if spec.startswith("table:"):
        return "table", spec[len("table:"):]
    if spec.startswith("jdbc:"):
        return "jdbc", spec
    if spec.startswith("parquet:"):
        return "parquet", spec[len("parquet:"):]
    return "parquet", spec


def _jdbc_parts(spec: str) -> tuple[str, str]:
    url, sep, table = spec.partition("#")
    if not sep or not table:
        raise ValueError("a JDBC source is written jdbc:<url>#<table>")
    return url, table


def read_source(spark: SparkSession, spec: str, partition_column: str | None = None,
                partitions: int = 0, options: dict[str, str] | None = None) -> DataFrame:
    """Read the source named by ``spec``.

    For JDBC with ``partition_column`` and ``partitions``, the column's bounds
    are fetched first (one small query) and the read is split into that many
    ranges; ``options`` carries driver, user and password.
    """
    kind, name = _split(spec)
    if kind == "table":
        return spark.table(name)
    if kind == "parquet":
        return spark.read.parquet(name)
    url, table = _jdbc_parts(name)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column and partitions > 1:
        bounds = (reader.load().agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
                  .first())
        if bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
                      .option("numPartitions", str(partitions)))
    return reader.load()


def _same_shape(spark: SparkSession, name: str, df: DataFrame) -> bool:
    """Whether files of ``df`` can take the place of the table's own."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    columns = [(f.name, f.dataType) for f in spark.table(name).schema]
    return (about.get("Provider", "").lower() == "parquet" and columns == [(f.name, f.dataType) for f in df.schema]
            and not any(c.isPartition for c in spark.catalog.listColumns(name)))


def _replace_table(df: DataFrame, name: str) -> None:
    spark = df.sparkSession
    store = TableStore(spark, f"{warehouse_root(spark)}/catalog_versions")
    store.replace(name, df)
    path = store.latest_path(name)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    elif spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    elif _same_shape(spark, name, df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{path.rsplit('/', 1)[-1]}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def write_target(df: DataFrame, spec: str, options: dict[str, str] | None = None,
                 partitions: int | None = None) -> None:
    """Write ``df`` to the target named by ``spec``.

    A catalog table is written to a new folder, and only then does the name
    point there, so readers see the previous rows until the new ones are
    complete.  The files it had before stay where they are.  A table that had
    other columns or another format is renamed to ``<name>_until_v<NNNNNN>``.
    A JDBC table is replaced by truncating it, so grants and indexes survive; ``partitions``
    caps the number of concurrent connections.
    """
    kind, name = _split(spec)
    if kind == "table":
        _replace_table(df, name)
        return
    if kind == "parquet":
        raise ValueError("write Parquet tables through TableStore, which versions them")
    url, table = _jdbc_parts(name)
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("truncate", "true"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
