"""Readers for the registry export, the state tables and the place lists.

Every reader is lazy: it touches only Parquet footers until an action runs, so
column checks happen before any row is read and Catalyst can push filters and
column pruning into the scans.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.schema import ADDRESS_SCHEMA, GEOCODE_SCHEMA, MISS_SCHEMA, REQUIRED_COLUMNS, WORKING_TO_EXPORT

REGISTRATIONS = "pharmaceutical_data"
ADDRESSES = "manufacturing_addresses"
GEOCODES = "geocoded_addresses"
GAZETTEER = "gazetteer"
LOCALITIES = "localities"
FAULTS = "geocoder_faults"
MISSES = "geocode_misses"
CATALOG = "table:"


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def catalog_name(data_dir: str, name: str) -> str | None:
    """The catalog's name of a table when ``data_dir`` is ``table:<database>``, else None."""
    return f"{data_dir[len(CATALOG):]}.{name}" if data_dir.startswith(CATALOG) else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, or of a catalog database written as ``table:<database>``."""
    listed = catalog_name(data_dir, name)
    return spark.table(listed) if listed else spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    listed = catalog_name(data_dir, name)
    if listed:
        return spark.catalog.tableExists(listed)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_optional(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read a state table, or an empty frame of ``schema`` when it does not exist yet."""
    if not table_exists(spark, data_dir, name):
        return spark.createDataFrame([], schema)
    return read_table(spark, data_dir, name)


def check_columns(df: DataFrame, required, what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def raw_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as stored, after checking that the eight required columns exist."""
    df = read_table(spark, data_dir, REGISTRATIONS)
    check_columns(df, REQUIRED_COLUMNS, REGISTRATIONS)
    return df


def to_working_names(raw: DataFrame) -> DataFrame:
    """Rename the eight required export columns to working names; other columns pass through."""
    check_columns(raw, REQUIRED_COLUMNS, "registrations")
    return raw.withColumnsRenamed(REQUIRED_COLUMNS)


def to_export_names(df: DataFrame) -> DataFrame:
    """Inverse of :func:`to_working_names`."""
    return df.withColumnsRenamed({k: v for k, v in WORKING_TO_EXPORT.items() if k in df.columns})


def load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry export with working names for the required columns."""
    return to_working_names(raw_registrations(spark, data_dir))


def read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional(spark, data_dir, ADDRESSES, ADDRESS_SCHEMA)


def read_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional(spark, data_dir, GEOCODES, GEOCODE_SCHEMA)


def read_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional(spark, data_dir, MISSES, MISS_SCHEMA)


def read_places(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The street-level gazetteer and the locality list (place, latitude, longitude)."""
    gaz = read_table(spark, data_dir, GAZETTEER).select("place", "latitude", "longitude")
    loc = read_table(spark, data_dir, LOCALITIES).select("place", "latitude", "longitude")
    return gaz, loc


def read_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FAULTS).select("place", F.col("attempt").cast("int"), "outcome")


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short digest of the named input files' paths, sizes and modification times.

    Of a catalog table it takes the data files' names, which each write chooses
    anew.  Work folders keyed by it are reused by a rerun on unchanged inputs
    and never by a run on changed ones.
    """
    jvm = spark.sparkContext._jvm
    parts = []
    for name in names:
        if not table_exists(spark, data_dir, name):
            parts.append(f"{name}:absent")
            continue
        if catalog_name(data_dir, name):
            parts.append(f"{name}:{sorted(read_table(spark, data_dir, name).inputFiles())}")
            continue
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
