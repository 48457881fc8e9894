"""Structured Streaming jobs over registration exports arriving as Parquet files.

The registry drops export files into a landing folder in load order.  Each job
reads that folder as a stream (``maxFilesPerTrigger`` bounds a micro-batch),
keeps its state durable in its checkpoint folder, and writes its output so that
a restart resumes from the last committed batch without emitting a row twice:

* stateless jobs use Spark's file sink, whose metadata log makes output exactly-once;
* stateful jobs use Spark's state store (streaming aggregation, ``dropDuplicates``);
* jobs that need whole-table logic per batch use ``foreachBatch`` and write each
  batch to its own folder ``batch_id=<n>``; a batch whose folder is already
  committed is skipped when Spark replays it after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regatlas.functions.labels import registrant_origin
from regatlas.functions.numbers import geojson_point
from regatlas.functions.text import address_key
from regatlas.operators import addresses as addr
from regatlas.operators.locations import dedupe_geocodes
from regatlas.operators.marts import REPORTING_DATE, as_timestamp, horizon
from regatlas.operators.ordering import exclusive_prefix_max
from regatlas.schema import ADDRESS_SCHEMA, EXPORT_COLUMNS, EXPORT_SCHEMA
from regatlas.session import materialize
from regatlas.sources.tables import TableStore

LATENESS = dt.timedelta(days=30)


def registration_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The export files of ``landing_dir`` as a stream, oldest file first; with None, all new files are one batch."""
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a query over everything available, then stop.

    ``state_partitions`` sets the number of state-store partitions of a
    stateful query when it first starts (Spark keeps that number in the
    checkpoint); size it to the expected state, not to the session default.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# --- per-batch folders for foreachBatch sinks ----------------------------------

class BatchFolders:
    """Output of a ``foreachBatch`` sink: one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self, batch_id: int) -> list[tuple[int, bool]]:
        """Numbers of the writes begun for a batch, and whether each was committed."""
        folder = self._Path(f"{self.root}/batch_id={batch_id}")
        if not self._fs.exists(folder):
            return []
        begun = [s.getPath() for s in self._fs.listStatus(folder) if s.getPath().getName().startswith("attempt=")]
        return sorted((int(p.getName().split("=", 1)[1]), self._fs.exists(self._Path(p, "_SUCCESS"))) for p in begun)

    def path(self, batch_id: int) -> str:
        """Folder of the batch's committed write."""
        done = [n for n, committed in self._attempts(batch_id) if committed]
        return f"{self.root}/batch_id={batch_id}/attempt={done[0]}"

    def committed(self, batch_id: int) -> bool:
        return any(committed for _, committed in self._attempts(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch once; a replay of a committed batch is a no-op.

        A write that was stopped halfway stays where it is, unread, and the
        batch is written again beside it.
        """
        begun = self._attempts(batch_id)
        if not any(committed for _, committed in begun):
            number = begun[-1][0] + 1 if begun else 1
            df.write.mode("errorifexists").parquet(f"{self.root}/batch_id={batch_id}/attempt={number}")

    def batch_ids(self) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        ids = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch_id="):
                batch = int(name.split("=", 1)[1])
                if self.committed(batch):
                    ids.append(batch)
        return sorted(ids)

    def read_latest(self, schema: T.StructType, before: int) -> DataFrame:
        """Rows of the newest committed batch below ``before`` (empty when there is none)."""
        ids = [b for b in self.batch_ids() if b < before]
        return self.read(schema, only=ids[-1:]) if ids else self.read(schema, only=[])

    def read(self, schema: T.StructType, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """Rows of all committed batches (those below ``before`` when given), with ``batch_id``."""
        ids = only if only is not None else [b for b in self.batch_ids() if before is None or b < before]
        if not ids:
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())]))
        return (self.spark.read.option("basePath", self.root).schema(schema)
                .parquet(*[self.path(b) for b in ids])
                .withColumn("batch_id", F.col("batch_id").cast("int")).drop("attempt"))


# --- jobs ------------------------------------------------------------------------

def registrations_per_year_stream(stream: DataFrame, out: TableStore, checkpoint: str,
                                  name: str = "stream_registrations_per_year",
                                  state_partitions: int | None = None) -> DataFrame:
    """Registrations per issue year and registrant origin, kept current as records arrive.

    A streaming aggregation keeps the running counts in the state store; after
    each batch the whole (small) result table is published as a new version.
    There is no lateness cut-off: records issued long ago still count.
    """
    counts = (stream.where(F.col("ngaycapsodangky").isNotNull())
              .groupBy(F.year("ngaycapsodangky").cast("int").alias("year"),
                       registrant_origin(F.col("nuocdangky")).alias("registrant_origin"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.replace(name, batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, state_partitions)
    return out.read(name, T.StructType([T.StructField("year", T.IntegerType()),
                                        T.StructField("registrant_origin", T.StringType()),
                                        T.StructField("registration_count", T.LongType())]))


def expiry_status_stream(stream: DataFrame, out_dir: str, checkpoint: str, as_of=REPORTING_DATE) -> DataFrame:
    """Tag each arriving record as expired, expiring, valid or unknown on ``as_of`` (file sink)."""
    e = F.col("ngayhethansodangky")
    status = (F.when(e.isNull(), "unknown")
              .when(e <= as_timestamp(as_of), "expired")
              .when(e <= as_timestamp(horizon(as_of)), "expiring")
              .otherwise("valid"))
    tagged = stream.select(F.col("sodangky").alias("registration_no"), e.alias("expires_at"), "loaded_at",
                           status.alias("status"))
    _run(tagged.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return stream.sparkSession.read.parquet(out_dir)


def production_locations_stream(stream: DataFrame, geocodes: DataFrame, out_dir: str,
                                checkpoint: str) -> DataFrame:
    """Attach stored coordinates and a GeoJSON point to records as they arrive.

    A stream-static left join against one usable geocode per address key; the
    geocode table is fixed for the run, and reduced once before it starts.
    """
    points = materialize(dedupe_geocodes(geocodes).select(
        "address_key", "latitude", "longitude", "location",
        geojson_point(F.col("latitude"), F.col("longitude")).alias("geometry")), "stream-points")
    rows = (stream.where(F.col("diachisanxuat").isNotNull())
            .select(F.col("sodangky").alias("registration_no"), F.col("tencongtysanxuat").alias("manufacturer"),
                    F.col("diachisanxuat").alias("site_address"), F.col("nuocsanxuat").alias("site_country"),
                    address_key(F.col("diachisanxuat")).alias("address_key")))
    enriched = (rows.join(points, "address_key", "left")
                .select("registration_no", "manufacturer", "site_address", "site_country",
                        "latitude", "longitude", "location", "geometry"))
    _run(enriched.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return stream.sparkSession.read.parquet(out_dir)


def dedupe_registrations_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                                state_partitions: int | None = None) -> DataFrame:
    """Emit only the first arrival of each (registration number, issue date).

    In each batch an aggregation picks each key's earliest record (smallest load
    time, then smallest row), and keys that an earlier batch emitted are
    dropped.  What was emitted is the state, so neither clocks nor watermarks
    matter, and a key's later arrivals never replace its first.  Records missing
    either key all pass.  Returns all emitted records.
    """
    cols = EXPORT_COLUMNS
    key = ["sodangky", "ngaycapsodangky"]
    has_key = F.col("sodangky").isNotNull() & F.col("ngaycapsodangky").isNotNull()
    folders = BatchFolders(stream.sparkSession, out_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.where(has_key).groupBy(*key)
                  .agg(F.min(F.struct("loaded_at", F.struct(*cols).alias("row"))).alias("first")).select("first.row.*"))
        seen = folders.read(EXPORT_SCHEMA, before=batch_id).select(*key)
        folders.write(batch_id, firsts.join(seen, key, "left_anti").select(*cols)
                      .unionByName(batch.where(~has_key).select(*cols)))

    _run(stream.writeStream.outputMode("append").foreachBatch(emit), checkpoint, state_partitions)
    return folders.read(EXPORT_SCHEMA).drop("batch_id")


def new_addresses_stream(stream: DataFrame, start: DataFrame, out_root: str, checkpoint: str,
                         state_partitions: int | None = None) -> DataFrame:
    """Append each unseen (address, country) pair to the dimension as records arrive.

    ``dropDuplicates`` keeps every pair seen in the state store, so a pair is
    handed on once across batches and restarts.  Each batch drops pairs of the
    starting dimension and numbers the rest above the high-water id, which is
    kept per batch in a one-row side table.  The starting dimension is stored
    as batch -1.  Returns the whole dimension.
    """
    spark = stream.sparkSession
    folders = BatchFolders(spark, f"{out_root}/dimension")
    marks = BatchFolders(spark, f"{out_root}/high_water")
    start = start.select("id", *addr.PAIR)
    folders.write(-1, start)
    marks.write(-1, start.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("high")))
    high_schema = T.StructType([T.StructField("high", T.LongType())])
    pairs = (stream.where(F.col("diachisanxuat").isNotNull() & F.col("nuocsanxuat").isNotNull())
             .select(*addr.PAIR).dropDuplicates(addr.PAIR))

    def append(batch: DataFrame, batch_id: int) -> None:
        if folders.committed(batch_id) and marks.committed(batch_id):
            return
        high = marks.read_latest(high_schema, before=batch_id).collect()[0]["high"]
        fresh = addr.assign_address_ids(addr.unseen_pairs(batch, start), high)
        if not folders.committed(batch_id):
            folders.write(batch_id, fresh)
        written = folders.read(ADDRESS_SCHEMA, only=[batch_id])
        marks.write(batch_id, written.agg(F.coalesce(F.max("id"), F.lit(high)).cast("bigint").alias("high")))

    _run(pairs.writeStream.outputMode("append").foreachBatch(append), checkpoint, state_partitions)
    return folders.read(ADDRESS_SCHEMA).drop("batch_id")


def _ts(value: dt.datetime | None):
    """A timestamp-without-time-zone literal (null for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_STATE_SCHEMA = T.StructType([
    T.StructField("last_loaded", T.TimestampNTZType()),
    T.StructField("max_before_last", T.TimestampNTZType()),
    T.StructField("max_issue", T.TimestampNTZType()),
])
_DAILY_SCHEMA = T.StructType([
    T.StructField("issue_day", T.DateType()),
    T.StructField("on_time", T.LongType()),
    T.StructField("late", T.LongType()),
])


def daily_issue_counts_stream(stream: DataFrame, out_root: str, checkpoint: str,
                              lateness: dt.timedelta = LATENESS) -> tuple[DataFrame, DataFrame]:
    """Daily counts by issue date, with records later than ``lateness`` counted apart.

    A record is late when its issue date is more than ``lateness`` before the
    greatest issue date among records loaded strictly earlier.  That maximum
    is exact for any batch size: the state carries the last load time, the
    greatest issue date before it and the overall greatest, and inside a batch
    the running maximum over load times comes from
    :func:`~regatlas.operators.ordering.exclusive_prefix_max`.  Late records go
    to their own table.  Returns (daily counts, late records).
    """
    spark = stream.sparkSession
    counts = BatchFolders(spark, f"{out_root}/daily")
    late_rows = BatchFolders(spark, f"{out_root}/late")
    states = BatchFolders(spark, f"{out_root}/state")
    rows = stream.where(F.col("ngaycapsodangky").isNotNull())
    gap = F.expr(f"INTERVAL {lateness.days} DAYS")

    def process(batch: DataFrame, batch_id: int) -> None:
        if counts.committed(batch_id) and late_rows.committed(batch_id) and states.committed(batch_id):
            return
        prior = states.read_latest(_STATE_SCHEMA, before=batch_id).collect()
        last, before_last, top = (prior[0]["last_loaded"], prior[0]["max_before_last"], prior[0]["max_issue"]) \
            if prior else (None, None, None)
        inside = exclusive_prefix_max(batch, "loaded_at", "ngaycapsodangky", "_inside")
        if last is None:
            carried = _ts(None)
        else:
            carried = F.when(F.col("loaded_at") == _ts(last), _ts(before_last)).otherwise(_ts(top))
        tagged = (batch.join(inside, "loaded_at", "left")
                  .withColumn("_w", F.greatest("_inside", carried))
                  .withColumn("_late", F.coalesce(F.col("ngaycapsodangky") < F.col("_w") - gap, F.lit(False))))
        tagged = tagged.checkpoint()
        daily = (tagged.groupBy(F.to_date("ngaycapsodangky").alias("issue_day"))
                 .agg(F.count(F.when(~F.col("_late"), 1)).cast("bigint").alias("on_time"),
                      F.count(F.when(F.col("_late"), 1)).cast("bigint").alias("late")))
        summary = batch.agg(F.max("loaded_at").alias("bl"), F.max("ngaycapsodangky").alias("bi")).collect()[0]
        new_last = max([v for v in (last, summary["bl"]) if v is not None], default=None)
        new_top = max([v for v in (top, summary["bi"]) if v is not None], default=None)
        if new_last is not None and last is not None and new_last == last:
            new_before = before_last
        else:
            below = batch.where(F.col("loaded_at") < _ts(new_last)).agg(F.max("ngaycapsodangky")).collect()[0][0]
            new_before = max([v for v in (top, below) if v is not None], default=None)
        counts.write(batch_id, daily)
        late_rows.write(batch_id, tagged.where(F.col("_late")).select(*EXPORT_COLUMNS))
        states.write(batch_id, spark.createDataFrame([(new_last, new_before, new_top)], _STATE_SCHEMA))

    _run(rows.writeStream.outputMode("append").foreachBatch(process), checkpoint)
    daily = (counts.read(_DAILY_SCHEMA).groupBy("issue_day")
             .agg(F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late")))
    return daily, late_rows.read(EXPORT_SCHEMA).drop("batch_id")
