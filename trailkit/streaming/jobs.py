"""Streaming versions of the fix, trip and detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkit import schemas
from trailkit.operators import camera
from trailkit.functions.timefn import as_instant
from trailkit.operators.quality import fix_problem
from trailkit.plans import incremental, trip_store

SESSION_GAP = "300 seconds"


def fixes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of fixes from Parquet files landing in ``path``, with the fixes schema."""
    reader = spark.readStream.schema(schemas.FIXES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def detections_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DETECTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _store_new(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the distinct rows of a micro-batch that no earlier batch has stored.

    Copies of a row share its arrival time, so only stored rows of the batch's own arrival
    days are compared, however late the batch comes. Replaying a batch writes the same files.
    """
    spark, columns = batch.sparkSession, batch.columns
    rows = batch.distinct().withColumn("recv_day", F.to_date("recv_time"))
    days = [r[0] for r in rows.select("recv_day").distinct().collect()]
    schema = rows.withColumn("batch", F.lit(0)).schema
    rows.limit(0).withColumn("batch", F.lit(0)).write.mode("append").partitionBy("recv_day", "batch").parquet(path)
    stored = spark.read.schema(schema).parquet(path).where(F.col("recv_day").isin(days) & (F.col("batch") < int(batch_id)))
    stored = stored.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    (rows.join(stored, same, "left_anti").withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("recv_day", "batch").parquet(path))


def ingest_fixes(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Check arriving fixes; store each distinct good row once and quarantine bad rows.

    Good rows go to ``out_dir/fixes``, bad rows with a reason to ``out_dir/quarantine``, both in
    one folder per arrival day and micro-batch. No row is too late to be stored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", fix_problem())
        _store_new(tagged.where(F.col("reason").isNull()).select(*schemas.FIX_COLUMNS), f"{out_dir}/fixes", batch_id)
        _store_new(tagged.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine", batch_id)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_stored_fixes(spark: SparkSession, path: str) -> DataFrame:
    """The fixes that a stream stored in ``path``, without the columns that name its folders."""
    return spark.read.schema(schemas.FIXES).parquet(path).select(*schemas.FIX_COLUMNS)


def dedupe_fixes(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Store each distinct fix row once in ``out_dir``, however late its copies arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _store_new(batch.select(*schemas.FIX_COLUMNS), out_dir, batch_id)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def georeference_detections(stream: DataFrame, models: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Convert arriving detections to map coordinates with fixed per-camera models."""
    geo = camera.georeference(stream, models)
    writer = geo.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def maintain(stream: DataFrame, root: str, outputs, checkpoint: str, available_now: bool = True,
             processing_time: str | None = None) -> StreamingQuery:
    """Keep per-device tables under ``root`` current as fixes arrive.

    ``outputs`` names the tables of :data:`trailkit.plans.incremental.DERIVED` with their
    schemas. Each micro-batch stores its fixes and recomputes only the devices it touched,
    so late fixes that split, merge or renumber trips rewrite exactly those devices.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        incremental.apply_batch(batch.sparkSession, root, batch, str(batch_id), outputs)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def segment_trips(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep trip labels of all arrived fixes current (``root/segmented``)."""
    return maintain(stream, root, {"segmented": incremental.SEGMENTED_SCHEMA}, checkpoint, **kw)


def upsert_trips(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep the trips under ``root`` current as fixes arrive (see :mod:`trailkit.plans.trip_store`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        trip_store.merge_fixes(batch.sparkSession, root, batch, str(batch_id))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def device_sessions(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep per-device sessions (``root/sessions``) current; late fixes are never dropped."""
    return maintain(stream, root, {"sessions": incremental.SESSIONS_SCHEMA}, checkpoint, **kw)


def sessions_with_watermark(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "2 hours",
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Emit each device session once it is final, dropping fixes later than ``lateness``.

    Uses Spark's session windows with a 300 s gap in event time; state for a session is
    dropped once the watermark passes its end, so memory stays bounded.
    """
    sess = (
        stream.where(F.col("device_id").isNotNull() & F.col("datetime").isNotNull())
        .withColumn("_event", as_instant("datetime"))
        .withWatermark("_event", lateness)
        .groupBy("device_id", F.session_window("_event", SESSION_GAP).alias("s"))
        .agg(F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"),
             F.count(F.lit(1)).alias("n_fixes"))
        .select("device_id", "session_start", "session_end", "n_fixes")
    )
    writer = sess.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def hourly_fix_counts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep hourly fix and device counts (``root/hourly``) current, late rows included.

    Each micro-batch stores its per-(hour, device) counts in its own partition, then
    recomputes the hours of the days it touched.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = (batch.where(F.col("datetime").isNotNull())
                .select(F.date_trunc("hour", "datetime").alias("hour"), "device_id")
                .groupBy("hour", "device_id").agg(F.count(F.lit(1)).alias("n"))
                .withColumns({"day": F.to_date("hour"), "batch": F.lit(int(batch_id))}))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(f"{root}/hour_devices"))
        # Days are few per batch (a bounded list of dates, not data); read back what was stored.
        stored = spark.read.schema(part.schema).parquet(f"{root}/hour_devices").where(
            F.col("batch") == int(batch_id))
        days = [r[0] for r in stored.select("day").distinct().collect()]
        if not days:
            return
        store = spark.read.schema(part.schema).parquet(f"{root}/hour_devices").where(F.col("day").isin(days))
        hourly = store.groupBy("day", "hour").agg(
            F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("device_id").alias("n_devices"))
        (hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{root}/hourly"))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/hourly").select("hour", "n_rows", "n_devices")
