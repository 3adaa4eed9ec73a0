"""A trips table that takes later fixes at a cost in proportion to what they change.

A late fix can split, merge or renumber trips of its device. Three stores, each in one folder per device
bucket and day, keep that local:

- ``fixes``: the fixes with their start flags. A fix changes its own flag and that of the next one in
  index order, so the days whose index ranges lie around the new fixes are read, and no others.
- ``parts``: what each trip has in one day, numbered from the day's first start. Only days with new fixes or
  changed flags are built again.
- ``days``: per device and day its index range and number of starts. A trip's number is its number in the
  day plus the starts of all days before, so later trips shift without being written.

A batch writes the folders it changes anew, and then lists them in ``manifest``, in one file. Readers take
the last listed version of each folder: a batch that stops half-way is not seen, and one that is listed is
not applied again. Superseded folders stay until you delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.geodesic import line_length_m
from trailkit.functions.ids import trip_uuid
from trailkit.operators.segmentation import DEFAULT_MAX_GAP_S, INDEX_ORDER, starts_trip
from trailkit.operators.sequence import with_previous, with_running_sum
from trailkit.operators.trips import DEVICE, dedupe_fixes, trip_aggregates

#: Fixes of a day that share a folder, roughly. The first batch settles the number of buckets by it.
ROWS_PER_FOLDER = 1_000_000
#: Index of fixes without one, which come last, and the day of fixes without a time.
NO_INDEX, NO_DAY = (1 << 63) - 1, "9999-12-31"
PLACE = "bucket int, day date, batch string"
SCHEMAS = {
    "fixes": "device_id string, datetime timestamp_ntz, indx long, lon double, lat double, flag int",
    "parts": "device_id string, part long, start_date timestamp_ntz, end_date timestamp_ntz, "
             "geom array<struct<x:double,y:double,z:double,m:double>>, length double, min_point_id long, max_point_id long, n long",
    "days": "device_id string, lo long, hi long, starts long",
    "manifest": "seq long, buckets int, bucket int, day date, batch string",
}
DAY = [DEVICE, "day"]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    path, folders = f"{root}/{name}", [] if name == "manifest" else ["batch", "bucket", "day"]
    empty = spark.createDataFrame([], SCHEMAS[name] + (f", {PLACE}" if folders else ""))
    empty.write.mode("ignore").partitionBy(*folders).parquet(path)  # the first batch finds an empty store
    return spark.read.schema(empty.schema).parquet(path)


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The last listed version of every folder."""
    latest = _read(spark, root, "manifest").groupBy("bucket", "day").agg(F.max_by("batch", "seq").alias("batch"))
    return _read(spark, root, name).join(latest, ["bucket", "day", "batch"], "left_semi").drop("batch")


def _around(days: DataFrame, new: DataFrame) -> DataFrame:
    """The stored days of each device whose fixes lie next to or between its new ones in index order."""
    span = new.groupBy(DEVICE).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ranges = days.select(*DAY, "lo", "hi").join(span, DEVICE)
    edges = ranges.groupBy(DEVICE).agg(F.max(F.when(F.col("hi") < F.col("first"), F.col("hi"))).alias("below"),
                                       F.min(F.when(F.col("lo") > F.col("last"), F.col("lo"))).alias("above"))
    near = (F.col("hi") >= F.coalesce("below", "first")) & (F.col("lo") <= F.coalesce("above", "last"))
    return ranges.join(edges, DEVICE).where(near).select(*DAY).unionAll(new.select(*DAY)).distinct()


def merge_fixes(spark: SparkSession, root: str, fixes: DataFrame, batch: str, max_gap_s: float = DEFAULT_MAX_GAP_S) -> None:
    """Merge a batch of fixes into the trips under ``root``. A ``batch`` that was merged before changes nothing."""
    last, buckets, done = _read(spark, root, "manifest").agg(F.max("seq"), F.max("buckets"), F.max(F.col("batch") == batch)).first()
    if done:
        return
    if not buckets:
        daily = fixes.groupBy(F.to_date("datetime")).count().agg(F.avg("count")).first()[0] or 0
        buckets = 1 + int(daily // ROWS_PER_FOLDER)
    key = F.coalesce("indx", F.lit(NO_INDEX))
    day = F.coalesce(F.to_date("datetime"), F.lit(NO_DAY).cast("date"))
    new = fixes.where(F.col(DEVICE).isNotNull()).select(
        DEVICE, "datetime", "indx", "lon", "lat", F.lit(None).cast("int").alias("flag"),
        F.pmod(F.xxhash64(DEVICE), F.lit(buckets)).cast("int").alias("bucket"), day.alias("day"), key.alias("key")).checkpoint()
    stored = _current(spark, root, "fixes").withColumn("key", key).select(*new.columns)
    near = stored.join(_around(_current(spark, root, "days"), new), DAY, "left_semi")

    rows = near.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    ordered = with_previous(rows, [DEVICE], INDEX_ORDER, ["datetime", "is_new"])
    # only new fixes and those right after one can change
    flag = F.when(F.col("is_new") | F.coalesce("prev_is_new", F.lit(False)), starts_trip(max_gap_s)).otherwise(F.col("flag"))
    judged = ordered.withColumn("now", flag).select(*new.columns, "is_new", "now").checkpoint()
    changed = judged.where(F.col("is_new") | (F.col("now") != F.col("flag"))).select("bucket", *DAY).distinct().checkpoint()
    folders = changed.select("bucket", "day").distinct()

    def write(name: str, fresh: DataFrame) -> None:
        """New versions of the changed folders: ``fresh`` rows, and those of other devices as they were."""
        kept = _current(spark, root, name).join(folders, ["bucket", "day"], "left_semi").join(changed, DAY, "left_anti")
        (kept.unionByName(fresh.select(*kept.columns)).repartition("bucket", "day").write.mode("overwrite")
         .partitionBy("bucket", "day").parquet(f"{root}/{name}/batch={batch}"))

    rebuilt = judged.join(changed, DAY, "left_semi").drop("flag").withColumnRenamed("now", "flag")
    write("fixes", rebuilt)
    write("days", rebuilt.groupBy("bucket", *DAY).agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.sum("flag").alias("starts")))
    numbered = with_running_sum(rebuilt, DAY, ["datetime"], "flag", "part").where(F.col("indx").isNotNull())
    kept = dedupe_fixes(numbered.select("bucket", "day", "part", DEVICE, "datetime", "indx", "lon", "lat"))
    parts = kept.groupBy("bucket", *DAY, "part").agg(*trip_aggregates())
    write("parts", parts.withColumn("length", line_length_m("geom")))
    listed = folders.select(F.lit((last or 0) + 1).cast("long").alias("seq"), F.lit(buckets).alias("buckets"), "bucket", "day", F.lit(batch).alias("batch"))
    listed.coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def read_trips(spark: SparkSession, root: str, min_points: int = 2) -> DataFrame:
    """The trips table: the parts of each trip put together, which are one for most."""
    earlier = Window.partitionBy(DEVICE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = _current(spark, root, "days").select(*DAY, F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("before"))
    parts = _current(spark, root, "parts").join(before, DAY).withColumn("group_id", F.col("before") + F.col("part"))
    trips = parts.groupBy(DEVICE, "group_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("n").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("geom").isNotNull(), F.struct("day", "geom", "length")))).alias("lines"),
        F.min("min_point_id").alias("min_point_id"), F.max("max_point_id").alias("max_point_id")).where(F.col("n") >= min_points)
    several = F.size("lines") > 1
    whole = F.flatten(F.transform("lines", lambda line: line["geom"]))
    joined = trips.withColumn("geom", F.when(F.size("lines") > 0, whole).cast(schemas.LINE))
    length = F.coalesce(line_length_m(F.when(several, F.col("geom"))), F.get("lines", F.lit(0))["length"])
    return joined.withColumns({"length": length, "trip_id": trip_uuid(DEVICE, "group_id")}).select(*schemas.TRIP_COLUMNS)
