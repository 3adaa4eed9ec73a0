"""Collapsing fixes into trips: summaries, ordered 4-D lines, lengths and audits.

All per-trip work is a grouped aggregation with map-side partial aggregation, so a hot
device or a large group of repeated rows is reduced before it is shuffled. The only
per-group array is the trip line itself, which is the output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.geodesic import geodesic_m, line_length_m, travel_in_box
from trailkit.functions.mapgrid import map_line
from trailkit.functions.timefn import epoch_seconds_double, seconds_between

DEVICE = "device_id"
KEY = schemas.TRIP_KEY
# Constant group and trip id of per-device lines, when fixes are not segmented.
DEVICE_LINE_GROUP_ID = 0
DEVICE_LINE_TRIP_ID = "12345678-123d-4321-a123-123456789abc"
# Lines hold WGS84 longitude/latitude; the reference system is recorded on the column.
LINE_METADATA = {"srid": 4326}


def dedupe_fixes(points: DataFrame, keys: Sequence[str] = (DEVICE, "datetime")) -> DataFrame:
    """Keep one row per ``keys`` (NULL equal to NULL): the one with the lowest ``indx``.

    NULL indices rank last. Remaining ties are broken by the other columns, so the result
    is deterministic. Implemented as a grouped ``min`` over a struct, which Spark
    pre-aggregates on the map side: a group of copies never lands whole in one task.
    """
    others = [c for c in points.columns if c not in keys]
    rest = [c for c in others if c != "indx"]
    best = F.min(F.struct(F.col("indx").isNull().alias("_null_indx"), *[F.col(c) for c in ["indx", *rest]]))
    return points.groupBy(*keys).agg(best.alias("_best")).select(
        *[F.col(f"_best.{c}").alias(c) if c not in keys else F.col(c) for c in points.columns]
    )


def _vertex(require_index: bool = False) -> Column:
    ok = (
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("datetime").isNotNull()
        & ~F.isnan("lon") & ~F.isnan("lat")
    )
    if require_index:
        ok = ok & F.col("indx").isNotNull()
    return F.when(ok, F.struct(
        F.col("datetime").alias("t"),
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        F.col("indx").cast("double").alias("z"),
        epoch_seconds_double("datetime").alias("m"),
    ))


def _sorted_line(collected: Column) -> Column:
    """Sort collected vertices by time and drop the sort field; empty lists become NULL."""
    line = F.transform(F.array_sort(collected), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"),
                                                                    v["z"].alias("z"), v["m"].alias("m")))
    return F.when(F.size(collected) > 0, line)


def trip_aggregates() -> list[Column]:
    """Time span, ordered line, index bounds and number ``n`` of a group of unique fixes."""
    return [
        F.min("datetime").alias("start_date"), F.max("datetime").alias("end_date"),
        _sorted_line(F.collect_list(_vertex())).alias("geom"),
        F.min("indx").alias("min_point_id"), F.max("indx").alias("max_point_id"), F.count(F.lit(1)).alias("n"),
    ]


def _finish(agg: DataFrame, ordered: bool) -> DataFrame:
    trips = agg.withColumn("geom", _sorted_line(F.col("_vertices"))).withColumn(
        "length", line_length_m("geom")
    )
    out = trips.select(
        F.col(DEVICE).cast("string"), F.col("group_id").cast("bigint"), F.col("trip_id").cast("string"),
        "start_date", "end_date", F.col("geom").cast(schemas.LINE).alias("geom", metadata=LINE_METADATA), "length",
        F.col("min_point_id").cast("bigint"), F.col("max_point_id").cast("bigint"),
    )
    return out.orderBy(*KEY) if ordered else out


def _kept_fixes(segmented: DataFrame, cols) -> DataFrame:
    """One row per (device_id, datetime) of segmented fixes, the lowest index.

    When the segmented rows carry the time-range column of segmentation, it joins the
    grouping key: it is a function of (device_id, datetime), so the groups are the same,
    and the rows are already partitioned and sorted by it.
    """
    from trailkit.operators.segmentation import TIME_CHUNK

    if TIME_CHUNK in segmented.columns:
        return dedupe_fixes(segmented.select(TIME_CHUNK, *cols), keys=(DEVICE, TIME_CHUNK, "datetime")).drop(TIME_CHUNK)
    return dedupe_fixes(segmented.select(*cols))


def trip_summary(segmented: DataFrame, min_points: int = 2, ordered: bool = True) -> DataFrame:
    """Per trip: id, time span, number of kept fixes and index bounds; no lines.

    Fixes are first deduplicated per (device_id, datetime), keeping the lowest index.
    Trips with fewer than ``min_points`` kept fixes are dropped.
    """
    kept = _kept_fixes(segmented, [DEVICE, "datetime", "indx", "group_id", "ident"])
    out = kept.groupBy(*KEY).agg(
        F.min("ident").alias("trip_id"),
        F.min("datetime").alias("start_date"),
        F.max("datetime").alias("end_date"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("indx").alias("min_point_id"),
        F.max("indx").alias("max_point_id"),
    ).where(F.col("n_points") >= min_points).select(
        DEVICE, F.col("group_id").cast("bigint"), "trip_id", "start_date", "end_date",
        "n_points", F.col("min_point_id").cast("bigint"), F.col("max_point_id").cast("bigint"),
    )
    return out.orderBy(*KEY) if ordered else out


def build_trips(segmented: DataFrame, min_points: int = 2, ordered: bool = False) -> DataFrame:
    """One typed row per trip of segmented fixes (the trips table).

    Per (device_id, group_id): ``trip_id`` = the trip's ``ident``; start and end time;
    ``geom`` = vertices (lon, lat, index, epoch seconds) in time order, fixes with a NULL
    or NaN position or time giving no vertex; ``length`` = WGS84 metres along it (0 for
    one vertex, NULL for none); index bounds. Fixes are deduplicated per
    (device_id, datetime) first, keeping the lowest index; trips need ``min_points``
    kept fixes. ``ordered`` sorts by key, which costs a range shuffle.
    """
    kept = _kept_fixes(segmented, [DEVICE, "datetime", "indx", "lon", "lat", "group_id", "ident"])
    agg = kept.groupBy(*KEY).agg(
        F.min("ident").alias("trip_id"),
        F.min("datetime").alias("start_date"),
        F.max("datetime").alias("end_date"),
        F.collect_list(_vertex()).alias("_vertices"),
        F.min("indx").alias("min_point_id"),
        F.max("indx").alias("max_point_id"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= min_points)
    return _finish(agg, ordered)


def device_line_rows(points: DataFrame, keep_null_device: bool = False,
                     min_points: int = 2) -> DataFrame:
    """Candidate rows of per-device lines: one per device over all its fixes.

    ``group_id`` is 0 and ``trip_id`` a constant, as when fixes are not segmented.
    Fixes are deduplicated per (device_id, datetime) keeping the lowest index (NULL
    last); vertices skip NULL or NaN positions and NULL index or time; devices need
    ``min_points`` kept fixes with an index.
    """
    src = points if keep_null_device else points.where(F.col(DEVICE).isNotNull())
    kept = dedupe_fixes(src.select(DEVICE, "datetime", "indx", "lon", "lat"))
    agg = kept.groupBy(DEVICE).agg(
        F.min("datetime").alias("start_date"),
        F.max("datetime").alias("end_date"),
        F.collect_list(_vertex(require_index=True)).alias("_vertices"),
        F.min("indx").alias("min_point_id"),
        F.max("indx").alias("max_point_id"),
        F.count("indx").alias("_n"),
    ).where(F.col("_n") >= min_points).withColumns({
        "group_id": F.lit(DEVICE_LINE_GROUP_ID).cast("bigint"),
        "trip_id": F.lit(DEVICE_LINE_TRIP_ID),
    })
    return agg


def device_lines(points: DataFrame, min_points: int = 2) -> DataFrame:
    """One 4-D line per device over all its fixes, without segmentation."""
    return _finish(device_line_rows(points, min_points=min_points), ordered=False)


def is_valid_line(geom: Column | str) -> Column:
    """Line validity: at least two vertices at different (x, y); NULL for a NULL line.

    Coordinates are finite by construction. A line may cross itself.
    """
    g = F.col(geom) if isinstance(geom, str) else geom
    first = g[0]
    return F.when(g.isNotNull(), F.exists(g, lambda v: (v["x"] != first["x"]) | (v["y"] != first["y"])))


def invalid_trips(trips: DataFrame) -> DataFrame:
    """Keys of trips whose line is not valid (one vertex, or all at one position)."""
    return trips.where(~is_valid_line("geom")).select(DEVICE, "group_id")


def key_violations(rows: DataFrame, keys: Sequence[str] = tuple(KEY)) -> DataFrame:
    """Key values a keyed trips table would reject, with the number of rows holding each.

    ``problem`` is the first that applies of ``null_key`` (a NULL key column),
    ``too_long`` (device id over 255 characters) and ``duplicate_key``.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    problem = (
        F.when(null_key, "null_key")
        .when(F.length(DEVICE) > schemas.MAX_DEVICE_ID_CHARS, "too_long")
        .when(F.col("n_rows") > 1, "duplicate_key")
    )
    return counted.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *keys, "n_rows", "problem"
    )


def trip_vertices(trips: DataFrame) -> DataFrame:
    """One row per vertex of each trip line with its 1-based position ``seq``."""
    return trips.select(*KEY, F.posexplode("geom").alias("pos", "v")).select(
        *KEY, (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("v.x").alias("x"), F.col("v.y").alias("y"), F.col("v.z").alias("z"), F.col("v.m").alias("m"),
    )


def trip_lengths_with_z(trips: DataFrame) -> DataFrame:
    """Ground length and the length that also counts the point-index axis as height."""
    return trips.select(*KEY, line_length_m("geom").alias("length"),
                        line_length_m("geom", include_z=True).alias("length_z"))


def with_bbox(trips: DataFrame) -> DataFrame:
    """Add ``min_x``, ``min_y``, ``max_x``, ``max_y`` of each line (NULL without vertices)."""
    xs = F.transform("geom", lambda v: v["x"])
    ys = F.transform("geom", lambda v: v["y"])
    return trips.withColumns({
        "min_x": F.array_min(xs), "min_y": F.array_min(ys),
        "max_x": F.array_max(xs), "max_y": F.array_max(ys),
    })


def bbox_overlaps(min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> Column:
    """Predicate on bbox columns: shares at least one point with the rectangle.

    Four plain range comparisons, so Parquet row-group statistics can prune a table
    stored with bbox columns.
    """
    return (
        (F.col("min_x") <= F.lit(float(max_lon))) & (F.col("max_x") >= F.lit(float(min_lon)))
        & (F.col("min_y") <= F.lit(float(max_lat))) & (F.col("max_y") >= F.lit(float(min_lat)))
    )


def trips_in_bbox(trips: DataFrame, min_lon: float, min_lat: float, max_lon: float,
                  max_lat: float) -> DataFrame:
    """Trips whose bounding box overlaps the rectangle (edges included)."""
    boxed = trips if "min_x" in trips.columns else with_bbox(trips)
    return boxed.where(bbox_overlaps(min_lon, min_lat, max_lon, max_lat)).select(*KEY, "trip_id")


def travel_in_area(stored: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Metres and seconds that each trip travelled inside ``box`` (min lon, min lat, max lon, max lat).

    ``stored`` are trips with bounding-box columns, of which only those that overlap the area are read.
    Trips that cross it between two vertices count; those that only touch it do not.
    """
    found = stored.where(bbox_overlaps(*box)).withColumn("_in", travel_in_box("geom", box))
    return found.where(F.col("_in.duration_s") > 0).select(*KEY, "trip_id", "_in.length_m", "_in.duration_s")


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """First and last vertex of each trip with a line, and the direct geodesic distance."""
    g = F.col("geom")
    return trips.where(g.isNotNull() & (F.size(g) > 0)).select(
        *KEY,
        g[0]["x"].alias("start_lon"), g[0]["y"].alias("start_lat"),
        F.element_at(g, -1)["x"].alias("end_lon"), F.element_at(g, -1)["y"].alias("end_lat"),
    ).withColumn("direct_m", geodesic_m("start_lon", "start_lat", "end_lon", "end_lat"))


def grid_cell(coord: Column | str, size_deg: float = 0.01) -> Column:
    """Index of the grid cell of ``size_deg`` degrees holding a coordinate."""
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(c / F.lit(float(size_deg))).cast("bigint")


def trip_od_counts(endpoints: DataFrame, size_deg: float = 0.01) -> DataFrame:
    """Number of trips per (origin cell, destination cell)."""
    return endpoints.select(
        grid_cell("start_lon", size_deg).alias("o_x"), grid_cell("start_lat", size_deg).alias("o_y"),
        grid_cell("end_lon", size_deg).alias("d_x"), grid_cell("end_lat", size_deg).alias("d_y"),
    ).groupBy("o_x", "o_y", "d_x", "d_y").agg(F.count(F.lit(1)).alias("n_trips"))


def duration_s(start: str = "start_date", end: str = "end_date") -> Column:
    return seconds_between(start, end).cast("double")


def trip_speeds(trips: DataFrame) -> DataFrame:
    """Duration in seconds and mean speed in km/h of each trip."""
    d = duration_s()
    speed = F.when(F.col("length").isNotNull() & (d != 0), F.col("length") / d * F.lit(3.6))
    return trips.select(*KEY, d.alias("duration_s"), speed.alias("mean_speed_kmh"))


def device_daily_distance(trips: DataFrame) -> DataFrame:
    """Per device and start day: number, total length and total duration of trips."""
    return trips.groupBy(DEVICE, F.to_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("length").alias("total_length_m"),
        F.sum(duration_s()).alias("total_duration_s"),
    )


def device_trip_stats(trips: DataFrame) -> DataFrame:
    """Per device: trips, invalid trips, first start, last end, total and longest length."""
    invalid = F.coalesce(~is_valid_line("geom"), F.lit(False))
    return trips.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.sum("length").alias("total_length_m"),
        F.max("length").alias("max_length_m"),
    )


def longest_trips(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` longest trips, ranked by length descending, then device and group.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``n``),
    so only ``n`` rows per task are ever sorted together. Trips without a length sort last and
    are dropped after the limit, so that the length is computed once.
    """
    top = (
        trips.select(*KEY, "trip_id", "length")
        .orderBy(F.col("length").desc_nulls_last(), F.col(DEVICE).asc(), F.col("group_id").asc())
        .limit(n)
        .where(F.col("length").isNotNull())
    )
    w = Window.orderBy(F.col("length").desc(), F.col(DEVICE).asc(), F.col("group_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *KEY, "trip_id", "length")


def trip_stops(trips: DataFrame) -> DataFrame:
    """Pauses between consecutive trips of each device.

    For every trip after a device's first (in start-time order): where and when the
    previous trip ended, when this one started, the pause in seconds, and the geodesic
    metres between the previous end and this start (drift or a jump while not recording).
    Positions are NULL when a trip has no vertices. Uses the skew-safe ordered scan.
    """
    from trailkit.operators.sequence import with_previous

    g = F.col("geom")
    ends = trips.select(
        DEVICE, "group_id", "start_date", "end_date",
        F.when(F.size(g) > 0, g[0]["x"]).alias("start_lon"), F.when(F.size(g) > 0, g[0]["y"]).alias("start_lat"),
        F.when(F.size(g) > 0, F.element_at(g, -1)["x"]).alias("end_lon"),
        F.when(F.size(g) > 0, F.element_at(g, -1)["y"]).alias("end_lat"),
    )
    prev = with_previous(ends, [DEVICE], ["start_date", "group_id"], ["group_id", "end_date", "end_lon", "end_lat"])
    return prev.where("has_prev").select(
        DEVICE,
        F.col("prev_group_id").alias("from_group_id"), F.col("group_id").alias("to_group_id"),
        F.col("prev_end_date").alias("stop_start"), F.col("start_date").alias("stop_end"),
        duration_s("prev_end_date", "start_date").alias("stop_s"),
        F.col("prev_end_lon").alias("lon"), F.col("prev_end_lat").alias("lat"),
        geodesic_m("prev_end_lon", "prev_end_lat", "start_lon", "start_lat").alias("moved_m"),
    )


def map_lines(trips: DataFrame, limit_m: float) -> DataFrame:
    """Trip lines in UTM zone 32, without the vertices that lie within ``limit_m`` of the line left.

    Vertices outside the grid are left out, and trips without any other. ``n_vertices`` counts those before thinning.
    """
    lines = trips.select(*KEY, map_line(F.col("geom"), limit_m).alias("map")).where(F.col("map.n") > 0)
    return lines.select(*KEY, F.col("map.n").alias("n_vertices"), F.arrays_zip("map.x", "map.y").cast("array<struct<x:double,y:double>>").alias("line"))
