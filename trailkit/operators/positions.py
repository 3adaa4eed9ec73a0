"""Positions that cannot be right, places where devices stay, and how fast they move where.

All scans go through a device's fixes in time order and divide busy devices among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions.geodesic import WGS84_A, WGS84_F, geodesic_m, vincenty_m
from trailkit.functions.timefn import epoch_seconds, seconds_between
from trailkit.operators.sequence import CHUNK, hot_key_stats, with_chunks, with_previous, with_running_sum
from trailkit.operators.trips import DEVICE, dedupe_fixes, grid_cell

TIME = "datetime"
NO_POSITION, JUMP = "no_position", "jump"
# More metres than a degree of longitude or latitude has anywhere.
MOST_M_PER_DEGREE = 111_800


def timed_fixes(fixes: DataFrame) -> DataFrame:
    """One fix per device and time, of those that have both."""
    return dedupe_fixes(fixes.where(F.col(DEVICE).isNotNull() & F.col(TIME).isNotNull()))


def on_globe() -> Column:
    """Whether ``lon`` and ``lat`` are a position in degrees; NaN, the largest double, is none."""
    return F.coalesce(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90), F.lit(False))


def tag_position_faults(fixes: DataFrame, min_jump_m: float = 300, max_kmh: float = 250) -> DataFrame:
    """Add ``fault`` to fixes that are unique per device and time: NULL if the position can be trusted.

    ``no_position``: a coordinate is NULL, NaN or outside its range, or both are 0. ``jump``: of the remaining
    fixes of the device, both the one before and the one after are over ``min_jump_m`` away and could be
    reached only at over ``max_kmh``. First and last fixes are never jumps, and a jump does not change the
    verdict on its neighbours.
    """
    usable = on_globe() & ~((F.col("lon") == 0) & (F.col("lat") == 0))
    ordered = with_previous(fixes.withColumn("_usable", usable), [DEVICE, "_usable"], [TIME], ["lon", "lat", TIME], next_prefix="next_")

    def too_far(side: str) -> Column:
        # No way is longer than the one along a meridian and the equator: most fixes need no exact distance.
        bound = (F.abs(F.col("lon") - F.col(f"{side}_lon")) + F.abs(F.col("lat") - F.col(f"{side}_lat"))) * MOST_M_PER_DEGREE
        lon = F.when(bound > min_jump_m, F.col("lon"))
        metres = geodesic_m(lon, "lat", f"{side}_lon", f"{side}_lat")
        seconds = F.abs(seconds_between(f"{side}_{TIME}", TIME)).cast("double")
        return F.coalesce((metres > min_jump_m) & (metres * 3.6 > seconds * max_kmh), F.lit(False))

    fault = F.when(~F.col("_usable"), NO_POSITION).when(too_far("prev") & too_far("next"), JUMP)
    return ordered.withColumn("fault", fault).select(*fixes.columns, "fault")


def within(lon1, lat1, lon2, lat2, radius_m: float) -> np.ndarray:
    """Whether points are at most ``radius_m`` apart (geodesic).

    A plane at the first point settles most pairs; those near the limit, or near a pole, get the exact distance.
    """
    sin = np.sin(np.radians(lat1))
    e2 = WGS84_F * (2 - WGS84_F)
    bend = np.sqrt(1 - e2 * sin * sin)
    east = np.radians((lon2 - lon1 + 180) % 360 - 180) * np.cos(np.radians(lat1)) * WGS84_A / bend
    north = np.radians(lat2 - lat1) * WGS84_A * (1 - e2) / bend**3
    metres = np.hypot(east, north)
    near = metres <= radius_m
    # The plane's error grows with the distance: below 0.002 % at 50 m.
    unsure = (np.abs(metres - radius_m) < min(0.01, 1e-5 + 2e-6 * radius_m) * radius_m + 1e-6) | (np.abs(lat1) > 85) | (radius_m > 10_000)
    if unsure.any():
        at = [np.broadcast_to(c, metres.shape)[unsure] for c in (lon1, lat1, lon2, lat2)]
        near[unsure] = vincenty_m(*at) <= radius_m
    return near


def _may_open(t, lon, lat, radius_m: float, min_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a stop may begin at each fix, and the fix up to which all must be near for that.

    That is the first one over ``min_us`` later; the number of fixes if there is none. Only a few fixes on the way
    are looked at, which settles most of a drive.
    """
    until = np.searchsorted(t, t + min_us, side="right")
    first = np.arange(len(t))
    for share in (1, 0.5, 0.25, 0.75):
        probe = first + ((np.minimum(until[first], len(t) - 1) - first) * share).astype(np.int64)
        first = first[within(lon[first], lat[first], lon[probe], lat[probe], radius_m)]
    may = np.zeros(len(t), bool)
    may[first] = True
    return may, until


def _leaves(lon, lat, at: int, lon0: float, lat0: float, radius_m: float) -> int:
    """The first fix from ``at`` on that is over ``radius_m`` from a position; their number if none is."""
    size = 64
    while at < len(lon):
        away = ~within(lon0, lat0, lon[at : at + size], lat[at : at + size], radius_m)
        if away.any():
            return at + int(away.argmax())
        at, size = at + size, size * 2
    return len(lon)


def scan_stops(t, lon, lat, before: list[float], last: bool, radius_m: float, min_us: int):
    """Stops in one part of a device's fixes: (arrival, departure, lon, lat, n_fixes), and what is left open.

    ``before`` is what the part before left open, and ``last`` says that no part follows. An open stop is
    arrival, lon, lat, departure, n_fixes; fixes that may still begin one are listed with a leading -1.
    """
    stops, at = [], 0
    if before and before[0] == -1:
        held = np.reshape(before[1:], (-1, 3))
        t, lon, lat = np.r_[held[:, 0].astype(np.int64), t], np.r_[held[:, 1], lon], np.r_[held[:, 2], lat]
    elif before:
        came, lon0, lat0, left, n = before
        at = _leaves(lon, lat, 0, lon0, lat0, radius_m)
        stop = (int(came), int(t[at - 1]) if at else int(left), lon0, lat0, int(n) + at)
        if at == len(t) and not last:
            return stops, [came, lon0, lat0, stop[1], stop[4]]
        stops.append(stop)
    may, until = _may_open(t, lon, lat, radius_m, min_us)
    while at < len(t):
        i = at + int(may[at:].argmax())
        if not may[i]:
            break
        at = _leaves(lon, lat, i + 1, lon[i], lat[i], radius_m)
        if at <= until[i] and at < len(t):  # left too early, and so do the fixes between that are as far from this one
            between = i + np.flatnonzero(may[i:at])
            may[between] = within(lon[between], lat[between], lon[at], lat[at], radius_m)
            at = i + 1
            continue
        if until[i] == len(t):  # too short so far, and so are all stops that begin later
            return stops, [] if last else [-1, *np.stack([t[i:], lon[i:], lat[i:]], axis=1).ravel().tolist()]
        stop = (int(t[i]), int(t[at - 1]), float(lon[i]), float(lat[i]), at - i)
        if at == len(t) and not last:
            return stops, [stop[0], stop[2], stop[3], stop[1], stop[4]]
        stops.append(stop)
    return stops, []


def stop_points(fixes: DataFrame, radius_m: float = 50, min_s: float = 300) -> DataFrame:
    """The places where devices stay within ``radius_m`` for over ``min_s``.

    ``fixes`` are unique per device and time. In time order, a fix opens a stop if it and the fixes right after
    it, all within ``radius_m`` of it, span more than ``min_s``; the stop lasts to the first fix farther away,
    where the search goes on. Fixes without a position in range are left out. Returns ``device_id``,
    ``arrival``, ``departure``, ``duration_s``, ``lon`` and ``lat`` of the opening fix, and ``n_fixes``.

    A busy device is scanned in parts at once. A part whose predecessor leaves a stop open that it did not
    know of is scanned again, until none changes; usually that is one more pass over some parts.
    """
    rows = fixes.where(F.col(DEVICE).isNotNull() & F.col(TIME).isNotNull() & on_globe()).select(DEVICE, TIME, "lon", "lat")
    stats = hot_key_stats(rows, [DEVICE], [TIME])
    fields = (DEVICE, CHUNK, "arrival", "departure", "lon", "lat", "n_fixes", "open")
    kind = f"{DEVICE} string, {CHUNK} int, arrival timestamp_ntz, departure timestamp_ntz, lon double, lat double, n_fixes long, open array<double>"

    def scan(key: tuple, part: pd.DataFrame, before: list[float], last: bool) -> list[tuple]:
        part = part.sort_values(TIME)
        t = part[TIME].to_numpy().astype("datetime64[us]").astype(np.int64)
        stops, left = scan_stops(t, part["lon"].to_numpy(), part["lat"].to_numpy(), before, last, radius_m, int(min_s * 1e6))
        found = [(*key, *stop, None) for stop in stops]
        return found if last else [*found, (*key, 0, 0, 0.0, 0.0, 0, left)]  # one row more says what is open

    def table(found: list[tuple]) -> pd.DataFrame:
        columns = list(zip(*found)) or [()] * 8
        kinds = (object, "int32", "int64", "int64", float, float, "int64", object)
        out = pd.DataFrame({name: pd.Series(values, dtype=of) for name, values, of in zip(fields, columns, kinds)})
        return out.astype({"arrival": "datetime64[us]", "departure": "datetime64[us]"})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for batch in batches for piece in batch.groupby(DEVICE, sort=False))
        found = []
        for device, own in groupby(pieces, key=lambda piece: piece[0]):  # a batch can end within a device
            found += scan((device, 0), pd.concat([rows for _, rows in own]), [], True)
            if len(found) >= 10_000:
                yield table(found)
                found = []
        yield table(found)

    def by_device(ordinary: DataFrame) -> DataFrame:
        """Many small devices share a task's batches, which costs far less than a group for each."""
        return ordinary.repartition(DEVICE).sortWithinPartitions(DEVICE, TIME).mapInPandas(whole, kind)

    parts = with_chunks(rows, [DEVICE], [TIME], stats)
    if stats.table is None:
        found = by_device(parts)
    else:
        names = stats.table.select(DEVICE)
        names = F.broadcast(names) if stats.small else names
        found = (by_device(parts.join(names, DEVICE, "left_anti"))
                 .unionAll(_scan_parts(parts.join(names, DEVICE, "left_semi"), lambda *given: table(scan(*given)), kind)))
    return found.where(F.col("open").isNull()).select(
        DEVICE, "arrival", "departure", seconds_between("arrival", "departure").cast("double").alias("duration_s"), "lon", "lat", "n_fixes")


def _scan_parts(busy: DataFrame, scan, kind: str) -> DataFrame:
    """Scan the parts of busy devices until each starts with what the part before it leaves open."""
    key = [DEVICE, CHUNK]
    busy = busy.checkpoint()
    order = busy.groupBy(*key).count().drop("count").checkpoint()  # one row a part
    follows = order.alias("a").join(order.alias("b"), (F.col(f"a.{DEVICE}") == F.col(f"b.{DEVICE}")) & (F.col(f"b.{CHUNK}") < F.col(f"a.{CHUNK}")), "left")
    follows = follows.groupBy(f"a.{DEVICE}", f"a.{CHUNK}").agg(F.max(f"b.{CHUNK}").alias("before")).checkpoint()
    final = order.groupBy(DEVICE).agg(F.max(CHUNK).alias("final"))

    def again(key: tuple, part: pd.DataFrame, todo: pd.DataFrame) -> pd.DataFrame:
        return scan(key, part, list(todo["given"].iloc[0]), False)

    todo = order.withColumn("given", F.array().cast("array<double>"))
    known = todo
    found = None
    while True:
        given = todo.toDF("_device", "_part", "given")  # columns of their own
        part = busy.join(todo, key, "left_semi").groupBy(*key).cogroup(given.groupBy("_device", "_part")).applyInPandas(again, kind)
        found = (part if found is None else found.join(todo, key, "left_anti").unionAll(part)).checkpoint()
        left = found.where(F.col("open").isNotNull()).select(DEVICE, F.col(CHUNK).alias("before"), F.col("open").alias("given"))
        given = follows.join(left, [DEVICE, "before"], "left").select(*key, F.coalesce("given", F.array()).alias("given"))
        todo = given.join(known.withColumnRenamed("given", "used"), key).where(F.col("given") != F.col("used")).select(*key, "given").checkpoint()
        if todo.isEmpty():
            break
        known = given.checkpoint()
    # a stop still open after a device's last part ends there
    ends = found.where(F.size("open") == 5).join(final, DEVICE).where(F.col(CHUNK) == F.col("final"))
    time = [F.expr(f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, cast(open[{i}] / 1000000 as decimal(18, 6)))") for i in (0, 3)]
    closed = ends.select(*key, *time, F.col("open")[1], F.col("open")[2], F.col("open")[4].cast("long"), F.lit(None).cast("array<double>"))
    return found.where(F.col("open").isNull()).unionAll(closed)


def _micros(ts: str) -> Column:
    """Microseconds on a scale on which every time is above 0."""
    return (epoch_seconds(ts) * 1_000_000).cast("long") + F.lit(1 << 61)


def cell_speeds(fixes: DataFrame, stops: DataFrame, max_gap_s: float = 300, size_deg: float = 0.01) -> DataFrame:
    """How fast devices move per grid cell and hour of the day.

    ``fixes`` are unique per device and time and have trusted positions; ``stops`` are their devices'
    :func:`stop_points`. Two fixes in a row, at most ``max_gap_s`` apart, are a step from the place and time of
    the first. Steps within one stop are left out. Stops of a device do not overlap, so the last one that began
    by the step decides; its end reaches each fix as a running sum of the differences between ends.
    Both inputs are stored first, as they are costly and read several times.
    """
    fixes, stops = fixes.select(DEVICE, TIME, "lon", "lat").checkpoint(), stops.checkpoint()
    ended = with_previous(stops.select(DEVICE, "arrival", _micros("departure").alias("until")), [DEVICE], ["arrival"], ["until"])
    nothing = F.lit(None).cast("double")
    marks = ended.select(DEVICE, F.col("arrival").alias(TIME), nothing.alias("lon"), nothing.alias("lat"),
                         (F.col("until") - F.coalesce("prev_until", F.lit(0))).alias("gain"), F.lit(False).alias("is_fix"))
    rows = fixes.select(DEVICE, TIME, "lon", "lat", F.lit(0).cast("long").alias("gain"), F.lit(True).alias("is_fix")).unionAll(marks)
    stats = hot_key_stats(rows, [DEVICE], [TIME])
    parked = with_running_sum(rows, [DEVICE], [TIME], "gain", "until", keep_chunk=CHUNK, stats=stats).where("is_fix").drop("gain", "is_fix")
    steps = with_previous(parked, [DEVICE], [TIME], [TIME, "lon", "lat", "until"], stats=stats)
    seconds = seconds_between(f"prev_{TIME}", TIME)
    moving = steps.where(F.col("has_prev") & (seconds <= max_gap_s) & (F.col("prev_until") < _micros(TIME)))
    measured = moving.select(
        grid_cell("prev_lon", size_deg).alias("cell_x"), grid_cell("prev_lat", size_deg).alias("cell_y"), F.hour(f"prev_{TIME}").alias("hour_of_day"),
        DEVICE, seconds.cast("double").alias("seconds"), geodesic_m("prev_lon", "prev_lat", "lon", "lat").alias("metres"))
    return measured.groupBy("cell_x", "cell_y", "hour_of_day").agg(
        F.count("*").alias("n_steps"), F.count_distinct(DEVICE).alias("n_devices"),
        (F.sum("metres") / F.sum("seconds") * 3.6).alias("mean_speed_kmh"))
