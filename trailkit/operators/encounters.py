"""Tracked objects that meet: loggers that ride in them, and other objects whose paths they cross.

A pass moves straight and evenly from one detection to the next; such a stretch is a piece. Pieces are
matched by time and place: each lies in few cells of a grid whose cell size fits the piece, so that a
track drawn far away by a poor camera model costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions.mapgrid import in_grid, utm
from trailkit.functions.timefn import epoch_seconds
from trailkit.operators.camera import CAM
from trailkit.operators.sequence import with_previous
from trailkit.operators.tracks import PASS, TRACK, split_passes

SECOND = 1_000_000
CELL = ["level", "cell_x", "cell_y"]


def micros(ts: str) -> Column:
    return (epoch_seconds(ts) * SECOND).cast("long")


def pieces(located: DataFrame) -> DataFrame:
    """The movement of each pass: from ``x0``, ``y0`` at ``t0`` to ``x1``, ``y1`` at ``t1`` (microseconds).

    ``located`` are detections with ``easting`` and ``northing``; rows without are left out. Of equal times the
    lowest detection id counts. A pass's last piece is its last position at its last moment.
    """
    known = located.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    one = F.min(F.struct("detection_id", "easting", "northing")).alias("at")
    places = split_passes(known).groupBy(*PASS, "frame_ts").agg(one).select(*PASS, "frame_ts", F.col("at.easting").alias("x"), F.col("at.northing").alias("y"))
    steps = with_previous(places, PASS, ["frame_ts"], ["frame_ts", "x", "y"], next_prefix="next_")
    return steps.select(*PASS, "frame_ts", micros("frame_ts").alias("t0"), F.coalesce(micros("next_frame_ts"), micros("frame_ts")).alias("t1"),
                        F.col("x").alias("x0"), F.col("y").alias("y0"), F.coalesce("next_x", "x").alias("x1"), F.coalesce("next_y", "y").alias("y1"))


def share(t: Column) -> Column:
    """How much of a piece is behind at time ``t``, 0 to 1."""
    return F.when(F.col("t1") > F.col("t0"), (t - F.col("t0")) / (F.col("t1") - F.col("t0"))).otherwise(0.0)


def box_level(base_m: float) -> Column:
    """The lowest grid level whose cells are as large as a box (``west``, ``east``, ``south``, ``north``).

    Cells of a level are twice as wide as those of the level below; ``base_m`` is the width at level 0.
    """
    size = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(base_m))
    return F.ceil(F.log2(size / base_m)).cast("int")


def with_cells(boxes: DataFrame, base_m: float) -> DataFrame:
    """One row for each cell of its ``level`` that a box touches: at most two each way if the level fits the box."""
    wide = F.pow(F.lit(2.0), F.col("level")) * base_m
    spread = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / wide), F.floor(F.col(b) / wide)))
    return boxes.withColumn("cell_x", spread("west", "east")).withColumn("cell_y", spread("south", "north")).drop("west", "east", "south", "north")


def levels_of(boxes: DataFrame) -> Column:
    """The levels that occur, as an array: a handful, as each is a power of two of a length."""
    return F.array(*(F.lit(r.level) for r in boxes.select("level").distinct().collect())).cast("array<int>")


def probe_positions(fixes: DataFrame) -> DataFrame:
    """One position ``x``, ``y`` on the cameras' grid per device and time ``t``: the one with the lowest ``fix_id``."""
    usable = fixes.where(F.col("device_id").isNotNull() & F.col("datetime").isNotNull() & in_grid(F.col("lon"), F.col("lat")))
    one = usable.groupBy("device_id", "datetime").agg(F.min(F.struct("fix_id", "lon", "lat")).alias("fix"))
    return one.select("device_id", micros("datetime").alias("t"), utm("fix.lon", "fix.lat").alias("at")).select("device_id", "t", "at.*")


def logger_matches(located: DataFrame, fixes: DataFrame, limit_m: float = 5) -> DataFrame:
    """The logger that was closest to each pass, if its mean distance is at most ``limit_m``.

    Distances are taken at the times of the logger's fixes from the pass's first to its last moment, of which
    there must be two. A mean within the limit needs one fix within it, so a join by second and grid cell finds
    the candidates, and only these are followed over the whole pass.
    """
    moves = pieces(located).checkpoint()
    second = F.floor(F.col("t0") / SECOND), F.floor(F.col("t1") / SECOND)
    timed = moves.withColumn("second", F.explode(F.sequence(*second)))
    begin, end = share(F.greatest("t0", F.col("second") * SECOND)), share(F.least("t1", (F.col("second") + 1) * SECOND))
    sides = {}
    for low, high, a, b in (("west", "east", "x0", "x1"), ("south", "north", "y0", "y1")):
        ends = [F.col(a) + part * (F.col(b) - F.col(a)) for part in (begin, end)]
        sides |= {low: F.least(*ends) - limit_m, high: F.greatest(*ends) + limit_m}
    placed = with_cells(timed.withColumns(sides).withColumn("level", box_level(64)), 64).checkpoint()
    probes = probe_positions(fixes).withColumn("second", F.floor(F.col("t") / SECOND)).checkpoint()
    wide = F.pow(F.lit(2.0), F.col("level")) * 64
    spots = (probes.withColumn("level", F.explode(levels_of(placed)))
             .withColumns({"cell_x": F.floor(F.col("x") / wide), "cell_y": F.floor(F.col("y") / wide)}))
    at = share(F.col("t"))
    metres = F.hypot(F.col("x0") + at * (F.col("x1") - F.col("x0")) - F.col("x"), F.col("y0") + at * (F.col("y1") - F.col("y0")) - F.col("y"))
    # a piece ends where the next begins, so its last moment belongs to that one
    during = (F.col("t") >= F.col("t0")) & ((F.col("t") < F.col("t1")) | (F.col("t") == F.col("t0")))
    near = placed.join(spots, ["second", *CELL]).where(during & (metres <= limit_m)).select(*PASS, "device_id").distinct()
    followed = timed.join(near, PASS).join(probes, ["device_id", "second"]).where(during)
    means = followed.groupBy(*PASS, "device_id").agg(F.count("*").alias("n_fixes"), F.avg(metres).alias("mean_dist_m"))
    best = (means.where((F.col("n_fixes") >= 2) & (F.col("mean_dist_m") <= limit_m)).groupBy(*PASS)
            .agg(F.min(F.struct("mean_dist_m", "device_id", "n_fixes")).alias("best")))
    starts = moves.groupBy(*PASS).agg(F.min("frame_ts").alias("pass_start"))
    return best.join(starts, PASS).select(*TRACK, "pass_start", "best.device_id", "best.n_fixes", "best.mean_dist_m")


def lead(a: str, b: str) -> Column:
    """Seconds from piece ``a`` to piece ``b`` being at a point that both pass; NULL if there is none.

    Negative if ``b`` is there first. Of several common points, as where both stand or move on one line, the one
    with the least time between them counts.
    """
    def of(piece: str, name: str) -> Column:
        return F.col(f"{piece}.{name}")

    def time(piece: str, name: str) -> Column:
        return (of(piece, name) - of(a, "t0")) / SECOND

    def way(piece: str) -> tuple[Column, Column]:
        return of(piece, "x1") - of(piece, "x0"), of(piece, "y1") - of(piece, "y0")

    def after(piece: str, part: Column) -> Column:
        return time(piece, "t0") + part * (time(piece, "t1") - time(piece, "t0"))

    (ux, uy), (vx, vy) = way(a), way(b)
    turn = ux * vy - uy * vx
    wx, wy = of(b, "x0") - of(a, "x0"), of(b, "y0") - of(a, "y0")
    on_a, on_b = (wx * vy - wy * vx) / turn, (wx * uy - wy * ux) / turn
    slack = 1e-9  # a crossing at a vertex must not fall between two pieces
    crossing = F.when(on_a.between(-slack, 1 + slack) & on_b.between(-slack, 1 + slack), after(b, on_b) - after(a, on_a))

    def stay(piece: str, x: Column, y: Column) -> tuple[Column, Column, Column]:
        """Whether a piece passes a point on its line, from when and until when."""
        dx, dy = way(piece)
        px, py, square = x - of(piece, "x0"), y - of(piece, "y0"), dx * dx + dy * dy
        part = F.when(square > 0, (px * dx + py * dy) / square)
        there = F.when(square > 0, (px * dy == py * dx) & part.between(0, 1)).otherwise((px == 0) & (py == 0))
        return there, F.coalesce(after(piece, part), time(piece, "t0")), F.coalesce(after(piece, part), time(piece, "t1"))

    found = []
    for piece, end in ((a, "0"), (a, "1"), (b, "0"), (b, "1")):
        point = of(piece, f"x{end}"), of(piece, f"y{end}")
        (at_a, a_from, a_to), (at_b, b_from, b_to) = stay(a, *point), stay(b, *point)
        found.append(F.when(at_a & at_b, F.when(b_from > a_to, b_from - a_to).when(a_from > b_to, b_to - a_from).otherwise(0.0)))
    low, high = F.least(*found), F.greatest(*found)
    together = F.when((low < 0) & (high > 0), 0.0).when(high <= 0, high).otherwise(low)
    return F.when(turn != 0, crossing).otherwise(together)


def conflicts(located: DataFrame, max_s: float = 5, min_angle: float = 30) -> DataFrame:
    """Pairs of passes of one camera whose paths cross, both being at a common point within ``max_s``.

    The straight lines from first to last position must meet at ``min_angle`` degrees or more (90 at most,
    whatever the direction of travel), so objects that follow each other are none. One row per pair, with
    the pass that is there first, and ``pet_s``, the least time between the two.

    Pieces meet in buckets of time and cells of space; a small piece also visits the cells of the higher levels.
    """
    moves = pieces(located).checkpoint()
    ends = moves.groupBy(*PASS).agg(F.min("frame_ts").alias("start"), F.min(F.struct("t0", "x0", "y0")).alias("a"), F.max(F.struct("t0", "x0", "y0")).alias("b"))
    heading = ends.select(*PASS, "start", (F.col("b.x0") - F.col("a.x0")).alias("dx"), (F.col("b.y0") - F.col("a.y0")).alias("dy")).where("dx <> 0 or dy <> 0")
    wait = int(max_s * SECOND)
    boxes = moves.drop("frame_ts").join(heading, PASS).withColumns({
        "bucket": F.explode(F.sequence(F.floor(F.col("t0") / wait), F.floor((F.col("t1") + wait) / wait))),
        "west": F.least("x0", "x1"), "east": F.greatest("x0", "x1"), "south": F.least("y0", "y1"), "north": F.greatest("y0", "y1"),
    }).withColumn("level", box_level(4)).checkpoint()
    guests = boxes.withColumnRenamed("level", "own_level").withColumn("level", F.explode(levels_of(boxes))).where("level >= own_level")
    a, b = with_cells(boxes, 4).alias("a"), with_cells(guests, 4).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (CAM, "bucket", *CELL)]
    own = [F.struct(F.col(f"{side}.track_id").alias("track_id"), F.col(f"{side}.pass_no").alias("pass_no"), F.col(f"{side}.start").alias("start")) for side in "ab"]
    once = (F.col("a.level") > F.col("b.own_level")) | (own[0] < own[1])
    dot = F.col("a.dx") * F.col("b.dx") + F.col("a.dy") * F.col("b.dy")
    cross = F.col("a.dx") * F.col("b.dy") - F.col("a.dy") * F.col("b.dx")
    steep = F.degrees(F.atan2(F.abs(cross), F.abs(dot))) >= min_angle
    met = (a.join(b, [*same, once, own[0] != own[1], steep]).select(F.col(f"a.{CAM}").alias(CAM), own[0].alias("a"), own[1].alias("b"), lead("a", "b").alias("lead"))
           .where(F.abs("lead") <= max_s))
    a_first = (F.col("lead") > 0) | ((F.col("lead") == 0) & (F.col("a") < F.col("b")))
    ordered = met.select(CAM, F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), F.struct(
        F.abs("lead").alias("pet_s"), F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("first"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("second")).alias("pair"))
    nearest = ordered.groupBy(CAM, "low", "high").agg(F.min("pair").alias("pair"))
    return nearest.select(CAM, *(F.col(f"pair.{side}.{c}").alias(f"{side}_{name}") for side in ("first", "second") for c, name in (("track_id", "track_id"), ("start", "start"))), "pair.pet_s")
