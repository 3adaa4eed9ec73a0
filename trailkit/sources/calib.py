"""Parsing camera control-point files and orthophoto extents.

Control points come as the lines of two text files per camera (``pixel`` and ``world``),
stored one line per row. The n-th data line of one file pairs with the n-th data line of
the other. A camera whose files are broken is set aside with a reason rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trailkit import schemas

# A finite decimal number, plain or in scientific notation.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PAIR = rf"^({NUMBER}),({NUMBER})$"

REASON_UNPARSABLE = "unparsable_line"
REASON_UNEQUAL = "unequal_line_counts"


def _data_lines(calib_lines: DataFrame) -> DataFrame:
    """Numbered data lines per (camera_id, side) with parsed values and a validity flag."""
    stripped = calib_lines.select(
        "camera_id", "side", "line_no",
        F.regexp_replace("line", r"^\s+|\s+$", "").alias("text"),
    ).where((F.length("text") > 0) & ~F.startswith("text", F.lit("#")))
    a = F.regexp_extract("text", PAIR, 1)
    b = F.regexp_extract("text", PAIR, 2)
    parsed = stripped.withColumns({
        "a": F.when(F.col("text").rlike(PAIR), a.try_cast("double")),
        "b": F.when(F.col("text").rlike(PAIR), b.try_cast("double")),
    })
    finite = (F.col("a").isNotNull() & F.col("b").isNotNull()
              & ~F.isnan("a") & ~F.isnan("b")
              & (F.abs("a") < F.lit(float("inf"))) & (F.abs("b") < F.lit(float("inf"))))
    # A camera's file is a handful of lines, so one window group per (camera, side) is small.
    w = Window.partitionBy("camera_id", "side").orderBy("line_no")
    return parsed.withColumn("valid", finite).withColumn("n", F.row_number().over(w).cast("int"))


def camera_file_status(calib_lines: DataFrame) -> DataFrame:
    """Per camera: ``reason`` NULL if its files are usable, else why they are not."""
    lines = _data_lines(calib_lines)
    per = lines.groupBy("camera_id").agg(
        F.count(F.when(~F.col("valid"), 1)).alias("n_bad"),
        F.count(F.when(F.col("side") == "pixel", 1)).alias("n_pixel"),
        F.count(F.when(F.col("side") == "world", 1)).alias("n_world"),
    )
    cams = calib_lines.select("camera_id").distinct()
    return cams.join(per, "camera_id", "left").select(
        "camera_id",
        F.when(F.coalesce("n_bad", F.lit(0)) > 0, REASON_UNPARSABLE)
        .when(F.coalesce("n_pixel", F.lit(0)) != F.coalesce("n_world", F.lit(0)), REASON_UNEQUAL)
        .alias("reason"),
    )


def read_control_points(calib_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each accepted camera's pixel and world data lines.

    Returns ``(pairs, rejected)``: pairs are ``(camera_id, point_id, px, py, easting,
    northing)``; rejected lists ``(camera_id, reason)``.
    """
    lines = _data_lines(calib_lines)
    status = camera_file_status(calib_lines)
    accepted = status.where(F.col("reason").isNull()).select("camera_id")
    pix = lines.where(F.col("side") == "pixel").select(
        "camera_id", F.col("n").alias("point_id"), F.col("a").alias("px"), F.col("b").alias("py"))
    wld = lines.where(F.col("side") == "world").select(
        "camera_id", F.col("n").alias("point_id"), F.col("a").alias("easting"), F.col("b").alias("northing"))
    pairs = pix.join(wld, ["camera_id", "point_id"], "inner").join(accepted, "camera_id", "left_semi")
    rejected = status.where(F.col("reason").isNotNull())
    return pairs.select("camera_id", "point_id", "px", "py", "easting", "northing"), rejected


def read_extents(cameras: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each camera's orthophoto extent JSON.

    Returns ``(extents, rejected)``: extents are ``(camera_id, xmin, ymin, xmax, ymax,
    ortho_width, ortho_height)`` for valid objects with xmin < xmax and ymin < ymax;
    rejected lists ``(camera_id, reason)`` for missing, unparsable, incomplete or
    inverted extents. Any layout, key order or line ending parses; other keys are ignored.
    """
    # The parser stops after the first value, so the text is read as the only item of a list:
    # anything after the object then breaks the list or adds to it.
    items = F.from_json(F.concat(F.lit("["), "extent_json", F.lit("]")), ArrayType(schemas.EXTENT), {"mode": "PERMISSIVE"})
    parsed = cameras.select("camera_id", "ortho_width", "ortho_height", "extent_json", items.alias("items")).withColumn(
        "e", F.when(F.size("items") == 1, F.get("items", F.lit(0))))
    closed = F.regexp_replace("extent_json", r"^\s+|\s+$", "").rlike(r"^\{[\s\S]*\}$")
    finite = [F.abs(F.col(f"e.{side}")) < float("inf") for side in ("xmin", "ymin", "xmax", "ymax")]  # false for NaN
    complete = F.coalesce(closed & finite[0] & finite[1] & finite[2] & finite[3], F.lit(False))
    ordered = (F.col("e.xmin") < F.col("e.xmax")) & (F.col("e.ymin") < F.col("e.ymax"))
    reason = (
        F.when(F.col("extent_json").isNull(), "missing")
        .when(~complete, "unparsable_or_incomplete")
        .when(~ordered, "inverted")
    )
    tagged = parsed.withColumn("reason", reason)
    extents = tagged.where(F.col("reason").isNull()).select(
        "camera_id", "e.xmin", "e.ymin", "e.xmax", "e.ymax", "ortho_width", "ortho_height")
    rejected = tagged.where(F.col("reason").isNotNull()).select("camera_id", "reason")
    return extents, rejected


def read_calib_files(spark, pixel_glob: str, world_glob: str) -> DataFrame:
    """Load control-point files laid out one folder per camera into ``calib_lines`` rows.

    ``pixel_glob`` and ``world_glob`` match headerless two-column CSV files (for example
    ``/cams/*/pix.csv`` and ``/cams/*/utm.csv``); the camera id is the numeric name of each
    file's parent folder. Each file is read whole (control-point files are small) and split
    into numbered lines, which :func:`read_control_points` then validates and pairs.
    """
    def lines(glob: str, side: str) -> DataFrame:
        files = spark.read.text(glob, wholetext=True).withColumn("path", F.input_file_name())
        camera = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).try_cast("bigint")
        return files.select(
            camera.alias("camera_id"), F.lit(side).alias("side"),
            F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"),
        ).select("camera_id", "side", (F.col("pos") + 1).cast("int").alias("line_no"), "line")

    return lines(pixel_glob, "pixel").unionByName(lines(world_glob, "world"))


def read_extent_files(spark, glob: str) -> DataFrame:
    """Load orthophoto extent files (one JSON object each, any layout) as camera rows.

    The camera id is the numeric name of each file's parent folder; the text goes to
    ``extent_json`` for :func:`read_extents`. ``ortho_width`` and ``ortho_height`` are
    unknown here and left NULL.
    """
    files = spark.read.text(glob, wholetext=True).withColumn("path", F.input_file_name())
    return files.select(
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).try_cast("bigint").alias("camera_id"),
        F.lit(None).cast("int").alias("ortho_width"), F.lit(None).cast("int").alias("ortho_height"),
        F.col("value").alias("extent_json"),
    )
