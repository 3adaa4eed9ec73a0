"""Readers for GNSS fix tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.sources.tables import read_table

# Standard point columns every operator expects.
POINT_COLUMNS = ("indx", "device_id", "datetime", "lon", "lat")


def read_fixes(spark: SparkSession, source_dir: str, name: str = "gnss_fixes") -> DataFrame:
    """Read the raw fixes table with its explicit schema."""
    return read_table(spark, source_dir, name, schemas.FIXES)


def read_points(df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Expose a point table under the standard column names.

    ``columns`` maps standard names (``indx``, ``device_id``, ``datetime``, ``lon``,
    ``lat``) to the source's own; unmapped columns pass through unchanged.
    """
    if not columns:
        return df
    renames = {src: std for std, src in columns.items() if src != std}
    return df.withColumnsRenamed(renames)


def for_devices(points: DataFrame, device_ids) -> DataFrame:
    """Keep the fixes of the given devices, matched as exact strings."""
    return points.where(F.col("device_id").isin(list(device_ids)))
