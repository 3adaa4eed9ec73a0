"""Helpers to build small invented fix tables for tests."""

import datetime as dt

from trailkit import schemas

BASE = dt.datetime(2020, 1, 1)


def at(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def fixes(spark, rows):
    """rows: (device_id, indx, seconds, lon, lat) with the other columns filled in."""
    data = [(i, d, at(s), lon, lat, None, 1.0, 1.0, 1.0, 5, "3D", at(0)) for d, i, s, lon, lat in rows]
    return spark.createDataFrame(data, schemas.FIXES)
