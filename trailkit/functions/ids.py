"""Deterministic trip identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_text(text: Column) -> Column:
    """Format the MD5 of a string as an 8-4-4-4-12 UUID string."""
    return F.regexp_replace(
        F.md5(text), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )


def trip_uuid(device_id: Column | str, group_id: Column | str, salt: str | None = None) -> Column:
    """UUID-form id of one trip key.

    The id hashes ``device_id | group_id`` (and ``| salt`` when given), so retries and
    re-runs agree while distinct keys differ. The separator keeps ``('a1', 1)`` and
    ``('a', 11)`` apart. Group numbers restart on every run, so runs whose rows are
    appended to one table must pass different salts.
    """
    dev = F.col(device_id) if isinstance(device_id, str) else device_id
    grp = F.col(group_id) if isinstance(group_id, str) else group_id
    parts = [F.coalesce(dev, F.lit("\u0000")), F.lit("|"), grp.cast("string")]
    if salt is not None:
        parts += [F.lit("|"), F.lit(salt)]
    return uuid_from_text(F.concat(*parts))
