"""Value conversions shared by the loaders and the star builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import NUMERIC


def user_id_int(col="user_id") -> Column:
    """Listener id text as an int: digits convert, empty text or junk gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def nonempty(col="user_id") -> Column:
    """True for a logged-in listener id (not NULL and not empty)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def to_numeric(col) -> Column:
    """decimal(18,0), halves rounded away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(NUMERIC)
