"""Declarative specs of the seven warehouse tables.

One spec per table drives everything that depends on its shape: the Spark
schema, the conversion of loaded values, the not-null and width contracts,
the DDL and the physical layout (buckets and sort column).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Bare NUMERIC columns are stored as decimal(18,0): 13-digit epoch values fit,
# and halves round away from zero when a value is converted.
NUMERIC = T.DecimalType(18, 0)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None  # maximum length in UTF-8 bytes, None when unbounded


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    bucket_by: str | None = None
    sort_by: str | None = None
    identity: str | None = None  # key that the warehouse numbers when rows are written

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype, required=False, width=None):
    return Column(name, dtype, required, width)


S, I, SH, L = T.StringType(), T.IntegerType(), T.ShortType(), T.LongType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _c("artist", S, width=200),
        _c("auth", S, True, 20),
        _c("first_name", S, width=30),
        _c("gender", S, width=1),
        _c("item_in_session", SH, True),
        _c("last_name", S, width=30),
        _c("length", NUMERIC),
        _c("level", S, width=10),
        _c("location", S, width=50),
        _c("method", S, True, 10),
        _c("page", S, True, 20),
        _c("registration", NUMERIC),
        _c("session_id", I, True),
        _c("song", S),
        _c("status", SH, True),
        _c("ts", L, True),
        _c("user_agent", S),
        _c("user_id", I),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _c("song_id", S, True, 20),
        _c("num_songs", SH, True),
        _c("title", S, True, 300),
        _c("artist_name", S, True, 400),
        _c("artist_latitude", NUMERIC),
        _c("year", SH, True),
        _c("duration", NUMERIC, True),
        _c("artist_id", S, True, 20),
        _c("artist_longitude", NUMERIC),
        _c("artist_location", S, True, 300),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("songplay_id", L, True),
        _c("start_time", TS, True),
        _c("user_id", I),
        _c("level", S, width=10),
        _c("song_id", S, width=20),
        _c("artist_id", S, width=20),
        _c("session_id", I),
        _c("location", S, width=300),
        _c("user_agent", S),
    ),
    bucket_by="song_id",
    sort_by="start_time",
    identity="songplay_id",
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", I, True),
        _c("first_name", S, width=30),
        _c("last_name", S, width=30),
        _c("gender", S, width=1),
        _c("level", S, width=10),
    ),
    sort_by="user_id",
)

SONGS = TableSpec(
    "songs",
    (
        _c("song_id", S, True, 20),
        _c("title", S, True, 300),
        _c("artist_id", S, True, 20),
        _c("year", SH),
        _c("duration", NUMERIC),
    ),
    bucket_by="song_id",
    sort_by="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("artist_id", S, True, 20),
        _c("name", S, True, 400),
        _c("location", S, width=300),
        _c("latitude", NUMERIC),
        _c("longitude", NUMERIC),
    ),
    sort_by="artist_id",
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", TS, True),
        _c("hour", I, True),
        _c("day", I, True),
        _c("week", I, True),
        _c("month", I, True),
        _c("year", I, True),
        _c("weekday", I, True),
    ),
    sort_by="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# Columns of the raw event table as the lenient reader delivers it.
LISTEN_EVENT_COLUMNS = [
    "ts", "user_id", "session_id", "item_in_session", "page", "auth", "method",
    "status", "level", "first_name", "last_name", "gender", "location",
    "registration", "user_agent", "artist", "song", "length", "received_at",
]
