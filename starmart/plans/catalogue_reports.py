"""Catalogue quality and matching reports.

Events name tracks by (artist, title) text; the song-play fact keeps only
exact matches against the catalogue.  These reports measure how well that
works and where the catalogue disagrees with itself.  Plays are always
aggregated per (artist, song) before they meet the catalogue, so a hot
track is one pre-aggregated row, not a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import linked_groups
from starmart.functions.timeparts import epoch_ms_to_timestamp, utc_date, week_start
from starmart.operators.skew import skew_safe_join
from starmart.plans.reports import is_play, ranked_top

WHITESPACE_EDGES = r"^\s+|\s+$"


def strip_blanks(c) -> F.Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, WHITESPACE_EDGES, "")


def fold(c) -> F.Column:
    """Text without edge white space, lower-cased (Unicode)."""
    return F.lower(strip_blanks(c))


def _catalogue_key_counts(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


CATALOGUE_MATCH_RATE_SQL = """
WITH p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, artist, song, COUNT(*) AS n
           FROM listen_events WHERE page = 'NextSong' GROUP BY ALL),
k AS (SELECT artist_name, title, COUNT(*) AS r FROM song_records GROUP BY ALL)
SELECT day, SUM(n) AS plays, SUM(CASE WHEN r IS NOT NULL THEN n ELSE 0 END) AS matched_plays,
       SUM(n * COALESCE(r, 0)) AS fact_rows,
       CAST(SUM(CASE WHEN r IS NOT NULL THEN n ELSE 0 END) AS DOUBLE) / SUM(n) AS match_rate
FROM p LEFT JOIN k ON p.artist = k.artist_name AND p.song = k.title
GROUP BY day
"""


def catalogue_match_rate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Daily plays, plays with an exact catalogue match, resulting fact rows and match rate."""
    plays = (
        events.where(is_play())
        .groupBy(utc_date("ts").alias("day"), "artist", "song")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = plays.join(_catalogue_key_counts(catalogue), ["artist", "song"], "left")
    matched = F.when(F.col("n_records").isNotNull(), F.col("n")).otherwise(0)
    return (
        joined.groupBy("day")
        .agg(
            F.sum("n").cast("long").alias("plays"),
            F.sum(matched).cast("long").alias("matched_plays"),
            F.sum(F.col("n") * F.coalesce("n_records", F.lit(0))).cast("long").alias("fact_rows"),
        )
        .withColumn("match_rate", (F.col("matched_plays") / F.col("plays")).cast("double"))
    )


UNMATCHED_TRACKS_SQL = r"""
WITH p AS (SELECT artist, song, COUNT(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY ALL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_records r WHERE r.artist_name = p.artist AND r.title = p.song)
      ORDER BY plays DESC, artist ASC NULLS LAST, song ASC NULLS LAST LIMIT 50),
f AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS a,
                      lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS t FROM song_records)
SELECT artist, song, plays,
       EXISTS (SELECT 1 FROM f WHERE f.a = lower(regexp_replace(u.artist, '^\s+|\s+$', '', 'g'))
                                 AND f.t = lower(regexp_replace(u.song, '^\s+|\s+$', '', 'g'))) AS fuzzy_match
FROM u
"""


def unmatched_tracks(events: DataFrame, catalogue: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most played (artist, song) with no exact catalogue record, and whether
    a record matches after trimming and case folding."""
    plays = events.where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    keys = catalogue.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    unmatched = plays.join(keys, ["artist", "song"], "left_anti")
    top = unmatched.orderBy(F.desc("plays"), F.asc_nulls_last("artist"), F.asc_nulls_last("song")).limit(k)
    folded = catalogue.select(fold("artist_name").alias("fa"), fold("title").alias("ft")).distinct().withColumn(
        "hit", F.lit(True)
    )
    return (
        top.join(folded, (fold("artist") == F.col("fa")) & (fold("song") == F.col("ft")), "left")
        .groupBy("artist", "song", "plays")
        .agg(F.coalesce(F.max("hit"), F.lit(False)).alias("fuzzy_match"))
    )


NEAR_MISS_MATCHES_SQL = r"""
WITH p AS (SELECT artist, song, COUNT(*) AS n FROM listen_events WHERE page = 'NextSong' GROUP BY ALL),
c AS (SELECT
  CASE WHEN EXISTS (SELECT 1 FROM song_records r WHERE r.artist_name = p.artist AND r.title = p.song) THEN 'exact'
       WHEN EXISTS (SELECT 1 FROM song_records r
                    WHERE regexp_replace(r.artist_name, '^\s+|\s+$', '', 'g') = regexp_replace(p.artist, '^\s+|\s+$', '', 'g')
                      AND regexp_replace(r.title, '^\s+|\s+$', '', 'g') = regexp_replace(p.song, '^\s+|\s+$', '', 'g')) THEN 'blanks'
       WHEN EXISTS (SELECT 1 FROM song_records r
                    WHERE lower(regexp_replace(r.artist_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.artist, '^\s+|\s+$', '', 'g'))
                      AND lower(regexp_replace(r.title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.song, '^\s+|\s+$', '', 'g'))) THEN 'case'
       ELSE 'none' END AS match_class, n
  FROM p)
SELECT match_class, SUM(n) AS plays, COUNT(*) AS tracks FROM c GROUP BY match_class
"""


def near_miss_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays and tracks per match class: exact, blanks (edge white space), case, none."""
    plays = events.where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("n"))

    def key_set(fa, ft, flag):
        return catalogue.select(fa.alias(f"{flag}_a"), ft.alias(f"{flag}_t")).distinct().withColumn(flag, F.lit(True))

    exact = key_set(F.col("artist_name"), F.col("title"), "k_exact")
    blanks = key_set(strip_blanks("artist_name"), strip_blanks("title"), "k_blanks")
    case = key_set(fold("artist_name"), fold("title"), "k_case")
    p = plays.select("*", strip_blanks("artist").alias("sa"), strip_blanks("song").alias("ss"))
    p = p.withColumn("la", F.lower("sa")).withColumn("ls", F.lower("ss"))
    j = (
        p.join(exact, (F.col("artist") == F.col("k_exact_a")) & (F.col("song") == F.col("k_exact_t")), "left")
        .join(blanks, (F.col("sa") == F.col("k_blanks_a")) & (F.col("ss") == F.col("k_blanks_t")), "left")
        .join(case, (F.col("la") == F.col("k_case_a")) & (F.col("ls") == F.col("k_case_t")), "left")
    )
    cls = (
        F.when(F.col("k_exact").isNotNull(), "exact")
        .when(F.col("k_blanks").isNotNull(), "blanks")
        .when(F.col("k_case").isNotNull(), "case")
        .otherwise("none")
    )
    return j.groupBy(cls.alias("match_class")).agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("tracks")
    )


ARTIST_VERSIONS_SQL = """
SELECT artist_id, COUNT(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS versions,
       COUNT(DISTINCT artist_name) AS names, COUNT(DISTINCT artist_location) AS locations, COUNT(*) AS records
FROM song_records GROUP BY artist_id
HAVING COUNT(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
"""


def artist_versions(catalogue: DataFrame) -> DataFrame:
    """Artists whose records disagree on name, location or coordinates."""
    version = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (
        catalogue.groupBy("artist_id")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count_distinct("artist_name").alias("names"),
            F.count_distinct("artist_location").alias("locations"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("versions") > 1)
    )


DUPLICATE_CATALOGUE_RECORDS_SQL = """
SELECT song_id, COUNT(*) AS records,
       COUNT(DISTINCT (song_id, num_songs, title, artist_id, artist_name, artist_location, artist_latitude,
                       artist_longitude, year, duration)) AS distinct_records,
       COUNT(DISTINCT year) AS years,
       CASE WHEN COUNT(DISTINCT (song_id, num_songs, title, artist_id, artist_name, artist_location, artist_latitude,
                       artist_longitude, year, duration)) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM song_records GROUP BY song_id HAVING COUNT(*) > 1
"""


def duplicate_catalogue_records(catalogue: DataFrame) -> DataFrame:
    """Song ids with several records: exact repeats or conflicting versions."""
    whole = F.struct(*[F.col(c) for c in catalogue.columns])
    return (
        catalogue.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(whole).alias("distinct_records"),
            F.count_distinct("year").alias("years"),
        )
        .where(F.col("records") > 1)
        .withColumn("kind", F.when(F.col("distinct_records") == 1, "exact").otherwise("conflict"))
    )


TITLE_COLLISIONS_SQL = """
SELECT title, COUNT(DISTINCT song_id) AS songs, COUNT(DISTINCT artist_id) AS artists
FROM song_records GROUP BY title HAVING COUNT(DISTINCT song_id) >= 2
"""


def title_collisions(catalogue: DataFrame) -> DataFrame:
    """Titles held by two or more song ids (they merge in title-level counts)."""
    return (
        catalogue.groupBy("title")
        .agg(F.count_distinct("song_id").alias("songs"), F.count_distinct("artist_id").alias("artists"))
        .where(F.col("songs") >= 2)
    )


def top_artists(songplays: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with most fact rows, with distinct listeners and songs.

    The fact is first reduced to (artist, song, listener) counts; the
    distinct counts then run on that much smaller table.
    """
    base = songplays.groupBy("artist_id", "song_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_artist = base.groupBy("artist_id").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    order = [F.desc("plays"), F.asc_nulls_last("artist_id")]
    return ranked_top(per_artist, k, order).select("rank", "artist_id", "plays", "listeners", "songs")


def weekly_song_trend(songplays: DataFrame) -> DataFrame:
    """Weekly plays per song with the previous week's plays (0 if none) and the change."""
    weekly = songplays.groupBy("song_id", week_start(F.to_date("start_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("song_id").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev = F.when(prev_week == F.date_sub("week", 7), F.lag("plays").over(w)).otherwise(F.lit(0))
    return weekly.select("song_id", "week", "plays", prev.cast("long").alias("prev_plays")).withColumn(
        "change", F.col("plays") - F.col("prev_plays")
    )


def star_integrity_report(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame
) -> DataFrame:
    """Referential and uniqueness checks over a built star, as failure counts (0 included).

    Fact rows are first counted per key, so each check joins one row per
    distinct key against the dimension's distinct keys.
    """

    def missing(name, key, dim, dim_key):
        per_key = songplays.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        keys = dim.select(F.col(dim_key).alias(key)).distinct()
        return per_key.join(keys, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"
        )

    def multi(name, dim, key):
        return (
            dim.groupBy(key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(name).alias("check_name"), "failures")
        )

    null_user = songplays.agg(F.count_if(F.col("user_id").isNull()).alias("failures")).select(
        F.lit("fact_null_user").alias("check_name"), "failures"
    )
    dup_ids = (
        songplays.groupBy("songplay_id").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("duplicate_songplay_id").alias("check_name"), "failures")
    )
    parts = [
        null_user,
        missing("fact_user_missing", "user_id", users, "user_id"),
        missing("fact_song_missing", "song_id", songs, "song_id"),
        missing("fact_artist_missing", "artist_id", artists, "artist_id"),
        missing("fact_time_missing", "start_time", time, "start_time"),
        multi("users_multi_version", users, "user_id"),
        multi("songs_multi_version", songs, "song_id"),
        multi("artists_multi_version", artists, "artist_id"),
        dup_ids,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FUZZY_SONGPLAYS_SQL = r"""
SELECT make_timestamp(ev.ts * 1000) AS start_time, TRY_CAST(ev.user_id AS INTEGER) AS user_id, ev.level,
       cat.song_id, cat.artist_id, ev.session_id, ev.location, ev.user_agent,
       (ev.artist = cat.artist_name AND ev.song = cat.title) AS exact
FROM listen_events AS ev
JOIN song_records AS cat
  ON lower(regexp_replace(ev.artist, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(cat.artist_name, '^\s+|\s+$', '', 'g'))
 AND lower(regexp_replace(ev.song, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(cat.title, '^\s+|\s+$', '', 'g'))
"""


def fuzzy_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Song-play facts matched after trimming edge white space and folding case.

    Every event is paired with every catalogue record whose folded artist
    name and title equal the event's; ``exact`` marks pairs that also match
    exactly, so the rest is what a lenient match would recover.  The join
    is the same skew-safe plan as the exact fact, on the folded keys.
    """
    ev = events.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("user_id").try_cast("int").alias("user_id"),
        "level", "session_id", "location", "user_agent",
        F.col("artist").alias("__artist"), F.col("song").alias("__song"),
        fold("artist").alias("__fa"), fold("song").alias("__fs"),
    ).where(F.col("__fa").isNotNull() & F.col("__fs").isNotNull())
    cat = catalogue.select(
        "song_id", "artist_id",
        F.col("artist_name").alias("__cat_artist"), F.col("title").alias("__cat_title"),
        fold("artist_name").alias("__ca"), fold("title").alias("__ct"),
    ).where(F.col("__ca").isNotNull() & F.col("__ct").isNotNull())
    joined = skew_safe_join(ev, cat, ["__fa", "__fs"], ["__ca", "__ct"])
    exact = (F.col("__artist") == F.col("__cat_artist")) & (F.col("__song") == F.col("__cat_title"))
    return joined.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        exact.alias("exact"),
    )


def canonical_songs(records: DataFrame, events: DataFrame) -> DataFrame:
    """One id for all catalogue entries of the same song, with the plays of all of them.

    Entries belong together if they share a ``song_id``, or artist and title but for letter
    case and outer blanks, directly or through others.  An event counts once for its group.
    """

    def name(artist: str, title: str):
        plain = [F.lower(F.trim(F.col(c))) for c in (artist, title)]
        return F.when(plain[0].isNotNull() & plain[1].isNotNull(), F.struct(plain[0].alias("artist"), plain[1].alias("title")))

    entries = records.where(F.col("song_id").isNotNull()).select("song_id", name("artist_name", "title").alias("name")).distinct()
    # A song without a usable name is linked to itself only.
    own = F.struct(F.col("song_id").alias("artist"), F.lit(None).cast("string").alias("title"))
    groups = linked_groups(entries.select(F.col("song_id").alias("node"), F.coalesce("name", own).alias("key")))
    mapping = groups.select(F.col("node").alias("song_id"), F.col("first").alias("canonical_id"))
    plays = events.select(name("artist", "song").alias("name")).where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("plays"))
    named = entries.join(mapping, "song_id").select("name", "canonical_id").distinct()
    totals = plays.join(named, "name").groupBy("canonical_id").agg(F.sum("plays").alias("plays"))
    sizes = mapping.groupBy("canonical_id").agg(F.count("*").alias("songs"))
    return (
        mapping.join(sizes, "canonical_id").join(totals, "canonical_id", "left")
        .select("song_id", "canonical_id", "songs", F.coalesce("plays", F.lit(0)).alias("plays"))
    )
