"""Properties of the operators: strategy choices never change results.

The hot-key rows below are made up for the test.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import skew
from starmart.operators.sequence import with_last_value, with_previous
from starmart.session import read_source

from tests.helpers import bag


def test_salted_join_equals_broadcast_join(spark, small_dir):
    ev = read_source(spark, small_dir, "listen_events").select("artist", "song", "ts")
    cat = read_source(spark, small_dir, "song_records").select(
        F.col("artist_name").alias("a"), F.col("title").alias("t"), "song_id"
    )
    plain = skew.skew_safe_join(ev, cat, ["artist", "song"], ["a", "t"], broadcast_limit_bytes=1 << 40)
    hot = ev.groupBy("artist", "song").count().orderBy(F.desc("count")).limit(3).select("artist", "song")
    salted = skew.salted_join(ev, cat, ["artist", "song"], ["a", "t"], hot, salt_buckets=7)
    forced = skew.skew_safe_join(ev, cat, ["artist", "song"], ["a", "t"], broadcast_limit_bytes=0)
    expected = bag(plain.collect())
    assert bag(salted.collect()) == expected
    assert bag(forced.collect()) == expected
    assert sum(expected.values()) > 0


def _hot_rows(spark):
    # one key holds most rows, so it spans several range partitions
    rows = [("hot", t, f"v{t % 3}") for t in range(400)]
    rows += [(f"k{i}", t, None if t % 4 == 0 else f"w{t}") for i in range(10) for t in range(7)]
    return spark.createDataFrame(rows, "key string, t long, val string")


def test_with_previous_matches_window_lag(spark):
    df = _hot_rows(spark)
    got = with_previous(df, ["key"], ["t"], ["val", "t"], num_partitions=6)
    w = Window.partitionBy("key").orderBy("t")
    exp = df.select("*", F.lag("val").over(w).alias("prev_val"), F.lag("t").over(w).alias("prev_t"))
    assert bag(got.collect()) == bag(exp.select(*got.columns).collect())


def test_with_last_value_matches_window_fill(spark):
    df = _hot_rows(spark)
    got = with_last_value(df, ["key"], ["t"], "val", num_partitions=6)
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("key", "t", F.last("val", ignorenulls=True).over(w).alias("val"))
    assert bag(got.select("key", "t", "val").collect()) == bag(exp.collect())


def test_shuffle_partitions_change_nothing(spark, small_dir):
    from starmart import jobs

    def run():
        return (
            bag(jobs.loyal_users(spark, small_dir).collect()),
            bag(jobs.hour_title_cube(spark, small_dir).collect()),
            bag(jobs.users_level_history(spark, small_dir).collect()),
        )

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many


def test_small_dimension_is_replicated_only_under_the_limit(spark):
    from starmart.operators.skew import replicate_if_small

    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    fact = spark.range(100).selectExpr("cast(id % 3 as int) as k")

    def plan(d):
        return fact.join(d, "k")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(replicate_if_small(dim, limit_bytes=1 << 20)).lower()
    assert "broadcast" not in plan(replicate_if_small(dim, limit_bytes=0)).lower()
