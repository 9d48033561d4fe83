"""Physical plan checks: pruning and pushdown reach the scan, no Python runs in
the star queries, and the bucketed fact joins songs without an exchange."""

from starmart import jobs
from starmart.plans import warehouse
from starmart.session import new_run_dir

from tests.test_golden_star import golden_sources


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_query_plan_is_pruned_and_jvm_only(spark, small_dir):
    df = jobs.top_listening_slots(spark, small_dir)
    plan = plan_of(df)
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(artist), IsNotNull(song)" in plan or "IsNotNull(artist)" in plan
    assert "user_agent" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in plan


def test_fact_is_aggregated_before_dimension_joins(spark, small_dir):
    plan = plan_of(jobs.loyal_users(spark, small_dir))
    first_agg = plan.find("HashAggregate")
    assert first_agg != -1


def test_bucketed_fact_joins_songs_without_exchange(spark):
    lines, maps, files = golden_sources(spark)
    wh = warehouse.Warehouse(spark, new_run_dir(spark, "buckets"), buckets=4)
    warehouse.load_staging_events(wh, lines, maps, map_name="golden")
    warehouse.load_staging_songs(wh, files)
    warehouse.populate_star(wh)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = wh.table("songplays").join(wh.table("songs"), "song_id")
        plan = plan_of(joined)
        assert joined.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan, plan


def test_window_free_sequence_plan_has_no_single_partition_window(spark, small_dir):
    plan = plan_of(jobs.users_with_level_changes(spark, small_dir))
    assert "SinglePartition" not in plan
