"""Physical plans: pushdown, pruning and the shuffles the funnels rely on."""

import pytest

from seqfunnel.plans import funnels, sequences, sessions


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def scan_schema(df):
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [leaves.apply(i).requiredSchema().simpleString() for i in range(leaves.size())
            if "FileSourceScan" in leaves.apply(i).nodeName() or "Scan" in leaves.apply(i).nodeName()]


def test_item_funnel_scan_is_pruned_and_filtered(spark, small_dir, no_adaptive):
    plan = plan_of(funnels.item_funnel(spark, small_dir))
    assert "PushedFilters: [In(event_name" in plan
    read = scan_schema(funnels.item_funnel(spark, small_dir))[0]
    assert read == ("struct<event_timestamp:bigint,event_name:string,user_pseudo_id:string,items:array<struct<item_name:string>>>")
    for unused in ("event_params", "device", "geo", "ecommerce"):
        assert unused not in read


def test_item_funnel_has_no_quadratic_joins(spark, small_dir, no_adaptive):
    plan = plan_of(funnels.item_funnel(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
        assert bad not in plan
    # One scan; the big shuffle on (user, bucket) is shared by both scan branches.
    assert plan.count("FileScan") == 1
    big = [line for line in plan.splitlines()
           if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(big) == 1 and "_bucket" in big[0]


def test_partitioned_store_prunes_shards(spark, small_dir, tmp_path, no_adaptive):
    from seqfunnel.sources.export import read_events, scan_shard_range
    from seqfunnel.sources.store import write_shards
    store = str(tmp_path / "shop_events.parquet")
    write_shards(read_events(spark, small_dir), store)
    df = scan_shard_range(read_events(spark, str(tmp_path)), "20231101", "20231130")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert df.schema["event_date"].dataType.simpleString() == "string"


def test_session_funnel_aggregates_instead_of_joining_steps(spark, small_dir, no_adaptive):
    plan = plan_of(sessions.session_funnel_four_steps(spark, small_dir))
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 0
    assert plan.count("FileScan") == 1


def test_paths_do_not_build_every_prefix(spark, small_dir, no_adaptive):
    plan = plan_of(sequences.path_frequency(spark, small_dir))
    assert "collect_list" in plan and "RowFrame, unboundedpreceding$(), currentrow$()), collect_list" not in plan


@pytest.mark.parametrize("query", [funnels.region_daily_funnel, funnels.ordered_session_funnel])
def test_carried_columns_keep_one_event_shuffle(spark, small_dir, no_adaptive, query):
    # A column carried to the kept attempt (region, device) must not be pruned from one
    # scan branch only, or the two branches would each shuffle the events.
    plan = plan_of(query(spark, small_dir))
    big = [line for line in plan.splitlines()
           if "REPARTITION_BY_COL" in line and "_bucket" in line and "ReusedExchange" not in line]
    assert len(big) == 1
