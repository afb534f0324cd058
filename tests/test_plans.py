"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from adfunnel.catalog import QUERIES
from adfunnel.operators.events import stored_clicks
from adfunnel.operators.keyed import join_lookup
from adfunnel.operators.sequences import Sequences, with_previous_visitor_event
from adfunnel.plans.performance import advertisers
from adfunnel.schemas import EVENT_VALUES
from adfunnel.scratch import materialize_as_table
from adfunnel.sources.tables import read_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_report_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["report_final"](spark, small_data))
    columns_read = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert columns_read == [{"create_time", *EVENT_VALUES}, {"id", "company_id"}]
    assert re.search(r"PushedFilters: .*IsNotNull\(job_id\).*In\(custom_track", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_each_message_is_parsed_once(spark, small_data, plan_of):
    assert plan_of(QUERIES["click_metrics"](spark, small_data)).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "report_final",
        "company_daily_funnel",
        "company_spend_as_of",
        "last_click_attribution",
        "search_terms",
    ],
)
def test_joins_require_no_broadcast_cartesian_product_or_python_udf(
    spark, small_data, plan_of, nothing_is_small, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(QUERIES[name](spark, small_data))
    )


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (advertisers.spend_by_owner, ["jobs", "job_changes"]),
        (advertisers.clicks_after_deletion, ["job_changes"]),
    ],
)
def test_as_of_reports_scan_events_once(
    spark, small_data, plan_of, monkeypatch, report, tables
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize_as_table(df)

    monkeypatch.setattr(advertisers, "materialize_as_table", materialize_spy)
    result_df = report(*read_tables(spark, small_data, "tracking", *tables))
    assert (
        "".join([*plans, plan_of(result_df)]).count("ReadSchema: struct<create_time")
        == 1
    )


def test_anonymous_events_skip_window_and_shuffle(spark, small_data, plan_of):
    (tracking_df,) = read_tables(spark, small_data, "tracking")
    anonymous_df = stored_clicks(
        tracking_df.withColumn("uid", lit(None).cast("string"))
    )
    assert not re.search(
        "Window|Exchange", plan_of(with_previous_visitor_event(anonymous_df, ["ts"]))
    )


def test_lookup_join_allows_aqe_to_split_skewed_partition(
    spark, setting, plan_of, nothing_is_small
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, 0)")
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_single_visitor_sequence_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = spark.range(100_000).selectExpr(
        "string(sign(id + 1)) AS uid", "timestamp_seconds(id) AS ts"
    )
    lagged_df = Sequences.in_time(["uid"]).with_previous(events_df, "ts")
    partition_counts = (
        lagged_df.groupBy(spark_partition_id())
        .agg(count("previous").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 25_000
