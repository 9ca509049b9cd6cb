"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from deskline.calls import legs
from deskline.calls.centre import CallCentre
from deskline.calls.layouts import OUTBOUND, in_time_order
from deskline.operators.joins import BROADCAST_LIMIT_KEY
from deskline.plans import call_analyses, call_steps, ticket_steps, ticket_steps_sql
from deskline.session import overridden
from deskline.sources.call_files import read_call_files
from deskline.tickets.desk import join_lookup
from tests.building import make_call_file, menu_call, write_tree
from tests.comparing import get_executed_plan, run_sql, table_to_tuples


@pytest.fixture
def centre(spark, sample_dir) -> CallCentre:
    return CallCentre.open(spark, sample_dir)


def test_enrichment_and_outbound_report_avoid_shuffles_and_python_udfs(centre):
    for df in (legs.enrich(centre.legs), centre.report(OUTBOUND)):
        assert not re.search(r"\bExchange|Python|Arrow", get_executed_plan(df))


def test_inbound_daily_kpis_prunes_scan_to_eight_columns(spark, sample_dir):
    plan = get_executed_plan(call_analyses.inbound_daily_kpis(spark, sample_dir))
    (schema,) = re.findall(r"call_records.*ReadSchema: struct<(.*)>", plan)
    assert len(schema.split(",")) == 8


@pytest.mark.parametrize(
    "job",
    [
        call_analyses.agent_daily_scorecard,
        call_analyses.call_hourly_heatmap,
        call_analyses.channel_demand_daily,
        call_analyses.abandoned_call_callbacks,
        call_analyses.call_report_reconciliation,
        call_analyses.top_callers_monthly,
        call_analyses.staffing_requirement,
        call_analyses.agent_busy_time,
    ],
    ids=lambda job: job.__name__,
)
def test_analyses_scan_records_once_without_cartesian_or_nested_loop_joins(
    spark, sample_dir, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("call_records.parquet") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_top_callers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(call_analyses.top_callers_monthly(spark, sample_dir)),
    )


def test_filters_on_call_files_do_not_duplicate_csv_parsing(spark, tmp_path):
    records = read_call_files(
        spark, write_tree(tmp_path, {"a": make_call_file(menu_call())})
    )
    assert get_executed_plan(CallCentre(records).ivr).count("from_csv(") == 1


def test_roster_is_broadcast_only_within_size_limit(spark, sample_dir):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "SortMergeJoin" not in get_executed_plan(
            CallCentre.open(spark, sample_dir).inbound
        )
        with overridden(spark, BROADCAST_LIMIT_KEY, 100):
            assert "Broadcast" not in get_executed_plan(
                CallCentre.open(spark, sample_dir).inbound
            )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    tickets = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS ticket", "if(id % 3 = 0, id, 7) AS author"
    )
    with (
        overridden(spark, BROADCAST_LIMIT_KEY, 100),
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        overridden(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
        overridden(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
        ),
    ):
        joined = join_lookup(tickets, "author", spark.range(1000), name=col("id"))
        assert len(joined.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined)


def test_sort_distributes_skewed_key_across_partitions(spark):
    calls = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id div 8000 AS call_second"
    )
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_ids = {
            partition_id
            for (partition_id,) in in_time_order(calls)
            .select(spark_partition_id())
            .collect()
        }
    assert len(partition_ids) >= 4


def test_sorted_views_are_globally_ordered_across_partitions(spark, awkward_dir):
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        times = [
            row[2:]
            for row in table_to_tuples(
                call_steps.legs_in_time_order(spark, awkward_dir).toArrow()
            )
        ]
        tickets = table_to_tuples(
            ticket_steps.tickets_by_latest_change(spark, awkward_dir).toArrow()
        )
    assert times == sorted(times)
    assert tickets == table_to_tuples(
        run_sql(ticket_steps_sql.TICKETS_BY_LAST_MODIFIED, awkward_dir)
    )
