"""Physical plan checks for performance problems that small test tables would not reveal."""

from __future__ import annotations

import re

import pytest

from feedmill.operators.events import filter_valid, parse_records
from feedmill.operators.joins import lookup
from feedmill.operators.metrics import TYPES_1H, standard_metrics
from feedmill.operators.scoring import Lexicon
from feedmill.plans import broker, community, networks, reporting
from feedmill.sources.tables import read_table
from feedmill.streaming.resume import BacklogExporter
from tests.made_up import at, create_df


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    events_df = filter_valid(
        parse_records(read_table(spark, sample_dir, "topic_records"))
    )
    plan = plan_of(TYPES_1H.count(events_df))
    # The second from_json call is in a branch that only runs for records with a schema mismatch.
    assert [
        line.count("from_json(") for line in plan.splitlines() if "from_json(" in line
    ] == [2]
    assert "StringStartsWith(topic,code_events.)" in plan


def test_committed_offsets_are_pushed_down_to_scan(
    spark, sample_dir, tmp_path, plan_of
):
    offset_row = dict(
        consumer="me",
        topic="code_events.PushEvent",
        partition_no=0,
        next_offset=77,
        committed_at=at(),
    )
    exporter = BacklogExporter(
        spark, str(tmp_path), create_df(spark, "consumer_offsets", [offset_row]), "me"
    )
    plan = plan_of(exporter.unread(read_table(spark, sample_dir, "topic_records")))
    assert (
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,77\)", plan)
        and "Join" not in plan
    )


def test_metrics_use_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    events_df = read_table(spark, sample_dir, "repo_events")
    for metric in standard_metrics(
        Lexicon(read_table(spark, sample_dir, "sentiment_lexicon"))
    ):
        plan = plan_of(metric.count(events_df))
        assert (
            plan.count("Exchange") == 1
            and "partial_sum" in plan
            and "EvalPython" not in plan
        )


def test_commit_count_prunes_message_field(spark, sample_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(reporting.event_profile(spark, sample_dir))
    )
    assert any("commits" in schema for schema in read_schemas)
    assert not any("message" in schema for schema in read_schemas)


def test_each_chart_scans_only_its_own_column(spark, sample_dir, plan_of):
    charts_df = reporting.dashboard_datasets(spark, sample_dir)
    charts_df.collect()
    scanned_columns = re.findall(r"FileScan parquet \[(\w+)#\d+\]", plan_of(charts_df))
    assert sorted(scanned_columns) == ["commits", "event_ts", "repo_name", "type"]


def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(community.trending_repos(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", [broker.offset_gaps, networks.collaboration_handoffs])
def test_consecutive_pair_queries_scan_input_once(spark, sample_dir, plan_of, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert plan_of(result_df).count("FileScan") == 1


def test_non_broadcast_lookup_uses_skew_join(spark, plan_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    aggregated_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg({"payload": "max"})
    )
    assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in plan_of(aggregated_df)
