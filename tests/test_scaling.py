"""Tests for cluster scalability: physical plans, data skew, broadcast joins and scratch space."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mirsad.labeling.recorded import RecordedReplies
from mirsad.labeling.service import label_reviews
from mirsad.operators import relational
from mirsad.operators.collection import fetched_branches
from mirsad.operators.components import connected_components
from mirsad.queries import (
    collection,
    dashboard,
    ingest,
    insights,
    labeling,
    staging,
    tenders,
    views,
)
from mirsad.sources import scratch
from mirsad.sources.files import OwnedFolder
from mirsad.sources.tables import read_table, create_literal_df
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    settings,
    table,
    tuples,
)
from tests.odd_tables import PLACE_DETAILS, PLACE_SEARCHES

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Use many partitions of a few kilobytes each so Spark plans small tables like large ones on a cluster.
SMALL_CLUSTER_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (views.aspect_summary, "review_id data_source result_json"),
        (views.daily_processing_stats, "data_source place_name rating processed_at"),
        (views.rating_vs_sentiment, "place_name rating result_json"),
        (dashboard.executive_totals, "review_id result_json"),
        (dashboard.sentiment_distribution, "result_json"),
        (dashboard.branch_scorecard, "place_name rating result_json"),
        (insights.top_complaints_per_place, "review_id place_name result_json"),
        (insights.approx_place_reach, "review_id place_name author_name"),
        (labeling.off_taxonomy_labels, "review_id result_json"),
        (staging.processed_review_ids, "review_id"),
    ],
)
def test_reports_scan_once_prune_columns_and_avoid_python_udfs(
    spark, small_dir, query, columns
):
    plan = executed_plan(query(spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "Python" not in plan and plan.count("arrays_zip") <= 1


def test_only_unsplittable_tables_are_repartitioned(spark, large_dir, tmp_path):
    single_row_group_df = read_table(spark, large_dir, "reviews", spread=True).select(
        "rating"
    )
    assert "Exchange" in executed_plan(single_row_group_df)
    single_row_group_df.write.parquet(str(tmp_path / "reviews.parquet"))
    assert "Exchange" not in executed_plan(
        read_table(spark, str(tmp_path), "reviews", spread=True).select("rating")
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(data_source,twitter)" in executed_plan(
        insights.engagement_weighted_sentiment(spark, small_dir)
    )


def test_tender_classification_uses_single_udf_pass_without_shuffle(spark, small_dir):
    plan = executed_plan(tenders.classify_general_tenders(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_lookup_join_handles_skew_with_aggregated_lookup(spark):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 100).alias("key")).count()
    with settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" not in executed_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in executed_plan(
            relational.lookup_join(skewed_df, lookup_df, ["key"], "left")
        )


def test_labeling_uses_skew_join_for_heavily_duplicated_review(spark):
    reviews = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS review_id",
        "'text' AS normalized_text",
        "md5(string(id)) AS query",
    )
    backend = RecordedReplies(
        table(spark, "model_replies", [{"review_id": "0", "status": 500}])
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in executed_plan(label_reviews(reviews, backend))


def test_fetched_branches_handles_skew_in_search_and_details_joins(spark):
    name = F.col("id").cast("string")
    query = F.when(F.col("id") % 10 > 0, "north").otherwise(name)
    branches = (
        spark.range(60_000, numPartitions=8)
        .select("id", name, query)
        .toDF("branch_id", "name", "query")
    )
    searches = table(spark, "place_searches", PLACE_SEARCHES[:1])
    with settings(spark, SMALL_CLUSTER_CONF):
        fetched_df = fetched_branches(
            branches, searches, table(spark, "place_details", PLACE_DETAILS)
        ).drop("result")
        plan = executed_plan(fetched_df)
    assert plan.count("skew=true") == plan.count("Join") == 2
    assert (
        fetched_df.filter("place_id IS NULL").isEmpty() and fetched_df.count() == 54_000
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ingest.daily_review_ingest, ingest.DAILY_REVIEW_INGEST_SQL),
        (ingest.retry_failed_labels, ingest.RETRY_FAILED_LABELS_SQL),
        (ingest.compact_review_store, ingest.COMPACT_REVIEW_STORE_SQL),
        (labeling.lexicon_label_reviews, labeling.LEXICON_LABEL_REVIEWS_SQL),
        (labeling.aspect_accuracy_audit, labeling.ASPECT_ACCURACY_AUDIT_SQL),
        (insights.approx_complaint_terms, insights.APPROX_COMPLAINT_TERMS_SQL),
        (collection.collection_run_summary, collection.COLLECTION_RUN_SUMMARY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(relational, "FILTER_WORDS", 1)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        result = query(spark, odd_dir)
        assert_matches_sql(result, odd_dir, statement)
        broadcast_joins = re.findall("Broadcast.*Join .*", executed_plan(result))
    assert all("filter_word" in join for join in broadcast_joins)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    # Match the keys-per-word ratio of ten million keys in the full-size filter.
    monkeypatch.setattr(relational, "FILTER_WORDS", 2_097)
    history_df = spark.range(210_000).withColumn(
        "key", F.md5(F.col("id").cast("string"))
    )
    filtered_df = relational.prefilter_by_keys(
        history_df, history_df.filter("id < 10000"), "key"
    )
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert filtered_df.filter("id >= 10000").count() < 0.012 * 200_000


def test_wide_rows_above_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1_000)
    assert relational.fits_broadcast(create_literal_df(spark, [("x",)], "text string"))
    assert not relational.fits_broadcast(
        create_literal_df(spark, [("x" * 1_000,)], "text string")
    )


def test_cumulative_offset_for_group_spanning_all_partitions(spark):
    rng = random.Random(5)
    group_sizes = {"hot": 3_000, "a": 7, "z": 1}
    rows = [
        (group, position, rng.randint(0, 9))
        for group, count in group_sizes.items()
        for position in range(count)
    ]
    expected = []
    for group in group_sizes:
        group_rows = [row for row in rows if row[0] == group]
        expected += [
            (*row, offset)
            for row, offset in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    shuffled_df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "name string, place int, length int"
    )
    assert_rows(
        relational.with_cumulative_offset(
            shuffled_df, "name", ["place"], F.col("length")
        ),
        expected,
    )


def test_cumulative_offset_keeps_rows_distributed_across_partitions(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "string(id % 2) AS name", "id", "md5(string(id)) AS text"
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(
        spark, {**partition_conf, "spark.sql.autoBroadcastJoinThreshold": "100k"}
    ):
        offsets_df = relational.with_cumulative_offset(df, "name", ["id"], F.lit(1))
        rows = tuples(offsets_df.select(F.spark_partition_id(), "id", "offset", "text"))
    assert sorted(row[1:3] for row in rows) == [(i, i // 2) for i in range(200_000)]
    assert max(Counter(row[0] for row in rows).values()) < 200_000 / 4


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = list(range(-500, 500))
    star = list(range(1_000, 3_000))
    pairs = [[node, node + 1] for node in range(5_000, 5_100, 2)]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairs,
        *pairs,
        (9_999, 9_999),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    components = tuples(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components) == [chain, star, *pairs]
    assert all(component_id in nodes for component_id, nodes in components)


def test_scratch_folder_is_under_shared_root_and_deleted_on_scope_exit(spark):
    unscoped_dir = scratch.scratch_folder(spark, "outside")
    with scratch.scratch_scope():
        scoped_dir = scratch.scratch_folder(spark, "inside")
        assert scoped_dir.exists() and scoped_dir.path.startswith(
            scratch.shared_root(spark).rstrip("/")
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(session)


def test_local_session_creates_and_reuses_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.shared_root(session).startswith(str(tmp_path))
    assert scratch.shared_root(session) == checkpoint_dirs[1]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
