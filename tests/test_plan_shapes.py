"""Regression tests for physical plan properties that matter on large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from countersign.operators.joins import join_summary, pad_children, prefilter
from countersign.plans.deployment.rollout import deploy_version
from countersign.plans.reports.overview import model_overview
from countersign.plans.reports.signoff import build_signoff_report
from countersign.plans.reports.tasks import task_report
from countersign.plans.tasks.people import user_worklist
from countersign.sources.inputs import Inputs
from countersign.sources.stored import StoredTable
from tests.rows import association, item, review
from tests.support import physical_plan, rows_of


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 60_000, numPartitions=8).withColumn("key", key)


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df)


def test_join_summary_uses_skew_join_for_hot_key(as_if_large, skewed):
    joined = join_summary(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined)


def test_pad_children_allows_skew_join_for_hot_parent_key(spark, as_if_large, skewed):
    parents = spark.range(100).toDF("key")
    joined = parents.join(pad_children(skewed, parents, "key"), "key")
    assert "skew=true" in final_plan(joined)
    assert joined.count() == parents.join(skewed, "key", "left").count()


def test_reports_do_not_force_broadcast_joins(spark, as_if_large, sample_dir):
    for report in (
        build_signoff_report(Inputs(spark, sample_dir)),
        task_report(spark, sample_dir),
    ):
        assert "Broadcast" not in physical_plan(report)


def test_signoff_report_pushes_down_filters_and_reads_long_text_once(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = physical_plan(build_signoff_report(Inputs(spark, sample_dir)))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all("EqualTo(kind," in scan for scan in scans if "inventory.parquet" in scan)
    assert all(
        "EqualTo(is_active,1)" in scan for scan in scans if "dsr_association" in scan
    )
    assert sum("rationale:string" in scan for scan in scans) == 1
    assert not any("comments" in scan for scan in scans)


def test_signoff_report_limits_shuffles_and_excludes_wide_columns_from_windows(
    spark, as_if_large, configure, sample_dir
):
    configure({"spark.sql.adaptive.enabled": "false"})
    report = build_signoff_report(Inputs(spark, sample_dir))
    plan = physical_plan(report)
    assert plan.count("- Exchange") <= 30 and plan.count("fact_dsr.parquet") <= 3
    details = spark._jvm.PythonSQLUtils.explainString(
        report._jdf.queryExecution(), "formatted"
    )
    window_inputs = " ".join(re.findall(r"\) Window\nInput .*", details))
    assert window_inputs and not re.search(
        "title|rationale|_name#|text#|links#", window_inputs
    )


def test_signoff_report_reuses_review_id_scan_across_both_passes(
    spark, as_if_large, configure, sample_dir
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    assert (
        physical_plan(build_signoff_report(Inputs(spark, sample_dir))).count(
            "fact_dsr.parquet"
        )
        == 2
    )


def test_task_report_scans_users_only_when_names_are_selected(
    spark, as_if_large, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    report = task_report(spark, sample_dir)
    assert "ref_user_base" not in physical_plan(report.drop("assigned_user"))
    assert "ref_user_base" in physical_plan(report)


def test_view_skips_semi_join_for_single_upsert_and_applies_later_upserts(
    spark, output_dir
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id bigint, name string")

    table = StoredTable(spark, output_dir, "names")
    table.replace(create_df((None, "old"), (1, "old"), (2, "old"), (3, "old")))
    view = table.expose()
    table.upsert(
        create_df((None, "a"), (1, "a"), (1, "a")), ["id"], removed=create_df((2, None))
    )
    assert "LeftSemi" not in physical_plan(spark.table(view))
    assert rows_of(spark.table(view)) == [(None, "a"), (1, "a"), (1, "a"), (3, "old")]
    table.upsert(create_df((1, "b")), ["id"])
    assert rows_of(spark.table(view)) == [(None, "a"), (1, "b"), (3, "old")]


def test_signoff_report_projection_prunes_unused_text_and_date_columns(
    spark, configure, deliver
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    summary = build_signoff_report(Inputs(spark, data_dir)).select(
        "view_id", "dsr_id", "title"
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", physical_plan(summary)))
    assert "dsr_title" in read_schemas and not re.search(
        "rationale|entity_|_date", read_schemas
    )
    assert [tuple(row) for row in summary.collect()] == [(1, 1, "Title")]


def test_task_report_prunes_unused_lookups_and_splits_skewed_subject(
    spark, as_if_large, deliver
):
    data_dir = deliver(
        ref_codes=[{"kind": "task_type", "code_id": 1}],
        inventory=[item("model", 5, item_name="Hot")],
        rel_task_user=[{"task_user_id": 1, "task_id": 1, "user_id": 1}],
    )
    for offset in range(4):
        ids = range(offset, 40_000, 4)
        deliver(
            fact_task=[{"task_id": i, "task_type_id": 1, "tool_id": 5} for i in ids]
        )
    report = task_report(spark, data_dir)
    assert "item_id" not in physical_plan(report.select("task_id", "end_date"))
    assert re.search(r"skew=true.*subject_kind", final_plan(report))


def test_overview_prunes_unused_columns_and_looks_up_each_task_once(
    spark, as_if_large, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = physical_plan(model_overview(spark, sample_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("dsr_title|entity_|association_date|ref_type", read_schemas)
    assert len(re.findall(r"Exchange hashpartitioning\(\w+_kind", plan)) == 1
    assert "Broadcast" not in plan


def test_worklist_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(user_worklist(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_task_report_scans_inventory_at_most_six_times(spark, as_if_large, sample_dir):
    assert physical_plan(task_report(spark, sample_dir)).count("inventory.parquet") <= 6


@pytest.mark.parametrize(
    "many",
    [
        {"rel_dsr_platform": [{"id": i, "dsr_id": 1} for i in range(1000)]},
        {"ref_user_base": [{"user_id": 3, "full_name": "A"}] * 3000},
        {
            "rel_dsr_ims_association": [
                {"dsr_id": 1, "ims_model_number_child": i} for i in range(1000)
            ]
        },
    ],
    ids=lambda tables: next(iter(tables)),
)
def test_high_fanout_review_has_at_most_a_quarter_of_its_rows_per_partition(
    spark, as_if_large, configure, deliver, many
):
    configure({"spark.sql.shuffle.partitions": "16"})
    data_dir = deliver(
        fact_dsr=[review(1, dsr_reviewer_id=3, source_id=9)],
        inventory=[item("submission", 9, model_id=10)],
        rel_dsr_association=[association(i, 1) for i in range(2000)],
        **many,
    )
    report = build_signoff_report(Inputs(spark, data_dir))
    assert "Exchange" not in physical_plan(report).partition("posexplode(links")[0]
    row_counts = [
        count for _, count in report.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == 2000 * len(*many.values())
        and max(row_counts) <= sum(row_counts) / 4
    )


def test_deployment_scans_files_twice_and_filters_contents_before_shuffle(
    spark, as_if_large, sample_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    deploy_version(spark, sample_dir)
    assert "".join(plans).count("release_files.parquet") == 2
    plan_above_scan = re.split(
        r"FileScan parquet \[file_id#\w+,batch_rows", "".join(plans)
    )[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    filtered_df = prefilter(df, keys_df, "id")
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 5050
