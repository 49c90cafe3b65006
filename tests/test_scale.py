"""Tests for the physical plans and data distribution required to run the jobs on very large tables."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tallyproof.operators import skew
from tallyproof.operators.ordered import carry_forward, running_totals
from tallyproof.plans import (
    checks,
    findings,
    injection,
    orders,
    payroll,
    scorecards,
    verdicts,
)
from tallyproof.session import temporary_settings
from tests.support.compare import assert_same_rows
from tests.support.spark_tools import physical_plan, scans_of


@pytest.fixture(params=["copies in many splits", "distinct rows in one split"])
def skewed(spark, request):
    """Return a DataFrame of 120,000 rows, two thirds of which share one key."""
    key_expr = "if(id % 3 = 0, id, -1) AS key"
    if request.param == "copies in many splits":
        return spark.range(120_000, numPartitions=64).selectExpr(key_expr)
    return spark.range(120_000, numPartitions=1).selectExpr("id", key_expr)


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (checks.check_minimum, "LessThan(hourly_rate,7.25)"),
        (checks.check_range, "GreaterThan(hours_worked,40.0)"),
        (checks.check_foreign_key, "Not(In(campus"),
        (checks.check_allowed_values, "Not(In(pay_status"),
    ],
)
def test_simple_checks_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(job(spark, small_dir))
    assert pushed in plan and "Exchange" not in plan and "employee_name" not in plan


@pytest.mark.parametrize(
    "job",
    [findings.summarize_checks, verdicts.suite_verdict, verdicts.validate_by_batch],
)
def test_validation_scans_once_for_row_rules_and_once_for_uniqueness(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert (
        plan.count("FileScan") == 2
        and "Join" not in plan
        and "employee_name" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        verdicts.unexpected_sample,
        findings.preview_findings,
        scorecards.worst_supervisors,
        payroll.check_period_hours,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search("WindowGroupLimit.*Partial", physical_plan(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job, table, passes",
    [
        (orders.summarize_order_checks, "lineitem", 3),
        (injection.build_defective_dataset, "timesheets.parquet|answer_key", 4),
        (verdicts.validate_configured_suites, "timesheets.parquet", 1),
    ],
)
def test_large_tables_are_read_a_fixed_number_of_times(
    spark, small_dir, job, table, passes
):
    with scans_of(spark, table) as scans:
        result = job(spark, small_dir)
        if job is not injection.build_defective_dataset:
            result.collect()
    assert len(scans) == passes


def test_hot_key_detection_finds_all_of_many_hot_keys(spark, large_scale_plans):
    df = spark.range(1500 * 20).selectExpr("id % 1500 AS key")
    conf = {
        "spark.sql.shuffle.partitions": "400",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with temporary_settings(spark, conf):
        assert df.filter(~skew.build_hot_key_predicate(df, ["key"])).isEmpty()


def test_defect_injection_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in physical_plan(
        injection.inject_perturbations(spark, small_dir)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, large_scale_plans, how, nulls_match):
    df = spark.range(300, numPartitions=5).selectExpr(
        "id", "array(NULL, 1, 2, int(id))[id % 4] AS key"
    )
    dim_df = spark.createDataFrame(
        [(None, "null"), (1, "hot"), (7, "cold"), (8, "unused")],
        "key bigint, label string",
    )
    salted_df = skew.salted_join(df, dim_df, ["key"], how, nulls_match=nulls_match)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(
        salted_df.collect(),
        skew.equi_join(df, dim_df, ["key"], how, nulls_match=nulls_match).collect(),
    )


def test_size_aware_join_broadcasts_within_threshold_and_salts_otherwise(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in physical_plan(
        skew.size_aware_join(skewed, counts_df, ["key"])
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, conf):
        joined_df = skew.size_aware_join(skewed, counts_df, ["key"], "inner")
        assert "Broadcast" not in physical_plan(joined_df)
        assert (
            largest_partition_fraction(joined_df)
            < 0.5
            < largest_partition_fraction(skewed.repartition("key"))
        )


def test_running_totals_accumulate_across_partitions(spark, large_scale_plans):
    df = spark.range(200).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'few' WHEN id < 120 THEN 'many' END AS team"
    )
    totals_df = running_totals(df, ["team"], [desc("id")], {"total": col("id")}).select(
        "id", "total"
    )
    ids_by_team = [range(4, -1, -1), range(119, 4, -1), range(199, 119, -1)]
    assert_same_rows(
        totals_df.collect(),
        [pair for ids in ids_by_team for pair in zip(ids, itertools.accumulate(ids))],
    )


def test_carry_forward_fills_across_all_null_partitions(spark, large_scale_plans):
    df = spark.range(400).selectExpr("id", "if(id < 395, NULL, 'cold') AS team")
    filled_df = carry_forward(
        df, ["team"], ["id"], expr("if(id IN (3, 390, 397), id, NULL)"), "mark"
    )
    expected = [None] * 4 + [3] * 387 + [390] * 4 + [None] * 3 + [397] * 2
    assert [row.mark for row in filled_df.orderBy("id").collect()] == expected


def test_salted_join_preserves_columns_that_collide_with_internal_names(
    spark, large_scale_plans
):
    df = spark.range(100).selectExpr(
        "id", "'hot' AS key", "1 AS _SALT", "2 AS _other_key", "3 AS `odd.name`"
    )
    joined_df = skew.salted_join(
        df, spark.sql("SELECT 'hot' AS key, 'found' AS value"), ["key"]
    )
    assert sorted(joined_df.collect()) == [
        (row_id, "hot", 1, 2, 3, "found") for row_id in range(100)
    ]
