"""Data profiling: exact profiles, distribution drift and approximate statistics for large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tallyproof.functions.dates import month_label, month_start
from tallyproof.functions.draws import DEFAULT_SEED
from tallyproof.operators.findings import list_findings, summarize
from tallyproof.operators.frames import unpivot_finite_values, top_n_per_group
from tallyproof.operators.lottery import sample_exact
from tallyproof.operators.profile import (
    ks_distance,
    estimate_quantiles,
    profile,
    profile_value_patterns,
)
from tallyproof.operators.validation import unexpected_values
from tallyproof.sources.scratch import checkpoint_dataframe
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import (
    DATE_FIELDS,
    FIELDS,
    ID_FIELDS,
    MEASURES,
    read_campuses,
    read_timesheets,
)

PERCENTILES = (1, 25, 50, 75, 99)
TOP_VALUES = 10
AUDIT_SAMPLE_ROWS = 10_000
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and range of each timesheet field, as a basis for writing rules."""
    return profile(read_timesheets(spark, data_dir).select(*FIELDS))


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile id and date patterns, such as ``AA-999``. Rare patterns indicate upstream formatting errors."""
    return profile_value_patterns(
        read_timesheets(spark, data_dir), [*ID_FIELDS, *DATE_FIELDS], "row_id"
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in hours, rates and pay per campus as a Kolmogorov-Smirnov distance (0 to 1).

    This catches changes, such as a wrong rate table, that leave every individual value within its bounds.
    """
    timesheets = read_campuses(spark, data_dir).keep_listed(
        read_timesheets(spark, data_dir), "campus"
    )
    with_month = timesheets.withColumn("month", month_start(rules.pay_day())).filter(
        "month IS NOT NULL"
    )
    group_columns = ["campus", "measure", "month"]
    # Emit each frequency twice: as current for its own month, and as previous for the next month.
    stack_expr = "stack(2, month, frequency, 0L, add_months(month, 1), 0L, frequency) AS (month, current, previous)"
    counts = (
        unpivot_finite_values(with_month, ["campus", "month"], MEASURES)
        .groupBy(*group_columns, "value")
        .agg(expr("count(*) AS frequency"))
        .selectExpr("campus", "measure", "value", stack_expr)
    )
    return ks_distance(counts, group_columns).select(
        "campus",
        "measure",
        month_label(col("month")).alias("pay_month"),
        "value_count",
        "previous_count",
        "drift",
    )


def approx_affected_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees failing each row check, per pay month and across ``all`` months."""
    findings = list_findings(
        read_timesheets(spark, data_dir),
        rules.row_checks(read_campuses(spark, data_dir)),
    )
    # Hash the ids first because HyperLogLog sketches ignore empty strings.
    sketch_expr = f"hll_sketch_agg(if(employee_id IS NULL, NULL, xxhash64(employee_id)), {SKETCH_BITS}) AS employees"
    return (
        findings.groupBy(
            "check_name",
            coalesce(month_label(rules.pay_day()), lit("unknown")).alias("month"),
        )
        .agg(expr("count(*) AS failing_rows"), expr(sketch_expr))
        .withColumn("pay_month", expr("explode(array(month, 'all'))"))
        .groupBy("check_name", "pay_month")
        .agg(
            expr("sum(failing_rows) AS failing_rows"),
            expr("hll_sketch_estimate(hll_union_agg(employees)) AS employee_estimate"),
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of hours, rate and pay per campus, to help evaluate rule thresholds."""
    timesheets = read_campuses(spark, data_dir).keep_listed(
        read_timesheets(spark, data_dir), "campus"
    )
    quantiles = estimate_quantiles(
        timesheets,
        ["campus"],
        MEASURES,
        [percentile / 100 for percentile in PERCENTILES],
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return quantiles.select(
        "campus", "measure", "value_count", explode(by_percentile)
    ).selectExpr(
        "campus", "measure", "key AS percentile_no", "value_count", "value AS estimate"
    )


def approx_top_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid values for each of rate, hours, campus and status across the table.

    Counts are exact, since invalid values are a small part of the table and are aggregated before the shuffle.
    """
    suite = rules.RANGE_RULES | rules.category_rules(read_campuses(spark, data_dir))
    column_by_rule = map_from_arrays(
        lit(list(suite)), lit([rule.column for rule in suite.values()])
    )
    counts = checkpoint_dataframe(
        unexpected_values(read_timesheets(spark, data_dir), suite)
        .groupBy(
            column_by_rule[col("rule_no")].alias("column_name"),
            "value_text",
            "value_number",
        )
        .agg(expr("count(*) AS count_estimate"))
    )
    order_by = [desc("count_estimate"), "value_number", "value_text"]
    totals = counts.groupBy("column_name").agg(
        expr("sum(count_estimate) AS unexpected_count")
    )
    return (
        top_n_per_group(counts, ["column_name"], order_by, TOP_VALUES, "rank_no")
        .join(totals, "column_name")
        .select(
            "column_name",
            "rank_no",
            "value_text",
            "value_number",
            "count_estimate",
            "unexpected_count",
        )
    )


def sampled_check_rates(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each row check's failure rate from a uniform audit sample of 10,000 timesheets."""
    sample = sample_exact(
        read_timesheets(spark, data_dir), AUDIT_SAMPLE_ROWS, "row_id", seed
    )
    return summarize(
        sample, rules.row_checks(read_campuses(spark, data_dir))
    ).selectExpr(
        "check_name",
        "total_rows AS sample_rows",
        "failing_rows AS sample_failing",
        "try_divide(failing_rows, total_rows) AS estimated_share",
    )
