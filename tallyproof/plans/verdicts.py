"""Validation jobs for the timesheet table: individual expectation types, the full suite, and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyproof.operators import validation
from tallyproof.operators.expectations import Suite
from tallyproof.operators.frames import materialize_summary
from tallyproof.operators.rule_tables import validate_rule_table
from tallyproof.reports.markdown import render_validation
from tallyproof.reports.results_json import (
    read_results_json,
    export_rule_settings,
    render_results_json,
)
from tallyproof.sources.store import TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import (
    FIELDS,
    read_campuses,
    read_table,
    read_timesheets,
)

_VALUE_RESULT_COLUMNS = (
    "column_name",
    "mostly",
    "element_count",
    "missing_count",
    "unexpected_count",
    "missing_percent",
    "unexpected_percent",
    "unexpected_percent_total",
    "success",
)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the record id, rate and campus meet their non-null thresholds."""
    results = validation.validate(
        read_timesheets(spark, data_dir), rules.NOT_NULL_RULES
    )
    return results.select(
        "column_name",
        "mostly",
        "element_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that record ids are unique. Every row with a duplicate id counts as unexpected."""
    return validation.validate(
        read_timesheets(spark, data_dir), rules.UNIQUE_RULES
    ).select(*_VALUE_RESULT_COLUMNS)


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the required fraction of rates and hours is within range."""
    return validation.validate(
        read_timesheets(spark, data_dir), rules.RANGE_RULES
    ).select(*_VALUE_RESULT_COLUMNS)


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the campus, pay status and both rule flags have allowed values in the required fraction of rows."""
    suite = rules.category_rules(read_campuses(spark, data_dir)) | rules.FLAG_RULES
    return validation.validate(
        rules.with_rule_flags(read_timesheets(spark, data_dir)), suite
    ).select(*_VALUE_RESULT_COLUMNS)


def validate_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the table against all ten expectations, and return each result with the overall suite status.

    Writes a human-readable ``validation_report.md`` and a machine-readable ``validation_results.json``.
    """
    store = TableStore(spark, output_dir)
    results, _ = _publish_results(*_load_timesheets_and_suite(spark, data_dir), store)
    store.write_document("validation_report.md", render_validation(results.collect()))
    return results.selectExpr(
        "rule_no",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "coalesce(unexpected_percent, 0) AS unexpected_percent",
        "success",
        "suite_success",
    )


def write_results_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the suite's full result to ``validation_results.json``, and return its entries as read back."""
    _, path = _publish_results(
        *_load_timesheets_and_suite(spark, data_dir), TableStore(spark, output_dir)
    )
    entries = read_results_json(spark, path).selectExpr(
        "row_count", "posexplode(results) AS (place, entry)"
    )
    return entries.selectExpr(
        "place + 1 AS rule_no",
        "entry.expectation_config.type AS expectation_type",
        "row_count",
        "entry.result.missing_percent",
        "entry.result.unexpected_percent_total",
        "entry.result.unexpected_percent_nonmissing",
        "size(entry.result.partial_unexpected_list) AS sample_size",
    )


def unexpected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 unexpected values for each expectation, with their row ids."""
    sample = validation.sample_unexpected(
        *_load_timesheets_and_suite(spark, data_dir), "row_id"
    )
    return sample.select("rule_no", "sample_no", "row_id", "value_text", "value_number")


def unexpected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in an expectation's first 20 unexpected rows."""
    counts = validation.count_sampled_values(unexpected_sample(spark, data_dir))
    return counts.select(
        "rule_no", "rank_no", "value_text", "value_number", "value_count"
    )


def suite_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single pass/fail row for a scheduler, with counts of failed blocking and threshold rules."""
    return validation.overall_verdict(
        validation.validate(*_load_timesheets_and_suite(spark, data_dir))
    )


def validate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ten expectations per load batch, so that failing uploads can be returned to their senders."""
    return validation.validate(
        *_load_timesheets_and_suite(spark, data_dir), by=["batch_id"]
    ).selectExpr(
        "batch_id",
        "rule_no",
        "element_count",
        "coalesce(missing_count, 0) AS missing_count",
        "unexpected_count",
        "success",
        "suite_success AS batch_success",
    )


def validate_configured_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the expectations in the ``expectation_rules`` table. Invalid rules are reported without failing the job."""
    timesheets = read_timesheets(spark, data_dir).select(*FIELDS)
    return validate_rule_table(
        timesheets, read_table(spark, data_dir, "expectation_rules")
    ).drop("problem")


def route_by_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route rows for a pay run: those that fail a blocking rule go to ``quarantine``, all others to ``payable``.

    Payable rows that fail a threshold rule are marked ``warned``. Both tables are replaced in one commit.
    """
    store = TableStore(spark, output_dir)
    routed_df = validation.route_rows(*_load_timesheets_and_suite(spark, data_dir))
    with store.publish() as transaction:
        transaction.replace_both(
            ("payable", "quarantine"), routed_df, first=col("route") != "blocked"
        )
    stored_df = store.read("payable").unionByName(store.read("quarantine"))
    return stored_df.select("row_id", "record_id", "route", "failed_rules")


def _load_timesheets_and_suite(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Suite]:
    timesheets = rules.with_rule_flags(read_timesheets(spark, data_dir))
    return timesheets, rules.full_suite(read_campuses(spark, data_dir))


def _publish_results(
    timesheets: DataFrame, suite: Suite, store: TableStore
) -> tuple[DataFrame, str]:
    """Run the suite, write the JSON document, and return the results and the document's path."""
    results, sample = validation.validate_with_sample(timesheets, suite, "row_id")
    results = materialize_summary(results)
    settings = export_rule_settings(suite, store)
    document = render_results_json(
        "timesheets",
        timesheets.schema,
        suite,
        settings,
        results.collect(),
        sample.collect(),
    )
    return results, store.write_document("validation_results.json", document)
