"""Streaming data quality monitors for timesheets: findings, duplicate ids, daily validation results and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tallyproof.functions.dates import week_start
from tallyproof.operators.duplicates import repeated_keys
from tallyproof.operators.findings import flag_each, list_findings
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.ordered import merge_consecutive_weeks
from tallyproof.operators.validation import validate
from tallyproof.sources.store import Draft, TableStore
from tallyproof.streaming.keyed_table import KeyedTable
from tallyproof.streaming.runtime import (
    calendar_state_settings,
    record_state_settings,
    replay_as_stream,
    start_publishing,
)
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import read_campuses, read_timesheets

# A campus is in breach when more than this percentage of its rows fail a check in a given week.
ALERT_THRESHOLD_PERCENT = 5


def stream_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag invalid timesheets as they arrive, before they reach an approval cycle."""
    store = TableStore(spark, output_dir)
    source_df = read_timesheets(spark, data_dir).select(
        "row_id", "record_id", "employee_id", *rules.CHECKED_FIELDS
    )
    start_findings(
        replay_as_stream(store, "live_findings", source_df),
        read_campuses(spark, data_dir),
        store,
    ).awaitTermination()
    return store.read("live_findings")


def start_findings(
    timesheets: DataFrame,
    campuses: Lookup,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one row to ``live_findings`` per timesheet and failed row check."""
    findings = list_findings(timesheets, rules.row_checks(campuses))
    output_df = findings.select(
        "row_id", "check_name", "record_id", "employee_id", "campus"
    )

    def append_findings(draft: Draft, batch_df: DataFrame) -> None:
        draft.append("live_findings", batch_df)

    return start_publishing(
        output_df, store, "live_findings", append_findings, "append", interval
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect duplicate record ids across batches, however far apart they arrive."""
    store = TableStore(spark, output_dir)
    source_df = read_timesheets(spark, data_dir).select("row_id", "record_id")
    start_duplicate_keys(
        replay_as_stream(store, "repeated_ids", source_df), store
    ).awaitTermination()
    return repeated_ids_table(store).read()


def repeated_ids_table(store: TableStore) -> KeyedTable:
    """Return the table of duplicate record ids, each with its row count and minimum and maximum row id."""
    return KeyedTable(store, "repeated_ids", ["record_id"])


def start_duplicate_keys(
    timesheets: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :func:`repeated_ids_table`. The state holds three aggregates per id ever seen."""
    table = repeated_ids_table(store)
    duplicates = repeated_keys(
        timesheets,
        ["record_id"],
        first_row_id=F.min("row_id"),
        last_row_id=F.max("row_id"),
    )
    with record_state_settings(store.spark):
        return start_publishing(
            duplicates, store, table.name, table.merge, "update", interval
        )


def stream_daily_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the suite's row-level validation results for each day on which timesheets were sent."""
    store = TableStore(spark, output_dir)
    source_df = read_timesheets(spark, data_dir).select(
        "row_id", "sent_at", "record_id", *rules.CHECKED_FIELDS
    )
    timesheets = replay_as_stream(store, "daily_verdicts", source_df)
    start_daily_verdicts(
        timesheets, read_campuses(spark, data_dir), store
    ).awaitTermination()
    return daily_verdicts_table(store).read()


def daily_verdicts_table(store: TableStore) -> KeyedTable:
    """Return the table of counts and pass/fail results per ``sent_day`` and rule, excluding uniqueness."""
    return KeyedTable(store, "daily_verdicts", ["sent_day", "rule_no"])


def start_daily_verdicts(
    timesheets: DataFrame,
    campuses: Lookup,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :func:`daily_verdicts_table`.

    Late rows update the results for their day. The state holds one row per day.
    """
    table = daily_verdicts_table(store)
    with_day_df = timesheets.filter("sent_at IS NOT NULL").withColumn(
        "sent_day", col("sent_at").cast("date")
    )
    results = validate(
        rules.with_rule_flags(with_day_df), rules.row_suite(campuses), by=["sent_day"]
    ).select("sent_day", "rule_no", "checked_count", "unexpected_count", "success")
    with calendar_state_settings(store.spark):
        return start_publishing(
            results, store, table.name, table.merge, "update", interval
        )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert per run of consecutive weeks in which a campus fails a check on more than 5% of its rows."""
    store = TableStore(spark, output_dir)
    source_df = read_timesheets(spark, data_dir).select(
        "row_id", "sent_at", *rules.CHECKED_FIELDS
    )
    start_failure_alerts(
        replay_as_stream(store, "alerts", source_df),
        read_campuses(spark, data_dir),
        store,
    ).awaitTermination()
    return store.read("alerts")


def start_failure_alerts(
    timesheets: DataFrame,
    campuses: Lookup,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the ``alerts`` table.

    The state holds one row of counts per campus and week. Every micro-batch recomputes the alerts from it, so late
    rows can extend, merge, split or retract them.
    """
    checks = rules.row_checks(campuses)
    failure_counts_sql = ", ".join(
        f"'{check.name}', count_if({check.name})" for check in checks
    )
    weekly_counts = (
        flag_each(
            campuses.keep_listed(timesheets.filter("sent_at IS NOT NULL"), "campus"),
            checks,
        )
        .groupBy("campus", week_start(col("sent_at").cast("date")).alias("week"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"map({failure_counts_sql}) AS failures"),
        )
    )

    def replace_alerts(draft: Draft, batch_df: DataFrame) -> None:
        check_counts = batch_df.selectExpr(
            "campus",
            "week",
            "row_count",
            "explode(failures) AS (check_name, failing_rows)",
        )
        breaches = check_counts.filter(
            f"failing_rows * 100 > row_count * {ALERT_THRESHOLD_PERCENT}"
        )
        breach_periods = merge_consecutive_weeks(
            breaches, ["campus", "check_name"], "week", ["row_count", "failing_rows"]
        )
        draft.replace("alerts", breach_periods.drop("week_count"))

    with calendar_state_settings(store.spark):
        return start_publishing(
            weekly_counts, store, "alerts", replace_alerts, "complete", interval
        )
