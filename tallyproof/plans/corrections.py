"""Jobs that merge corrections submitted by the sites and measure their effect on findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tallyproof.operators.findings import flag_each
from tallyproof.operators.frames import union_all, replace_nan_with_null
from tallyproof.operators.ordered import first_free_id, running_totals
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.store import Draft, TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.corrections import (
    as_corrected_rows,
    is_actionable,
    is_replace,
    latest_corrections,
)
from tallyproof.timesheets.tables import (
    FIELDS,
    read_campuses,
    read_table,
    read_timesheets,
)


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the output ``timesheets`` table, initialized from the input, and return the merged rows.

    The latest correction for a record deletes all of its rows. A ``replace`` also inserts a row with a new ``row_id``
    and ``batch_id``, using ``corrected_at`` as its ``sent_at``. The latest corrections are persisted in
    ``applied_corrections``, so reruns are idempotent and late-arriving older corrections have no effect.
    Non-actionable corrections are stored in ``ignored_corrections``. The three tables are committed atomically, so
    an interrupted run leaves either the old state or the new one.
    """
    store = TableStore(spark, output_dir)
    current = _with_default_origin(
        read_timesheets(
            spark, store.root if store.has("applied_corrections") else data_dir
        )
    )
    prior_corrections = (
        store.read(table)
        for table in ("applied_corrections", "ignored_corrections")
        if store.has(table)
    )
    corrections = union_all(
        [read_table(spark, data_dir, "timesheet_corrections"), *prior_corrections]
    )
    with store.publish() as draft:
        return merge_corrections(draft, current, corrections).select(
            "origin", "origin_id", *FIELDS
        )


def merge_corrections(
    draft: Draft, current: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Write the three tables described in :func:`apply_corrections` and return the merged timesheets.

    ``current`` must already have the ``origin`` and ``origin_id`` columns.
    """
    draft.replace(
        "ignored_corrections", corrections.filter(~is_actionable()).distinct()
    )
    latest = draft.replace("applied_corrections", latest_corrections(corrections))
    unchanged = size_aware_join(
        current, latest.select("record_id"), ["record_id"], "anti"
    )
    return draft.replace(
        "timesheets", union_all([unchanged, _build_replacement_rows(latest, current)])
    )


def _with_default_origin(timesheets: DataFrame) -> DataFrame:
    """Default ``origin`` to ``stored`` and ``origin_id`` to ``row_id`` where no previous merge has set them."""
    origin_columns = {"origin": lit("stored"), "origin_id": col("row_id")}
    if "origin" in timesheets.columns:
        origin_columns = {
            name: coalesce(name, default) for name, default in origin_columns.items()
        }
    return replace_nan_with_null(timesheets).withColumns(origin_columns)


def _build_replacement_rows(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Convert the latest ``replace`` corrections to timesheet rows, reusing row and batch ids from previous merges."""
    existing_ids = current.filter("origin = 'correction'").select(
        "origin_id", "row_id", "batch_id"
    )
    replacements = as_corrected_rows(
        latest.filter(is_replace()), "corrected_at AS sent_at"
    )
    replacements = replacements.join(existing_ids, "origin_id", "left")
    first_row_id = first_free_id(current, "row_id", latest.count())
    batch_id = first_free_id(current, "batch_id", 1)
    numbered = running_totals(
        replacements, [], ["origin_id"], {"place": isnull("row_id").cast("int")}
    )
    new_ids = {
        "row_id": lit(first_row_id) + (col("place") - 1),
        "batch_id": lit(batch_id),
    }
    return numbered.withColumns(
        {name: coalesce(name, new_id) for name, new_id in new_ids.items()}
    ).drop("place")


def findings_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row-level check, count the corrected records with a resolved, persisting or new finding."""
    checks = rules.row_checks(read_campuses(spark, data_dir))
    check_names = [check.name for check in checks]
    before = (
        flag_each(read_timesheets(spark, data_dir), checks)
        .filter(" OR ".join(check_names))
        .groupBy("record_id")
        .agg(*(expr(f"bool_or({name}) AS before_{name}") for name in check_names))
    )
    latest = latest_corrections(read_table(spark, data_dir, "timesheet_corrections"))
    after = flag_each(latest, checks).withColumn("replaced", is_replace())

    def build_transition_sql(name: str) -> str:
        failed_before = f"(before_{name} IS TRUE)"
        fails_after = f"(replaced AND {name})"
        return (
            f"struct('{name}' AS check_name, count_if({failed_before} AND NOT {fails_after}) AS resolved, "
            f"count_if({failed_before} AND {fails_after}) AS persisting, count_if(NOT {failed_before} AND {fails_after}) AS introduced)"
        )

    return after.join(before, "record_id", "left").selectExpr(
        f"inline(array({', '.join(map(build_transition_sql, check_names))}))"
    )
