"""Jobs that inject known defects to test rules. Output is deterministic per seed for any partitioning or row order."""

import json
import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyproof.functions.draws import DEFAULT_SEED
from tallyproof.operators import injection, lottery
from tallyproof.operators.findings import flag_any
from tallyproof.operators.frames import materialize_summary, replace_nan_with_null
from tallyproof.reports.markdown import table
from tallyproof.sources.csv_export import write_export
from tallyproof.sources.store import TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.defects import (
    CONSTANT_DEFECTS,
    DUPLICATE_FRACTION,
    DEFECTS,
    PERTURBATIONS,
    can_be_perturbed,
)
from tallyproof.timesheets.tables import FIELDS, read_campuses, read_timesheets

log = logging.getLogger(__name__)

CONTROL_COHORT = "untouched"


def assign_cohorts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random cohort of an exact size for each of the nine defects. Cohorts are disjoint."""
    return injection.mark_cohorts(
        read_timesheets(spark, data_dir).select("row_id"), DEFECTS, "row_id", seed
    )


def inject_constants(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject missing values and invalid codes, each into an exact number of randomly selected timesheets."""
    return injection.inject_defects(
        _read_source_timesheets(spark, data_dir), CONSTANT_DEFECTS, "row_id", seed
    )


def inject_perturbations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject invalid hours, rates, pay and dates so that each defect violates only its target rule."""
    return injection.inject_defects(
        _read_source_timesheets(spark, data_dir),
        PERTURBATIONS,
        "row_id",
        seed,
        can_be_perturbed(),
    )


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the timesheets plus exact duplicates of randomly selected rows to ``timesheets_with_copies``.

    Returns each source row with its number of ``occurrences`` in that table.
    """
    marked = injection.mark_for_duplication(
        _read_source_timesheets(spark, data_dir), DUPLICATE_FRACTION, "row_id", seed
    )
    written = TableStore(spark, output_dir).replace(
        "timesheets_with_copies", injection.expand_duplicates(marked, "row_id")
    )
    return written.filter("copy_no = 0").selectExpr(
        "source_row_id AS row_id", *FIELDS, "occurrences"
    )


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each timesheet a position in a random permutation to spread out duplicates and injected defects."""
    return lottery.shuffle(_read_source_timesheets(spark, data_dir), "row_id", seed)


def build_defective_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a randomly ordered CSV dataset with known counts of duplicates and of all nine defects.

    Writes the files to ``defective_csv`` and their row counts to ``defective_dataset.json``. Returns the ground truth
    table ``answer_key``, which holds each base row as written, with its cohort and its number of occurrences.
    """
    base = read_timesheets(spark, data_dir).filter(can_be_perturbed())
    injected, base_count, duplicate_count = (
        injection.inject_defects_and_mark_duplicates(
            base, DEFECTS, DUPLICATE_FRACTION, "row_id", seed
        )
    )
    store = TableStore(spark, output_dir)
    with store.swap_folder("defective_csv") as export_dir, store.publish() as draft:
        ground_truth = draft.replace(
            "answer_key", injected.select("row_id", "cohort", "occurrences", *FIELDS)
        )
        expanded = injection.expand_duplicates(ground_truth, "row_id").withColumn(
            "ticket", xxhash64("copy_id")
        )
        write_export(
            lottery.sort_by_seeded_hash(expanded, "ticket", seed).select(*FIELDS),
            export_dir,
        )
    counts = {
        "rows_written": base_count + duplicate_count,
        "base_rows": base_count,
        "copies": duplicate_count,
    }
    summary = json.dumps(
        {"folder": f"{store.root}/defective_csv", "seed": seed, **counts}
    )
    store.write_document("defective_dataset.json", summary + "\n")
    log.info("Wrote %s", summary)
    return ground_truth


def injected_defect_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the checks' recall by injecting defects into clean rows and counting flagged rows per cohort.

    The checks run on the stored ``planted_timesheets`` table and do not use its cohort column. They must flag every
    defective row and no control rows. Cohorts where they do not are logged and marked in ``recall_report.md``.
    """
    checks = rules.row_checks(read_campuses(spark, data_dir))
    # Below one hour, an injected pay reduction could stay within the reconciliation tolerance.
    is_eligible = ~col("flagged") & can_be_perturbed() & (col("hours_worked") >= 1)
    base = (
        flag_any(read_timesheets(spark, data_dir), checks)
        .filter(is_eligible)
        .select("row_id", *FIELDS)
    )
    store = TableStore(spark, output_dir)
    injected = store.replace(
        "planted_timesheets", injection.inject_defects(base, DEFECTS, "row_id", seed)
    )

    cohort_exprs = (
        f"struct('{name}' AS cohort, count_if(cohort = '{name}') AS row_count, "
        f"count_if(cohort = '{name}' AND flagged) AS flagged_rows)"
        for name in [*(defect.cohort for defect in DEFECTS), CONTROL_COHORT]
    )
    checked = flag_any(injected, checks).fillna(CONTROL_COHORT, ["cohort"])
    recall = materialize_summary(
        checked.selectExpr(f"inline(array({', '.join(cohort_exprs)}))")
    )
    _write_recall_report(recall, store)
    return recall


def _write_recall_report(recall: DataFrame, store: TableStore) -> None:
    cohorts = recall.collect()
    base_count = sum(cohort.row_count for cohort in cohorts)
    target_sizes = {
        defect.cohort: math.floor(defect.size * base_count) for defect in DEFECTS
    }
    expected = {name: (size, size) for name, size in target_sizes.items()}
    expected[CONTROL_COHORT] = (base_count - sum(target_sizes.values()), 0)
    mismatched = [name for name, *counts in cohorts if tuple(counts) != expected[name]]
    if mismatched:
        log.warning(
            "The checks disagree with the planting in these cohorts: %s",
            ", ".join(mismatched),
        )
    rows = (
        (*cohort, "DISAGREES" if cohort.cohort in mismatched else "as planted")
        for cohort in cohorts
    )
    report = table(["Cohort", "Rows", "Flagged", "Outcome"], rows)
    store.write_document(
        "recall_report.md", f"# Planted defects that the checks caught\n\n{report}\n"
    )


def _read_source_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_nan_with_null(
        read_timesheets(spark, data_dir).select("row_id", *FIELDS)
    )
