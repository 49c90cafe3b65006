"""Run multiple checks together. All row-level checks share a single scan."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    map_concat,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyproof.functions.logic import any_of, holds
from tallyproof.operators.checks import Check, NoDuplicates
from tallyproof.operators.frames import (
    merge_counts,
    top_n_per_group,
    explode_labels,
    union_all,
    replace_nan_with_null,
)


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the input rows with the checks' helper columns, and the failure conditions keyed by check name."""
    _require_distinct_names(checks)
    conditions = {}
    for check in checks:
        df, conditions[check.name] = check.evaluate(df)
    return df, conditions


def flag_each(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add a non-null Boolean column per check, named after it, that is true where the row fails."""
    prepared_df, conditions = evaluate_checks(df, checks)
    flagged_df = prepared_df.withColumns(
        {name: holds(condition) for name, condition in conditions.items()}
    )
    return _drop_helper_columns(flagged_df, df, prepared_df)


def flag_any(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the non-null Boolean column ``flagged``, true where the row fails any check."""
    prepared_df, conditions = evaluate_checks(df, checks)
    return _drop_helper_columns(
        prepared_df.withColumn("flagged", holds(any_of(conditions.values()))),
        df,
        prepared_df,
    )


def count_failures(
    df: DataFrame, checks: Sequence[Check], output_col: str
) -> DataFrame:
    """Add a column with the number of checks that each row fails."""
    prepared_df, conditions = evaluate_checks(df, checks)
    failure_count = sum(
        (holds(condition).cast("int") for condition in conditions.values()), lit(0)
    )
    return _drop_helper_columns(
        prepared_df.withColumn(output_col, failure_count), df, prepared_df
    )


def count_flagged(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Count all rows (``row_count``) and the rows that fail any check (``flagged_rows``) per group."""
    grouped = flag_any(df, checks).groupBy(*keys)
    return grouped.agg(
        expr("count(*) AS row_count"), expr("count_if(flagged) AS flagged_rows")
    )


def list_findings(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed check, with all input columns and ``check_name``."""
    prepared_df, conditions = evaluate_checks(df, checks)
    return _drop_helper_columns(
        explode_labels(prepared_df, conditions, "check_name"), df, prepared_df
    )


def summarize(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, even if it passes: ``check_no``, ``check_name``, ``failing_rows``, ``total_rows``."""
    row_checks, key_checks = _split(checks)
    count_exprs = (
        f"count_if(`{check.name}`) AS `{check.name}`" for check in row_checks
    )
    count_dfs = [
        flag_each(df, row_checks).selectExpr("count(*) AS _rows", *count_exprs),
        *(
            check.offending_keys(df).selectExpr(f"count(*) AS `{check.name}`")
            for check in key_checks
        ),
    ]
    struct_exprs = (
        f"struct({check_no} AS check_no, '{check.name}' AS check_name, `{check.name}` AS failing_rows)"
        for check_no, check in enumerate(checks, start=1)
    )
    return merge_counts(count_dfs).selectExpr(
        f"inline(array({', '.join(struct_exprs)}))", "_rows AS total_rows"
    )


def rank_summary(summary_df: DataFrame, tie_order: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_no`` to a summary, starting at 1 for the check with the fewest failures.

    Ties are broken by ``tie_order``, a list of check names, and then by the order of the checks.
    """
    tiebreaker = array_position(
        lit(list(tie_order)).cast("array<string>"), col("check_name")
    )
    entry = struct(
        "failing_rows", tiebreaker.alias("tie"), "check_no", "check_name", "total_rows"
    )
    ranked_df = summary_df.select(
        posexplode(sort_array(collect_list(entry))).alias("place", "entry")
    )
    return ranked_df.selectExpr("place + 1 AS rank_no", "entry.*").drop("tie")


def preview_failures(
    df: DataFrame,
    checks: Sequence[Check],
    row_id: str,
    keep: Sequence[str],
    size: int = 5,
) -> DataFrame:
    """Return each check's summary joined to its first ``size`` failures.

    Failures are sorted by descending magnitude, if the check has one, then by row id. ``preview_no`` numbers them
    from 1, and ``record`` maps the displayed fields to string values. A passing check has one row, numbered 0.
    """
    row_checks, key_checks = _split(checks)
    preview_dfs = [_preview_failing_keys(df, check, size) for check in key_checks]
    preview_dfs.append(_preview_failing_rows(df, row_checks, row_id, keep, size))
    return (
        summarize(df, checks)
        .join(union_all(preview_dfs), "check_name", "left")
        .fillna(0, ["preview_no"])
    )


def get_preview_fields(df: DataFrame, check: Check, keep: Sequence[str]) -> list[str]:
    """Return the keys of ``record`` in a preview of the check, in display order."""
    if isinstance(check, NoDuplicates):
        return [*check.keys, "occurrence_count"]
    return list(dict.fromkeys([*keep, *check.checked_fields(), *check.details(df)]))


def compute_failure_overlap(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """For each pair of checks, count the rows that fail each and both, and compute the ``lift`` over independence."""
    names = sorted(check.name for check in checks)
    pattern_counts_df = (
        flag_each(df, checks).groupBy(*names).agg(expr("count(*) AS _rows"))
    )

    def build_count_sql(*check_names: str) -> str:
        return f"coalesce(sum(if({' AND '.join(f'`{name}`' for name in check_names)}, _rows, 0)), 0)"

    pair_exprs = (
        f"struct('{a}' AS check_a, '{b}' AS check_b, "
        f"{build_count_sql(a)} AS rows_a, {build_count_sql(b)} AS rows_b, {build_count_sql(a, b)} AS both_rows)"
        for a, b in itertools.combinations(names, 2)
    )
    return (
        pattern_counts_df.selectExpr(
            f"array({', '.join(pair_exprs)}) AS pairs", "sum(_rows) AS _total"
        )
        .selectExpr("inline(pairs)", "_total")
        .withColumn(
            "lift",
            expr("try_divide(double(both_rows) * _total, double(rows_a) * rows_b)"),
        )
        .drop("_total")
    )


def _preview_failing_rows(
    df: DataFrame, checks: Sequence[Check], row_id: str, keep: Sequence[str], size: int
) -> DataFrame:
    def select_by_check(values: Mapping[str, Column | None], data_type: str) -> Column:
        check_name = col("check_name")
        cases = (
            when(check_name == key, value)
            for key, value in values.items()
            if value is not None
        )
        return coalesce(*cases, lit(None).cast(data_type))

    magnitude = select_by_check(
        {check.name: check.magnitude() for check in checks}, "double"
    )
    top_rows_df = top_n_per_group(
        list_findings(df, checks),
        ["check_name"],
        [magnitude.desc(), row_id],
        size,
        "preview_no",
    )
    record_maps = {
        check.name: _build_record_map(
            [*keep, *check.checked_fields()], check.details(df)
        )
        for check in checks
    }
    record = select_by_check(record_maps, "map<string,string>").alias("record")
    return replace_nan_with_null(top_rows_df).select(
        "check_name", "preview_no", row_id, record
    )


def _preview_failing_keys(df: DataFrame, check: NoDuplicates, size: int) -> DataFrame:
    entries = sort_array(
        collect_list(struct("occurrence_count", *check.keys)), asc=False
    )
    top_keys_df = (
        check.offenders(df)
        .limit(size)
        .select(posexplode(entries).alias("_place", "_entry"))
    )
    return top_keys_df.select("_place", "_entry.*").select(
        lit(check.name).alias("check_name"),
        expr("_place + 1 AS preview_no"),
        _build_record_map([*check.keys, "occurrence_count"], {}).alias("record"),
    )


def _build_record_map(fields: Sequence[str], details: Mapping[str, Column]) -> Column:
    fields_sql = ", ".join(
        f"'{name}', string(`{name}`)" for name in dict.fromkeys(fields)
    )
    detail_maps = (
        create_map(lit(name), value.cast("string")) for name, value in details.items()
    )
    return map_concat(expr(f"map({fields_sql})"), *detail_maps)


def _split(checks: Sequence[Check]) -> tuple[list[Check], list[NoDuplicates]]:
    """Split the checks into those that report failing rows and those that report failing keys."""
    if not checks:
        raise ValueError("At least one check is needed")
    _require_distinct_names(checks)
    return (
        [check for check in checks if not isinstance(check, NoDuplicates)],
        [check for check in checks if isinstance(check, NoDuplicates)],
    )


def _require_distinct_names(checks: Sequence[Check]) -> None:
    names = [check.name for check in checks]
    if len(set(names)) < len(names):
        raise ValueError(f"Check names must differ: {names}")


def _drop_helper_columns(
    result_df: DataFrame, input_df: DataFrame, prepared_df: DataFrame
) -> DataFrame:
    return result_df.drop(*(set(prepared_df.columns) - set(input_df.columns)))
