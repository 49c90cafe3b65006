"""Serialize full validation results to a single JSON document and read it back."""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import BooleanType, DataType, IntegralType, StructType

from tallyproof.operators.expectations import Expectation, Suite
from tallyproof.operators.lookup import Lookup
from tallyproof.sources.store import TableStore

# Sampled values keep their JSON types in the document, but this schema reads them all as strings.
DOCUMENT_SCHEMA = """
    success boolean,
    row_count bigint,
    results array<struct<
        success: boolean,
        expectation_config: struct<
            type: string,
            kwargs: struct<
                batch_id: string, column: string, mostly: double, min_value: string, max_value: string,
                strict_min: boolean, strict_max: boolean, value_set: array<string>,
                value_set_table: string, value_set_count: bigint>,
            meta: map<string, string>,
            severity: string>,
        result: struct<
            element_count: bigint, unexpected_count: bigint, unexpected_percent: double,
            missing_count: bigint, missing_percent: double,
            unexpected_percent_total: double, unexpected_percent_nonmissing: double,
            partial_unexpected_list: array<string>,
            partial_unexpected_counts: array<struct<value: string, count: bigint>>,
            partial_unexpected_index_list: array<bigint>>,
        meta: map<string, string>,
        exception_info: struct<raised_exception: boolean, exception_traceback: string, exception_message: string>>>
"""


def export_rule_settings(suite: Suite, store: TableStore) -> dict[int, dict[str, Any]]:
    """Return each rule's settings for the JSON document, keyed by rule number.

    A lookup can be arbitrarily large, so it is written to a separate table and only its name and row count are included.
    """
    settings_by_rule = {rule_no: rule.parameters() for rule_no, rule in suite.items()}
    for rule_no, settings in settings_by_rule.items():
        if isinstance(settings.get("value_set"), Lookup):
            table_name = f"value_set_{rule_no}"
            lookup_df = store.replace(table_name, settings.pop("value_set").table())
            settings |= {
                "value_set_table": table_name,
                "value_set_count": lookup_df.count(),
            }
    return settings_by_rule


def render_results_json(
    table_name: str,
    schema: StructType,
    suite: Suite,
    settings: Mapping[int, dict[str, Any]],
    results: Sequence[Row],
    sample: Sequence[Row],
) -> str:
    """Render a suite's results and sampled unexpected values as JSON, preserving the suite's rule order."""
    results_by_rule = {result.rule_no: result for result in results}
    entries = []
    for rule_no, rule in suite.items():
        sample_rows = sorted(
            (row for row in sample if row.rule_no == rule_no),
            key=lambda row: row.sample_no,
        )
        values = [
            _typed_value(row, schema[rule.column].dataType) for row in sample_rows
        ]
        entries.append(
            {
                "success": results_by_rule[rule_no].success,
                "expectation_config": _build_expectation_config(
                    table_name, rule, settings[rule_no]
                ),
                "result": {
                    **_build_result_metrics(rule, results_by_rule[rule_no]),
                    **_format_unexpected_sample(
                        values, [row.row_id for row in sample_rows]
                    ),
                },
                "meta": {},
                "exception_info": {
                    "raised_exception": False,
                    "exception_traceback": None,
                    "exception_message": None,
                },
            }
        )
    document = {
        "success": results[0].suite_success,
        "row_count": results[0].element_count,
        "results": entries,
    }
    return (
        json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False, default=str)
        + "\n"
    )


def read_results_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON results document as a DataFrame with one nested row."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )


def _build_expectation_config(
    table_name: str, rule: Expectation, settings: dict[str, Any]
) -> dict[str, Any]:
    settings = {name: _to_json_safe(value) for name, value in settings.items()}
    tolerance = {} if rule.is_blocker else {"mostly": rule.mostly}
    kwargs = {"batch_id": table_name, "column": rule.column, **tolerance, **settings}
    return {"type": rule.kind, "kwargs": kwargs, "meta": {}, "severity": "critical"}


def _build_result_metrics(rule: Expectation, result: Row) -> dict[str, Any]:
    metrics = {
        name: result[name]
        for name in ("element_count", "unexpected_count", "unexpected_percent")
    }
    if rule.skips_missing:
        metrics |= {
            name: result[name]
            for name in ("missing_count", "missing_percent", "unexpected_percent_total")
        }
        metrics["unexpected_percent_nonmissing"] = result.unexpected_percent
    return metrics


def _format_unexpected_sample(values: list, row_ids: list[int]) -> dict[str, Any]:
    counts = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    return {
        "partial_unexpected_list": [_to_json_safe(value) for value in values],
        "partial_unexpected_counts": [
            {"value": _to_json_safe(value), "count": count} for value, count in counts
        ],
        "partial_unexpected_index_list": row_ids,
    }


def _typed_value(row: Row, data_type: DataType) -> Any:
    if row.value_number is not None:
        return (
            int(row.value_number)
            if isinstance(data_type, IntegralType)
            else row.value_number
        )
    if row.value_text is not None and isinstance(data_type, BooleanType):
        return row.value_text == "true"
    return row.value_text


def _to_json_safe(value: Any) -> Any:
    """Convert NaN and infinite floats to strings, since JSON cannot represent them."""
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )
