"""Markdown rendering for the findings, validation and ranking reports."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Row

from tallyproof.operators.checks import Check

_BAR_WIDTH = 30


def render_findings(
    checks: Sequence[Check], fields: Mapping[str, Sequence[str]], preview: Sequence[Row]
) -> str:
    """Render one section per check with its failure count and first failing rows, followed by a summary table."""
    blocks, totals = ["# Data quality findings"], []
    for number, check in enumerate(checks, start=1):
        entries = sorted(
            (row for row in preview if row.check_name == check.name),
            key=lambda row: row.preview_no,
        )
        heading = f"{number}. {check.title or check.name}"
        total = entries[0].failing_rows
        blocks += [f"## {heading}", f"**Offenders:** {total}"]
        if total:
            preview_columns = fields[check.name]
            blocks.append(
                f"The first {len(entries)}:" if total > len(entries) else "All of them:"
            )
            blocks.append(
                table(
                    preview_columns,
                    (
                        [entry.record[name] for name in preview_columns]
                        for entry in entries
                    ),
                )
            )
        totals.append((heading, check.name, total))
    return _join_blocks(
        [*blocks, "## Summary", table(["Check", "Name", "Offenders"], totals)]
    )


def render_validation(results: Sequence[Row]) -> str:
    """Render the overall validation status and a table with one row per rule."""
    rows = (
        (
            result.rule_no,
            result.expectation_type,
            result.column_name,
            f"{result.mostly * 100:g}%",
            _format_status(result.success),
            result.unexpected_count,
            f"{result.unexpected_percent or 0:.2f}%",
        )
        for result in sorted(results, key=lambda result: result.rule_no)
    )
    header = [
        "Rule",
        "Expectation",
        "Column",
        "Must pass",
        "Verdict",
        "Unexpected",
        "Unexpected share",
    ]
    overall_status = _format_status(all(result.success for result in results))
    return _join_blocks(
        [
            "# Validation report",
            f"**Overall verdict:** {overall_status} ({results[0].element_count} rows)",
            table(header, rows),
        ]
    )


def render_ranking(ranking: Sequence[Row]) -> str:
    """Render the ranked checks as a bar chart, in descending order of failing row count."""
    max_failing_rows = max(max(entry.failing_rows for entry in ranking), 1)
    rows = (
        (
            entry.rank_no,
            entry.check_name,
            entry.failing_rows,
            "█" * (entry.failing_rows * _BAR_WIDTH // max_failing_rows),
        )
        for entry in sorted(ranking, key=lambda entry: -entry.rank_no)
    )
    title = f"# Offenders per check, of {ranking[0].total_rows} rows"
    return _join_blocks([title, table(["Rank", "Check", "Offenders", ""], rows)])


def table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Render a Markdown table, escaping cell values so that they cannot break the layout or inject markup."""
    lines = [
        header,
        ["---"] * len(header),
        *([_format_cell(value) for value in row] for row in rows),
    ]
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def _format_cell(value: object) -> str:
    if value is None:
        return "*null*"
    text = str(value)
    if not text or text != text.strip():
        text = f'"{text}"'
    return re.sub(r"\r\n|[\r\n]", "<br>", re.sub(r"[\\|*`<\[]", r"\\\g<0>", text))


def _format_status(success: bool) -> str:
    return "passed" if success else "FAILED"


def _join_blocks(blocks: Sequence[str]) -> str:
    return "\n\n".join(blocks) + "\n"
