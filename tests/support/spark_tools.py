"""Helpers for query plan inspection and fault injection."""

import contextlib
import io
import itertools
import re
from unittest import mock

from tallyproof.session import temporary_settings
from tallyproof.sources import filesystem


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def scans_of(spark, path_pattern):
    """Yield a list that is filled on exit with the row count of each file scan of a matching path in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []

    def get_executions_after(execution_id):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = _iterate_jvm_collection(status_store.executionsList().reverse())
        return itertools.takewhile(
            lambda execution: execution.executionId() > execution_id, newest_first
        )

    spark.range(1).count()
    baseline_execution_id = next(get_executions_after(-1)).executionId()
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield row_counts
    for execution in get_executions_after(baseline_execution_id):
        metric_values = {
            pair._1(): pair._2()
            for pair in _iterate_jvm_collection(
                status_store.executionMetrics(execution.executionId())
            )
        }
        for node in _iterate_jvm_collection(
            status_store.planGraph(execution.executionId()).allNodes()
        ):
            if node.name().startswith("Scan") and re.search(path_pattern, node.desc()):
                (row_count_metric,) = (
                    metric
                    for metric in _iterate_jvm_collection(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metric_values.get(
                            row_count_metric.accumulatorId(), "0"
                        ).replace(",", "")
                    )
                )


def _iterate_jvm_collection(collection):
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


class Crash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def crash_at(pattern, after_writing=False):
    """Raise Crash when the job writes a text file, such as the table manifest, whose path or content matches."""
    original_write_text = filesystem.write_text

    def write_or_crash(spark, path, text):
        should_crash = re.search(pattern, f"{path} {text}")
        if after_writing or not should_crash:
            original_write_text(spark, path, text)
        if should_crash:
            raise Crash(path)

    with mock.patch.object(filesystem, "write_text", write_or_crash):
        yield
