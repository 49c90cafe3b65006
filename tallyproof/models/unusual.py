"""Anomaly scoring of timesheets against a per-job baseline.

Each signal is compared with a leave-one-out baseline of the job's other timesheets, so that an outlier cannot mask
itself by inflating the variance. Estimates are shrunk towards a department prior, as in a two-level normal model: the
fewer weeks a job has, the more weight the prior gets and the wider the expected range is.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    lit,
    ln,
    positive,
    sinh,
    struct,
    var_pop,
)

from tallyproof.operators.frames import top_n_per_group
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot, staged
from tallyproof.timesheets.rules import submission_lag
from tallyproof.timesheets.tables import JOB_KEY

# Weight of the department's variance prior, as an equivalent number of timesheets.
PRIOR_TIMESHEETS = 8


@dataclass(frozen=True)
class Signal:
    """A monitored metric, a transform that makes it roughly normal, and its minimum standard deviation on that scale."""

    name: str
    least_spread: float
    to_scale: Callable[[Column], Column] = positive
    from_scale: Callable[[Column], Column] = positive


SIGNALS = (
    Signal("hours_worked", 1.0),
    # The minimum spread avoids flagging an ordinary raise when the historical rate has zero variance.
    Signal("hourly_rate", 0.05, ln, exp),
    Signal("submission_lag", 1.0, asinh, sinh),
)

# Derive the score from a value and its job and department statistics. Each expression may use earlier aliases.
_SCORING_STEPS = (
    "job.size - 1 AS others",
    "job.mean - (value - job.mean) / greatest(others, 1) AS others_mean",
    "job.size * (job.variance - pow(value - job.mean, 2) / greatest(others, 1)) AS others_squares",
    "try_divide(others * across_jobs, others * across_jobs + within_jobs) AS trust",
    "usual + trust * (others_mean - usual) AS centre",
    f"(others_squares + {PRIOR_TIMESHEETS} * within_jobs) / (greatest(others - 1, 0) + {PRIOR_TIMESHEETS}) AS noise",
    "abs(value - centre) / sqrt(greatest(noise, within_jobs) + (1 - trust) * across_jobs) AS score",
)


def find_anomalies(
    timesheets: DataFrame, min_score: float, keep: Sequence[str]
) -> DataFrame:
    """Return the timesheets with a signal at least ``min_score`` standard deviations from its baseline.

    ``score`` and ``reason`` describe the signal that deviates most, with its ``observed`` and ``expected`` values.
    """
    signal_names = [signal.name for signal in SIGNALS]
    output_cols = ["row_id", *keep, *JOB_KEY]
    signals_df = staged(
        timesheets.withColumn("submission_lag", submission_lag()).select(
            *output_cols, *signal_names
        )
    )
    scaled_values = [signal.to_scale(col(signal.name)) for signal in SIGNALS]
    stat_exprs = (
        struct(
            count(value).alias("size"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        )
        for value in scaled_values
    )
    job_stats = snapshot(
        signals_df.groupBy(*JOB_KEY).agg(array(*stat_exprs).alias("figures"))
    )

    signal_no = col("signal_no")
    exploded_df = _explode_signals(
        size_aware_join(signals_df, job_stats, JOB_KEY, "inner", nulls_match=True)
    )
    scored_df = (
        size_aware_join(
            exploded_df,
            _department_baselines(job_stats.rows),
            ["department", "signal_no"],
            "inner",
            nulls_match=True,
        )
        .withColumn("value", array(*scaled_values)[signal_no])
        .selectExpr("*", *_SCORING_STEPS)
        .filter(col("score") >= min_score)
    )
    return top_n_per_group(
        scored_df, ["row_id"], [desc("score"), signal_no], 1, "place"
    ).select(
        *output_cols,
        "score",
        lit(signal_names)[signal_no].alias("reason"),
        array(*signal_names)[signal_no].alias("observed"),
        array(*(signal.from_scale(col("centre")) for signal in SIGNALS))[
            signal_no
        ].alias("expected"),
    )


def _explode_signals(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "posexplode(figures) AS (signal_no, job)").filter(
        "job.size > 0"
    )


def _department_baselines(job_stats_df: DataFrame) -> DataFrame:
    """Compute the mean, between-job variance and median within-job variance per department and signal."""
    min_variance = lit([signal.least_spread**2 for signal in SIGNALS])[col("signal_no")]
    median_variance = expr(
        "percentile_approx(if(job.size > 3, job.variance, NULL), 0.5)"
    )
    return (
        _explode_signals(job_stats_df)
        .groupBy("department", "signal_no")
        .agg(
            avg("job.mean").alias("usual"),
            greatest(var_pop("job.mean"), min_variance).alias("across_jobs"),
            greatest(median_variance, min_variance).alias("within_jobs"),
        )
    )
