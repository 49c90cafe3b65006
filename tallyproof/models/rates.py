"""Hourly rate prediction from a timesheet's employee, department and campus."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import Snapshot, snapshot
from tallyproof.timesheets.rules import MINIMUM_WAGE, pay_day
from tallyproof.timesheets.tables import JOB_KEY

MAX_PLAUSIBLE_RATE = 60.0
# Timesheet weights decay exponentially with age, so that pay raises are picked up quickly.
HALF_LIFE_DAYS = 14
# Pseudo-count that shrinks each effect towards zero, as if this many extra jobs had a zero residual.
SHRINKAGE_JOBS = 0.25

_EFFECT_LEVELS = ("department", "campus", "employee_id")
_MAX_HALF_LIVES = 60


def has_plausible_rate() -> Column:
    """Check whether ``hourly_rate`` is within the range accepted for training."""
    return col("hourly_rate").between(MINIMUM_WAGE, MAX_PLAUSIBLE_RATE)


@dataclass(frozen=True)
class RateModel:
    """Predicts the recency-weighted mean rate for known jobs. Other jobs get the global mean times department,
    campus and employee factors, which default to 1 for unseen values. All parameters are on the log scale.
    """

    overall: float
    effects: dict[str, Snapshot]
    jobs: Snapshot

    @classmethod
    def fit(cls, timesheets_df: DataFrame, before: str) -> "RateModel":
        """Fit on the plausible rates of pay periods that end before the given date."""
        weight = expr(f"pow(0.5, least(age / {HALF_LIFE_DAYS}, {_MAX_HALF_LIVES}))")
        jobs = snapshot(
            timesheets_df.withColumn(
                "age", datediff(lit(before).cast("date"), pay_day())
            )
            .filter(has_plausible_rate() & (col("age") > 0))
            .groupBy(*JOB_KEY)
            .agg(
                (F.sum(weight * log("hourly_rate")) / F.sum(weight)).alias("job_level")
            ),
            overall=avg("job_level"),
        )
        global_mean = jobs.figures["overall"] or math.log(MINIMUM_WAGE)
        residuals_df = jobs.rows.withColumn("residual", col("job_level") - global_mean)
        effects = {}
        for level in _EFFECT_LEVELS:
            effect_sql = (
                f"sum(residual) / (count(*) + {SHRINKAGE_JOBS}D) AS {level}_effect"
            )
            effects[level] = snapshot(residuals_df.groupBy(level).agg(expr(effect_sql)))
            residuals_df = size_aware_join(
                residuals_df, effects[level], [level]
            ).withColumn("residual", expr(f"residual - coalesce({level}_effect, 0)"))
        return cls(global_mean, effects, jobs)

    def predict(self, timesheets_df: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, clamped to the plausible range. The row's own measures are not used."""
        joined_df = size_aware_join(timesheets_df, self.jobs, JOB_KEY)
        for level, effect in self.effects.items():
            joined_df = size_aware_join(joined_df, effect, [level])
        fallback_log_rate = (
            expr(" + ".join(f"coalesce({level}_effect, 0)" for level in self.effects))
            + self.overall
        )
        rate = F.round(exp(coalesce("job_level", fallback_log_rate)), 2)
        clamped_rate = least(greatest(rate, lit(MINIMUM_WAGE)), lit(MAX_PLAUSIBLE_RATE))
        return joined_df.select(
            *timesheets_df.columns, clamped_rate.alias("predicted_rate")
        )
