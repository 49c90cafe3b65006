"""Logistic regression for the probability that a timesheet is rejected, using features known at submission."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from tallyproof.functions.logic import first_matching_label
from tallyproof.functions.numbers import exceeds, is_finite, nan_as_null
from tallyproof.sources.scratch import snapshot
from tallyproof.timesheets.rules import (
    MAX_HOURS,
    MINIMUM_WAGE,
    PAY_RECONCILIATION_CHECK,
    PAY_TOLERANCE,
    submission_lag,
)

HOURS_PER_BAND = 4
# Feature hashing handles unseen and misspelt categories without a vocabulary that grows with the data.
HASHED_FEATURES = 2**13
# Precision of the Gaussian prior on each coefficient (L2 regularization). Keeps rare categories' coefficients near zero.
PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class RejectionModel:
    """A fitted logistic regression, or just the base rate if the training data does not contain both classes."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, history_df: DataFrame) -> "RejectionModel":
        """Fit on the approved and rejected timesheets in ``history_df``.

        All features are categorical, so identical rows are first aggregated into one weighted example. The solver
        then iterates over a table that barely grows with the history.
        """
        features = _features()
        examples = snapshot(
            history_df.filter(col("pay_status").isin("Approved", "Rejected"))
            .withColumns({**features, "label": expr("double(pay_status = 'Rejected')")})
            .groupBy("label", *features)
            .agg(expr("count(*) AS weight")),
            decided=expr("coalesce(sum(weight), 0)"),
            rejected=expr("coalesce(sum(weight * label), 0)"),
        )
        labeled_count = examples.figures["decided"]
        rejected_count = examples.figures["rejected"]
        base_rate = (rejected_count + 1) / (labeled_count + 2)
        if rejected_count in (0, labeled_count):
            return cls(base_rate, None)
        regression = LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_PRECISION / labeled_count,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        return cls(
            base_rate, regression.fit(_build_hasher(features).transform(examples.rows))
        )

    def score(self, timesheets_df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability of rejection. It is never null."""
        if self.regression is None:
            return timesheets_df.withColumn("risk", lit(self.base_rate))
        features = _features()
        scored_df = self.regression.transform(
            _build_hasher(features).transform(timesheets_df.withColumns(features))
        )
        return scored_df.select(
            *timesheets_df.columns, vector_to_array(col("probability"))[1].alias("risk")
        )


def _features() -> dict[str, Column]:
    """Return the categorical feature columns. Status and approval date are excluded to avoid label leakage."""
    hours = col("hours_worked")
    rate = nan_as_null(col("hourly_rate"))
    lag = submission_lag()
    capped_hours = least(greatest(hours, lit(0)), lit(MAX_HOURS + 1))
    pay_states = {
        "right": PAY_RECONCILIATION_CHECK.confirmed(),
        "wrong": exceeds(PAY_RECONCILIATION_CHECK.magnitude(), PAY_TOLERANCE),
    }
    features = {
        "department_name": col("department"),
        "hours_band": when(is_finite(hours), ceil(capped_hours / HOURS_PER_BAND)),
        "lag_band": when(lag < 0, -1).when(
            lag >= 0, floor(log2(least(lag, lit(255)) + 1))
        ),
        "rate_state": first_matching_label(
            {"low": rate < MINIMUM_WAGE, "legal": rate.isNotNull()}
        ),
        "pay_state": first_matching_label(pay_states),
    }
    return {
        name: coalesce(value.cast("string"), lit("(missing)"))
        for name, value in features.items()
    }


def _build_hasher(features: dict[str, Column]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
