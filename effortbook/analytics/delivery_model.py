"""Predict an issue's lead time in days from features available at creation.

Type, priority and size have multiplicative effects on lead time, so the model is a linear regression
on log days. Per-project effects are then estimated from the residuals and kept in a DataFrame,
because the number of projects is unbounded.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from effortbook.functions.dates import days_between
from effortbook.functions.numbers import person_days
from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import lookup
from effortbook.staging.custom_fields import with_story_points
from effortbook.storage.tables import Store

FEATURES = (
    "kind",
    "urgency",
    "known_sizes",
    "log_estimate",
    "log_points",
    "log_points_alone",
)
# Small enough for the normal equation solver, which fits exactly in a single pass over the issues.
HASHED_FEATURES = 1024
RIDGE_PENALTY = 0.001

# Shrinkage prior: a project's effect gets half weight at this many resolved issues.
PROJECT_PRIOR_ISSUES = 5

# Clamp predictions to between roughly one minute and sixty years, even for extreme inputs.
LOG_DAYS_RANGE = (-7, 10)

_MODEL_TABLE = "delivery_model"


def build_delivery_features(issues: DataFrame) -> DataFrame:
    """Return the model features for each issue, with `actual_days` set for resolved issues."""
    base_features = with_story_points(issues).select(
        "issue_id",
        "project_id",
        "created",
        "resolved",
        "points",
        *aliased_columns(
            actual_days=f"IF(resolved > created, {days_between('created', 'resolved')}, NULL)",
            kind="lower(issue_type)",
            urgency="coalesce(priority, '')",
            estimate=f"IF(estimate_seconds > 0, {person_days('estimate_seconds')}, NULL)",
        ),
    )
    return base_features.select(
        "*",
        *aliased_columns(
            known_sizes="concat(int(estimate IS NOT NULL), int(points IS NOT NULL))",
            log_estimate="coalesce(ln(estimate), 0)",
            log_points="IF(points < double('inf'), log1p(points), 0)",
            log_points_alone="IF(estimate IS NULL, log_points, 0)",
        ),
    ).drop("estimate", "points")


@dataclass(frozen=True)
class DeliveryModel:
    """Trained lead time model. Without training data, it has no regression and predicts `median_days`."""

    regression: LinearRegressionModel | None
    project_effects: DataFrame
    median_days: float

    @classmethod
    def train(cls, features: DataFrame) -> "DeliveryModel":
        """Fit the model on the `build_delivery_features` rows with non-null `actual_days`."""
        labeled_df = features.filter("actual_days IS NOT NULL").selectExpr(
            "*", "ln(actual_days) AS label"
        )
        [median_days] = labeled_df.selectExpr(
            "percentile_approx(actual_days, 0.5)"
        ).first()
        if median_days is None:
            return cls(
                None, labeled_df.selectExpr("project_id", "0D AS project_effect"), 1.0
            )
        train_df = _vectorize_features(labeled_df)
        regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
            train_df
        )
        project_effects = (
            regression.transform(train_df)
            .groupBy("project_id")
            .agg(
                *aliased_columns(
                    project_effect=f"sum(label - prediction) / (count(*) + {PROJECT_PRIOR_ISSUES})"
                )
            )
        )
        return cls(regression, project_effects, median_days)

    @classmethod
    def load(cls, store: Store) -> "DeliveryModel":
        """Load the most recently saved model."""
        table = store.table(_MODEL_TABLE)
        properties = table.properties()
        model_dir = properties["regression"]
        regression = (
            LinearRegressionModel.load(f"{table.path}/{model_dir}")
            if model_dir
            else None
        )
        return cls(regression, table.read(), properties["median_days"])

    def save(self, store: Store) -> None:
        """Save the model. The previous version stays active until all artifacts are written."""
        table = store.table(_MODEL_TABLE)
        model_dir = None
        if self.regression is not None:
            model_dir = f"regression-{uuid4().hex}"
            self.regression.save(f"{table.path}/{model_dir}")
        table.replace(
            self.project_effects, regression=model_dir, median_days=self.median_days
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the predicted and actual lead time in days for each issue."""
        if self.regression is None:
            scored_df = features.selectExpr(
                "*", f"ln({self.median_days}) AS prediction"
            )
        else:
            scored_df = self.regression.transform(_vectorize_features(features))
        low, high = LOG_DAYS_RANGE
        log_days = (
            f"least(greatest(prediction + coalesce(project_effect, 0), {low}), {high})"
        )
        return lookup(
            scored_df, self.project_effects, "project_id", ["project_effect"]
        ).selectExpr("issue_id", f"exp({log_days}) AS predicted_days", "actual_days")

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and of a median baseline."""
        return predictions.agg(
            *aliased_columns(
                scored_issues="count(actual_days)",
                model_error="avg(abs(ln(predicted_days / actual_days)))",
                baseline_error=f"avg(abs(ln(double('{self.median_days}') / actual_days)))",
            )
        )


def _vectorize_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(features)
