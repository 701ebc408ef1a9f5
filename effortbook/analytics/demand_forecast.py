"""Forecast monthly effort per project.

Each project's pace (effort per working day) is extrapolated over future working days. Effort is
bursty, which would inflate a mean, so the pace is the recency-weighted median of past months. It is
capped at the weighted mean, which drops faster when a project winds down.
A single decay factor for the weights is selected across all projects by backtesting on the
historical data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame

from effortbook.core.calendar import build_working_calendar
from effortbook.functions.dates import period_code, period_start
from effortbook.functions.numbers import person_days, total
from effortbook.functions.sql import (
    array_of,
    with_pushdown_barrier,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from effortbook.operators.frames import repartition_for_fanout
from effortbook.storage.scratch import materialize

# Candidate decay factors: the weight of a month relative to the following month.
DECAYS = (0.7, 0.8, 0.9)
DEFAULT_DECAY = 0.8

# Both expressions read `past`: monthly paces sorted in ascending order, with weights summing to 1.
_WEIGHTED_MEAN = (
    "aggregate(past, 0D, (mean, month) -> mean + month.weight * month.pace)"
)
_WEIGHTED_MEDIAN = """
    aggregate(past, named_struct('pace', 0D, 'weight', 0D), (below, month) ->
        IF(below.weight >= 0.5, below,
           named_struct('pace', month.pace, 'weight', below.weight + month.weight))).pace"""


@dataclass(frozen=True)
class Timeline:
    """Consecutive periods and their working days: `known` training periods, then the forecast horizon."""

    periods: list[str]
    working_days: list[float]
    known: int

    @classmethod
    def of(
        cls, holidays: DataFrame, history_start: str, history_end: str, horizon: int
    ) -> "Timeline":
        """Build a timeline from `history_start` through `horizon` months after `history_end`."""
        end_date = period_start(
            period_code(period_start(history_end), horizon + 1)
        ) - timedelta(days=1)
        calendar = build_working_calendar(
            holidays, period_start(history_start), end_date
        )
        months = sorted(calendar.groupBy("period").sum("expected_days").collect())
        periods = [period for period, _ in months]
        return cls(
            periods, [days for _, days in months], periods.index(history_end) + 1
        )

    @property
    def horizon(self) -> int:
        """The number of periods to forecast."""
        return len(self.periods) - self.known

    def weights(self, num_periods: int, decay: float) -> list[float]:
        """Return normalized weights for the first `num_periods` periods: working days decayed by age."""
        weights = [
            self.working_days[month] * decay ** (num_periods - month)
            for month in range(num_periods)
        ]
        return [weight / (sum(weights) or 1) for weight in weights]


def forecast_demand(bookings: DataFrame, timeline: Timeline) -> DataFrame:
    """Return forecast, last observed and actual effort per future period for projects with history."""
    periods = timeline.periods
    num_train_periods = timeline.known
    monthly_effort_exprs = [
        person_days(total("time_spent_seconds", f"period = '{period}'"))
        for period in periods
    ]
    series = materialize(
        bookings.filter(f"project_id IS NOT NULL AND {is_in('period', periods)}")
        .groupBy("project_id")
        .agg(
            *aliased_columns(
                efforts=array_of(monthly_effort_exprs),
                has_history=f"any(period < '{periods[num_train_periods]}')",
            )
        )
        .filter("has_history")
    )
    return _compute_forecasts(
        series, timeline, [num_train_periods], [_select_best_decay(series, timeline)]
    ).selectExpr(
        "project_id",
        f"{array_of(map(literal, periods))}[ahead] AS period",
        "forecast_days",
        "efforts[known - 1] AS baseline_days",
        "actual_days",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecasts and of a last-month baseline."""
    return forecasts.agg(
        *aliased_columns(
            forecasts="count(*)",
            model_error=total("abs(forecast_days - actual_days)"),
            baseline_error=total("abs(baseline_days - actual_days)"),
        )
    )


def _select_best_decay(series: DataFrame, timeline: Timeline) -> float:
    """Return the decay factor with the lowest absolute error in a rolling-origin backtest."""
    origins = range(1, timeline.known - timeline.horizon + 1)
    if not origins:
        return DEFAULT_DECAY
    best = (
        _compute_forecasts(
            repartition_for_fanout(series, "project_id"), timeline, origins, DECAYS
        )
        .groupBy("decay")
        .agg(*aliased_columns(error="round(sum(abs(forecast_days - actual_days)), 6)"))
        .orderBy("error", "decay")
        .first()
    )
    return best.decay if best else DEFAULT_DECAY


def _compute_forecasts(
    series: DataFrame,
    timeline: Timeline,
    origins: Sequence[int],
    decays: Sequence[float],
) -> DataFrame:
    """Return one row per series, decay, forecast origin (`known`) and target month index (`ahead`)."""
    working_days = array_of(f"{count}D" for count in timeline.working_days)
    param_grid = array_of(
        struct_of(
            known=str(origin),
            decay=f"{decay}D",
            weights=array_of(
                f"{weight}D" for weight in timeline.weights(origin, decay)
            ),
        )
        for origin, decay in product(origins, decays)
    )
    month_struct = struct_of(
        pace=f"coalesce(try_divide(efforts[at], {working_days}[at]), 0)",
        weight="weight",
    )
    pace_expr = f"greatest(least({_WEIGHTED_MEDIAN}, {_WEIGHTED_MEAN}), 0)"
    return (
        series.selectExpr("*", f"inline({param_grid})")
        .selectExpr(
            "*",
            f"sort_array(transform(weights, (weight, at) -> {month_struct})) AS past",
        )
        .selectExpr("*", f"{with_pushdown_barrier(pace_expr)} AS pace")
        .selectExpr(
            "*", f"explode(sequence(known, known + {timeline.horizon - 1})) AS ahead"
        )
        .selectExpr(
            "*",
            f"pace * {working_days}[ahead] AS forecast_days",
            "efforts[ahead] AS actual_days",
        )
    )
