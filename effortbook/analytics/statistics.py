"""Sketch-based distinct counts and quantiles, and outlier detection using robust statistics."""

from pyspark.sql import DataFrame

from effortbook.functions.dates import days_between, utc_day, week_start
from effortbook.functions.numbers import SECONDS_PER_HOUR, to_hours, total
from effortbook.functions.sql import literal, aliased_columns
from effortbook.marts.pool_method import NO_TRIBE

# 2 ** 13 registers per HyperLogLog sketch give a standard error of about 1.2%.
HLL_PRECISION_BITS = 13

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
LEAD_TIME_QUANTILES = {"p50_days": 0.5, "p85_days": 0.85, "p95_days": 0.95}

# A week is anomalous if its deviation from the person's median exceeds both thresholds, given MIN_WEEKS of data.
ANOMALY_HOURS = 8
ANOMALY_MAD_THRESHOLD = 5
MIN_WEEKS = 8


def estimate_active_people(bookings: DataFrame) -> DataFrame:
    """Estimate distinct authors and issues by tribe and month, by tribe, by month, and overall.

    HLL sketches are built once at the finest grain and merged for the coarser grains.
    """
    distinct_columns = {"people": "author_id", "issues": "issue_id"}
    sketches = bookings.groupBy(
        *aliased_columns(tribe=f"coalesce(tribe, {literal(NO_TRIBE)})"), "period"
    ).agg(
        *aliased_columns(
            worklogs="sum(worklogs)",
            **{
                name: f"hll_sketch_agg({column}, {HLL_PRECISION_BITS})"
                for name, column in distinct_columns.items()
            },
        )
    )
    grains_expr = """
        stack(4, 'tribe_period', tribe, period, 'tribe', tribe, NULL,
                 'period', NULL, period, 'total', NULL, NULL) AS (grain, tribe, period)"""
    return (
        sketches.selectExpr(grains_expr, "worklogs", *distinct_columns)
        .groupBy("grain", "tribe", "period")
        .agg(
            *aliased_columns(
                worklogs="sum(worklogs)",
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in distinct_columns
                },
            )
        )
    )


def compute_lead_time_stats(issues: DataFrame) -> DataFrame:
    """Compute lead time quantiles in days and count missed due dates, by issue type and priority."""
    probabilities = ", ".join(map(str, LEAD_TIME_QUANTILES.values()))
    lead_time = days_between("created", "resolved")
    return (
        issues.filter("resolved >= created")
        .groupBy("issue_type", "priority")
        .agg(
            *aliased_columns(
                resolved_issues="count(*)",
                late_issues=f"count_if({utc_day('resolved')} > due_date)",
                days=f"percentile_approx({lead_time}, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
        .select(
            "*",
            *aliased_columns(
                **{name: f"days[{i}]" for i, name in enumerate(LEAD_TIME_QUANTILES)}
            ),
        )
        .drop("days")
    )


def detect_anomalous_weeks(worklogs: DataFrame) -> DataFrame:
    """Detect outlier weeks for each person using the median absolute deviation (MAD).

    Medians are exact, since the weekly aggregation leaves only one row per person and week.
    """
    author_window = "OVER (PARTITION BY author_id)"
    return (
        worklogs.filter("author_id IS NOT NULL")
        .groupBy("author_id", *aliased_columns(week_start=week_start("trx_date")))
        .agg(*aliased_columns(seconds=total("time_spent_seconds")))
        .select(
            "*",
            *aliased_columns(
                weeks=f"count(*) {author_window}",
                usual=f"median(seconds) {author_window}",
            ),
        )
        .select(
            "*",
            *aliased_columns(spread=f"median(abs(seconds - usual)) {author_window}"),
        )
        .filter(
            f"""weeks >= {MIN_WEEKS} AND abs(seconds - usual)
                > greatest({ANOMALY_HOURS * SECONDS_PER_HOUR}, {ANOMALY_MAD_THRESHOLD} * spread)"""
        )
        .select(
            "author_id",
            "week_start",
            *aliased_columns(
                hours=to_hours("seconds"),
                usual_hours=to_hours("usual"),
                spread_hours=to_hours("spread"),
                direction="IF(seconds > usual, 'high', 'low')",
            ),
        )
    )
