"""Compare the time logged on completed issues with their estimates and story points."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import to_hours, total, totals
from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import attach, lookup
from effortbook.operators.medians import exact_median
from effortbook.staging.custom_fields import with_story_points
from effortbook.storage.scratch import materialize

_GROUP_KEYS = ["project_id", "issue_type"]


def compute_estimate_accuracy(issues: DataFrame, worklogs: DataFrame) -> DataFrame:
    """Compute estimated hours, logged hours and hours per story point by project and issue type.

    An issue is compared only if its estimate and the time logged directly on it are both positive.
    """
    logged_time = worklogs.groupBy("issue_id").agg(
        *aliased_columns(**totals("time_spent_seconds"))
    )
    done_issues = with_story_points(issues.filter("is_done"))
    done_issues = materialize(
        attach(
            done_issues, logged_time, "issue_id", ["time_spent_seconds AS actual"]
        ).selectExpr(*_GROUP_KEYS, "estimate_seconds AS estimate", "points", "actual")
    )
    is_comparable = "actual > 0 AND estimate > 0"
    has_time_and_points = "actual > 0 AND points > 0"
    measures = {
        "done_issues": "count(*)",
        "compared_issues": f"count_if({is_comparable})",
        "estimated_hours": to_hours(total("double(estimate)", where=is_comparable)),
        "actual_hours": to_hours(total("actual", where=is_comparable)),
        "overrun_issues": f"count_if({is_comparable} AND actual > estimate)",
    }
    hours_per_point = f"{to_hours(total('actual', where=has_time_and_points))} / sum(points) FILTER (WHERE {has_time_and_points})"
    summary = done_issues.groupBy(*_GROUP_KEYS).agg(
        *aliased_columns(**measures, hours_per_point=hours_per_point)
    )
    medians = exact_median(
        done_issues.filter(is_comparable),
        _GROUP_KEYS,
        "actual / estimate",
        "median_ratio",
    )
    return lookup(
        summary, medians, _GROUP_KEYS, ["median_ratio"], null_safe=True
    ).select(*_GROUP_KEYS, *measures, "median_ratio", "hours_per_point")
