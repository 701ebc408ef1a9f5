"""Range join of dates to the intervals that contain them, as an equi-join on time bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import lookup


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    bounds: tuple[str, str],
    columns: Sequence[str],
    bin_days: int = 64,
) -> DataFrame:
    """Join each point to every interval with the same `key` whose `bounds` contain its `date_col`.

    `bounds` names the inclusive start and end date columns; a null bound is open-ended. Null keys
    and intervals that end before they start never match. The interval's `columns` are added.

    Each interval is clipped to the date range of its key's points and exploded into the bins it
    overlaps, so open-ended intervals add no cost. A point is compared only with intervals in its
    own bin, and a hot key is spread over as many tasks as it has bins. `points` is read twice.
    """

    def bin_expr(date_expr: str) -> str:
        return f"int(floor(unix_date({date_expr}) / {bin_days}))"

    start_col, end_col = bounds
    date_ranges = points.groupBy(key).agg(
        *aliased_columns(_earliest=f"min({date_col})", _latest=f"max({date_col})")
    )
    binned = (
        lookup(intervals, date_ranges, key, ["_earliest", "_latest"], "inner")
        .select(
            "*",
            *aliased_columns(
                _from=f"greatest({start_col}, _earliest)",
                _to=f"least({end_col}, _latest)",
            ),
        )
        .filter("_earliest IS NOT NULL AND _from <= _to")
        .selectExpr(
            "*", f"explode(sequence({bin_expr('_from')}, {bin_expr('_to')})) AS _bin"
        )
    )
    join_keys = {key: key, bin_expr(date_col): "_bin"}
    joined = lookup(points, binned, join_keys, [*columns, "_from", "_to"], "inner")
    return joined.filter(f"{date_col} >= _from AND {date_col} <= _to").drop(
        "_from", "_to"
    )
