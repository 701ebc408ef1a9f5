"""A pre-aggregated missing-effort summary that can be rolled up over any dates and teams.

Sums are additive, but distinct counts are not. Each employee therefore gets an integer index, and
each summary row holds a bitmap of the employees with a shortfall that day. The union of the bitmaps
gives an exact distinct count. A bitmap is one 64-bit word and teammates have adjacent indexes, so a
team needs only a row or two per day, and merging is a plain `bit_or` in Spark's hash aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from effortbook.functions.dates import day_literal, month_start
from effortbook.functions.numbers import safe_divide, total, totals
from effortbook.functions.sql import array_of, aliased_columns
from effortbook.operators.joins import fits_broadcast, lookup
from effortbook.storage.scratch import materialize

# Dimensions that the summary can be filtered and grouped by.
GRAIN = ("trx_date", "period", "team", "upper_unit")
BITMAP_COLUMNS = ("employees", "active_employees")

_SUM_COLUMNS = (
    "short_days",
    "expected_days",
    "weekday_expected",
    "actual_days",
    "missing_days",
)
_MERGE_AGGREGATES = {
    **totals(*_SUM_COLUMNS, "entry_pct"),
    **{name: f"bit_or({name})" for name in BITMAP_COLUMNS},
}


def summarize_shortfalls(shortfalls: DataFrame) -> DataFrame:
    """Aggregate shortfall days into sums and bitmaps per `GRAIN` and `word` (64 author names).

    Rows flagged `is_month` hold the same measures per author name and month, dated on the first
    day of the month.
    """
    named_shortfalls = shortfalls.filter("author_name IS NOT NULL")
    authors = named_shortfalls.groupBy("author_name").agg(
        *aliased_columns(team="min(team)")
    )
    # Indexes are consecutive within a partition. Materialize them so task retries cannot change them.
    author_index = materialize(
        authors.orderBy("team", "author_name").withColumn(
            "number", monotonically_increasing_id()
        )
    ).drop("team")
    if fits_broadcast(author_index):
        author_index = broadcast(author_index)
    indexed_df = lookup(shortfalls, author_index, "author_name", ["number"])
    summary_rows = _to_summary_rows(
        indexed_df, "shiftright(number, 6)", "shiftleft(1L, int(number & 63))"
    )
    daily_and_monthly = summary_rows.selectExpr(
        "* EXCEPT (trx_date, author_name)",
        f"""stack(2, false, trx_date, NULL, true, {month_start("trx_date")}, author_name)
            AS (is_month, trx_date, author_name)""",
    )
    return daily_and_monthly.groupBy("is_month", *GRAIN, "author_name", "word").agg(
        *aliased_columns(**_MERGE_AGGREGATES)
    )


def filter_daily_rows(summary: DataFrame) -> DataFrame:
    """Return the summary rows at daily grain."""
    return summary.filter("NOT is_month").drop("is_month", "author_name")


def to_single_name_summary(shortfalls: DataFrame) -> DataFrame:
    """Convert shortfall days to summary rows, valid only for groups with a single author name."""
    return _to_summary_rows(shortfalls, "0L", "IF(author_name IS NULL, 0L, 1L)")


def aggregate_metrics(summary_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute sums, the average entry percentage and exact distinct employee counts per group.

    Without grouping columns, returns one row even if the input is empty.
    """
    word_totals = summary_rows.groupBy(*by, "word").agg(
        *aliased_columns(**_MERGE_AGGREGATES)
    )
    return word_totals.groupBy(*by).agg(
        *aliased_columns(
            **totals(*_SUM_COLUMNS),
            avg_entry_pct=safe_divide("sum(entry_pct)", "sum(short_days)"),
            **{name: total(f"bit_count({name})") for name in BITMAP_COLUMNS},
        )
    )


def aggregate_trailing_metrics(
    summary: DataFrame, last_day: date, windows: Sequence[int]
) -> DataFrame:
    """Compute team and company metrics over the trailing `window_days` up to each `end_date`."""
    scoped_df = filter_daily_rows(summary).selectExpr(
        "* EXCEPT (team)", "stack(2, 'team', team, 'company', NULL) AS (scope, team)"
    )
    daily_df = scoped_df.groupBy("scope", "team", "trx_date", "word").agg(
        *aliased_columns(**_MERGE_AGGREGATES)
    )
    exploded_df = (
        daily_df.selectExpr(
            "*", f"explode({array_of(map(str, windows))}) AS window_days"
        )
        .selectExpr(
            "*", "explode(sequence(trx_date, trx_date + window_days - 1)) AS end_date"
        )
        .filter(f"end_date <= {day_literal(last_day)}")
    )
    return aggregate_metrics(
        exploded_df, ["scope", "team", "window_days", "end_date"]
    ).drop("weekday_expected")


def _to_summary_rows(
    shortfalls: DataFrame, word_expr: str, bitmask_expr: str
) -> DataFrame:
    return shortfalls.selectExpr(
        "*",
        "1L AS short_days",
        "IF(weekday(trx_date) < 5, expected_days, 0) AS weekday_expected",
        f"{word_expr} AS word",
        f"{bitmask_expr} AS employees",
        f"IF(actual_days > 0, {bitmask_expr}, 0L) AS active_employees",
    )
