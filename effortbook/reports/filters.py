"""Optional dashboard filters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    expr,
    lit,
    when,
)

from effortbook.functions.dates import period_code, period_start


@dataclass(frozen=True)
class Selection:
    """An inclusive date range plus equality filters such as {"team": "Payments"}.

    Filters that are unset or None match all rows.
    """

    first_day: date | None = None
    last_day: date | None = None
    values: Mapping[str, object] = field(default_factory=dict)

    def needs_only(self, columns: Collection[str]) -> bool:
        """Return whether every active equality filter is on one of `columns`."""
        return all(
            value is None or column in columns for column, value in self.values.items()
        )

    def whole_months(self) -> "Selection":
        """Return a copy with partial months trimmed from the date range."""
        start_date = self.first_day
        end_date = self.last_day
        one_day = timedelta(days=1)
        return replace(
            self,
            first_day=start_date
            and period_start(period_code(start_date - one_day, months_later=1)),
            last_day=end_date and (end_date + one_day).replace(day=1) - one_day,
        )

    def condition(self, day: str = "trx_date") -> Column:
        """Build the filter predicate, applying the date range to the SQL expression `day`."""
        predicates = [
            col(column) == value
            for column, value in self.values.items()
            if value is not None
        ]
        if self.first_day:
            predicates.append(expr(day) >= self.first_day)
        if self.last_day:
            predicates.append(expr(day) <= self.last_day)
        return reduce(and_, predicates, lit(True))


SELECT_ALL = Selection()


def quarter_to_date(today: date) -> Selection:
    """Return a selection from the start of the current quarter through `today`."""
    return Selection(date(today.year, today.month - (today.month - 1) % 3, 1), today)


def explode_selections(df: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Emit each row once per matching selection, named in `selection`, in a single pass."""
    labels = [
        when(selection.condition(), name) for name, selection in selections.items()
    ]
    return df.select(explode(array_compact(array(*labels))).alias("selection"), "*")


def narrow_to_most_frequent(
    df: DataFrame, selection: Selection, column: str
) -> Selection | None:
    """Narrow `selection` to its most frequent non-empty `column` value, the smallest on ties."""
    counts = (
        df.filter(selection.condition() & (col(column) != "")).groupBy(column).count()
    )
    most_frequent = counts.orderBy(desc("count"), column).first()
    return most_frequent and replace(
        selection, values={**selection.values, column: most_frequent[0]}
    )
