"""Every model of the warehouse and what it is built from."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import cache, partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from effortbook.core import bridges, calendar, dimensions, facts, sheet_facts, snapshots
from effortbook.core.time_totals import TIME_TOTALS
from effortbook.functions.dates import day_literal, day_start, period_code
from effortbook.loads.attributes import parse_staff_forms
from effortbook.marts import (
    finance,
    pool_method,
    ratio_method,
    timesheet_summary,
    timesheets,
)
from effortbook.operators.frames import union_by_name
from effortbook.operators.hot_keys import hot_keys
from effortbook.operators.joins import attach
from effortbook.settings import ACCOUNTING_START, REPORTING_DAY
from effortbook.sources.deliveries import (
    DeliveryFolder,
    NeedsDeliveries,
    current,
    filter_since_first_match,
)
from effortbook.staging import custom_fields, issues, lists, people, projects
from effortbook.storage.folders import Folder
from effortbook.storage.scratch import materialize
from effortbook.storage.tables import Store
from effortbook.threads import map_concurrently
from effortbook.uploads import budgets, versions

# Every job of a warehouse appends to this journal, so its folder marks a warehouse.
RUN_LOG_TABLE = "run_log"

# The stored models whose rows are the same whatever the day.
DATE_INDEPENDENT_MODELS = frozenset(
    {
        "stage_projects",
        "stage_project_properties",
        "stage_users",
        "stage_issues",
        "stage_custom_fields",
        "issue_hierarchy",
        "dim_hr",
        "dim_users",
        "dim_projects",
        "fact_project_budget",
        "map_issue_links",
        "map_issue_subtasks",
        "effort_adjustments",
        "capex_ratios",
        "operation_effort_variance",
        "issue_types",
        "calc_periods",
        "rejected_list_items",
        "raw_staff_forms",
        "time_by_author",
        "time_by_issue",
        *lists.TYPED_LISTS,
    }
)

# What a table stores beyond the columns of its model, for merges and for the tests of references.
_EXTRA_COLUMNS = {
    "issue_hierarchy": ("issue_key", "sought_keys"),
    "dim_issues": ("assignee_id", "reporter_id"),
    "fact_worklogs": ("project_key",),
    "fact_issues": ("written_by_run",),
    "fact_project_budget": ("project_key",),
}


def stored_to_model(name: str, stored: DataFrame, today: date) -> DataFrame:
    """A model's rows on a day, from those that its table stores."""
    rows = stored.drop(*_EXTRA_COLUMNS[name]) if name in _EXTRA_COLUMNS else stored
    return dimensions.with_age(rows, today) if name == "dim_issues" else rows


def model(build: Callable[["Models"], DataFrame]) -> property:
    """Makes a method a model: read from storage if it is stored, and otherwise built only once."""
    name = build.__name__

    @wraps(build)
    def rows(models: "Models") -> DataFrame:
        with models._locks[name]:
            if name not in models._built:
                stored = models.stored(name)
                models._built[name] = build(models) if stored is None else stored
        return models._built[name]

    return property(rows)


class Models:
    """The models as of one day, each a DataFrame attribute.

    `source` gives the flat deliveries of a table by name, and `stored` the rows of a model that
    exists as a table, or None. The same definitions thus serve a one-off query over deliveries, the
    jobs that store each layer, and queries over what those stored. Without `has_history`, `source`
    gives only the latest delivery of each record.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        today: date,
        stored: Callable[[str], DataFrame | None] = lambda name: None,
        has_history: bool = True,
    ):
        self.spark = spark
        self.source = cache(source)
        self.today = today
        self._stored = cache(stored)
        self._has_history = has_history
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in self.names()}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
    ) -> "Models":
        """The models of a folder that holds either tables of deliveries or a warehouse."""
        if Folder(spark, data_dir).contains(RUN_LOG_TABLE):
            return cls.of_warehouse(Store(spark, data_dir), today)
        return cls(spark, DeliveryFolder(spark, data_dir).read, today)

    @classmethod
    def of_warehouse(cls, store: Store, today: date) -> "Models":
        """The models of a warehouse: read where they are stored for `today`, else computed.

        Running totals count as stored only while they have seen the last merge of their source.
        """

        def source(name: str) -> DataFrame:
            table = store.table(f"raw_{name}")
            if not table.exists():
                raise NeedsDeliveries(f"No {name} have been loaded into {store.path}.")
            return table.read()

        def stored(name: str) -> DataFrame | None:
            table = store.table(name)
            if not table.exists():
                return (
                    store.journal(name).read() if store.journal(name).has(1) else None
                )
            recorded = table.properties()
            if name in TIME_TOTALS:
                summed = TIME_TOTALS[name].source
                if (
                    recorded["built_from"].get(summed)
                    != store.table(summed).version().number
                ):
                    return None
            built_for = recorded.get("built_for", str(today))
            if name in DATE_INDEPENDENT_MODELS or built_for == str(today):
                return table.read()
            if name == "fact_worklogs" and built_for > str(today):
                return table.read().filter(f"trx_date <= {day_literal(today)}")
            return None

        return cls(store.spark, source, today, stored, has_history=False)

    @classmethod
    def as_they_were(cls, spark: SparkSession, data_dir: str, day: date) -> "Models":
        """The models that a run on an earlier day built from what had been loaded by then."""
        if Folder(spark, data_dir).contains(RUN_LOG_TABLE):
            raise NeedsDeliveries(
                f"Only the deliveries can tell what had been loaded by {day}."
            )
        return cls(spark, DeliveryFolder(spark, data_dir, loaded_before=day).read, day)

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, run_days: Sequence[date]
    ) -> list["Models"]:
        """The models of a series of runs. The last sees all deliveries."""
        *earlier_days, today = run_days
        earlier = [cls.as_they_were(spark, data_dir, day) for day in earlier_days]
        return [*earlier, cls.over(spark, data_dir, today)]

    @classmethod
    def names(cls) -> list[str]:
        """The names of all models, each after those that it is built from."""
        return [
            name for name, value in vars(Models).items() if isinstance(value, property)
        ]

    def stored(self, name: str) -> DataFrame | None:
        """The rows of a model that exists as a table, else None."""
        rows = self._stored(name)
        return None if rows is None else stored_to_model(name, rows, self.today)

    def to_store(self, name: str) -> DataFrame:
        """The rows of a model's table. For the worklog fact, this first looks for hot keys."""
        match name:
            case "issue_hierarchy":
                return issues.build_issue_hierarchy(self.work_issues)
            case "dim_issues":
                described = self.issues_with_epic
                return dimensions.build_stored_issue_dimension(
                    described, self.cost_classes, self.today
                )
            case "fact_worklogs":
                return self.whole_fact()
            case "fact_project_budget":
                return facts.build_budget_fact(self.raw_issues, self.stage_projects)
        if totals := TIME_TOTALS.get(name):
            return totals.of(getattr(self, totals.source))
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Models":
        """The models that follow if the given rows stand in for some of these."""

        def stored(name: str) -> DataFrame | None:
            return tables[name] if name in tables else self._stored(name)

        return Models(self.spark, self.source, self.today, stored, self._has_history)

    def history(self, name: str) -> DataFrame:
        """Every delivery of a source, including those that later ones have superseded."""
        if not self._has_history:
            raise NeedsDeliveries(
                f"This needs every delivery of {name}; a warehouse keeps only the latest."
            )
        return self.source(name)

    # Raw layer

    @model
    def raw_projects(self):
        return current("projects", self.source("projects"))

    @model
    def raw_accounts(self):
        return current("accounts", self.source("accounts"))

    @model
    def raw_issues(self):
        return current("issues", self.source("issues"))

    @model
    def raw_worklogs(self):
        return current("worklogs", self.source("worklogs"))

    @model
    def raw_list_items(self):
        return current("list_items", self.source("list_items"))

    @model
    def raw_issue_links(self):
        return bridges.link_entries(self.raw_issues)

    @model
    def raw_issue_subtasks(self):
        return bridges.subtask_entries(self.raw_issues)

    @model
    def raw_staff_forms(self):
        return parse_staff_forms(self.source("hr_records"))

    # Staging layer

    @model
    def issue_types(self):
        return self.source("issue_types")

    @model
    def calc_periods(self):
        return self.source("calc_periods")

    @model
    def project_inventory(self):
        return lists.parse_typed_list(self.raw_list_items, "project_inventory")

    @model
    def project_risks(self):
        return lists.parse_typed_list(self.raw_list_items, "project_risks")

    @model
    def project_registry(self):
        return lists.parse_typed_list(self.raw_list_items, "project_registry")

    @model
    def team_map(self):
        return lists.parse_typed_list(self.raw_list_items, "team_map")

    @model
    def rejected_list_items(self):
        return lists.get_rejected_items(self.raw_list_items)

    @model
    def upload_budget_lines(self):
        requests = self.stored("upload_requests")
        if requests is None:
            requests = versions.with_file_metadata(self.source("uploads"))
        return budgets.budget_lines(requests, versions.build_version_registry(requests))

    @model
    def accounting_periods(self):
        return lists.accounting_periods(self.source("calc_periods"))

    @model
    def cost_classes(self):
        return lists.cost_classes(self.source("issue_types"))

    @model
    def stage_projects(self):
        return projects.pivot_project_attributes(self.raw_projects)

    @model
    def stage_project_properties(self):
        return projects.explode_project_properties(self.raw_projects)

    @model
    def stage_users(self):
        return people.join_staff_records(self.raw_accounts, self.source("hr_records"))

    @model
    def work_issues(self):
        return issues.work_issues(self.raw_issues)

    @model
    def stage_issues(self):
        return issues.extract_issue_texts(self.work_issues)

    @model
    def stage_custom_fields(self):
        return custom_fields.explode_custom_fields(self.raw_issues)

    @model
    def issue_hierarchy(self):
        return self._unstored("issue_hierarchy")

    @model
    def issues_with_epic(self):
        if self.stored("issue_hierarchy") is not None:
            return attach(
                self.work_issues, self.issue_hierarchy, "issue_id", ["epic_id"]
            )
        return issues.with_epic(self.work_issues)

    # Core layer

    @model
    def dim_calc_period(self):
        periods = lists.accounting_periods(
            self.source("calc_periods"), "title AS period_name"
        )
        return calendar.build_period_dimension(periods, self.today)

    @model
    def dim_calendar(self):
        return calendar.build_calendar_dimension(
            self.accounting_periods, self.source("holidays"), self.today
        )

    @model
    def dim_hr(self):
        return dimensions.build_staff_dimension(self.source("hr_records"))

    @model
    def time_by_author(self):
        return self.to_store("time_by_author")

    @model
    def time_by_issue(self):
        return self.to_store("time_by_issue")

    @model
    def dim_users(self):
        logged = self._logged("time_by_author")
        return dimensions.build_user_dimension(
            self.stage_users, self.work_issues, logged
        )

    @model
    def dim_projects(self):
        logged = self._logged("time_by_issue")
        return dimensions.build_project_dimension(
            self.stage_projects, self.work_issues, logged
        )

    @model
    def project_states(self):
        return attach(
            self.stage_projects, self.dim_projects, "project_id", ["total_issues"]
        )

    @model
    def dim_issues(self):
        return self._unstored("dim_issues")

    @model
    def fact_worklogs(self):
        return stored_to_model("fact_worklogs", self.described_worklogs(), self.today)

    @model
    def time_by_month(self):
        return self.to_store("time_by_month")

    @model
    def worklog_details(self):
        worklogs = self.worklogs(*facts.DETAIL_CONTEXT_COLUMNS)
        return facts.worklog_details(worklogs, self.work_issues, self.issue_hierarchy)

    @model
    def fact_issues(self):
        logged = self._logged("time_by_issue")
        return facts.build_issue_fact(
            self.issues_with_epic, self.stage_projects, logged
        )

    @model
    def fact_project_budget(self):
        return self._unstored("fact_project_budget")

    @model
    def map_issue_links(self):
        return bridges.link_bridge(self.raw_issue_links, self.work_issues)

    @model
    def map_issue_subtasks(self):
        return bridges.subtask_bridge(self.raw_issue_subtasks, self.work_issues)

    @model
    def effort_adjustments(self):
        return sheet_facts.adjustment_fact(self.source("month_sheets"))

    @model
    def capex_ratios(self):
        return sheet_facts.capex_ratio_months(self.source("month_sheets")).filter(
            "has_ratio"
        )

    @model
    def operation_effort_variance(self):
        return sheet_facts.operation_effort_fact(self.source("month_sheets"))

    # Mart layer

    @model
    def missing_effort(self):
        logged = timesheets.aggregate_logged_days(self.worklogs(since=ACCOUNTING_START))
        staff = self._with_context(
            timesheets.get_employees(logged), timesheets.EMPLOYEE_CONTEXT
        )
        holidays = self.source("holidays")
        return timesheets.find_shortfall_days(
            staff, logged, holidays, ACCOUNTING_START, self.today
        )

    @model
    def timesheet_summary(self):
        short_days = self.stored("missing_effort") or materialize(self.missing_effort)
        return timesheet_summary.summarize_shortfalls(short_days)

    @model
    def ratio_effort_base(self):
        booked = self._year_of(ratio_method.YEAR, *ratio_method.WORKLOG_CONTEXT)
        return ratio_method.build_effort_base(
            booked, self.stage_projects, self.accounting_periods
        )

    @model
    def ratio_pool_shares(self):
        return ratio_method.allocate_shares(materialize(self.ratio_effort_base))

    @model
    def distributed_efforts_2025(self):
        return ratio_method.distribute_effort(self.ratio_pool_shares)

    @model
    def distributed_efforts_2026(self):
        ledger = self.effort_ledger(*pool_method.SPLIT_GRAIN)
        return pool_method.distribute_effort(ledger, self.effort_adjustments)

    @model
    def distributed_efforts_all(self):
        return finance.union_method_marts(
            *self._together("distributed_efforts_2025", "distributed_efforts_2026")
        )

    @model
    def financial_dashboard_2025(self):
        return finance.build_ratio_method_finance(
            self.distributed_efforts_2025, self.effort_adjustments, self.capex_ratios
        )

    @model
    def finance_2025(self):
        return self._finance_year(self.financial_dashboard_2025, ratio_method.YEAR)

    @model
    def finance_2026(self):
        reported = finance.build_pool_method_finance(self.distributed_efforts_2026)
        return self._finance_year(reported, pool_method.YEAR)

    @model
    def financial_dashboard_all(self):
        return union_by_name(self._together("finance_2025", "finance_2026"))

    # Parts of models

    def described_worklogs(
        self, hot: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """The worklog fact with all that it stores, optionally joining `hot` keys apart."""
        rows = self._stored("fact_worklogs")
        if rows is None:
            dated = self._dated_worklogs(since=None)
            rows = facts.with_context(
                dated, partial(getattr, self), facts.CONTEXT_COLUMNS, hot
            )
        return rows.selectExpr(*facts.WORKLOG_COLUMNS, *_EXTRA_COLUMNS["fact_worklogs"])

    def whole_fact(
        self, gather: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """`described_worklogs` for a job that writes them all. It measures their inputs first."""
        if self._stored("fact_worklogs") is not None:
            return self.described_worklogs()
        find_hot = partial(hot_keys, self.source("worklogs"))
        dated = self._dated_worklogs(since=None)
        model = partial(getattr, self)
        return _select_fact_columns(
            facts.with_full_context(dated, model, find_hot, gather)
        )

    def worklogs(self, *context: str, since: date | None = None) -> DataFrame:
        """The worklog fact with only the looked-up columns `context`, optionally from a day on."""
        fact = self._stored("fact_worklogs")
        if fact is None:
            return self._with_context(self._dated_worklogs(since), context)
        return _filter_since(fact, since).drop(
            *set(facts.CONTEXT_COLUMNS) - set(context)
        )

    def bookings(
        self, *context: str, per: Sequence[str] = (), since: date | None = None
    ) -> DataFrame:
        """Like `worklogs`, for results that only add them up by period, `context` and `per`."""
        if "worklog_id" in per or self._stored("fact_worklogs") is not None:
            return facts.to_bookings(self.worklogs(*context, since=since))
        summed = facts.bookings(self._dated_worklogs(since), context, per)
        return self._with_context(summed, context)

    def effort_ledger(
        self, *context: str, per: Sequence[str] = (), year: int = pool_method.YEAR
    ) -> DataFrame:
        """The pool method's ledger of a year, detailed by further columns of the worklog fact."""
        booked = self._year_of(year, *pool_method.WORKLOG_CONTEXT, *context, per=per)
        return pool_method.effort_ledger(booked, self.stage_projects, [*context, *per])

    def snapshot_run(self) -> snapshots.SnapshotRun:
        """The periods that a snapshot taken on this day covers and locks."""
        return snapshots.SnapshotRun.on(self.today, self.accounting_periods)

    def _unstored(self, name: str) -> DataFrame:
        return stored_to_model(name, self.to_store(name), self.today)

    def _logged(self, totals: str) -> DataFrame:
        """The named running totals if they are stored, and else the worklogs that they sum."""
        return self.stored(totals) or self.raw_worklogs

    def _together(self, *names: str) -> list[DataFrame]:
        """Independent models that each store intermediate rows, built side by side."""
        return map_concurrently(self.spark, partial(getattr, self), names)

    def _dated_worklogs(self, since: date | None) -> DataFrame:
        """The worklogs that count. A recent first day spares most deliveries from being read."""
        if since is None or self.stored("raw_worklogs") is not None:
            worklogs = self.raw_worklogs
        else:
            tomorrow = self.today + timedelta(days=1)
            in_range = (
                f"started >= {day_start(since)} AND started < {day_start(tomorrow)}"
            )
            worklogs = current(
                "worklogs", filter_since_first_match(self.source("worklogs"), in_range)
            )
        return _filter_since(facts.prepare_worklogs(worklogs, self.today), since)

    def _with_context(self, rows: DataFrame, context: Sequence[str]) -> DataFrame:
        return facts.with_context(rows, partial(getattr, self), context)

    def _year_of(self, year: int, *context: str, per: Sequence[str] = ()) -> DataFrame:
        is_summed = set(facts.BOOKING_KEYS).issuperset([*context, *per])
        if monthly := is_summed and self.stored("time_by_month"):
            return monthly.filter(f"period BETWEEN '{year}-01' AND '{year}-12'")
        booked = self.bookings(*context, per=per, since=date(year, 1, 1))
        return booked.filter(f"period <= '{year}-12'")

    def _finance_year(self, reported: DataFrame, year: int) -> DataFrame:
        return finance.build_annual_finance_report(
            reported, self.operation_effort_variance, self.stage_projects, year
        )


def _select_fact_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*facts.WORKLOG_COLUMNS, *_EXTRA_COLUMNS["fact_worklogs"])


def _filter_since(worklogs: DataFrame, since: date | None) -> DataFrame:
    if since is None:
        return worklogs
    # The condition on the period lets a stored fact skip whole partitions.
    return worklogs.filter(
        f"trx_date >= {day_literal(since)} AND period >= '{period_code(since)}'"
    )
