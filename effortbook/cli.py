"""The command line, with one command per job of the warehouse."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame

from effortbook.catalog import QUERIES
from effortbook.core import sheet_facts
from effortbook.loads import backfill, ledger, lists, raw, repairs
from effortbook.monitoring import health, stuck_runs
from effortbook.plans import closing, healing, warehouse
from effortbook.plans.models import Models
from effortbook.quality import key_tests, reference_tests, validation
from effortbook.quality.suite import CheckSuite
from effortbook.reports import exports, questions, restatements, statements
from effortbook.reports.filters import SELECT_ALL, Selection
from effortbook.session import get_session, get_local_session
from effortbook.settings import HISTORY_START
from effortbook.sources.deliveries import DeliveryFolder, NeedsDeliveries, current
from effortbook.sources.landing import LandingZone
from effortbook.sources.sheets import read_sheet
from effortbook.storage.folders import Folder
from effortbook.storage.tables import Store
from effortbook.streaming import daily_effort, timesheet_alerts, worklogs
from effortbook.uploads.archive import UploadArchive

_MAX_DISPLAY_ROWS = 100

# The filter options of the reload commands, each with its column and type.
_RELOAD_FILTERS = {
    "issues": {
        "--key": ("issue_key", str),
        "--id": ("issue_id", int),
        "--type": ("issue_type", str),
        "--project": ("project_key", str),
    },
    "worklogs": {"--key": ("issue_key", str), "--author": ("author_id", str)},
}

_SHEET_LOADERS = {
    "adjustment": sheet_facts.load_adjustments,
    "capex_ratio": sheet_facts.load_capex_ratios,
    "operation": sheet_facts.load_operation_efforts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Runs one command. The exit status is 1 if it found the data at fault, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("effortbook").setLevel(logging.INFO)
    spark = get_local_session(args.local) if args.local else get_session()
    try:
        found_faults = args.run(Store(spark, args.warehouse), args)
    except (questions.RefusedQuestion, NeedsDeliveries, ArgumentTypeError) as refusal:
        parser.error(str(refusal))
    return 1 if found_faults else 0


def initial_load(store: Store, args: Namespace) -> None:
    """Replace the raw tables with all deliveries and build every layer."""
    warehouse.initial_load(store, _create_source(store, args), args.today)
    _show_and_check(warehouse.count_table_rows(store))


def daily_refresh(store: Store, args: Namespace) -> None:
    """Merge new deliveries and refresh every layer and the snapshots."""
    warehouse.daily_refresh(store, _create_source(store, args), args.today)


def quick_refresh(store: Store, args: Namespace) -> None:
    """Merge new deliveries and refresh only the main dimensions and the worklog fact."""
    warehouse.quick_refresh(store, _create_source(store, args), args.today)


def merge_models(store: Store, args: Namespace) -> None:
    """Merge new deliveries into only the issue dimension and the worklog fact."""
    warehouse.merge_models(store, _create_source(store, args), args.today)


def list_refresh(store: Store, args: Namespace) -> None:
    """Merge the hand-kept lists, replace the finance sheets and publish both as models."""
    warehouse.list_refresh(store, _create_source(store, args), args.today)


def load_new_files(store: Store, args: Namespace) -> None:
    """Merge the files that are new since the last call into the raw tables, and keep the ledger."""
    _show_and_check(
        ledger.load_new_files(store, _create_source(store, args)).orderBy(
            "load_date", ascending=False
        )
    )


def publish(store: Store, args: Namespace) -> None:
    """Name the tables in the catalog and in catalog.sql, and store the data dictionary."""
    _show_and_check(warehouse.publish(store, args.prefix))


def check_keys(store: Store, args: Namespace) -> bool:
    """Run every declared key test on the stored models. One that cannot run counts as a fault."""
    return _show_and_check(key_tests.check_stored_keys(store), fault="status != 'PASS'")


def check_references(store: Store, args: Namespace) -> bool:
    """Test that facts and bridges refer only to rows that the dimensions have."""
    return _show_and_check(
        reference_tests.check_stored_foreign_keys(store), fault="status != 'PASS'"
    )


def statement(store: Store, args: Namespace) -> None:
    """Write the whole time record of some issues and authors as CSV files; print their folder."""
    fact = Models.of_warehouse(store, args.today).fact_worklogs
    rows = statements.build_worklog_statements(fact, args.issue, args.author)
    print(exports.export_csv(rows, f"{store.path}/reports", "statement"))


def restated_effort(store: Store, args: Namespace) -> None:
    """Write how and why the runs changed each month's effort as CSV files; print their folder."""
    periods = Models.of_warehouse(store, args.today).accounting_periods
    rows = restatements.restatements(warehouse.read_worklog_change_log(store), periods)
    if args.locked_only:
        rows = rows.filter("was_locked")
    print(exports.export_csv(rows, f"{store.path}/reports", "restated_effort"))


def timesheet_cards(store: Store, args: Namespace) -> None:
    """Show the timesheet figures of a range of days and some or all teams."""
    days = Selection(args.since, args.until)
    _show_and_check(
        QUERIES["timesheet_cards"](store.spark, store.path, args.today, days, args.team)
    )


def heal(store: Store, args: Namespace) -> None:
    """Fetch missing issues, fill in worklog keys, refresh the models and show what that gained."""
    _show_and_check(
        healing.heal(
            store,
            current("issues", _create_source(store, args).read("issues")),
            args.today,
        )
    )


def obsolete_folders(store: Store, args: Namespace) -> None:
    """Print the folders of superseded writes, which may be cleared while no job is running."""
    for table in map(store.table, Folder(store.spark, store.path).names()):
        if table.exists():
            for folder in table.obsolete_folders():
                print(folder)


def rebuild(store: Store, args: Namespace) -> bool:
    """Rebuild the core and mart tables from the raw tables and test their keys."""
    warehouse.rebuild(store, args.today)
    return _show_and_check(
        store.table(warehouse.KEY_TEST_RESULTS_TABLE).read(), fault="status = 'FAIL'"
    )


def close_months(store: Store, args: Namespace) -> None:
    """Snapshot worklogs and projects, and allocate effort from the snapshots."""
    closing.close_months(store, Models.of_warehouse(store, args.today))


def backfill_worklogs(store: Store, args: Namespace) -> None:
    """Replace the raw worklogs slice by slice, or resume a backfill that was stopped."""
    table = raw.raw_table(store, "worklogs")
    slicing = backfill.Slicing(args.since, args.today)
    backfill.backfill(
        table,
        _create_source(store, args).read("worklogs"),
        slicing,
        args.slices_per_commit,
    )
    store.save("backfill_manifest", backfill.build_manifest(table.read(), slicing))


def merge_issues(store: Store, args: Namespace) -> None:
    """Merge recently updated issues from new batches into the raw tables."""
    raw.merge_pending_batches(
        store, _create_source(store, args), "issues", args.today, args.lookback_days
    )


def merge_worklogs(store: Store, args: Namespace) -> None:
    """Merge recently updated worklogs from new batches into the raw table."""
    raw.merge_pending_batches(
        store, _create_source(store, args), "worklogs", args.today, args.lookback_days
    )


def reload_issues(store: Store, args: Namespace) -> None:
    """Merge chosen issues into the raw table again."""
    _reload("issues", store, args)


def reload_worklogs(store: Store, args: Namespace) -> None:
    """Merge chosen worklogs into the raw table again."""
    _reload("worklogs", store, args)


def fetch_missing_issues(store: Store, args: Namespace) -> None:
    """Fetch the issues that are mentioned but missing from the raw tables."""
    delivered = Models(store.spark, _create_source(store, args).read, args.today)
    outcomes = repairs.fetch_into_warehouse(
        store, delivered.raw_worklogs, delivered.raw_issues
    )
    _show_and_check(outcomes.groupBy("outcome").count())


def repair_worklog_keys(store: Store, args: Namespace) -> None:
    """Fill in the issue key on raw worklogs that lack one."""
    issues = raw.raw_table(store, "issues").read()
    outcomes = repairs.fill_worklog_keys(raw.raw_table(store, "worklogs"), issues)
    _show_and_check(outcomes.groupBy("outcome").count())


def load_lists(store: Store, args: Namespace) -> None:
    """Merge the hand-kept lists into one raw table each."""
    lists.load_lists(
        store, current("list_items", _create_source(store, args).read("list_items"))
    )


def load_sheet(store: Store, args: Namespace) -> None:
    """Replace a finance sheet, raw lines and monthly fact, with the content of a CSV file."""
    raw.replace_sheet_lines(
        store, args.sheet, read_sheet(store.spark, args.csv, args.sheet)
    )
    _SHEET_LOADERS[args.sheet](store, args.csv)


def load_uploads(store: Store, args: Namespace) -> None:
    """Apply new upload and roll-back requests to the dataset registry."""
    UploadArchive(store).submit(_create_source(store, args).read("uploads"))


def check(store: Store, args: Namespace) -> bool:
    """Reconcile the deliveries with each other and with the stored worklog fact."""
    delivered = Models(store.spark, _create_source(store, args).read, args.today)
    suite = CheckSuite(delivered, booked=Models.of_warehouse(store, args.today))
    return _show_and_check(suite.run(store), fault="severity = 'Critical'")


def validate(store: Store, args: Namespace) -> bool:
    """Give a verdict on the links between the raw tables."""
    report = validation.validate(store, Models.of_warehouse(store, args.today))
    return _show_and_check(report, fault="verdict = 'FAIL'")


def job_health(store: Store, args: Namespace) -> None:
    """Write the health report of the scheduled jobs."""
    health.write_health_report(
        store, _create_source(store, args).read("job_runs"), args.today
    )
    _show_and_check(store.table(health.SUMMARY_TABLE).read())


def monitor_runs(store: Store, args: Namespace) -> None:
    """Record alerts on the runs that became stuck since the last call."""
    alerts = store.journal(stuck_runs.ALERTS_TABLE)
    stuck_runs.monitor_stuck_runs(
        alerts, _create_source(store, args).read("job_runs"), args.now
    )


def stream(store: Store, args: Namespace) -> None:
    """Process landed worklogs as a stream."""
    deliveries = LandingZone(store.spark, args.landing).stream("worklogs")
    if args.job == "alerts":
        holidays = raw.raw_table(store, "holidays").read
        first, query = timesheet_alerts.start_timesheet_alert_streams(
            deliveries, store, holidays, args.every
        )
        while not query.awaitTermination(timeout=10):
            if first.exception():
                raise first.exception()
    elif args.job == "quarantine":
        query = worklogs.quarantine_late_worklogs(
            deliveries,
            store,
            lambda: Models.of_warehouse(store, args.today).accounting_periods,
            args.every,
        )
    elif args.job == "daily-effort":
        query = daily_effort.track_daily_effort(deliveries, store, args.every)
    elif args.job == "change-feed":
        query = worklogs.publish_change_feed(deliveries, store, args.every)
    else:
        query = worklogs.upsert_worklogs(deliveries, store, args.every)
    query.awaitTermination()


def ask(store: Store, args: Namespace) -> None:
    """Answer a read-only SQL question over the models."""
    answer = questions.run_adhoc_query(
        Models.of_warehouse(store, args.today), args.sql, args.max_rows
    )
    answer.rows.show(args.max_rows, truncate=False)
    if answer.is_cut:
        print(f"The answer has more than {args.max_rows} rows; see --max-rows.")


def report(store: Store, args: Namespace) -> None:
    """Write the result of a query as CSV files and print their folder."""
    query = QUERIES[args.query]
    accepted = signature(query).parameters
    offered = {"today": args.today}
    selection = Selection(args.since, args.until, dict(args.where))
    if selection != SELECT_ALL:
        if not accepted.keys() & {"selection", "selections"}:
            raise ArgumentTypeError(f"{args.query} takes no filters.")
        offered |= {"selection": selection, "selections": {"selected": selection}}
    settings = {name: value for name, value in offered.items() if name in accepted}
    rows = query(store.spark, args.data or store.path, **settings)
    print(exports.export_csv(rows, f"{store.path}/reports", args.query))


def export(store: Store, args: Namespace) -> None:
    """Write a model as CSV files and print their folder."""
    rows = getattr(Models.of_warehouse(store, args.today), args.model)
    print(exports.export_csv(rows, f"{store.path}/exports", args.model))


def _reload(name: str, store: Store, args: Namespace) -> None:
    given = {
        column: getattr(args, column) for column, _ in _RELOAD_FILTERS[name].values()
    }
    matching = {column: values for column, values in given.items() if values}
    request = raw.ReloadRequest(args.since, args.before, matching)
    _show_and_check(
        raw.reload_records(
            store, name, _create_source(store, args).read(name), [request]
        )
    )


def _create_source(store: Store, args: Namespace) -> LandingZone | DeliveryFolder:
    if args.landing:
        return LandingZone(store.spark, args.landing)
    return DeliveryFolder(store.spark, args.data)


def _show_and_check(rows: DataFrame, fault: str = "false") -> bool:
    """Prints the first rows of a result and tells whether any row meets `fault`."""
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
    return not rows.filter(fault).isEmpty()


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="effortbook", description="Jobs of the portfolio warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(timezone.utc)

    def command(run: Callable, reads_deliveries: bool = False) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        options.add_argument(
            "--today",
            type=date.fromisoformat,
            default=now.date(),
            help="day to run for",
        )
        options.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        if reads_deliveries:
            source = options.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--landing", help="folder of JSON batches: <table>/<batch>/"
            )
            source.add_argument("--data", help="folder of deliveries: <table>.parquet")
        return options

    for run in (
        initial_load,
        daily_refresh,
        quick_refresh,
        merge_models,
        list_refresh,
        heal,
    ):
        command(run, reads_deliveries=True)
    for run in (
        rebuild,
        close_months,
        validate,
        check_keys,
        repair_worklog_keys,
        obsolete_folders,
    ):
        command(run)
    for run in (
        fetch_missing_issues,
        load_lists,
        load_uploads,
        check,
        job_health,
        load_new_files,
    ):
        command(run, reads_deliveries=True)
    command(check_references)
    command(publish).add_argument(
        "--prefix", default="", help="put before the names of the layers"
    )

    options = command(statement)
    options.add_argument("--issue", type=int, nargs="+", default=[], metavar="ID")
    options.add_argument("--author", nargs="+", default=[], metavar="ACCOUNT")

    options = command(restated_effort)
    options.add_argument(
        "--locked-only", action="store_true", help="months closed before the run"
    )

    options = command(timesheet_cards)
    options.add_argument("--since", type=date.fromisoformat, help="first day")
    options.add_argument("--until", type=date.fromisoformat, help="last day")
    options.add_argument("--team", nargs="+", default=[])

    options = command(merge_issues, reads_deliveries=True)
    options.add_argument("--lookback-days", type=int, default=raw.ISSUE_LOOKBACK_DAYS)

    options = command(merge_worklogs, reads_deliveries=True)
    options.add_argument("--lookback-days", type=int, default=raw.WORKLOG_LOOKBACK_DAYS)

    options = command(backfill_worklogs, reads_deliveries=True)
    options.add_argument("--since", type=date.fromisoformat, default=HISTORY_START)
    options.add_argument(
        "--slices-per-commit", type=int, default=backfill.SLICES_PER_COMMIT
    )

    for run, name in [(reload_issues, "issues"), (reload_worklogs, "worklogs")]:
        options = command(run, reads_deliveries=True)
        options.add_argument("--since", type=date.fromisoformat, help="first day")
        options.add_argument(
            "--before", type=date.fromisoformat, help="day after the last"
        )
        for flag, (column, kind) in _RELOAD_FILTERS[name].items():
            options.add_argument(flag, dest=column, type=kind, nargs="+")

    options = command(load_sheet)
    options.add_argument("sheet", choices=_SHEET_LOADERS)
    options.add_argument("csv", help="file or folder of files, with a header")

    options = command(monitor_runs, reads_deliveries=True)
    options.add_argument(
        "--now", type=_instant, default=now, help="instant of the last check"
    )

    options = command(stream)
    options.add_argument(
        "job", choices=["upsert", "quarantine", "daily-effort", "alerts", "change-feed"]
    )
    options.add_argument("--landing", required=True, help="folder of JSON batches")
    options.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    options = command(ask)
    options.add_argument("sql")
    options.add_argument("--max-rows", type=int, default=questions.MAX_RESULT_ROWS)

    options = command(report)
    options.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    options.add_argument(
        "--data", help="folder of deliveries to read instead of the warehouse"
    )
    options.add_argument("--since", type=date.fromisoformat, help="first day")
    options.add_argument("--until", type=date.fromisoformat, help="last day")
    options.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "VALUE"),
        help="required value, such as of period, project_key, team, author_name or issue_type",
    )

    command(export).add_argument("model", choices=Models.names(), metavar="model")
    return parser
