"""Incremental load of new files, with a ledger of daily load counts.

A raw table keeps only the latest delivery of a record, so each intake also journals the id, load
time and hash of its deliveries. It then computes counts over the history of the affected records,
with and without the new deliveries, and journals the delta. The ledger is the sum of those deltas,
so it does not depend on arrival order or on how the loads are split into files and runs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from effortbook.functions.dates import utc_day
from effortbook.functions.numbers import total, totals
from effortbook.functions.sql import literal, aliased_columns
from effortbook.loads.intake import begin_intake, intakes_done
from effortbook.loads.raw import raw_table, replace_with_current
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import semi_join
from effortbook.sources.deliveries import RECORD_ID_COLUMNS, DeliveryFeed, current
from effortbook.sources.flatten import flatten
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Store
from effortbook.threads import map_concurrently

LEDGER_TABLE = "load_ledger"

_JOB_NAME = "ledger"
_COUNT_COLUMNS = ("delivered", "inserted", "changed", "unchanged")
_COUNTS_SCHEMA = ", ".join(
    ["load_date date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)

# Two rows serialize to the same JSON only if all values match, including nulls and microseconds.
_LOSSLESS_JSON_OPTIONS = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
                     'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


def load_new_files(store: Store, feed: DeliveryFeed) -> DataFrame:
    """Merge files added since the last call into the raw tables and return the ledger.

    For each table and `load_date`, the ledger splits the `delivered` row count into duplicates
    (`copies`) and rows `inserted`, `changed` or `unchanged` relative to the record's previous
    delivery. `stored_rows` is the raw table's row count after that load. Nothing is written if
    there are no new files.
    """
    intake_counts = map_concurrently(
        store.spark, partial(_ingest_table, store, feed), RECORD_ID_COLUMNS
    )
    ledger = store.table(LEDGER_TABLE)
    intakes = dict(zip(RECORD_ID_COLUMNS, intake_counts))
    if ledger.properties().get("intakes") != intakes:
        ledger.replace(_build_ledger(store, intakes), intakes=intakes)
    return ledger.read()


def _ingest_table(store: Store, feed: DeliveryFeed, name: str) -> int:
    """Load one table and return its intake count. The merge runs last and commits the intake."""
    table = raw_table(store, name)
    key = RECORD_ID_COLUMNS[name]
    if intake := begin_intake(table, feed, name, _JOB_NAME):
        delivery_journal = store.journal(f"raw_{name}_deliveries")
        with Scratch(store.spark, COMPRESSION) as scratch:
            payloads, id_bounds = scratch.materialize_observing(
                intake.arrival.payloads, least=f"min({key})", greatest=f"max({key})"
            )
            new = delivery_journal.write(intake.number, _hash_payloads(payloads, key))
            history = delivery_journal.read(range(1, intake.number), new.schema)
            history = semi_join(
                history.filter(col(key).between(*id_bounds.values())), new, key
            )
            store.journal(f"raw_{name}_tallies").write(
                intake.number, _compute_count_deltas(history, new, key)
            )
            rows = flatten(name, payloads)
            if table.exists():
                upsert(
                    table,
                    current(name, rows),
                    [key],
                    newer_by="loaded_at",
                    **intake.progress,
                )
            else:
                replace_with_current(table, name, rows, **intake.progress)
    return intakes_done(table, _JOB_NAME)


def _hash_payloads(payloads: DataFrame, key: str) -> DataFrame:
    hashed_columns = ", ".join(
        column for column in payloads.columns if column != "loaded_at"
    )
    digest = (
        f"unhex(sha2(to_json(struct({hashed_columns}), {_LOSSLESS_JSON_OPTIONS}), 256))"
    )
    return payloads.select(
        key, "loaded_at", *aliased_columns(digest=digest, times="1L")
    )


def _compute_count_deltas(history: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Compute daily count deltas for new deliveries. Late arrivals can reclassify existing ones."""
    signed_deliveries = union_by_name(
        [
            history.selectExpr("*", "explode(array(-1L, 1L)) AS sign"),
            new.selectExpr("*", "1L AS sign"),
        ]
    )
    window = f"OVER (PARTITION BY {key}, sign ORDER BY loaded_at)"
    with_previous = signed_deliveries.selectExpr(
        "*",
        f"lag(digest) {window} AS previous",
        f"lag(loaded_at) {window} = loaded_at AS is_copy",
    )
    return with_previous.groupBy(*aliased_columns(load_date=utc_day("loaded_at"))).agg(
        *aliased_columns(
            delivered=total("sign * times"),
            inserted=total("sign", where="previous IS NULL"),
            changed=total("sign", where="NOT is_copy AND digest != previous"),
            unchanged=total("sign", where="NOT is_copy AND digest = previous"),
        )
    )


def _build_ledger(store: Store, intakes: dict[str, int]) -> DataFrame:
    count_deltas = union_by_name(
        store.journal(f"raw_{name}_tallies")
        .read(range(1, last_intake + 1), _COUNTS_SCHEMA)
        .select(*aliased_columns(table_name=literal(name)), "*")
        for name, last_intake in intakes.items()
    )
    # After this aggregation there is only one row per table and day.
    daily_counts = count_deltas.groupBy("table_name", "load_date").agg(
        *aliased_columns(**totals(*_COUNT_COLUMNS))
    )
    return daily_counts.selectExpr(
        "table_name",
        "load_date",
        "delivered",
        "delivered - inserted - changed - unchanged AS copies",
        "inserted",
        "changed",
        "unchanged",
        "sum(inserted) OVER (PARTITION BY table_name ORDER BY load_date) AS stored_rows",
    )
