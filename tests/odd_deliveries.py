"""Builders for small source delivery tables. Names, chat turns and malformed JSON are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from effortbook.sources.flatten import flatten
from effortbook.sources.schemas import MONTHS, SCHEMAS, SHEET_MEASURE_COLUMNS

PROJECT_KEYS = [
    "DESK",
    "ESC",
    "OPS",
    "OPS",
    "INF",
    "SEC",
    "APP",
    "AA",
    "AA",
    "BB",
    "CC",
    "DD",
    None,
]
ISSUE_KEYS = [
    *(f"{key}-{n}" for key in ("ADM", "OPS", "AA") for n in range(1, 30)),
    "LOOSE",
]
ISSUE_TYPES = [
    "Story",
    "story",
    "Task",
    "Bug",
    "Epic",
    "EPIK",
    "Budget",
    "Day Off",
    "User Support",
    "Operation & L1 Support",
    "Second Level Support (L2)",
    "Çalışan",
]
NAMES = ["Ada", "Ada ", "ada", 'Bo, "B"', "Çağ\r\nLine", "", "Eski kullanıcı"]
EMAILS = [
    "ada@example.com",
    "ADA@example.com",
    "bo@example.com",
    "cag@example.com",
    "",
    " ",
]
STATUSES = [
    {"name": "Open", "category": "To Do"},
    {"name": "Review", "category": "In Progress"},
    {"name": "Done", "category": "Done"},
    {"name": None, "category": "To Do"},
    {"name": "Odd", "category": None},
]

# Dates on or adjacent to the cutoffs used by the jobs.
BOUNDARY_DATES = [
    "2023-12-31",
    "2024-01-01",
    "2025-01-01",
    "2025-06-30",
    "2025-07-01",
    "2025-08-01",
    "2026-01-01",
    "2026-03-01",
    "2026-04-07",
    "2026-05-01",
    "2026-05-04",
    "2026-05-20",
    "2026-05-31",
    "2026-06-01",
    "2026-06-23",
    "2026-06-29",
    "2026-06-30",
    "2026-07-01",
]


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_delivery_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared source schema; omitted columns are null."""
    ddl = (
        SCHEMAS[table_name]
        .replace("array<string>", "string[]")
        .replace("array<struct<", "struct(")
    )
    ddl = ddl.replace(">>", ")[]").replace("<", "(").replace(">", ")")
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.execute(
            f"CREATE TABLE declared ({ddl.replace('timestamp', 'timestamptz')})"
        )
        return pa.Table.from_pylist(
            rows, connection.table("declared").to_arrow_table().schema
        )


def payloads(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the table's nested source schema."""
    return spark.createDataFrame(make_delivery_table(table_name, rows))


def make_deliveries_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Build a flattened DataFrame from nested source rows."""
    return flatten(table_name, payloads(spark, table_name, rows))


def make_worklog(
    worklog_id: int, loaded: str, started: str | None = None, seconds=3600, **overrides
) -> dict:
    """Build a source row for one version of a worklog."""
    return {
        "worklog_id": worklog_id,
        "loaded_at": parse_utc_timestamp(loaded),
        "started": parse_utc_timestamp(started or loaded),
        "created": parse_utc_timestamp(started or loaded),
        "updated": parse_utc_timestamp(loaded),
        "time_spent_seconds": seconds,
        **overrides,
    }


def issue(issue_id: int, loaded: str = "2026-01-10", **overrides) -> dict:
    """Build a source row for one version of an issue."""
    timestamps = dict.fromkeys(
        ["loaded_at", "created", "updated"], parse_utc_timestamp(loaded)
    )
    return {
        "issue_id": issue_id,
        "issue_key": f"AA-{issue_id}",
        "issue_type": "Task",
        **timestamps,
        **overrides,
    }


def write_deliveries(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every source table to `folder` as Parquet; tables with no rows given are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_delivery_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_deliveries(folder: Path, seed: int = 1) -> str:
    """Write random source tables with low-cardinality values, so that collisions are frequent."""
    generator = _EdgeCaseRowGenerator(seed)
    return write_deliveries(
        folder, **{name: getattr(generator, name)() for name in SCHEMAS}
    )


def _to_compact_json(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class _EdgeCaseRowGenerator(Random):
    """Random row generator with one method named after each source table."""

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def some(self, make_item, max_length: int):
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.randint(0, max_length))]
        )

    def time(self) -> datetime:
        if self.random() < 0.3:
            return parse_utc_timestamp(self.choice(BOUNDARY_DATES)) - timedelta(
                microseconds=self.randint(0, 1)
            )
        return parse_utc_timestamp("2026-07-05") - timedelta(
            hours=int(self.expovariate(1 / 5000))
        )

    def person(self):
        return self.maybe(
            {"account_id": self.pick("abcdez"), "display_name": self.pick(NAMES)}
        )

    def document(self, field_choices: dict):
        text = _to_compact_json(
            {
                key: self.choice(values)
                for key, values in field_choices.items()
                if self.random() < 0.8
            }
        )
        return self.pick([text] * 12 + [text[:-1], f"{text} x", "[1]", "", "null"])

    def delivered(self, id_column: str, ids, make_fields) -> list[dict]:
        rows = []
        for record_id in ids:
            for loaded_at in sorted({self.time() for _ in range(self.randint(1, 3))}):
                row = {
                    id_column: record_id,
                    "loaded_at": loaded_at,
                    **make_fields(record_id, loaded_at),
                }
                rows += [row] * self.choice([1, 1, 1, 3])
        self.shuffle(rows)
        return rows

    def worklogs(self):
        def make_fields(_, loaded_at):
            lag = timedelta(hours=self.choice([-30, 0, 5, 100, 719, 720, 721]))
            return {
                "issue_id": self.pick(range(0, 8400, 70)),
                "issue_key": self.pick([*ISSUE_KEYS, "", "", "GONE-1"]),
                "author": self.person(),
                "update_author": self.person(),
                "started": self.pick([self.time(), loaded_at - lag]),
                "time_spent_seconds": self.pick(
                    [0, 18, -18, 900, -3600, 3600, 14400, 28799, 28800, 10**6]
                ),
                "created": self.time(),
                "updated": self.choice(
                    [loaded_at - lag, parse_utc_timestamp("2026-05-25"), self.time()]
                ),
            }

        return self.delivered(
            "worklog_id", self.sample(range(-20, 1000), 900), make_fields
        )

    def issues(self):
        def make_link():
            key = self.choice(ISSUE_KEYS)
            endpoints = self.choice(
                [(key, None), (None, key), (key, "AA-1"), (None, None)]
            )
            link_type = self.pick(
                ["Blocks", "Blocks", "Blocks", "Relates", "Duplicate", "Bütçe", "Bütçe"]
            )
            return dict(
                zip(["link_type", "outward_key", "inward_key"], [link_type, *endpoints])
            )

        def make_fields(*_):
            paragraph = {
                "content": [
                    {"text": self.pick([" a ", 'q"\\', ""])},
                    {"text": self.choice(["ü", 7])},
                ]
            }
            content = [
                [paragraph],
                [paragraph, {}, paragraph, paragraph],
                ["loose", paragraph],
                [],
            ]
            return {
                "issue_key": self.choice(
                    ISSUE_KEYS + [f"NEW-{self.randrange(9)}"] * 15
                ),
                "project_id": self.pick(range(len(PROJECT_KEYS) + 1)),
                "project_key": self.pick(PROJECT_KEYS),
                "parent_key": self.pick(ISSUE_KEYS),
                "summary": self.pick(NAMES),
                "issue_type": self.pick(ISSUE_TYPES),
                "is_subtask": self.pick([False, False, True]),
                "priority": self.pick(["Highest", "High", "Low"]),
                "status": self.pick(STATUSES),
                "resolution": self.pick(["Fixed", None]),
                "assignee": self.person(),
                "reporter": self.person(),
                "creator": self.person(),
                "created": self.time(),
                "updated": self.time(),
                "resolved": self.maybe(self.time()),
                "due_date": self.maybe(self.time().date()),
                "estimate_seconds": self.pick([0, -5, 3600, 10**15]),
                "description": self.document({"content": content}),
                "labels": self.some(lambda: self.choice(["ui", " [x] ", '"', ""]), 3),
                "custom_fields": self.document(
                    {
                        "customfield_10000": ["{}", {"name": "hidden"}],
                        "customfield_10020": [
                            [],
                            [{"id": 1, "name": "S1"}, {"id": 2.25}, None],
                            ["x"],
                            " NULL ",
                        ],
                        "customfield_10037": [3, 2.5, "8", "?", None, -1, [5]],
                        "customfield_10100": [
                            {"content": self.choice(content)},
                            "plain",
                        ],
                        "customfield_10126": [
                            [{"accountId": "a"}, {"accountId": ""}],
                            {"name": "one"},
                        ],
                        "customfield_10129": [[{"id": "7", "value": "P"}], "[]"],
                        "customfield_10306": [
                            {"value": "R"},
                            {"id": "1"},
                            '{"value":"text"}',
                        ],
                        "customfield_9": [
                            {"name": None, "displayName": "D"},
                            {"k": [1, {}]},
                            True,
                            [1],
                        ],
                    }
                ),
                "links": self.some(make_link, 4),
                "subtasks": self.some(
                    lambda: {
                        "subtask_key": self.pick(ISSUE_KEYS),
                        "status_name": self.pick(["Done", "Open"]),
                    },
                    3,
                ),
                "budget": self.maybe(
                    {
                        "person_days": self.pick([0.0, 2.5, 40.0, float("nan")]),
                        "project_choice": self.pick(NAMES),
                        "budget_year": self.pick([2024, 2025, 2026]),
                    }
                ),
            }

        return self.delivered(
            "issue_id", [*range(0, 8000, 70), 8031, 8083, 10**6, 10**12], make_fields
        )

    def projects(self):
        recipient_flags = ["Yes", "Yes", "yes", "No", "Yes "]
        source_flags = ["Yes", "[]", "null", "", " NULL "]
        property_choices = {
            "pp-Tribe": ["North", "South", "N/A"],
            "Tribe": ["North", ""],
            "pp-hosting": ["HostingOwn", "HostingOwn", "HostingCustomer"],
            "pp-Open.Closed": ["open", "open", "closed", "Unknown"],
            "pp-IT_Domain": ["Data", " ", ' {"Label": "Core"}', '{"n":1}', "{cut"],
            "pp-itdomain": [" TRUE ", "Zed"],
            "pp-Customer": ["Acme", "Birch"],
            "PP-Product": ["ignored"],
            None: ["no key"],
            **{
                f"pp-{pool} Distribution Effort": recipient_flags
                for pool in ("L1", "ITOPS", "Application Management")
            },
            **{
                f"pp-Subject to {pool} Distribution": source_flags
                for pool in ("L1", "ITOPS", "App Management")
            },
        }

        def make_fields(project_id, _):
            keys = [*property_choices, *self.sample(list(property_choices), 3)]
            return {
                "project_key": PROJECT_KEYS[project_id],
                "project_name": self.pick(NAMES),
                "category": self.pick(
                    ["Customer", "Customer", "Product", "Maintenance & CRs", "Board"]
                ),
                "properties": self.maybe(
                    [
                        self.maybe(
                            {
                                "prop_key": key,
                                "prop_value": self.pick(property_choices[key]),
                            }
                        )
                        for key in keys
                    ]
                ),
            }

        return self.delivered("project_id", range(len(PROJECT_KEYS)), make_fields)

    def accounts(self):
        def make_fields(*_):
            return {
                "display_name": self.pick(NAMES),
                "email": self.pick(EMAILS),
                "active": self.pick([True, False]),
            }

        return self.delivered("account_id", "abcdefg", make_fields)

    def hr_records(self):
        form_values = [
            None,
            "",
            " x ",
            0,
            False,
            True,
            12,
            [],
            {"id": 1},
            {"value": None, "name": "n"},
        ]
        form_values += [
            {"displayName": "D", "accountId": "a"},
            [{"name": "n"}, None, "", 0, "s"],
        ]
        return [
            {
                "record_id": record_id,
                "created_at": parse_utc_timestamp(self.choice(BOUNDARY_DATES[:3])),
                "user_name": self.pick(NAMES),
                "name_surname": self.pick(NAMES),
                "email": self.pick(EMAILS),
                "hr_status": self.pick(
                    ["Active", "AKTIF", "Inactive", "ınaktif", "On leave"]
                ),
                "start_date": self.pick([date(2020, 1, 1), self.time().date()]),
                "exit_date": self.pick([None, date(2024, 5, 5), self.time().date()]),
                "team": self.pick(["Red", "Blue", "red", ""]),
                "upper_unit": self.pick(["Up", "Down"]),
                "sourcing": self.pick(["Inhouse", "Outsource", "outsource"]),
                "form_fields": self.document(
                    {"manager_director": form_values, "company_info": form_values}
                ),
            }
            for record_id in range(30)
        ]

    def month_sheets(self):
        amounts = [None, 0.0, 0.4, 10.0, 11.0, 12.0, 12.1, -3.0, float("nan")]
        return [
            {
                "row_id": row_id,
                "sheet": sheet,
                "sheet_year": self.pick([2024, 2025, 2025, 2026, 2026]),
                "project_id": self.pick(range(len(PROJECT_KEYS) + 1)),
                "project_name": self.pick(NAMES),
                **{
                    column_template.format(month=month): self.choice(amounts)
                    for column_template in SHEET_MEASURE_COLUMNS[sheet].values()
                    for month in MONTHS
                },
            }
            for row_id, sheet in enumerate(list(SHEET_MEASURE_COLUMNS) * 20)
        ]

    def list_items(self):
        def make_fields(_, loaded_at):
            people = [
                {"Email": "a@example.com"},
                {"Email": "", "Title": "T"},
                {"LookupValue": 4},
                {"x": 1},
            ]
            field_choices = {
                "Title": ["AA", "BB", None],
                "__etag": [1],
                "Progress": ["Late", 50],
                "Strategic": ["1", "0", 1, "yes", True],
                "Escalation": [2, "3", 2.0, 2.5, "high", 10**12],
                "RiskStatus": ["Open", "open"],
                "Team": ["Red", "Blue", None],
                "Owner": [*people, people, [], [[1], None]],
                "Old field" if loaded_at.year < 2026 else "New.`field`": ["x", None],
            }
            list_names = ["project_inventory"] * 3 + [
                "project_risks",
                "team_map",
                "project_registry",
                "../a b",
            ]
            return {
                "list_name": self.choice(list_names),
                "modified": loaded_at,
                "item_fields": self.document(field_choices),
            }

        return self.delivered("item_id", range(60), make_fields)

    def uploads(self):
        def make_sheet(is_json):
            if is_json:
                field_choices = {
                    "A b": [1.5, "nan"],
                    "a-B": [" x ", None],
                    "#": [{"k": [1]}, "{}", ""],
                }
                content = self.choice(
                    [
                        self.document(field_choices),
                        f"[{self.document(field_choices)},{{}}]",
                        "[]",
                    ]
                )
            else:
                csv_tokens = [
                    "a",
                    " B ",
                    ",",
                    ",",
                    ";",
                    "\n",
                    "\r\n",
                    '"',
                    '"q,""\n"',
                    "nan",
                    "ç",
                ]
                content = (
                    self.choice(["", "\ufeff\n"])
                    + "Id,;#;x,Né e,\n"
                    + "".join(self.choices(csv_tokens, k=14))
                )
            return {
                "sheet_name": self.pick(["Q1 (draft)", "!"]),
                "content": self.maybe(content),
            }

        file_names = ["a.csv", "b.v2.XLSX", "c.JSON", "c.json", "csv", "d."]
        return [
            {
                "upload_id": index * 9_000,
                "dataset": self.choice(
                    ["plan", "plan", "Plan", f"rare{self.randrange(9)}"]
                ),
                "uploaded_at": self.time(),
                "file_name": file_name,
                "csv_delimiter": self.pick([",", ",", ";", ";;", ""]),
                "activate": self.pick([True, False]),
                "restore_version": self.choice([None] * 8 + [0, 1, 2, 99]),
                "sheets": self.some(
                    lambda: make_sheet("json" in (file_name or "").lower()), 3
                ),
            }
            for index, file_name in enumerate(self.pick(file_names) for _ in range(120))
        ]

    def job_runs(self):
        def make_run(run_id):
            start = parse_utc_timestamp("2026-06-26") + timedelta(
                minutes=25 * run_id + self.choice([0, 0, 3.5])
            )
            return {
                "run_id": run_id,
                "job_name": self.choice(
                    ["often"] * 6 + ["sometimes", f"rare{run_id // 20}"]
                ),
                "job_kind": self.pick(["worklogs", "daily", "initial", "lists"]),
                "schedule": self.pick(
                    [
                        "@daily",
                        "@hourly",
                        "@weekly",
                        "0 0 * * *",
                        "10 * * * *",
                        "5 4 * * *",
                    ]
                ),
                "status": self.choice(
                    ["completed"] * 6 + ["COMPLETED", "FAILED", "Running", "cancelled"]
                ),
                "created_at": start,
                "started_at": self.maybe(start),
                "completed_at": self.maybe(
                    start
                    + timedelta(minutes=self.choice([-5, 0, 5, 10, 10, 20, 95, 1700]))
                ),
            }

        return [make_run(run_id) for run_id in range(232)]

    def issue_types(self):
        titles = [
            "STORY",
            "Story",
            "Task",
            "Bug ",
            "Epic",
            "User Support",
            "Operation & L1 Support",
            None,
        ]
        return [
            {
                "type_id": type_id,
                "title": title,
                "capex_opex": [
                    None,
                    "Capitalized",
                    "Expensed",
                    "Capitalized",
                    "expensed",
                ][type_id % 5],
                "type_category": self.pick(["Development", "Support"]),
                "active": self.pick(["Evet", "YES", "No"]),
            }
            for type_id, title in enumerate(titles)
        ]

    def calc_periods(self):
        return [
            {
                "period_code": f"{year}-{month:02d}",
                "lock_flag": self.pick(["Evet", "Evet", "Evet", "evet", "Hayır"]),
                "lock_date": self.pick(
                    [
                        self.time(),
                        parse_utc_timestamp("2026-05-20"),
                        parse_utc_timestamp("2026-06-05"),
                    ]
                ),
            }
            for year in (2025, 2026)
            for month in self.sample(range(1, 13), 11)
        ]

    def holidays(self):
        expected_days_by_date = {
            date(2025, 1, 1): 0.0,
            date(2026, 5, 20): 0.5,
            date(2026, 5, 31): 1.0,
        }
        return [
            {
                "holiday_date": day,
                "holiday_name": f"Feast {day}",
                "holiday_type": "Feast",
                "expected_days": expected_days,
            }
            for day, expected_days in expected_days_by_date.items()
        ]

    def conversations(self):
        texts = ["", " hi ", "x" * 36, "😀" * 37]
        return [
            {
                "conv_id": self.randrange(45),
                "turn": self.pick([1, 2]),
                "role": self.pick(["user", "User", "assistant"]),
                "text": self.pick(texts),
            }
            for _ in range(200)
        ]
