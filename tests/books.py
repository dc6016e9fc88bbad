"""Small books of business for testing. All rows, ids and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimladder.sources.schemas import (
    BOOK_TABLES,
    EVENT_TYPES,
    HANDLING_MODES,
    LOSS_TYPES,
    RAW_SCHEMAS,
    REGIONS,
    SCHEMAS,
)

Tables = dict[str, list[tuple]]

day = date.fromisoformat


def month_index_to_date(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def list_months(first_year: int, last_year: int) -> list[date]:
    return [
        month_index_to_date(month_index)
        for month_index in range(first_year * 12, last_year * 12 + 12)
    ]


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_book(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each source table as a Parquet file. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def build_worked_example() -> Tables:
    """Build a book of four policies and four claims over three years, small enough to verify by hand."""
    index_by_year = {2021: 1.02, 2022: 1.05, 2023: 1.08}
    policies = [
        ("P1", day("2021-01-15"), 1, 1200.0, "North", day("2022-01-15")),
        ("P2", day("2021-07-01"), 2, 2400.0, "South", day("2022-07-01")),
        ("P3", day("2022-03-10"), 3, 3600.0, "North", day("2023-03-10")),
        ("P4", day("2023-06-20"), 4, 1200.0, "East", day("2024-06-20")),
    ]
    return {
        "raw_calendar": [
            (month, 0, 0, 0, index_by_year[month.year], 0)
            for month in list_months(2021, 2023)
        ],
        "raw_policy": policies,
        "raw_exposure": [
            (policy_number, start, premium, end, month, 1 / 12, premium / 12)
            for policy_number, start, _, premium, _, end in policies
            for month in list_months(2021, 2023)
            if start.replace(day=1) <= month <= end
        ],
        "raw_claims": [
            ("CL1", "P1", day("2021-03-10"), day("2021-03-12"), "collision", 30),
            ("CL2", "P2", day("2021-11-20"), day("2021-12-01"), "bodily", 45),
            ("CL3", "P3", day("2022-06-05"), day("2022-06-05"), "theft", 52),
            ("CL4", "P4", day("2023-11-02"), day("2023-11-09"), "glass", 24),
        ],
        "raw_payments": [
            ("Y1", "CL1", day("2021-06-10"), 100.0),
            ("Y2", "CL1", day("2022-02-10"), 200.0),
            ("Y3", "CL2", day("2022-05-20"), 400.0),
            ("Y4", "CL2", day("2023-12-20"), 100.0),
            ("Y5", "CL3", day("2022-08-05"), 300.0),
            ("Y6", "CL3", day("2022-08-25"), -100.0),
            ("Y7", "CL3", day("2023-01-05"), 500.0),
            ("Y8", "CL3", day("2024-01-05"), 50.0),
        ],
        "raw_reserve_snapshot": [
            ("CL1", day("2021-12-10"), 180.0, 18.0),
            ("CL1", day("2022-11-10"), 990.0, 99.0),
            ("CL2", day("2021-12-20"), 200.0, 0.0),
            ("CL2", day("2022-12-20"), 240.0, 28.0),
            ("CL2", day("2023-12-20"), 240.0, 20.0),
            ("CL3", day("2022-12-05"), 170.0, 20.0),
            ("CL3", day("2023-12-05"), 410.0, 40.0),
            ("CL4", day("2023-12-02"), 270.0, 30.0),
        ],
    }


class _EdgeCaseRowGenerator:
    """Generate rows from small sets of values so that ties, duplicates and near matches are common."""

    COMMENTS = (
        "",
        " ",
        "a, b",
        'say "no"',
        '"',
        "a\\b\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#1",
        "\\N",
        "é 수리 🚚",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, value, *edge_cases):
        return value if self.random.random() < 0.93 else self.pick(None, *edge_cases)

    def day(self, first_year: int = 2019, last_year: int = 2025) -> date:
        month = month_index_to_date(
            self.random.randint(first_year, last_year) * 12
            + self.pick(0, 1, 2, 5, 6, 10, 11, 11, 12)
        )
        return month + timedelta(self.pick(-1, -1, 0, 0, 14, 27, 28, 29, 30))

    def amount(self) -> float:
        cents = self.random.randint(1, 10 ** self.pick(2, 5, 6, 7))
        return self.mostly(cents / 100 * self.pick(1, 1, 1, 1, 1, 1, 0, -1), 0.1, -0.1)

    def policy_number(self) -> str | None:
        number = self.pick(0, self.random.randrange(64), self.random.randrange(64))
        return self.mostly(f"C{number}", f"c{number}", f"C{number} ", "")

    def claim_id(self) -> str | None:
        number = self.pick(0, self.random.randrange(75), self.random.randrange(75))
        return self.mostly(f"CL{number}", f"cl{number}", f"CL{number} ", "")

    def policy(self, number: int) -> tuple:
        start = date(self.random.randint(2018, 2025), *self.pick((1, 31), (7, 1)))
        end = self.pick(
            *[
                start.replace(year=start.year + years)
                for years in (1, 1, 1, 1, 2, 0, -1)
            ],
            self.day(),
        )
        region = self.mostly(self.pick(*REGIONS), "north", "")
        start, policyholder_id = self.mostly(start), self.mostly(
            self.pick(1, 1, 2, 3, 4)
        )
        return (
            f"C{number}",
            start,
            policyholder_id,
            self.amount(),
            region,
            self.mostly(end),
        )

    def exposure(self, policy: tuple, month: date) -> tuple:
        policy_number, start, _, premium, _, end = policy
        earned_premium = self.mostly(premium and premium / 12, 17.5)
        monthly_fields = (
            self.mostly(month, month.replace(day=15)),
            self.mostly(1 / 12, -1 / 12, 0.0, 0.03),
            earned_premium,
        )
        return (
            self.mostly(policy_number, self.policy_number()),
            start,
            premium,
            end,
            *monthly_fields,
        )

    def claim(self, claim_id: str | None) -> tuple:
        accident_date = self.day(2018, 2026)
        report_date = accident_date + timedelta(self.pick(0, 1, 3, 20, 400, 900, -2))
        loss_type = self.mostly(self.pick(*LOSS_TYPES), "Glass", "")
        age = self.mostly(self.random.randint(16, 100), -1, 999)
        return (
            claim_id,
            self.policy_number(),
            self.mostly(accident_date),
            self.mostly(report_date),
            loss_type,
            age,
        )

    def payment(self, first_year: int = 2019, last_year: int = 2025) -> tuple:
        payment_date = self.mostly(self.day(first_year, last_year), date(1970, 1, 1))
        return (
            f"P{self.random.randrange(900)}",
            self.claim_id(),
            payment_date,
            self.amount(),
        )

    def snapshot(self, first_year: int = 2018, last_year: int = 2025) -> tuple:
        return (
            self.claim_id(),
            self.mostly(self.day(first_year, last_year)),
            self.amount(),
            self.amount(),
        )

    def event(self, number: int) -> tuple:
        time_of_day = timedelta(
            microseconds=self.pick(0, 0, 0, 9_000_000_000, 86_399_999_999)
        )
        event_time = self.mostly(
            datetime.combine(self.day(2018, 2026), datetime.min.time()) + time_of_day
        )
        event_type = self.mostly(self.pick(*EVENT_TYPES), "CLOSED", "opened ")
        handler = self.mostly(self.pick("AUTO", "H1", "H2", "H3"), "")
        handling = handler, self.mostly(self.pick(*HANDLING_MODES), "Manual")
        return (
            f"T{number}",
            self.claim_id(),
            event_type,
            event_time,
            *handling,
            self.mostly(self.pick(*self.COMMENTS)),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 5
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def feed(self, rows: list[tuple], months: Sequence[date]) -> list[tuple]:
        rows = self.with_copies(rows)
        delivery_ids = self.random.sample(range(10 * len(rows)), len(rows))
        return [
            (delivery_id, self.pick(*months), *row)
            for delivery_id, row in zip(delivery_ids, rows)
        ]

    def csv_line(self, row: tuple) -> str:
        fields = [
            "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
            for value in row
        ]
        for i, field in enumerate(fields):
            if set(field) & set(',"') or self.pick(0, 0, 0, 1):
                fields[i] = '"' + field.replace('"', '""') + '"'
        if self.random.random() < 0.12:
            malformed_values = (
                "n/a",
                "NaN",
                "1e3",
                "+1",
                "1.",
                " 7",
                "2023-02-30",
                "2023-2-3",
                "03/04/2023",
                'a"b',
                '"a"b',
                "٣",
            )
            fields[self.random.randrange(len(fields))] = self.pick(
                *malformed_values, "2024-01-01 24:00:00", "x,y"
            )
        line = ",".join(fields)
        return (
            line
            if self.random.random() < 0.95
            else self.pick("", " ", line[: len(line) // 2], f'"{line}')
        )


def build_edge_case_book(seed: int) -> Tables:
    """Build a book with every edge case the sources allow: nulls, duplicates, orphan records, ties and calendar gaps.

    The keys are skewed: one claim and one policy account for about a third of all rows.
    """
    generator = _EdgeCaseRowGenerator(seed)
    all_months = list_months(2019, 2026)[2:-6]
    months = [
        month
        for month in all_months
        if generator.random.random() < 0.9 and month != date(2021, 12, 1)
    ]
    policies = [generator.policy(number) for number in range(60)]
    policy_months = [
        (policy, month)
        for policy in policies
        if policy[1]
        for month in list_months(policy[1].year, policy[1].year)
    ]
    max_amount = 999_999_999_999.99
    tables = {
        "raw_calendar": [
            (
                month,
                *(generator.pick(0, 0, 1) for _ in range(3)),
                generator.pick(1.05, 0.9875, 1.1863, 1.5),
                generator.pick(0, 1, 2),
            )
            for month in months
        ],
        "macro_periods": [
            ("covid_frequency", day("2020-01-01"), day("2021-01-01"), 0.7),
            ("covid_frequency", day("2020-01-01"), day("2020-06-01"), 0.55),
            ("covid_frequency", day("2020-12-01"), day("2021-07-01"), 0.1),
            ("weather_severity", day("1969-01-01"), day("2019-12-01"), 1.05),
            ("weather_severity", day("2023-12-01"), day("2023-01-01"), 9.0),
            ("weather_severity", day("2024-02-01"), day("2024-07-01"), 1.4505),
            ("travel", day("2022-06-01"), None, 1.12),
            ("Travel", day("2019-01-01"), None, 5.0),
        ],
        "raw_policy": policies,
        "raw_exposure": generator.with_copies(
            [generator.exposure(*policy_month) for policy_month in policy_months]
        ),
        "raw_claims": [generator.claim(f"CL{number}") for number in range(70)],
        "raw_payments": generator.with_copies(
            [generator.payment() for _ in range(500)]
            + [("P", "none", months[0], max_amount)]
        ),
        "raw_reserve_snapshot": generator.with_copies(
            [generator.snapshot() for _ in range(900)]
        ),
        "raw_transactions": generator.with_copies(
            [generator.event(number) for number in range(600)]
        ),
    }
    batch_months = [day("2025-12-01"), day("2026-01-01"), day("2026-07-01")]
    tables["claim_feed"] = generator.feed(
        [generator.claim(generator.claim_id()) for _ in range(40)], batch_months[:2]
    )
    tables["payment_feed"] = generator.feed(
        [generator.payment(2025, 2026) for _ in range(150)], batch_months
    )
    tables["reserve_feed"] = generator.feed(
        [generator.snapshot(2025, 2026) for _ in range(200)], batch_months[1:]
    )
    headers = {name: ",".join(RAW_SCHEMAS[name].names) for name in BOOK_TABLES}
    lines = [
        (name, f"{name} ä+{part}%.csv", line_no, text)
        for name in BOOK_TABLES
        for part in range(2)
        for line_no, text in enumerate(
            [*map(generator.csv_line, tables[name][part::2]), headers[name]], 1
        )
    ]
    tables["csv_lines"] = [
        (line_id, *line) for line_id, line in enumerate(generator.with_copies(lines))
    ]
    return tables
