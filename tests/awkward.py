"""Generate small random tables with nulls, ties, duplicates, boundary dates and unusual text.

All names and malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from weighbridge.period import shift_month

SAMPLE_ENTITIES = (
    "Metro Central",
    "METRO SOUTH ",
    "Metro South",
    " Metro South",
    "Äcme",
    "äcme ",
    "O'Neil ${x}\\",
    "",
    " ",
)
SAMPLE_MATERIALS = (
    "Wet MSW",
    "wet msw ",
    "Dry MSW",
    "DRY RESIDUAL",
    "Wet MSW\N{NO-BREAK SPACE}",
    "Glass",
    "",
)
SAMPLE_ORIGINS = ("In-district", "in-district ", "Out-of-district", "elsewhere")
SAMPLE_REVENUE_TYPES = (
    "MSW",
    "msw  ",
    "Scale Staff",
    "SCALE AUTO",
    "Staff only",
    "Tires ",
    "tires",
    "",
    "  ",
)
SAMPLE_RATE_TYPES = (
    "Full ET",
    "full et ",
    "Tonnage Fee",
    "Transaction Fee",
    "Minimum Fee",
    "Exempt",
    "",
)
SAMPLE_ACCOUNTS = (
    "Waste Generation",
    "Metro Tonnage",
    "Metro Loads",
    "Wet Allocation",
    "Odd/Account=1%",
)
SAMPLE_GROUPS = ("Central", "central", "Metro", "", "Łęg>東")
SAMPLE_SERIES = (
    "MSW",
    "msw ",
    "South",
    "",
    'The "Pit", East',
    "Café €\x81\x80",
    "two\r\nlines",
    "\N{PILE OF POO}",
    "ﬁ",
)
SAMPLE_VINTAGES = (
    (0, "Annual, without forecasts", date(2021, 10, 1)),
    (1, "Annual", date(2013, 10, 1)),
    (2, "windfall", date(2014, 12, 31)),
    (3, "FALL", date(2018, 10, 15)),
    (4, "Semiannual", date(2019, 10, 1)),
    (5, "Fall", date(2019, 10, 1)),
    (6, "Spring", date(2020, 4, 1)),
    (7, None, date(2020, 6, 15)),
    (8, "Fall", date(2020, 1, 1)),
    (9, "Fall, undated", None),
)
CSV_DATES = (
    *(
        "7/1/2020",
        " 12/31/2019 ",
        "02/29/2020",
        "2021-06-30",
        "2021-07-01 23:59:59.5",
        '"1/2/2021"',
        "",
        " ",
        '""',
    ),
    *(
        "2/29/2021",
        "13/1/2020",
        "1/1/21",
        "2021-7-1",
        "2021-07-01T00:00:00",
        "2021-07-01 24:00:00",
        "0000-01-01",
    ),
)
CSV_AMOUNTS = (
    *("1.5", " -2 ", "+.25", "7.", '"1,234.5"', "1.25E+03", "", " ", '"', '"12'),
    *("1e999", "NaN", "Infinity", "1d", "0x10", "1 000", "\t3", "--1", "1.2.3"),
)
CSV_TEXTS = (
    "A",
    " a ",
    '"A"',
    '"B, ""C"""',
    'in"side',
    ' "not, quoted"',
    "\x80\x81\x92\xe9",
    "",
    '""""',
    "#",
    "\x00",
)


class RandomDataGenerator(Random):
    """Random value generator for the test tables."""

    def maybe(self, *values):
        """Return one of the values at random, or occasionally None."""
        return None if self.random() < 0.07 else self.choice(values)

    def amount(self, mean: float = 20):
        base_amount = round(self.gauss(mean, mean / 6) * 4) / 4
        return self.maybe(*[base_amount] * 20, 0.0, -base_amount, base_amount * 100)

    def month(self) -> date:
        """Return a random month, usually near the earliest trusted date or today."""
        start_month = self.choice(
            [date(2015, 2, 1), date(2020, 2, 1), date(2020, 10, 1), date(2021, 5, 1)]
        )
        return shift_month(start_month, self.randrange(8))

    def day_in(self, month: date) -> date:
        return self.choice(
            [month] * 8
            + [month.replace(day=15), shift_month(month, 1) - timedelta(days=1)]
        )

    def receipt(self, month: date) -> datetime:
        arrival_date = month + timedelta(
            days=self.choice([-3, 0, 20, 31, 33, 45, 90, 400])
        )
        cutoff_dates = [
            date(2021, 1, 1),
            date(2021, 7, 1),
            date(2021, 10, 3),
            date(2021, 11, 3),
            date(2020, 11, 3),
        ]
        midnight = datetime.combine(
            self.choice([arrival_date] * 20 + cutoff_dates), time()
        )
        return midnight + timedelta(microseconds=self.choice([0, -1, 1_800_000_000]))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def condition(self, values: tuple):
        return (
            self.choice([*values, "%", "%MSW ", "%staff"])
            if self.random() < 0.2
            else None
        )

    def selection(self, values: tuple):
        return self.choice(
            [
                None,
                [],
                *[[self.maybe(*values) for _ in range(size)] for size in (1, 1, 2, 4)],
            ]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    tables = {
        "deliveries": rng.with_copies([_generate_delivery(rng) for _ in range(700)]),
        "fees": rng.with_copies([_generate_fee(rng) for _ in range(600)]),
        "vintages": list(SAMPLE_VINTAGES),
        "forecasts": rng.with_copies([_generate_forecast(rng) for _ in range(1500)]),
        "series_rules": _rules(rng),
        "code_map": _generate_code_map(rng),
        "ledger_entries": rng.with_copies(
            [row for index in range(45) for row in _generate_series_history(rng, index)]
        ),
        "ledger_lines": [
            (file_id, index + 1, _generate_csv_line(rng))
            for file_id in range(5)
            for index in range(5**file_id)
        ],
        "holidays": rng.with_copies(_generate_holidays(rng)),
        "report_filters": [
            _generate_filter(rng, filter_id) for filter_id in range(200)
        ],
        "refresh_runs": [
            *[_generate_refresh(rng, run_id) for run_id in range(150)],
            (150, "never finished", None),
        ],
    }
    retained_rules = [rule for rule in tables["series_rules"] if rng.random() < 0.85]
    new_rules = [
        (rule_id + rng.choice([-1000, 1000]), *rule)
        for rule_id, *rule in _rules(rng)[::6]
    ]
    return tables | {
        "proposed_rules": [
            *retained_rules,
            *new_rules,
            (5000, "New", "fees", "keep", *[None] * 6),
        ]
    }


def _generate_delivery(rng: RandomDataGenerator) -> tuple:
    month = rng.month()
    year = rng.maybe(*[month.year] * 30, 0, 1921, 10000)
    month_number = rng.maybe(*[month.month] * 30, 0, 13)
    labels = (
        rng.maybe(*SAMPLE_MATERIALS),
        rng.maybe(*SAMPLE_ENTITIES),
        rng.maybe(*SAMPLE_ORIGINS),
    )
    received_at = rng.choice([rng.receipt(month)] * 9 + [datetime(2023, 1, 1)])
    return (
        rng.randrange(-150, 150) ** 3,
        year,
        month_number,
        *labels,
        rng.maybe(rng.amount(), 5.0),
        received_at,
    )


def _generate_fee(rng: RandomDataGenerator) -> tuple:
    month = rng.month()
    labels = (
        rng.maybe(*SAMPLE_ENTITIES),
        rng.maybe(*SAMPLE_REVENUE_TYPES),
        rng.maybe(*SAMPLE_RATE_TYPES),
    )
    return (
        rng.randrange(500),
        rng.maybe(rng.day_in(month)),
        *labels,
        rng.amount(),
        rng.receipt(month),
    )


def _generate_forecast(rng: RandomDataGenerator) -> tuple:
    return (
        rng.maybe(*range(1, 11)),
        rng.maybe(*range(7)),
        rng.maybe(rng.day_in(rng.month())),
        rng.amount(),
    )


def _rules(rng: RandomDataGenerator) -> list[tuple]:
    """Generate account rules over both source tables, with more distinct conditions than fit in one signature word."""
    domains = (
        SAMPLE_MATERIALS,
        SAMPLE_ENTITIES,
        SAMPLE_ORIGINS,
        SAMPLE_REVENUE_TYPES,
        SAMPLE_RATE_TYPES,
    )
    outcomes = dict(
        keep=[None],
        series_id=["X1", "X2", "X9"],
        group_name=SAMPLE_GROUPS,
        series=["MSW", "=revenue_type"],
    )
    rules = [
        (
            SAMPLE_ACCOUNTS[0],
            "fees",
            "series_id",
            None,
            f"dead {n}",
            None,
            None,
            None,
            "X1",
        )
        for n in range(60)
    ]
    rules += [
        (SAMPLE_ACCOUNTS[0], "elsewhere", "keep", *[None] * 6),
        (SAMPLE_ACCOUNTS[0], "fees", "colour", *[None] * 5, "red"),
    ]
    for account in SAMPLE_ACCOUNTS:
        for table in ("deliveries", "fees"):
            for rule_type in [*outcomes] * 3:
                rules.append(
                    (
                        account,
                        table,
                        rule_type,
                        *map(rng.condition, domains),
                        rng.maybe(*outcomes[rule_type]),
                    )
                )
    return [
        (rule_id, *rule)
        for rule_id, rule in zip(
            rng.sample(range(-50, 900), len(rules)), rules, strict=True
        )
    ]


def _generate_code_map(rng: RandomDataGenerator) -> list[tuple]:
    pairs = rng.sample(
        [(code, series_id) for code in range(6) for series_id in ("X1", "X2", "X3")], 12
    )
    return [
        (*pair, rng.choice(SAMPLE_ACCOUNTS), rng.choice(SAMPLE_GROUPS[:3]), "MSW")
        for pair in pairs
    ]


def _generate_series_history(
    rng: RandomDataGenerator, series_index: int
) -> list[tuple]:
    """Generate ledger entries for one series, possibly with gaps and changes to its name or id."""
    account = rng.choice(SAMPLE_ACCOUNTS)
    group = rng.choice(SAMPLE_GROUPS)
    series = rng.maybe(*SAMPLE_SERIES)
    series_id = rng.maybe(f"S{series_index}")
    level = rng.choice([8, 40, 300])
    bias = rng.choice([0.8, 1, 1.15])
    is_clean = series_index % 3 == 0
    rows = []
    for offset in range(
        rng.choice([0, 0, 0, 30, 60]), 66 if is_clean else rng.choice([40, 66, 68])
    ):
        month = shift_month(date(2017, 1, 1), offset)
        if not is_clean and rng.random() < 0.03:
            series_id, series = rng.choice(
                [
                    (f"S{rng.randrange(60)}", series),
                    (series_id, rng.maybe(*SAMPLE_SERIES)),
                ]
            )
        baseline = level * (1 + (month.month + series_index) % 4 / 4)
        scenarios = [
            ("FC", baseline, True),
            ("AC", baseline * bias, offset < 59),
            ("BU", baseline, offset % 9 == 0),
        ]
        for scenario, mean, is_due in scenarios:
            if is_due and (is_clean or rng.random() < 0.9):
                amount = (
                    abs(rng.amount(mean) or 1.0) * 500 if is_clean else rng.amount(mean)
                )
                rows.append(
                    (
                        scenario,
                        rng.day_in(month),
                        series_id,
                        account,
                        group,
                        series,
                        amount,
                    )
                )
    return rows


def _generate_csv_line(rng: RandomDataGenerator) -> bytes:
    series_index = rng.randrange(12)
    labels = (
        rng.choices(CSV_TEXTS, k=3)
        if series_index < 4
        else ["Account", "Group", CSV_TEXTS[series_index - 4]]
    )
    fields = [
        rng.choice(["AC", "FC", '"AC"', "ac", ""]),
        rng.choice(CSV_DATES),
        f"S{series_index}" if series_index else "",
    ]
    line = ",".join([*fields, *labels, rng.choice(CSV_AMOUNTS)])
    malformed_lines = [
        line[: rng.randrange(len(line))],
        f"{line},extra",
        "",
        " ",
        ",,,,,,",
    ]
    return rng.choice([line] * 15 + malformed_lines).encode("latin-1")


def _generate_holidays(rng: RandomDataGenerator) -> list[tuple]:
    random_dates = [
        rng.maybe(rng.month() + timedelta(days=rng.randrange(31))) for _ in range(60)
    ]
    full_month_dates = [date(2020, 3, day) for day in range(1, 32)]
    return [(day, rng.maybe("Closed")) for day in random_dates + full_month_dates]


def _generate_filter(rng: RandomDataGenerator, filter_id: int) -> tuple:
    selections = [
        rng.selection((*values, "unknown"))
        for values in (SAMPLE_ACCOUNTS, SAMPLE_GROUPS, SAMPLE_SERIES)
    ]
    if filter_id % 10 == 0:
        selections = [
            selection and [*selection, *map(str, range(200))]
            for selection in selections
        ]
    years = rng.selection((2018, 2020, 2021, 2022, 2023))
    return (
        filter_id,
        rng.maybe("CY", "FY", "FY", "cy"),
        years,
        *selections,
        rng.choice([None, None, "AC", "FC", "BU", "ac"]),
    )


def _generate_refresh(rng: RandomDataGenerator, run_id: int) -> tuple:
    dst_edge_cases = [
        *(
            datetime(2021, 3, 14, 1),
            datetime(2021, 3, 14, 10),
            datetime(2020, 3, 8, 1),
            datetime(2021, 10, 10, 1),
        ),
        *(datetime(2020, 11, 1, 9), datetime(2018, 11, 4, 7), datetime(2019, 6, 1, 19)),
    ]
    timestamp = rng.choice(dst_edge_cases) + timedelta(
        microseconds=rng.choice([0, -1, 1, 1_800_500_000])
    )
    return run_id, f"{rng.choice('mM')}odel {rng.randrange(30)}", rng.maybe(timestamp)
