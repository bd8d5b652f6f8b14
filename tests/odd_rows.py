"""Input tables with edge cases and invalid data. All names, counts and malformed text are synthetic."""

import csv
import datetime as dt
import io
import math
import random

# The date range crosses a year boundary that falls midweek.
START_DATE = dt.date(2020, 12, 7)
N_DAYS = 45
# Enough rows for a single key to trigger the jobs' skew-handling plans.
HOT_ROWS = 25_000

HEADER = "Province/State,Country/Region,Lat,Long,Date,Confirmed,Deaths,Recovered"

LOCATIONS = [
    (None, "Arden"),
    ("", "Arden"),
    ("North", "Arden"),
    ("north", "Arden"),
    (" North ", "Arden"),
    ("North", "arden"),
    ("North", " Arden"),
    ("North", ""),
    ("North", None),
    ('Port "Old", East', "Bel\\mar"),
    ("Caf\N{LATIN SMALL LETTER E WITH ACUTE}", "Belmar"),
    ("Cafe\N{COMBINING ACUTE ACCENT}", "Belmar"),
    ("x" * 900, "Belmar"),
    ("Lake", "China"),
    ("Lake", "Mainland China"),
    ("Hill", "Mainland China "),
    # These two names sort differently in code point order and UTF-16 order.
    (None, "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"),
    (None, "\N{MATHEMATICAL BOLD CAPITAL Z}"),
    ("From Diamond Princess", "Arden"),
    ("Grand Princess", None),
    (None, "MS Zaandam"),
    ("MS Zaandam", "Corvia"),
    ("diamond princess", "Grand Princess"),
]
BAD_DATES = [
    None,
    "",
    "2/30/21",
    "43890",
    "3/7",
    "2021-1-5",
    "1/5/021",
    "1/5/21\n",
    "\t1/5/21",
]
BAD_RECOVERED = [None, math.nan, math.inf, -math.inf, 1e30, -0.5, 2.9]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    reports = _make_reports(rng)
    hot_key_rows = [
        ("Hot", "Arden", 1.0, 1.0, "1/20/21", 3 + n % 50, 1, 0.0)
        for n in range(HOT_ROWS)
    ]
    return {
        "case_reports": [*reports, *hot_key_rows],
        "case_updates": _make_updates(rng, reports),
        "case_files": _make_files(reports),
        "chart_payloads": _make_payloads(),
        "country_population": [
            (country, population, "1%", 0, 0, 0, None, "N.A.", age, "N.A.", "0%")
            for country, population, age in [
                ("Arden", 1_000_000, "39"),
                ("Belmar", 1_000_001, "N.A."),
                ("China", 64_000_000, "040"),
                ("Corvia", 0, None),
                ("", 5, " 30"),
                ('St. Ann, "&" Île', 77, "1000"),
            ]
        ],
        "population_overrides": [
            ("China", 2_000_000),
            ("arden", 3_000_000),
            ("Nowhere", 1),
        ],
        "past_epidemics": [
            ("current", 1, 2, 64, 10),
            ("none", 3, 4, 0, 0),
            ("all", 5, 6, 0, 1),
        ],
    }


def _format_date_randomly(rng: random.Random, date: dt.date) -> str:
    short_date = f"{date.month}/{date.day}/{date:%y}"
    return rng.choice(
        [
            short_date,
            f" {short_date} ",
            f"{date:%m/%d/%y}",
            f"{date:%m/%d/%Y}",
            str(date),
        ]
    )


def _make_reports(rng: random.Random) -> list[tuple]:
    rows = [(None,) * 8]
    for index, (province, country) in enumerate(LOCATIONS):
        lat = [index / 5, None, math.nan, 90.0, 91.0, -0.1][
            index % 6 if index > 7 else 0
        ]
        confirmed = 0
        for offset in range(index % 4 * 3, N_DAYS - (5 if index % 5 == 4 else 0)):
            has_plateaued = index % 3 == 0 and offset > 20
            confirmed += 0 if has_plateaued else rng.choice([0, 1, 2, 5, 5, 30, 400])
            if not has_plateaued and rng.random() < 0.1:
                continue
            date_str = _format_date_randomly(
                rng, START_DATE + dt.timedelta(days=offset)
            )
            row = [
                province,
                country,
                lat,
                -180.0,
                date_str,
                confirmed,
                confirmed // 32,
                confirmed / 3,
            ]
            if not has_plateaued and rng.random() < 0.2:
                column_index = rng.randrange(4, 8)
                bad_values = [
                    BAD_DATES,
                    [None, -1, confirmed * 10, 2**40],
                    [None, confirmed],
                    BAD_RECOVERED,
                ]
                row[column_index] = rng.choice(bad_values[column_index - 4])
            rows += [tuple(row)] * (
                2 if not has_plateaued and rng.random() < 0.05 else 1
            )

    for offset in range(N_DAYS):
        date_str = str(START_DATE + dt.timedelta(days=offset))
        rows.append((None, "Never", None, None, date_str, 0, 0, 0.0))
        rows.append((None, "Flat", 0.0, 180.0, date_str, 500, 5, None))
        rows.append(
            (None, "Sudden", 0.3, 179.9, date_str, 200 * (offset >= N_DAYS - 3), 1, 0.0)
        )
        rows += [
            (name, "Even", 5.0, 5.0, date_str, n, 0, 0.0)
            for name, n in (("A", 1), ("B", -1))
        ]
    rows += [
        ("Lost", "Undated", 0.0, 0.0, bad_date, 1, 0, 0.0) for bad_date in BAD_DATES
    ]
    # The latest date belongs to a cruise ship and the earliest to a row with a null country.
    rows.append((None, "Diamond Princess", 0.0, 0.0, "3/1/21", 7, None, None))
    rows.append(("Adrift", None, 0.0, 0.0, "11/1/20", 7, 0, 0.0))
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    midnight = dt.datetime(2021, 1, 20)
    timestamps = [
        midnight + dt.timedelta(hours=7 * n, microseconds=-(n % 2)) for n in range(12)
    ]
    updates = []
    for province, country, _, _, date_str, *counts in rng.choices(reports[:150], k=400):
        if rng.random() < 0.3:
            date_str = _format_date_randomly(
                rng, START_DATE + dt.timedelta(days=N_DAYS + rng.randrange(3))
            )
        if rng.random() < 0.7:
            counts[0] = rng.randrange(2000)
        updates.append((rng.choice(timestamps), province, country, date_str, *counts))
    for n in range(HOT_ROWS):
        updates.append((timestamps[n % 12], "Hot", "Arden", "1/20/21", n, 0, 0.0))
    updates.append((midnight, "Mistyped year", "Arden", "1/20/0021", 1, 0, 0.0))
    rng.shuffle(updates)
    updates_with_ids = [(index - 9, *update) for index, update in enumerate(updates)]
    return updates_with_ids + updates_with_ids[::3]


def _make_files(reports: list[tuple]) -> list[tuple]:
    def render_csv(
        rows: list[tuple], column_order: list[int], **dialect: object
    ) -> str:
        buffer = io.StringIO()
        lines = [
            HEADER.split(","),
            *(row for row in rows if "\n" not in (row[4] or "")),
        ]
        csv.writer(buffer, **dialect).writerows(
            [line[index] for index in column_order] for line in lines
        )
        return buffer.getvalue()

    standard_csv = render_csv(reports[::2], list(range(8)), lineterminator="\n")
    malformed_csv_lines = [
        HEADER,
        "",
        HEADER,
        "A,Arden,0,0,1/2/21,1,1",
        "A,Arden,0,0,1/2/21,1,1,1,",
        'A"B,Arden,0,0,1/2/21,1,1,1',
        '"A"B,Arden,0,0,1/2/21,1,1,1',
        '"A,Arden,0,0,1/2/21,1,1,1',
        '"",Arden,0,0,1/2/21,"1,204",n/a,-12.9',
        '"""",Arden,0,0,, 1,+1,1.',
        "A\\,Arden,0,0,1/2/21,1234567890123456789,1e3,007",
        " ",
        ",,,,,,,",
    ]
    file_contents = [
        standard_csv,
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + render_csv(reports[1::2], [7, 6, 5, 4, 1, 0], quoting=1),
        standard_csv,
        "\n".join(malformed_csv_lines),
        None,
        "",
        "",
        HEADER,
        f"\n{HEADER}\nA,Arden,0,0,1/2/21,1,1,1",
        f"{HEADER.lower()}\nA,Arden,0,0,1/2/21,1,1,1",
        f"{HEADER},Deaths\r\nA,Arden,0,0,1/2/21,5,1,1,4\r\n\r\n",
    ]
    return [
        (50 - index, "daily/cases.csv", content)
        for index, content in enumerate(file_contents)
    ]


def _make_payloads() -> list[tuple]:
    record = r'{"Date":"2021-01-02","Case":"\"\u00e9","Count":5000000000,"Confirmed":-3,"Deaths":0}'
    payloads = [
        f"[{record},\n {record}]",
        f"'[{record}]'",
        f"''[{record}]''",
        f"'[{record}]",
        f"[{record}] trailing",
        f"[{record}][{record}]",
        f"[{record},{record[:20]}",
        f"[{record},null]",
        f"[{record},7]",
        f"[[{record}]]",
        record,
        '[{}, {"date":"2021-01-02","count":1,"Extra":{"Count":2}}]',
        '[{"Date":"2021-02-30","Case":7,"Count":"7","Confirmed":1.0,"Deaths":true}]',
        '[{"Date":"2021-1-2","Case":null,"Count":9223372036854775808,"Confirmed":1e2}]',
        '[{"Date":20210102,"Case":["x"],"Count":-9223372036854775808,"Deaths":{"n":1}}]',
        "[{'Date':'2021-01-02'}]",
        "[]",
        "'",
        "",
        None,
    ]
    rows = [
        (chart, payload) for chart in ("area", "bar", "Area") for payload in payloads
    ]
    return [(index, *row) for index, row in enumerate(rows)]
