"""Synthetic test data for a small retail chain, covering every edge case that the schemas allow."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.support import friday, write_rows

NAN = math.nan
WEEKS = 66
LARGE_STORE_ID = 5_000_000_000
HOLIDAYS = {
    friday(6): "super_bowl",
    friday(20): "Christmas",
    friday(36): "labor_day",
    friday(47): "thanksgiving",
    friday(52): "christmas",
    friday(58): "super_bowl",
    friday(62): "none",
    friday(67): "labor_day",
}
STORES = [
    (1, "A", 150_000),
    (2, "B", None),
    (3, "b", 40_000),
    (4, None, 90_000),
    (10, "A ", 70_000),
    (11, "\N{GREEK CAPITAL LETTER ALPHA}", 10_000),
    (12, "C", 30_000),
    (13, "P", 20_000),
    (LARGE_STORE_ID, "a.`b`", 5),
]

SALES_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"
STORES_HEADER = "Store,Type,Size"
COVARIATES_HEADER = "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday"

# Synthetic CSV lines with deliberate formatting and data errors.
EDGE_CASE_SALES_LINES = [
    ' 8 ,"1", "2010-01-01" ,  "12.50",tRuE  \r',
    "8,1,2010-01-01,12.5,TRUE",
    "8,1,2010-01-08,NA,false",
    '8,1,2010-01-08,"NaN",false',
    '8,1,2010-01-08,"",false',
    "8,1,2010-01-15,,false",
    "8,1,2010-01-15,1,false",
    "8,1,2010-01-22,-0.0,false",
    "8,1,2010-01-22,0,false",
    "008,1,2012-02-29,-3,false",
    "8,1,2011-02-29,3,false",
    "8,1,0000-01-01,3,false",
    "8,1,2011-2-04,3,false",
    "8,1,2011-02-04T00,3,false",
    "8,1,2011-02-04,1e5,false",
    "8,1,2011-02-04,+3,false",
    "8,1,2011-02-04,3.,false",
    "8,1,2011-02-04,.3,false",
    "8,1,2011-02-04,nan,false",
    "8,1,2011-02-04,\N{MINUS SIGN}3,false",
    '8,1,2011-02-04,"1,000.5",false',
    '8,1,2011-02-04," 3",false',
    '8,1,2011-02-04,""3"",false',
    '8,1,2011-02-04,",false',
    "8,1,2011-02-04,3,yes",
    "8,1,2011-02-04,3,fal\N{LATIN SMALL LETTER LONG S}e",
    "8,1,2011-02-04,3,NA",
    "8,1,2011-02-04,3,false\r\r",
    "8,1,2011-02-04,3,false\N{LINE SEPARATOR}",
    "8,1,2011-02-04,3,false,",
    "8,1,2011-02-04,3,false\r8,1,2011-02-11,3,false",
    "\t8,1,2011-02-04,3,false",
    "\N{BYTE ORDER MARK}8,1,2011-02-04,3,false",
    "\N{ARABIC-INDIC DIGIT EIGHT},1,2011-02-04,3,false",
    "-8,1,2011-02-04,3,false",
    "1234567890123456789,1,2011-02-04,3,false",
    "NA,1,2011-02-04,3,false",
    "8,1,2011-02-04,3,false" * 6000,
    "",
    "   \r",
    SALES_HEADER,
]
EDGE_CASE_STORE_LINES = [
    "1,A,150000",
    '"1", A ,150000\r',
    "2,B,NA",
    "2,B,5",
    '3," b ",',
    '4,"",7',
    '5,",7',
    '6,""NA"",7',
    '8,"C",999999999',
    "9,A\rB,1",
    "10,\N{GREEK CAPITAL LETTER ALPHA},1",
    "11,A,1000000000",
    "12,A,1.0",
    ",A,1",
    "13,A",
]
EDGE_CASE_COVARIATE_LINES = [
    "8,2010-01-01,,,,,,,,,,",
    '8,2010-01-01,NA,NaN,"",  ,"NA",,,,,NA',
    "8,2010-01-08,1,2,3,4,5,6,7,8,9,true",
    "8,2010-01-08,1,2,3,4,5,6,7,8,9,",
    "8,2010-01-22,-1.5,2,10,-30,NA,NA,NA,8,9,False",
    "8,2010-01-29,warm,2,3,4,5,6,7,8,9,true",
    "8,NA,1,2,3,4,5,6,7,8,9,true",
    "8,2010-02-05" + ("," + " " * 300) * 10 + "x",
]


def write_edge_case_dataset(data_dir: Path) -> None:
    rng = random.Random(7)
    sales = _generate_sales(rng)
    covariates = _generate_covariates(rng)
    runs, metrics = _generate_run_log(rng)
    write_rows(data_dir, "stores", STORES)
    write_rows(data_dir, "holiday_weeks", HOLIDAYS.items())
    write_rows(data_dir, "csv_lines", _generate_csv_lines(sales, covariates))
    write_rows(data_dir, "model_runs", runs)
    tables_allowing_duplicates = {
        "dept_sales": sales,
        "covariates": covariates,
        "sales_updates": _generate_updates(rng),
        "forecasts": _generate_forecasts(rng, sales),
        "run_metrics": metrics,
    }
    for table, rows in tables_allowing_duplicates.items():
        # Skew the data by duplicating one row until it makes up about a third of the table.
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        rng.shuffle(rows)
        write_rows(data_dir, table, rows[::2])
        write_rows(data_dir, table, rows[1::2])


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float = 0.06
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else round(value, 2)


def _generate_amount(rng: random.Random, store: int, dept: int, week: int) -> float:
    level = 900 * (store % 7 + 1) + 400 * dept
    seasonality = (
        1 + 0.3 * math.sin(math.tau * week / 52) + 0.4 * (friday(week) in HOLIDAYS)
    )
    return level * seasonality + rng.gauss(0, 80)


def _generate_sales(rng: random.Random) -> list[tuple]:
    amounts: dict[tuple[int, int, date], float | None] = {}
    # Store 1 holds a third of the rows; store 7 is missing from the stores table, and store 3 has no covariates.
    series = [(1, dept) for dept in (1, 2, 3, 4, 10)] + [
        (2, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (7, 1),
        (10, 9),
    ]
    for store, dept in series:
        for week in range(WEEKS):
            if rng.random() > 0.07 and not (store == 2 and 20 <= week < 29):
                amounts[store, dept, friday(week)] = _maybe_missing(
                    rng, _generate_amount(rng, store, dept, week)
                )
    for week in range(0, WEEKS, 2):
        amounts[4, 5, friday(week)] = 0.0
        amounts[4, 6, friday(week)] = 0.1
        amounts[4, 7, friday(week)] = None if week % 4 else NAN
    for week in range(WEEKS - 4, WEEKS):
        amounts[12, 1, friday(week)] = -50.25 * week
    amounts |= {
        (11, 1, friday(52)): 10.0,
        (LARGE_STORE_ID, 1, friday(3)): 5.0,
        (LARGE_STORE_ID, 1, friday(64)): 7.0,
        (2, 1, friday(23) + timedelta(days=3)): 321.0,
        (2, 2, friday(0) - timedelta(days=9)): 654.0,
        (2, 2, friday(40) + timedelta(days=1)): None,
    }
    return [
        (*key, amount, (key[2] in HOLIDAYS) != (rng.random() < 0.02))
        for key, amount in amounts.items()
    ]


def _generate_covariates(rng: random.Random) -> list[tuple]:
    rows = []
    for store in (1, 2, 4, 7, 10, 12, 13):
        for week in range(WEEKS + 9):
            if rng.random() < 0.05:
                continue
            temp_and_fuel = [
                _maybe_missing(rng, rng.uniform(*bounds))
                for bounds in ((-5, 95), (2.5, 4.5))
            ]
            markdown_amounts = [
                rng.choice([0.0, -30.0, 10.0, rng.uniform(-200, 5000)])
                for _ in range(5)
            ]
            markdowns = [
                _maybe_missing(rng, amount, 0.5 if week > 25 else 1.0)
                for amount in markdown_amounts
            ]
            indicators = [
                _maybe_missing(rng, value, 0.15)
                for value in (130 + 7 * store + week / 9, 9 - week / 40)
            ]
            is_holiday = rng.choice([friday(week) in HOLIDAYS] * 8 + [None, True])
            rows.append(
                (
                    store,
                    friday(week),
                    *temp_and_fuel,
                    *markdowns,
                    *indicators,
                    is_holiday,
                )
            )
    return rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    keys = [
        (store, dept, friday(week))
        for store, dept in ((1, 1), (1, 2), (4, 5), (99, 1))
        for week in (66, 67, 68)
    ]
    keys += [
        (1, 3, friday(2)),
        (1, 4, friday(60)),
        (2, 1, friday(24)),
        (3, 1, friday(66) + timedelta(days=2)),
    ]
    keys += [(None, 1, friday(66)), (1, None, friday(66)), (1, 1, None)]
    rows = []
    for store, dept, week_date in keys:
        # Arrival timestamps often tie and fall on both sides of the midnight cutoff for late updates.
        deadline = datetime.combine(
            (week_date or friday(66)) + timedelta(days=8), time()
        )
        for _ in range(rng.randint(1, 4)):
            amount = (
                0.0 if dept == 5 else _maybe_missing(rng, rng.uniform(-100, 9000), 0.25)
            )
            received_at = deadline + timedelta(
                microseconds=rng.choice([-1, 0, 0, 10**12])
            )
            rows.append(
                (store, dept, week_date, amount, rng.random() < 0.3, received_at)
            )
    # One week's only amount is retracted by a later NaN update, and another week has zero sales.
    rows.append((1, 10, friday(70), 5e8, False, datetime(2011, 5, 7)))
    rows.append((1, 10, friday(70), NAN, False, datetime(2011, 5, 8)))
    rows.append((1, 10, friday(69), 0.0, False, datetime(2011, 5, 8)))
    ids = rng.sample(range(1000), len(rows))
    return [(update_id, *row) for update_id, row in zip(ids, rows, strict=True)]


def _generate_forecasts(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    rows = []
    for store, dept in sorted({row[:2] for row in sales}):
        for week in range(56, 71):
            for model in ("ridge", "gbm", "gbm_wide", "GBM", "arima"):
                # All models predict the same value for store 4, so model selection depends on the tie-breaker.
                if store == 4:
                    if dept != 6 or model in ("GBM", "arima"):
                        rows.append((store, dept, friday(week), model, 3.0))
                elif rng.random() > 0.1:
                    prediction = _maybe_missing(
                        rng, _generate_amount(rng, store, dept, week) - 200
                    )
                    rows.append((store, dept, friday(week), model, prediction))
    return rows


def _generate_run_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    entries = [
        ("alpha", "1.0"),
        ("alpha", "1"),
        ("Rate", "0.8"),
        ("\N{MICRO SIGN}", ""),
        ("seed", None),
        (None, "x"),
    ]
    names = [
        f"{prefix}_{metric}"
        for prefix in ("cv_mean", "cv_std", "train")
        for metric in ("rmse", "mae", "wmae")
    ]
    runs, metrics = [], []
    for run_id in rng.sample(range(500), 70):
        model = rng.choice(["ridge", "gbm", "gbm_wide", "Ridge", "arima"])
        status = rng.choice(["FINISHED"] * 5 + ["FAILED", "RUNNING", "finished"])
        started_at = datetime(2011, 1, rng.randint(1, 4))
        params = rng.choice([None, [], *([rng.choices([*entries, None], k=6)] * 4)])
        job_id = rng.randint(1, 9)
        experiment_id = rng.choice([1, 1, 1, 2, 3])
        ended_at = started_at + timedelta(seconds=run_id / 8) if run_id % 5 else None
        runs.append(
            (
                run_id,
                job_id,
                experiment_id,
                model,
                1 + run_id % 2,
                status,
                started_at,
                ended_at,
                params,
                None,
            )
        )
        for name in [*names, "CV_MEAN_WMAE"]:
            if rng.random() > 0.1:
                metrics.append(
                    (
                        run_id,
                        name,
                        rng.choice([0.1, 0.1, 0.2, 1200.0, None, NAN]),
                        started_at,
                    )
                )
    return runs, [*metrics, (9999, "cv_mean_wmae", 0.0, datetime(2011, 1, 1))]


def _generate_csv_lines(sales: list[tuple], covariates: list[tuple]) -> list[tuple]:
    def to_csv(rows: list[tuple]) -> list[str]:
        return [
            ",".join(
                "NA" if cell is None or cell != cell else str(cell) for cell in row
            )
            for row in rows
        ]

    files = [
        (
            1,
            "train.csv",
            1,
            [
                "\N{BYTE ORDER MARK}" + SALES_HEADER + "\r",
                *to_csv(sales[::2]),
                *EDGE_CASE_SALES_LINES,
            ],
        ),
        (1, "stores.csv", 1, [STORES_HEADER.lower(), *EDGE_CASE_STORE_LINES]),
        (
            1,
            "features.csv",
            1,
            [COVARIATES_HEADER, *to_csv(covariates), *EDGE_CASE_COVARIATE_LINES],
        ),
        # Line 1 is treated as the header even if it looks like data, and it may be missing from a file.
        (2, "train.csv", 1, ["9,9,2010-01-01,1.0,false", *to_csv(sales[::3])]),
        (3, "train.csv", 2, ["9,8,2010-01-01,2.0,false"]),
        (4, "train.csv", 2, ["\N{BYTE ORDER MARK}9,7,2010-01-01,3.0,false"]),
        (2, "stores.csv", 1, [STORES_HEADER]),
        (2, "Train.csv", 1, [SALES_HEADER, "9,6,2010-01-01,4.0,false"]),
    ]
    lines = [
        (export_id, file_name, line_no, text)
        for export_id, file_name, first_line_no, texts in files
        for line_no, text in enumerate(texts, start=first_line_no)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
