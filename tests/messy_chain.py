"""Synthetic retail chain data. Rows and files are deliberately corrupted, far more often than in real data.

The date range includes Monday 29 February 2016. Amounts are multiples of 0.25, so floating-point sums are exact.
"""

import random
from datetime import date, timedelta

from tests.builders import (
    NAN,
    SALES_HEADER,
    STORE_HEADER,
    day,
    make_delivered_files,
    forecast,
    listing,
    make_sale,
)

FIRST_DAY, N_DAYS = date(2014, 11, 20), 860
BUSY_STORE, HUGE_NUMBER = 900, 2**60 + 1


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _sales(rng)
    return {
        "store_sales": sales,
        "stores": _make_stores(),
        "forecasts": _make_forecasts(rng, sales),
        "planned_days": _make_planned_days(rng),
        "sales_files": _make_sales_files(rng, sales),
        "store_files": _make_store_files(),
        "slicer_presets": _make_presets(rng),
    }


def add_random_cents(
    tables: dict[str, list[dict]], seed: int = 7
) -> dict[str, list[dict]]:
    """Return the tables with random cents added to every positive sales amount and forecast."""
    rng = random.Random(seed)

    def add_cents(row: dict, column: str) -> dict:
        return (
            row | {column: round(row[column] + rng.randrange(100) / 100, 2)}
            if (row[column] or 0) > 0
            else row
        )

    amount_columns = {"store_sales": "sales_amount", "forecasts": "forecast_sales"}
    return tables | {
        name: [add_cents(row, column) for row in tables[name]]
        for name, column in amount_columns.items()
    }


def _sales(rng: random.Random) -> list[dict]:
    all_days = range(N_DAYS)
    days_by_store = {
        1: all_days,
        2: [n for n in all_days if n // 45 % 4 != 2],
        3: rng.sample(all_days, 60),
        4: range(400, 409),
        5: range(700, N_DAYS),
        -6: range(300),
        HUGE_NUMBER: range(380, 520),
        BUSY_STORE: rng.choices(all_days, k=1500) + [466] * 200,
        None: rng.sample(all_days, 40),
    }
    rows = [
        _make_dirty_sale(rng, store, n)
        for store, days in days_by_store.items()
        for n in days
    ]
    rows += [
        make_sale(0.0, day(n, FIRST_DAY), store, promo=n % 2)
        for store in (7, 8)
        for n in range(780, N_DAYS)
    ]
    rows += [
        make_sale(50.0, None, 9),
        make_sale(None, FIRST_DAY, 10),
        make_sale(0.0, FIRST_DAY, 11, is_open=0),
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _make_dirty_sale(rng: random.Random, store: int | None, day_offset: int) -> dict:
    promo = day_offset // 7 % 2
    row = make_sale(
        rng.randrange(400, 2000 + 500 * promo) / 4,
        day(day_offset, FIRST_DAY),
        store,
        promo=promo,
    )
    row["customers"] = rng.randrange(40)
    if rng.random() < 0.1:
        row |= {"is_open": 0, "sales_amount": 0.0, "customers": 0}
    if rng.random() < 0.1:
        row["loaded_at"] += timedelta(days=rng.randrange(500))
    defects = {
        "sales_date": [None],
        "sales_amount": [None, NAN, -30.0, 0.0, 9000.0],
        "customers": [None, 0],
        "is_open": [None, 0, 2],
        "promo": [None, 2],
        "remark": [" Straße 店 "],
    }
    return row | {
        column: rng.choice(bad_values)
        for column, bad_values in defects.items()
        if rng.random() < 0.05
    }


def _make_stores() -> list[dict]:
    return [
        listing(1),
        listing(2, "A", competition_distance=NAN),
        listing(3, "b ", assortment=None),
        listing(5, None),
        listing(7, "d", assortment="c"),
        listing(8, "d", competition_distance=None),
        listing(12, "c"),
        listing(HUGE_NUMBER, "z"),
        listing(BUSY_STORE, "b", site_notes='online, "always open"'),
    ]


def _make_forecasts(rng: random.Random, sales: list[dict]) -> list[dict]:
    def sample_amount() -> float | None:
        return (
            rng.choice([None, NAN, -20.0])
            if rng.random() < 0.1
            else rng.randrange(400, 2500) / 4
        )

    rows = []
    for sale in rng.choices(sales, k=1500):
        row = forecast(
            sample_amount(),
            sale["sales_date"],
            sale["store"],
            promo=sale["promo"],
            actual_sales=sample_amount(),
        )
        rows.append(
            row
            | {
                "issued_at": row["issued_at"]
                + timedelta(days=rng.choice([0, 0, 3, 400]))
            }
        )
    return rows + [forecast(80.0, day(n, FIRST_DAY), 12) for n in (5, N_DAYS + 400)]


def _make_planned_days(rng: random.Random) -> list[dict]:
    stores = (1, 2, 3, 4, 7, 12, HUGE_NUMBER, BUSY_STORE, None)
    store_days = [(store, n) for store in stores for n in rng.choices(range(50), k=60)]
    return [
        {
            "plan_id": HUGE_NUMBER + index,
            "store": store,
            "sales_date": None if rng.random() < 0.05 else day(N_DAYS + n, FIRST_DAY),
            "is_open": rng.choice([1] * 9 + [0, 2, None]),
            "promo": rng.choice([0, 0, 0, 1, 1, 2, None]),
        }
        for index, (store, n) in enumerate(store_days)
    ]


def _make_sales_files(rng: random.Random, sales: list[dict]) -> list[dict]:
    columns = (
        "store",
        "sales_date",
        "sales_amount",
        "customers",
        "is_open",
        "promo",
        "state_holiday",
    )
    dirty_values = [
        "",
        "NA",
        "n/a",
        " 7 ",
        "007",
        "1.0",
        "1.5",
        '"1,234"',
        '"3"',
        "1e3",
        "+1",
        "2015-02-30",
        "1.2.2015",
    ]

    def to_dirty_csv(rows: list[dict]) -> str:
        order = rng.sample(range(len(columns)), len(columns))
        lines = [",".join(SALES_HEADER.split(",")[i] for i in order)]
        for row in rows:
            cells = [
                (
                    rng.choice(dirty_values)
                    if rng.random() < 0.02
                    else str(row.get(columns[i], 0))
                )
                for i in order
            ]
            lines.append(
                ",".join(cells[: rng.randrange(7)] if rng.random() < 0.02 else cells)
            )
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
            ["\n", "\r\n"]
        ).join(lines)

    files = [to_dirty_csv(sales[start : start + 400]) for start in range(0, 2000, 400)]
    return make_delivered_files(
        *files,
        to_dirty_csv(sales[2000:]),
        files[0],
        None,
        "",
        SALES_HEADER,
        "Store;Date\n1;2015-01-01",
    )


def _make_store_files() -> list[dict]:
    return make_delivered_files(
        f'{STORE_HEADER}\n1,a,a,100,\n2, B ,c,far,"corner, ""old"" town"\n3,a\nend of list\n',
        "CompetitionDistance,Store,StoreType\r\n20.5,2.0,d\r\n7,,a\r\n",
    )


def _make_presets(rng: random.Random) -> list[dict]:
    filter_options = {
        "year_no": [None, 2014, 2015, 2016, 2016, 2017, 2018, 0],
        "month_no": [None, None, 1, 2, 3, 12, 13],
        "store_type": [None, None, None, "A", "b", "B ", "Q"],
        "tier": [None, None, None, "Top Tier", "Mid Tier", "top tier"],
        "promo": [None, None, 0, 1, 2],
    }
    presets = [
        {name: rng.choice(options) for name, options in filter_options.items()}
        for _ in range(120)
    ]
    return [
        {"preset_id": preset_id, **preset}
        for preset_id, preset in enumerate([{}, *presets])
    ]
