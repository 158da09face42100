"""A small synthetic building dataset with the edge cases that the jobs must handle.

It covers overlapping tariffs and a price with nine decimal places; zero and negative floor areas;
an out-of-range rating; names with line breaks; identical buildings that tie in every ranking;
constant meters; DST transitions; empty and non-ASCII keys; and deliberately malformed text.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metermill.domain import WEATHER_MEASURES

DAYS = [
    date(2023, 1, 14),
    date(2023, 3, 25),
    date(2023, 3, 26),
    date(2023, 6, 30),
    date(2023, 10, 29),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 6, 29),
    date(2024, 6, 30),
    date(2024, 12, 31),
]
TIMESTAMP_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%d/%m/%Y %H:%M",
    "%m/%d/%Y %H:%M:%S",
)
INVALID_VALUES = (
    None,
    "",
    "NA",
    "N/A",
    "null",
    "ERR",
    "NaN",
    "inf",
    "4f",
    "1 204,50",
    "1e999",
    'say "hi"',
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2023-01-14",
    "2023-1-14 24:00:00",
    "31/2/2023 10:00",
    "2023-1-14T10:00:00Z",
)

BUILDINGS = [
    (
        "B01",
        'École "Nord", aile\nouest',
        "ecole",
        "Brévan-l'Étang",
        1200,
        1965,
        "F",
        200,
    ),
    ("B02", " Mairie \\ annexe ", "mairie", "Brévan-l'Étang", 1, 1990, "A", 0),
    ("B03", "Piscine", "piscine", "Orlac", 2000, 2010, "C", 80),
    ("B04", "Gymnase", "gymnase", "Orlac", 0, 1978, "G", 40),
    ("B05", "Médiathèque", "mediatheque", "NA", 400, 2001, "z", 16),
    ("B06", "", "ecole", "", -8, 1955, "D", 3),
    ("B07", "Jumelle", "mairie", "Sans-Station", 2, 1999, "B", 10),
    ("B08", "Jumelle", "mairie", "Sans-Station bis", 2, 1999, "B", 10),
    ("B09", "Constante", "gymnase", "Orlac", 300, 1984, "E", 25),
    ("B10", "Muette", "ecole", "Orlac", 500, 1970, "E", 90),
    ("B11", "Fermée", "mediatheque", "Orlac", 640, 2015, "B", 30),
]
TARIFFS = [
    (date(2023, 1, 1), date(2023, 6, 30), "electricite", 0.125),
    (date(2023, 6, 30), date(9999, 12, 31), "electricite", 0.187654321),
    (date(2023, 3, 26), date(2024, 6, 29), "gaz", 0.05),
    (date(2024, 12, 1), date(2024, 12, 31), "gaz", 0.1045),
    (date(2023, 1, 1), date(2024, 12, 31), "eau", 3.75),
    (date(2023, 1, 1), date(2024, 12, 31), "vapeur", -0.01),
]
EDGE_CASE_READINGS = [
    ("B01", "2023-01-14 05:10:00", "", "1.00", ""),
    ("B01", "2023-01-14 05:20:00", "", "1.01", ""),
    (
        "B01",
        "2023-01-14 05:00:00",
        "électricité / 100%" * 20,
        "1.004999999999999",
        "kWh",
    ),
    ("B01", "2023-01-14 05:00:00", "other", "1.0050000000001", "kWh"),
    ("B01", "2023-01-14 05:00:00", "01", "10000", "kWh"),
    ("B03", "2024-12-31 05:00:00", "vapeur", "12.25", "t"),
    ("B03", "2024-12-31 06:00:00", "vapeur", "10000,01", "t"),
    ("B03", " 3/4/2023 7:5:9\t", "gaz", " +.5e1 ", "kWh"),
    ("B03", "03/25/2023 10:00", "gaz", "5.", "kwh"),
    ("B03", "2023-03-25 11:30:00", "gaz", "0", "kwh"),
    ("B03", "2023-03-25T11:30:00", "gaz", "-0.00", "KWH"),
    ("b01", "2023-01-14 05:00:00", "eau", "7,5", "m3"),
    ("b01", "14/01/2023 05:00", "eau", "7.50", "m³"),
    ("", "2023-01-14 05:00:00", "eau", "2", "m3"),
]
LATE_LINES = [
    "building_id,ts,energy,consumption,unit",
    "B09,2023-01-14 03:00:00,electricite,1.00,MWh",
    "B09,2023-01-14 04:00:00,electricite,9000,kWh",
    '"B09","14/01/2023 05:30","electricite","8,01","kWh"',
    "B09,2023-01-14 06:30:00,electricite,0.7,kWh",
    "B99,2025-02-01 00:00:00,gaz,3,kWh",
    "B01,2023-01-14 05:00:00,chaleur urbaine,4,kWh",
    "",
    "building_id,ts,energy,consumption,unit",
    ",2023-01-14 03:00:00,eau,1,m3",
    'B09,,"",1,m3',
    'B09,2023-01-14 07:00:00,gaz,"see ""log"", page 2",kWh',
    'B09,2023-01-14 07:00:00,gaz,"27.92,kWh',
    "B09;2023-01-14 07:00:00;gaz;1;kWh",
    "B09,2023-01-14 07:00:00,gaz,18,10,kWh",
]


def build_tables() -> dict[str, pa.Table]:
    """Build the five raw input tables, keyed by name."""
    rng = random.Random(7)
    string_type = pa.string()
    int_type = pa.int32()
    date_type = pa.date32()
    reading_columns = ("building_id", "ts", "energy", "consumption", "unit")
    weather_columns = ("town", "ts", *WEATHER_MEASURES)
    tariff_types = {
        "valid_from": date_type,
        "valid_to": date_type,
        "energy": string_type,
        "unit_price": pa.float64(),
    }
    return {
        "meter_readings": _build_table(
            _generate_readings(rng), dict.fromkeys(reading_columns, string_type)
        ),
        "weather_observations": _build_table(
            _generate_weather_reports(rng), dict.fromkeys(weather_columns, string_type)
        ),
        "buildings": _build_table(
            BUILDINGS,
            dict.fromkeys(
                ("building_id", "building_name", "building_type", "town"), string_type
            )
            | {
                "area_m2": int_type,
                "year_built": int_type,
                "rating": string_type,
                "occupants": int_type,
            },
        ),
        "tariffs": _build_table(TARIFFS, tariff_types),
        "late_csv_lines": _build_table(
            [
                ("late.csv", line_no, line)
                for line_no, line in enumerate(LATE_LINES, start=1)
            ],
            {"file_name": string_type, "line_no": pa.int64(), "line_text": string_type},
        ),
    }


def write(tables: dict[str, pa.Table], folder: Path) -> str:
    """Write the tables to ``folder`` as Parquet files and return its path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_table(rows: list[tuple], column_types: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _hourly_timestamps() -> list[datetime]:
    return [
        datetime(day.year, day.month, day.day, hour)
        for day in DAYS
        for hour in range(24)
    ]


def _simulate_temperature(ts: datetime) -> float:
    return (
        11
        - 10 * math.cos(ts.month * math.tau / 12)
        - 3 * math.cos(ts.hour * math.tau / 24)
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = list(EDGE_CASE_READINGS)
    for ts_hour in _hourly_timestamps():
        raw_ts = ts_hour.isoformat(" ")
        is_closed = (
            datetime(2023, 12, 31, 21) <= ts_hour <= datetime(2024, 1, 1, 3)
            or ts_hour.hour == 2
        )
        rows.append(
            (
                "B11",
                raw_ts,
                "electricite",
                str(0 if is_closed else 90 + ts_hour.hour % 3),
                "kWh",
            )
        )
        rows.append(("B09", raw_ts, "electricite", "0.7", "kWh"))
        rows.append(("B09", raw_ts, "gaz", "0.7", "kWh"))
        tied_consumption = f"{rng.uniform(300, 900):.2f}"
        rows += [
            (tied_id, raw_ts, "electricite", tied_consumption, "kWh")
            for tied_id in ("B07", "B08")
        ]
        baselines = {
            "electricite": 40 if 7 <= ts_hour.hour <= 18 else 15,
            "gaz": 20 + 9 * max(18 - _simulate_temperature(ts_hour), 0),
            "eau": 0.4,
        }
        for scale, building_id in enumerate(
            ("B01", "B02", "B03", "B04", "B05", "B06", "X99"), start=1
        ):
            for energy, baseline in baselines.items():
                for minute in (0, 20, 40) if building_id == "B01" else (0,):
                    ts = ts_hour + timedelta(minutes=minute)
                    rows += _simulate_deliveries(
                        rng, building_id, ts, energy, baseline * scale
                    )
    rng.shuffle(rows)
    return rows


def _simulate_deliveries(
    rng: random.Random, building_id: str, ts: datetime, energy: str, baseline: float
):
    """Yield the raw rows for one reading: usually one, sometimes missing, repeated or malformed."""
    for _ in range(rng.choices((0, 1, 2, 3), (6, 88, 5, 1))[0]):
        factor = rng.choices((1, 12, -1, 4000), (95, 3, 1, 1))[0]
        value = (
            f"{baseline * factor * rng.uniform(0.8, 1.2):.{rng.choice((2, 2, 2, 3))}f}"
        )
        value = rng.choices(
            (value, value.replace(".", ","), rng.choice(INVALID_VALUES)), (86, 12, 2)
        )[0]
        raw_ts = ts.strftime(rng.choice(TIMESTAMP_FORMATS))
        raw_ts = rng.choices((raw_ts, rng.choice(INVALID_TIMESTAMPS)), (99, 1))[0]
        yield building_id, raw_ts, energy, value, "m3" if energy == "eau" else "kWh"


def _generate_weather_reports(rng: random.Random) -> list[tuple]:
    rows = [("Orlac", " 2023-01-14 00:00:00", "1", "1", "1", "1", "1")]
    for town in ("Brévan-l'Étang", "Orlac", "NA", "", ' Ville, "dite"\nbasse '):
        for ts_hour in _hourly_timestamps():
            for _ in range(rng.choices((0, 1, 2), (10, 75, 15))[0]):
                values = [
                    rng.choices(
                        (_simulate_temperature(ts_hour) + rng.uniform(-1, 1), -70, 50),
                        (96, 3, 1),
                    )[0],
                    rng.uniform(-5, 110),
                    rng.uniform(-20, 700),
                    rng.uniform(0, 40),
                    rng.choice((0, 0, 0, 2.5)),
                ]
                raw_values = [
                    rng.choice(INVALID_VALUES) if rng.random() < 0.2 else f"{v:.1f}"
                    for v in values
                ]
                if town == "NA":
                    raw_values[3] = None
                if town == "Orlac" and ts_hour.date() in DAYS[:1] + DAYS[2:5]:
                    raw_values[1] = raw_values[4] = "NA"
                ts = ts_hour + timedelta(minutes=rng.choice((0, 0, 30)))
                observation = (
                    town,
                    ts.strftime(rng.choice(TIMESTAMP_FORMATS)),
                    *raw_values,
                )
                rows += [observation] * rng.choices((1, 4), (9, 1))[0]
    rng.shuffle(rows)
    return rows
