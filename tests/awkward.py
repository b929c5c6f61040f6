"""Edge-case data for a small tram network with many ties, boundaries, nulls and invalid values.

All data is synthetic, including the names, PESEL numbers and deliberately malformed lines. Values
are sampled from short lists to force collisions. The stop times are skewed: one tram, one stop,
one route and one service date each account for a large share of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_file_line_rows, minutes

HIGH_VOLUME_DATE = date(2024, 12, 31)
SERVICE_DATES = [
    date(2003, 5, 29),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 5, 6),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 12, 30),
    HIGH_VOLUME_DATE,
    date(2025, 1, 1),
    date(2025, 1, 2),
    date(2025, 2, 3),
    date(2026, 12, 31),
    date(2027, 1, 1),
]
EXPORT_DATES = [date(y, m, 1) for y in (2023, 2024, 2025) for m in (1, 4, 10)]
TRIP_IDS = range(1, 61)
STOP_IDS = range(1, 15)
DRIVER_PESELS = [f"0099000000{n}" for n in range(6)]
INVALID_PESELS = [None, "", "0099000000", "00990000001\n", "٠٠٩٩٠٠٠٠٠٠١", " 0099000000"]
INVALID_CLOCK_TIMES = [
    None,
    "",
    "7.45",
    "07:61:00",
    "07:00:00\n",
    " 7:00:00",
    "107:00:00",
    "٧:00:00",
]
DELAYS = [
    None,
    -3,
    -0.01,
    0,
    0,
    0.01,
    0.5,
    1,
    2.5,
    5,
    5.01,
    5.01,
    6,
    7.5,
    10,
    15.01,
    15.02,
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    stop_times = _calls(rng)
    return {
        "stop_times": stop_times,
        "malfunction_reports": _generate_malfunction_reports(rng, stop_times),
        "driver_exports": _generate_driver_exports(rng),
        "weather": _generate_weather(rng),
        "holidays": [
            {"holiday_date": date(2025, 1, 1), "holiday_name": name}
            for name in ("Zulu", "Zulu", None, "Ära", "😀", "￮")
        ]
        + [
            {"holiday_date": date(2024, 12, 30), "holiday_name": None},
            {"holiday_date": date(2023, 5, 6), "holiday_name": "😀" * 101},
        ],
        **_generate_timetable(rng),
        **_generate_depot_files(),
    }


def generate_extreme_value_tables(seed: int = 2) -> dict[str, list[dict]]:
    """Generate edge-case tables with some values at the limits of their data types."""
    id_map = {1: 2**63 - 1, 2: -(2**63), 3: 0, 4: -1}
    date_map = {
        SERVICE_DATES[0]: date(1, 2, 1),
        SERVICE_DATES[1]: date(1582, 10, 10),
        SERVICE_DATES[-1]: date(9999, 1, 31),
    }
    max_decimal = Decimal("9999999.99")
    replacements = {
        **dict.fromkeys(
            ["trip_id", "stop_id", "route_id", "service_id", "export_row_id"], id_map
        ),
        "report_id": {3: 2**63 - 1, 6: -(2**63), 9: 0, 12: -1},
        "revision": {2: -(2**31), 3: 2**31 - 1},
        "line_no": {3: 0, 4: -(2**63), 5: 2**63 - 1},
        "stop_sequence": {
            -2: -(2**15),
            -1: 1 - 2**15,
            32_750: 2**15 - 2,
            32_751: 2**15 - 1,
        },
        "service_date": date_map,
        "export_date": {
            EXPORT_DATES[0]: date(1, 1, 1),
            EXPORT_DATES[-1]: date(9999, 12, 31),
        },
        "delay_caused_minutes": {40: max_decimal, -1: -max_decimal},
        "repair_duration_minutes": {-5: -(2**15)},
    }

    def to_extreme_value(row: dict, column: str):
        value = row[column]
        if isinstance(value, datetime):
            return datetime.combine(
                date_map.get(value.date(), value.date()), value.time()
            )
        if column == "delay_minutes" and row["service_date"] not in date_map:
            return {10: max_decimal, -3: -max_decimal}.get(value, value)
        return replacements.get(column, {}).get(value, value)

    return {
        name: [
            {column: to_extreme_value(row, column) for column in row} for row in rows
        ]
        for name, rows in generate_edge_case_tables(seed).items()
    }


def _maybe_inject_edge_case(rng: Random, default, edge_cases: list, rate: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _generate_clock_time(rng: Random, seconds: int) -> str | None:
    hours = f"{seconds // 3600:0{rng.choice([1, 2])}d}"
    return _maybe_inject_edge_case(
        rng, f"{hours}:{seconds // 60 % 60:02d}:{seconds % 60:02d}", INVALID_CLOCK_TIMES
    )


def _calls(rng: Random) -> list[dict]:
    stop_times = []
    for day in SERVICE_DATES:
        for trip_id in TRIP_IDS if day == HIGH_VOLUME_DATE else rng.sample(TRIP_IDS, 9):
            hour = rng.choice([0, 6, 7, 7, 7, 8, 15, 23, 31])
            seconds = hour * 3600 + 300 * rng.randrange(8)
            sequence = _maybe_inject_edge_case(rng, 1, [-2, 0, 32_750])
            stop_id = rng.choice(STOP_IDS)
            route_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 99])
            tram_id = rng.choice(["1", "1", "1", "2", "3", "4", "-5", "17"])
            driver_pesel = rng.choice(DRIVER_PESELS)
            for _ in range(rng.choice([1, 2, 5, 7, 8])):
                dwell_seconds = rng.choice([0, 0, 1, 60])
                lag = timedelta(
                    days=_maybe_inject_edge_case(
                        rng, 0, [-400, -1, 1, 2, 7, 8, 45, 700], 0.3
                    )
                )
                delay = _maybe_inject_edge_case(
                    rng, rng.choice(DELAYS), [-1500, 2000.55, 99_999.99], 0.01
                )
                stop_times.append(
                    {
                        "trip_id": trip_id,
                        "service_date": day,
                        "stop_sequence": sequence,
                        "stop_id": _maybe_inject_edge_case(
                            rng, stop_id, [3, 3, 3, 3, 3, 99], 0.25
                        ),
                        "route_id": _maybe_inject_edge_case(rng, route_id, [1, 2]),
                        "tram_id": _maybe_inject_edge_case(
                            rng, tram_id, [None, "", "01", " 1", "+1", "2", "404"]
                        ),
                        "driver_pesel": _maybe_inject_edge_case(
                            rng, driver_pesel, INVALID_PESELS
                        ),
                        "arrival_time": _generate_clock_time(rng, seconds),
                        "departure_time": _generate_clock_time(
                            rng, seconds + dwell_seconds
                        ),
                        "delay_minutes": minutes(delay),
                        "pickup_type": rng.choice([None, 0, 1, 3]),
                        "drop_off_type": rng.choice([None, 0, 1, 3]),
                        "recorded_at": _midnight(day)
                        + timedelta(seconds=seconds)
                        + lag,
                    }
                )
                seconds = max(
                    0, seconds + rng.choice([-60, 0, 59, 60, 120, 120, 300, 600])
                )
                sequence += _maybe_inject_edge_case(rng, 1, [2], 0.1)
                stop_id = stop_id % len(STOP_IDS) + rng.choice([1, 1, 1, 0]) or 1
    rng.shuffle(stop_times)
    return stop_times


def _generate_malfunction_reports(rng: Random, stop_times: list[dict]) -> list[dict]:
    rows = []
    for report_id in range(1, 161):
        for revision in rng.sample([1, 2, 3], rng.choice([1, 2, 3])):
            stop_time = rng.choice(stop_times[:90])
            jitter = rng.choice(
                [
                    -ONE_MICROSECOND,
                    0 * ONE_MICROSECOND,
                    0 * ONE_MICROSECOND,
                    ONE_MICROSECOND,
                ]
            )
            since_midnight = timedelta(
                hours=rng.choice([0, 7, 7, 7, 8, 23, 7 + 72, 7 + 168]),
                minutes=5 * rng.randrange(8),
            )
            row = {
                "report_id": report_id + 70_000 * (report_id % 3),
                "revision": revision,
                "trip_id": _maybe_inject_edge_case(
                    rng, stop_time["trip_id"], [None, 999]
                ),
                "service_date": _maybe_inject_edge_case(
                    rng, stop_time["service_date"], [None]
                ),
                "stop_sequence": _maybe_inject_edge_case(
                    rng, stop_time["stop_sequence"], [None, 77]
                ),
                "tram_id": rng.choice([None, "1", "1", "1", "2", "01", "17"]),
                "malfunction_id": rng.choice(
                    [None, "1", "1", "2", "3", "03", "9", "-1", "404"]
                ),
                "reported_at": _midnight(stop_time["service_date"])
                + since_midnight
                + jitter,
                "delay_caused_minutes": minutes(rng.choice([None, -1, 0, 2.5, 40])),
                "repair_duration_minutes": rng.choice(
                    [None, -5, 0, 5, 10, 60, 1020, 32_767]
                ),
                "is_on_site_repair": rng.choice([None, True, False]),
                "crew_note": rng.choice([None, "", "door stuck"]),
                "recorded_at": stop_time["recorded_at"]
                + timedelta(hours=rng.choice([-24, 0, 1, 24, 9000]))
                + jitter,
            }
            rows += [row] * _maybe_inject_edge_case(rng, 1, [2, 5], 0.2)
    rng.shuffle(rows)
    return rows


def _generate_driver_exports(rng: Random) -> list[dict]:
    categories = [
        "junior",
        "junior\r",
        "ju\rnior",
        "senior",
        "senior",
        "Senior",
        "",
        "\r",
        None,
    ]
    rows = [
        {
            "export_date": day,
            "driver_pesel": _maybe_inject_edge_case(rng, driver_pesel, INVALID_PESELS),
            "driver_name": _maybe_inject_edge_case(
                rng, "Ala", [None, "", "Ola", "😀" * 50, "x" * 51], 0.25
            ),
            "driver_surname": _maybe_inject_edge_case(
                rng, "Testowa", [None, "Przykładowa", "y" * 51], 0.15
            ),
            "experience_category": _maybe_inject_edge_case(
                rng, rng.choice(categories), ["z" * 50 + "\r", "z" * 51]
            ),
        }
        for day in EXPORT_DATES
        for driver_pesel in [*DRIVER_PESELS, "11990000009"]
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    rng.shuffle(rows)
    return [
        {"export_row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]


def _generate_weather(rng: Random) -> list[dict]:
    rows = []
    for day in SERVICE_DATES[2:]:
        for hour in rng.sample([0, 1, 7, 7.25, 9, 18, 23], 3):
            jitter = rng.choice([0, 0, 1]) * ONE_MICROSECOND
            row = {
                "observed_at": _midnight(day) + timedelta(hours=hour) + jitter,
                "conditions": rng.choice(
                    [None, "", " ", " Rain ", "RAIN", "clear", "fog\t"]
                ),
                "temperature_c": rng.choice([None, Decimal("-99.9"), Decimal("4.0")]),
                "precipitation_mm": rng.choice(
                    [None, Decimal(0), Decimal(0), Decimal("0.1")]
                ),
            }
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_timetable(rng: Random) -> dict[str, list[dict]]:
    def generate_snapshots(key_column: str, ids: range, make_columns) -> list[dict]:
        return [
            {key_column: id_, "snapshot_no": snapshot_no, **make_columns(id_)}
            for id_ in ids
            for snapshot_no in (
                [1, 2] if id_ <= 3 else rng.choice([[1], [2], [1, 2], [1, 2]])
            )
        ]

    def sample_text(default: str, max_length: int) -> str | None:
        return _maybe_inject_edge_case(
            rng,
            default,
            [None, "", "😀" * max_length, "x" * (max_length + 1), "other"],
            0.15,
        )

    def sample_coordinate(*choices: str) -> Decimal | None:
        return _maybe_inject_edge_case(rng, Decimal(rng.choice(choices)), [None])

    return {
        "agency": [
            {
                "agency_id": n,
                "agency_name": f"Line {n}",
                "agency_url": "",
                "agency_timezone": "UTC",
            }
            for n in (1, 2, 3)
        ],
        "routes": generate_snapshots(
            "route_id",
            range(1, 8),
            lambda n: {
                "agency_id": rng.choice([None, 1, 2, 9]),
                "route_short_name": sample_text(str(n // 2), 20),
                "route_long_name": sample_text("Ring", 255),
                "route_color": sample_text("#00ff00", 7),
            },
        ),
        "stops": generate_snapshots(
            "stop_id",
            STOP_IDS,
            lambda n: {
                "stop_name": sample_text(f"Stop {n // 2}", 100),
                "stop_lat": sample_coordinate(
                    "0", "-0.000001", "0.01", "0.019999", "0.29"
                ),
                "stop_lon": sample_coordinate("0", "0", "-0.01", "0.01"),
                "stop_code": sample_text("01", 50),
                "district": sample_text(
                    rng.choice(["Żar", "Żar", "żar", "Żar "]), 100
                ),
            },
        ),
        "trips": generate_snapshots(
            "trip_id",
            range(1, 59),
            lambda n: {
                "route_id": _maybe_inject_edge_case(rng, n % 5 + 1, [1, 99]),
                "service_id": _maybe_inject_edge_case(rng, n % 3 + 1, [1, 9]),
                "trip_headsign": sample_text("Loop", 255),
                "trip_short_name": sample_text("L", 50),
                "direction_id": _maybe_inject_edge_case(rng, n % 2, [None, 2, 1], 0.1),
                "wheelchair_accessible": _maybe_inject_edge_case(
                    rng, n % 3, [None, 1], 0.2
                ),
            },
        ),
        "calendar_dates": [
            {
                "service_id": service_id,
                "service_date": day,
                "exception_type": rng.choice([1, 1, 2]),
            }
            for service_id in (1, 2, 3, 4)
            for day in rng.sample(SERVICE_DATES, 10)
        ],
    }


def _generate_depot_files() -> dict[str, list[dict]]:
    trams = [
        *make_file_line_rows(
            1,
            "1,Alpha,1999-12-31,2023-01-01\r",
            " 2 ,Alpha, 2000-01-01 , \r",
            "+003,alpha ,2009-02-28,2024-02\r-29",
            "-5,Beta,1985-06-07,",
            "17,Beta,1985-06-07,",
            "",
            "\r",
            "﻿6,Beta,1985-06-07,",
            "tram_id,model,production_date,last_service_date",
            "7,Beta,1985-06-07",
            '8,"Beta, long",1985-06-07,',
            "9,,1985-06-07,",
            f"10,{'m' * 101},1985-06-07,",
            f"11,{'😀' * 100},1985-06-07,",
            "12,Beta,2023-02-29,",
            "13,Beta,1985-6-7,",
            "14,Beta,1985-06-07\r,",
            "15,Beta,1985-06-07,2024-01-01,",
            "16,Beta,0000-01-01,",
            "1234567890123456789,Beta,1985-06-07,",
            "999999999999999999, ,0001-01-01,9999-12-31",
            "\t18,Beta,1985-06-07,",
            "1,Alpha,never,",
        ),
        *make_file_line_rows(1, "017,Gamma,1985-06-07,", name="żółć + 100%.csv"),
        *make_file_line_rows(1, "19,Beta,1985-06-07,", name="_" + "long" * 70),
        *make_file_line_rows(
            2,
            "1,Alpha II,1999-12-31,",
            "2,Gamma,2020-01-01,",
            "2,Gamma,2020-01-01,",
            "3,,2020-01-01,",
            "4,Gamma,2020-01-01,2025-05-05",
            "17,Gamma,1985-06-07,",
        ),
    ]
    malfunctions = [
        *make_file_line_rows(
            1,
            '1,doors,"stuck, twice"\r',
            "2, Doors,\r",
            "3,brakes,worn",
            "4,brakes",
            "5,,worn",
            f"6,brakes,{'😀' * 255}\r",
            f"7,brakes,{'d' * 256}",
            f"8,{'t' * 101},",
            "x,brakes,worn",
            "9,lights,dim",
            " 9,lights,dim",
        ),
        *make_file_line_rows(
            2, "1,doors,", "3,wheels,flat", "9,lights,dim", "10,\r,\r\r", ",,"
        ),
    ]
    return {"trams_csv": trams, "malfunctions_csv": malfunctions}
