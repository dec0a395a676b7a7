"""Edge-case test dataset. All text, including the corrupted lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from stationlake.schemas import CSV_HEADERS, FACT, MEASURES, RAW_FIELDS
from tests.builders import (
    HEADER_LINE,
    DataSet,
    to_csv_line,
    make_raw_fields,
    make_csv_record,
    hash_key,
)

_NUMERIC_STRINGS = [
    *(None, "", "  ", "ERR", "///", "23,4", "-", "-9999", "-9999.0 ", "-0.1", "-0.0"),
    *(".2", "4e-1", "+10.0", " 7.5\t", "5.", "0.005", "14.175", "1234567.125"),
]
_RAW_MEASURE_COLUMNS = [
    field.raw for field in RAW_FIELDS if field.canonical in MEASURES
]
_DAYS = ["1969-12-31", "2021-01-01", "2023-12-31", "2024-01-02", "2024-06-01"]
_TEMPERATURES = [
    "-20",
    "-20.1",
    "-0.05",
    "9.99",
    "10",
    "25",
    "40",
    "40.1",
    "60",
    "60.1",
]
_HUMIDITIES = ["0", "39.9", "40", "70", "90", "90.1", "100", "100.1"]
_WIND_SPEEDS = [None, "2.99", "3", "8", "15", "15.1"]
_REGIONS = [
    "se",
    "Se",
    "01",
    "1.0",
    "ÑANDÚ",
    "北",
    "a/b=c%2F*",
    "x" * 400,
    "_x",
    "..",
    "\tSE",
]
_DATE_STRINGS = [
    *(
        " 2024-01-05 ",
        "2024-\t01-05",
        "\t2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
    ),
    *(
        "2024/01/05",
        "2024-01-05T00",
        "05-01-2024",
        "0000-01-01",
        "+2024-01-05",
        "２０２４-01-05",
        None,
    ),
    *("13/1/2024", "01/13/2024", "29/02/2023", "2024-01-05T07"),
]
_ALERTS = [
    *[("normal", "low")] * 5,
    *[("storm_risk", "high"), ("heatwave", "high"), ("windstorm", "medium")] * 2,
    *[("windstorm", "high"), ("Normal", "LOW"), ("", "severe")],
]
_CONDITIONS = [("cold", "dry", "low"), ("hot", "humid", "high"), ("hot", "Humid", "")]
# Covers stations near a pole, across the date line, on a grid point, isolated and co-located.
_COORDINATES = [
    *(
        (89.6, 10.0),
        (89.7, -170.0),
        (-90.0, 0.0),
        (0.2, 179.9),
        (0.1, -179.9),
        (0.4, 180.0),
    ),
    *(
        (-20.0, -45.0),
        (-20.4, -44.3),
        (-21.2, -44.9),
        (-0.5, -0.5),
        (0.5, 0.5),
        (55.0, 100.0),
    ),
    *[(-20.5, -45.25)] * 8,
]


def _add_source_files(dataset: DataSet) -> None:
    fields = list(make_raw_fields(station="SÃO, INVENTADO").values())
    dataset.deliver(
        "dates.csv",
        [HEADER_LINE, *(make_csv_record(data=date_str) for date_str in _DATE_STRINGS)],
    )
    regions = [*_REGIONS, " SE ", "  ", None, "__HIVE_DEFAULT_PARTITION__"]
    dataset.deliver(
        "regions.csv",
        [HEADER_LINE, *(make_csv_record(region=region) for region in regions)],
    )
    dataset.deliver(
        "ragged ü+%.csv",
        [
            *(
                "\ufeff" + HEADER_LINE,
                make_csv_record(),
                make_csv_record(),
                "",
                " \t\f",
                HEADER_LINE,
                "#noise",
                ",",
                "\u00a0",
            ),
            *(to_csv_line(fields[:count]) for count in (1, 2, 20, 21, 26)),
            to_csv_line([*fields, "", "surplus"]),
            ",".join(f'"{field or ""}"' for field in fields),
            make_csv_record(station="back\\slash, and comma\\"),
            make_csv_record(row_index="#1", station="y" * 9000),
            make_csv_record() + "," * 30_000,
            "\x00\x1a",
        ],
    )
    dataset.deliver(
        "reversed.csv",
        [to_csv_line(CSV_HEADERS[::-1]), to_csv_line(fields[::-1]), make_csv_record()],
    )
    dataset.deliver(
        "narrow.csv", ["region,Data,region,data", "NE,2024-03-01,SE,x", "NE", "N,,,,"]
    )
    dataset.deliver(
        "wide.csv",
        [to_csv_line(["", *CSV_HEADERS, "extra"]), to_csv_line(["0", *fields, "9"])],
    )
    dataset.deliver("header_only.csv", [HEADER_LINE])
    dataset.deliver("blank_header.csv", [" ", make_csv_record()])
    dataset.deliver("mark_only.csv", ["\ufeff", make_csv_record()])
    dataset.deliver(
        "_no_header", [make_csv_record(), make_csv_record(data="never")], first_line=2
    )
    dataset.deliver(
        "starts_with_record.csv",
        [make_csv_record(row_index="7"), make_csv_record(row_index="8")],
    )
    dataset.deliver("f0.csv", [HEADER_LINE, make_csv_record(temperatura="21.5")])
    dataset.deliver("f1.csv", [HEADER_LINE])


def _add_bronze_rows(dataset: DataSet, rng: random.Random) -> None:
    def sample_value(common_values: list, edge_cases: list) -> str | None:
        return rng.choice(edge_cases if rng.random() < 0.1 else common_values)

    for index in range(40):
        dataset.list_file(
            f"f{index}.csv", datetime(2024, 1, 1) + timedelta(hours=index % 9 * 17)
        )
    dataset.add_bronze("f1.csv", region="ONLY_HERE")
    for _ in range(700):
        file_name = sample_value(
            [f"f{index}.csv" for index in range(38)], ["unlisted.csv", " f2.csv"]
        )
        fields = {
            column: sample_value(["1.5"], _NUMERIC_STRINGS)
            for column in _RAW_MEASURE_COLUMNS
        }
        fields |= dict(
            row_index=rng.choice([None, "9", "10", " 10"]),
            data=rng.choice(_DAYS),
            hora=sample_value(
                ["00:00", "23:00"], [None, "", " 03:00", "0300 UTC", "24:00", "3:00"]
            ),
            precipitacao=sample_value(["0", "0.005", "12.25", "50"], _NUMERIC_STRINGS),
            temperatura=sample_value(_TEMPERATURES, _NUMERIC_STRINGS),
            umidade=sample_value(_HUMIDITIES, _NUMERIC_STRINGS),
            vento_velocidade=sample_value(_WIND_SPEEDS, _NUMERIC_STRINGS),
            region=sample_value(["SE"], _REGIONS),
            state=sample_value(["AA"], [None, "", " aa", "É"]),
            station_code=sample_value(
                ["S1", "S2"], [None, " ", "s1", " S1 ", "\U0001f324", "\uffee"]
            ),
            latitude=sample_value(
                ["-20.5"], [None, "-9999", "-0.0", "0", "0.0001", "1e7", "12345678.5"]
            ),
            longitude=sample_value(["-45.25"], [None, "-9999", "-0.00025", "0.001"]),
        )
        dataset.add_bronze(file_name, **fields)
        if rng.random() < 0.3:
            station = rng.choice(["MADE UP", " made up", "B"])
            dataset.add_bronze(file_name, **fields | {"station": station})


def _add_star_schema_rows(dataset: DataSet, rng: random.Random) -> None:
    station_codes = [
        "",
        " ",
        "s1",
        "S1",
        "Ünï",
        "\U0001f324",
        "\uffee",
        *(f"T{n}" for n in range(13)),
    ]
    for index, (station_code, coordinates) in enumerate(
        zip(station_codes, _COORDINATES, strict=True)
    ):
        region, state = [("se", "aa"), ("se", None), ("ne", "aa"), ("", "")][index % 4]
        location_key = dataset.place(station_code, *coordinates, region, state)
        edge_case_keys = [
            None,
            hash_key("no such place"),
            dataset.place(station_code, None, -9999.0, region, state),
        ]
        dataset.place(station_code, -9999.0, None, region, state)
        if index in (6, 7):
            edge_case_keys += [
                dataset.place(
                    station_code, coordinates[0] + 0.25, coordinates[1], "ne", "bb"
                )
            ] * 20
        for start in (
            datetime(1969, 12, 31),
            datetime(2020, 12, 30),
            datetime(2022, 1, 30),
        ):
            temperature = 14.17
            observed_at = start
            alert = _ALERTS[0]
            for _ in range(45):
                observed_at += timedelta(
                    hours=rng.choice([0, 0, *[1] * 14, 2, 3, 4, 7, 8, 24])
                )
                if rng.random() < 0.3:
                    temperature = rng.choice(
                        [-20, -0.25, -0.3, 7.17, 14.17, 14.18, 22.17, 60]
                    )
                    alert = rng.choice(_ALERTS)
                row = dataset.observe(
                    (
                        rng.choice(edge_case_keys)
                        if rng.random() < 0.02 * len(edge_case_keys)
                        else location_key
                    ),
                    observed_at,
                    rng.choice([None] * 40 + ["0300 UTC", "24:00", "", "03:00\n"]),
                    alert,
                    rng.choice(_CONDITIONS),
                    fact_key=hash_key(rng.randrange(2000)),
                    observation_id=rng.choice(
                        [None, "9", "10", "\U0001f324", "\uffee"]
                    ),
                    source_file=rng.choice(["a.csv", "b.csv", "B.csv"]),
                    temperature=temperature,
                    humidity=50.0 if index % 4 == 3 else rng.choice([0, 33.3, 91, 100]),
                    pressure=rng.choice([None, 1013.1]),
                    rainfall_hourly=rng.choice(
                        [None, None, *[0] * 30, 0.005, 19.995, 50, 100]
                    ),
                    solar_radiation=rng.choice([None, 0, 812.5]),
                    temperature_min=rng.choice([None, -9999, 5, 25]),
                    temperature_max=rng.choice([None, -9999, 20]),
                    dew_point=rng.choice([None, -9999, 3.3, temperature - 2]),
                    wind_direction=rng.choice(
                        [None, -9999, 0, 22.5, 135, 337.5, 360, 361.005]
                    ),
                    wind_speed=rng.choice([None, 0, 2.995, 3, 8]),
                    wind_gust=rng.choice([None, -9999, -1, 12.5]),
                )
                if rng.random() < 0.03:
                    key = rng.choice(["date_time_key", "condition_key", "alert_key"])
                    row[key] = hash_key("lost")
                if rng.random() < 0.05:
                    dataset.rows[FACT.name].append(row)

    dataset.place("never heard from", 10.0, 10.0)
    dataset.observe(dataset.place("heard once", None, None), datetime(2022, 6, 1))
    # Add two fact rows with the same key and a bronze row that corrects them.
    key = hash_key("77", hash_key("2021-01-01", "00:00"), dataset.place("S1"))
    for _ in range(2):
        dataset.observe(
            dataset.place("S1"), datetime(2021, 1, 1), fact_key=key, pressure=990.0
        )
    dataset.add_bronze("f3.csv", row_index="77", data="2021-01-01", hora="00:00")


def build_edge_case_dataset(seed: int = 7) -> DataSet:
    dataset, rng = DataSet(), random.Random(seed)
    _add_source_files(dataset)
    _add_bronze_rows(dataset, rng)
    _add_star_schema_rows(dataset, rng)
    return dataset
