"""Row-by-row builders for small test datasets. All stations, files and readings are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake import schemas
from stationlake.schemas import TableSpec

START_TIME = datetime(2021, 1, 1)
TABLES = (
    schemas.CSV_LINES,
    schemas.SOURCE_FILES,
    schemas.BRONZE,
    *schemas.SILVER_TABLES,
)

_RAW_DEFAULTS = dict(
    row_index="1",
    data="2024-01-05",
    hora="12:00",
    precipitacao="0.0",
    temperatura="20.0",
    umidade="50",
    vento_velocidade="2.0",
    region="SE",
    state="AA",
    station="MADE UP",
    station_code="S1",
    latitude="-20.5",
    longitude="-45.25",
)


def hash_key(*parts: object) -> str:
    text = "||".join(str(part) for part in parts if part is not None)
    return hashlib.sha256(text.encode()).hexdigest()


def hour_at(offset: int) -> datetime:
    return START_TIME + timedelta(hours=offset)


def to_csv_line(fields: Iterable[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


HEADER_LINE = to_csv_line(schemas.CSV_HEADERS)


def make_raw_fields(**overrides: str | None) -> dict:
    """Return a raw record with valid defaults and `overrides` applied."""
    return dict.fromkeys(schemas.RAW_COLUMNS) | _RAW_DEFAULTS | overrides


def make_csv_record(**overrides: str | None) -> str:
    """Return a CSV line with valid defaults and `overrides` applied."""
    return to_csv_line(make_raw_fields(**overrides).values())


def to_arrow_table(rows: Sequence[dict], spec: TableSpec) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spec.schema))


def write_csv_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_archived_files(data_dir: str) -> dict[str, list[str]]:
    """Return the lines in a dataset's `csv_lines` table, grouped by source file."""
    files: dict[str, list[str]] = {}
    for row in (
        pq.read_table(f"{data_dir}/csv_lines.parquet").sort_by("line_no").to_pylist()
    ):
        blank_header = [] if row["line_no"] == 1 else [""]
        files.setdefault(row["source_file"], blank_header).append(row["line_text"])
    return files


class DataSet:
    """Builder for all tables of a dataset. Tables with no rows are written empty."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {spec.name: [] for spec in TABLES}
        self._known: set[tuple] = set()

    def deliver(
        self, source_file: str, lines: Iterable[str], first_line: int = 1
    ) -> None:
        for line_no, text in enumerate(lines, first_line):
            self.rows["csv_lines"].append(
                dict(source_file=source_file, line_no=line_no, line_text=text)
            )

    def list_file(self, source_file: str, arrived_at: datetime) -> None:
        self.rows["source_files"].append(
            dict(source_file=source_file, arrived_at=arrived_at)
        )

    def add_bronze(self, source_file: str = "a.csv", **overrides: str | None) -> None:
        row = make_raw_fields(**overrides)
        row |= dict(
            source_file=source_file, parsed_date=date.fromisoformat(row["data"])
        )
        self.rows["bronze_readings"].append(row)

    def _member(self, spec: TableSpec, key: str, *values: object) -> str:
        if (key, *values) not in self._known:
            self._known.add((key, *values))
            self.rows[spec.name].append(
                dict(zip(spec.columns, (key, *values), strict=True))
            )
        return key

    def place(
        self,
        station: str,
        latitude: float | None = -20.5,
        longitude: float | None = -45.25,
        region: str = "se",
        state: str | None = "aa",
    ) -> str:
        """Add a location and return its key."""
        key = hash_key(station, state, region, latitude, longitude)
        return self._member(
            schemas.DIM_LOCATION, key, station, region, state, latitude, longitude
        )

    def observe(
        self,
        location_key: str | None,
        observed_at: datetime,
        hour_text: str | None = None,
        alert: tuple[str, str] = ("normal", "low"),
        condition: tuple[str, str, str] = ("normal", "normal", "low"),
        **columns: object,
    ) -> dict:
        """Add a fact row and the date-time, condition and alert dimension rows it references."""
        day = observed_at.date()
        hour = f"{observed_at:%H}:00" if hour_text is None else hour_text
        season = ("Winter", "Spring", "Summer", "Autumn")[day.month % 12 // 3]
        date_attributes = (day, hour, day.day, day.month, day.year, season)
        facts = self.rows[schemas.FACT.name]
        row = dict(
            fact_key=hash_key(len(facts)),
            observation_id=str(len(facts)),
            date_time_key=self._member(
                schemas.DIM_DATE_TIME, hash_key(day, hour), *date_attributes
            ),
            location_key=location_key,
            condition_key=self._member(
                schemas.DIM_CONDITION, hash_key(*condition), *condition
            ),
            alert_key=self._member(schemas.DIM_ALERT, hash_key(*alert), *alert),
            source_file="a.csv",
            temperature=20.0,
            humidity=50.0,
        )
        facts.append(row | columns)
        return facts[-1]

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for spec in TABLES:
            pq.write_table(
                to_arrow_table(self.rows[spec.name], spec),
                folder / f"{spec.name}.parquet",
            )
        return str(folder)
