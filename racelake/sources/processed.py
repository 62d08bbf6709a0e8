"""Column mapping from raw deliveries to processed tables.

Each processed table keeps the raw values unchanged and renames fields to
snake case; ``url`` and the results ``statusId`` are dropped, and the driver
name struct is flattened to one text. Lineage columns are added by the loaders
(``functions.columns.stamp_lineage``), not here, so reports can use these
shapes straight from the deliveries without a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.columns import full_name, race_timestamp

# (processed column, raw column or a function building the expression), in
# processed column order.
_SHAPES = {
    "circuits": [
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ],
    "races": [
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("race_timestamp", lambda: race_timestamp(F.col("date"), F.col("time"))),
    ],
    "constructors": [
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ],
    "drivers": [
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("name", lambda: full_name(F.col("name"))),
        ("nationality", "nationality"),
        ("code", "code"),
        ("dob", "dob"),
        ("number", "number"),
    ],
    "results": [
        ("constructor_id", "constructorId"),
        ("driver_id", "driverId"),
        ("fastest_lap", "fastestLap"),
        ("fastest_lap_speed", "fastestLapSpeed"),
        ("fastest_lap_time", "fastestLapTime"),
        ("grid", "grid"),
        ("laps", "laps"),
        ("milliseconds", "milliseconds"),
        ("number", "number"),
        ("points", "points"),
        ("position", "position"),
        ("position_order", "positionOrder"),
        ("position_text", "positionText"),
        ("race_id", "raceId"),
        ("rank", "rank"),
        ("result_id", "resultId"),
        ("time", "time"),
    ],
    "pit_stops": [
        ("race_id", "raceId"),
        ("stop", "stop"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ],
    "lap_times": [
        ("race_id", "raceId"),
        ("position", "position"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ],
    "qualifying": [
        ("race_id", "raceId"),
        ("qualify_id", "qualifyId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q2", "q2"),
        ("q3", "q3"),
        ("q1", "q1"),
    ],
}

# Results columns in delivery order, snake case, status kept: the shape of
# the de-duplicated and upserted results tables.
RESULTS_WITH_STATUS = [
    ("constructor_id", "constructorId"),
    ("driver_id", "driverId"),
    ("fastest_lap", "fastestLap"),
    ("fastest_lap_speed", "fastestLapSpeed"),
    ("fastest_lap_time", "fastestLapTime"),
    ("grid", "grid"),
    ("laps", "laps"),
    ("milliseconds", "milliseconds"),
    ("number", "number"),
    ("points", "points"),
    ("position", "position"),
    ("position_order", "positionOrder"),
    ("position_text", "positionText"),
    ("race_id", "raceId"),
    ("rank", "rank"),
    ("result_id", "resultId"),
    ("status_id", "statusId"),
    ("time", "time"),
    ("file_date", "file_date"),
]


def processed_columns(dataset: str) -> list[str]:
    return [name for name, _ in _SHAPES[dataset]]


def to_processed(dataset: str, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The processed shape of a raw dataset; ``keep`` passes extra raw columns through."""
    cols = [
        (F.col(src) if isinstance(src, str) else src()).alias(name)
        for name, src in _SHAPES[dataset]
    ]
    return raw.select(*cols, *[F.col(c) for c in keep])


def results_snake(raw_results: DataFrame) -> DataFrame:
    """All nineteen results columns renamed to snake case, values unchanged."""
    return raw_results.select(*[F.col(src).alias(dst) for dst, src in RESULTS_WITH_STATUS])
