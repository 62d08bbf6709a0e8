"""Declared schemas of the eight raw datasets.

Raw deliveries are never schema-inferred: each dataset is read with the field
order and types below. Field names follow the raw files (camelCase). Ids are
64-bit. The combined results delivery also carries ``file_date``, the delivery
batch it came in (in a dated folder layout this comes from the folder name).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


CIRCUITS = _fields(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
)

RACES = _fields(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

CONSTRUCTORS = _fields(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

DRIVER_NAME = _fields(("forename", StringType()), ("surname", StringType()))

DRIVERS = _fields(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("name", DRIVER_NAME),
    ("nationality", StringType()),
    ("url", StringType()),
    ("code", StringType()),
    ("dob", DateType()),
    ("number", IntegerType()),
)

RESULT_FIELDS = _fields(
    ("constructorId", LongType()),
    ("driverId", LongType()),
    ("fastestLap", IntegerType()),
    ("fastestLapSpeed", StringType()),
    ("fastestLapTime", StringType()),
    ("grid", IntegerType()),
    ("laps", IntegerType()),
    ("milliseconds", IntegerType()),
    ("number", IntegerType()),
    ("points", FloatType()),
    ("position", IntegerType()),
    ("positionOrder", IntegerType()),
    ("positionText", StringType()),
    ("raceId", LongType()),
    ("rank", StringType()),
    ("resultId", LongType()),
    ("statusId", StringType()),
    ("time", StringType()),
)

# The combined results delivery: one batch per file_date.
RESULTS = StructType(RESULT_FIELDS.fields + [StructField("file_date", StringType(), True)])

PIT_STOPS = _fields(
    ("raceId", LongType()),
    ("stop", StringType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES = _fields(
    ("raceId", LongType()),
    ("position", IntegerType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING = _fields(
    ("raceId", LongType()),
    ("qualifyId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q2", StringType()),
    ("q3", StringType()),
    ("q1", StringType()),
)

# What each statusId of a result stands for, a lookup table beside the datasets.
STATUS = _fields(
    ("statusId", LongType()),
    ("status", StringType()),
)

RAW = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}
