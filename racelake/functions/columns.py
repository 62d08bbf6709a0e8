"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python in the loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A time of day written HH:mm:ss with a real hour, minute and second.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# A lap or session time written M:SS.mmm (minutes, seconds below 60, millis).
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def full_name(name: Column) -> Column:
    """Forename, one space, surname from the driver name struct.

    NULL when either part is NULL (``concat`` semantics); nothing is trimmed.
    """
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column, time: Column) -> Column:
    """Race date and local start time read together as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    NULL, never an error, when the time is missing, ``\\N``, empty, lacks
    seconds or is not a valid time of day.
    """
    valid = time.rlike(TIME_OF_DAY)
    return F.when(
        valid,
        F.make_timestamp(
            F.year(date),
            F.month(date),
            F.dayofmonth(date),
            F.substring(time, 1, 2).cast("int"),
            F.substring(time, 4, 2).cast("int"),
            F.substring(time, 7, 2).cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of a ``M:SS.mmm`` text; NULL for ``\\N``, empty or any other text."""
    minutes = F.regexp_extract(text, LAP_TIME, 1)
    seconds = F.regexp_extract(text, LAP_TIME, 2)
    millis = F.regexp_extract(text, LAP_TIME, 3)
    value = (
        minutes.cast("long") * 60000 + seconds.cast("long") * 1000 + millis.cast("long")
    ).cast("int")
    return F.when(text.rlike(LAP_TIME), value)


def stamp_lineage(df: DataFrame, data_source: str, file_date: str | None = None) -> DataFrame:
    """Append load time, source label and, for dated deliveries, the batch date.

    ``current_timestamp`` is fixed once per query, so all rows of one load share
    one ``ingestion_date``.
    """
    cols = {"ingestion_date": F.current_timestamp(), "data_source": F.lit(data_source)}
    if file_date is not None:
        cols["file_date"] = F.lit(file_date)
    return df.withColumns(cols)


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")
