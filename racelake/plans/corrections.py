"""What repeated deliveries of a race changed, and who led the season at each delivery.

A race can be delivered several times; each delivery replaces the one before.
Both jobs number the deliveries of every race and look at neighbours in that
sequence, so the deliveries are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.plans.model import Archive


def delivered_versions(results: DataFrame) -> DataFrame:
    """Distinct rows with their race's delivery number and the date of its next delivery.

    ``delivery`` counts the dates on which the race was delivered, from 1;
    ``next_date`` is null on the last one.
    """
    race = Window.partitionBy("race_id")
    rows = results.where(F.col("race_id").isNotNull()).repartition("race_id").distinct()
    numbered = rows.withColumn("delivery", F.dense_rank().over(race.orderBy("file_date")))
    return numbered.withColumn("next_date", F.min("file_date").over(race.orderBy("delivery").rangeBetween(1, 1)))


def results_corrections(results: DataFrame) -> DataFrame:
    """Results added, removed or changed from one delivery of a race to its next.

    One shuffle on race_id serves the numbering and the comparison.
    """
    columns = ("race_id", "result_id", "file_date", "driver_id", "position", "points")
    rows = delivered_versions(results.where(F.col("result_id").isNotNull()).select(*columns))
    order = Window.partitionBy("race_id", "result_id").orderBy("delivery")
    value = F.struct("driver_id", "position", "points")
    before = F.when(F.lag("delivery").over(order) == F.col("delivery") - 1, F.lag(value).over(order))
    stays = F.coalesce(F.lead("delivery").over(order) == F.col("delivery") + 1, F.lit(False))
    rows = rows.select("*", value.alias("new"), before.alias("old"), stays.alias("stays"))

    def change(when, date: str, kind: str, driver: str, old: str | None, new: str | None):
        side = lambda name, field, dtype: F.col(f"{name}.{field}") if name else F.lit(None).cast(dtype)
        return F.when(
            when,
            F.struct(
                F.col(date).alias("file_date"),
                F.col(f"{driver}.driver_id").alias("driver_id"),
                F.lit(kind).alias("change"),
                side(old, "position", "int").alias("old_position"),
                side(new, "position", "int").alias("new_position"),
                side(old, "points", "float").alias("old_points"),
                side(new, "points", "float").alias("new_points"),
            ),
        )

    differs = F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    changes = F.array(
        change((F.col("delivery") > 1) & F.col("old").isNull(), "file_date", "added", "new", None, "new"),
        change(differs, "file_date", "changed", "new", "old", "new"),
        change(~F.col("stays") & F.col("next_date").isNotNull(), "next_date", "removed", "new", "new", None),
    )
    found = rows.select("race_id", "result_id", F.explode(F.array_compact(changes)).alias("c"))
    return found.select("race_id", "result_id", "c.*")


def season_leaders_as_delivered(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per delivery date and season it touched: the drivers leading on what was known then.

    Every delivery of a race adds its points and takes back those of the
    delivery before. Running sums per driver then hold from one date to the
    driver's next. Each such period is split into aligned ranges of 1, 2, 4, ...
    dates, of which only the best total is kept, so a date finds its leaders in a
    few ranges instead of among all drivers.
    """
    rows = delivered_versions(results).join(races.select("race_id", "race_year"), "race_id")
    season = Window.partitionBy("race_year").orderBy("file_date")
    dates = (
        rows.groupBy("race_year", "file_date")
        .agg(F.countDistinct(F.when(F.col("delivery") == 1, F.col("race_id"))).alias("first_seen"))
        .select("race_year", "file_date", F.sum("first_seen").over(season).alias("races_known"), (F.row_number().over(season) - 1).alias("number"))
    )
    points = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    scored = (
        rows.where(F.col("driver_id").isNotNull())
        .groupBy("race_year", "driver_id", "file_date", "next_date")
        .agg(F.sum(points).alias("points"), F.count(F.lit(1)).alias("rows"))
    )
    steps = scored.select(
        "race_year",
        "driver_id",
        F.inline(
            F.array(
                F.struct(F.col("file_date").alias("since"), "points", "rows"),
                F.struct(F.col("next_date").alias("since"), (-F.col("points")).alias("points"), (-F.col("rows")).alias("rows")),
            )
        ),
    ).where(F.col("since").isNotNull())
    driver = Window.partitionBy("race_year", "driver_id").orderBy("since")
    totals = (
        steps.groupBy("race_year", "driver_id", "since")
        .agg(F.sum("points").alias("points"), F.sum("rows").alias("rows"))
        .select(
            "race_year",
            "driver_id",
            "since",
            F.lead("since").over(driver).alias("until"),
            F.sum("points").over(driver).alias("leader_points"),
            F.sum("rows").over(driver).alias("rows"),
        )
        .where(F.col("rows") > 0)
    )
    levels = int(dates.agg(F.max("number")).first()[0] or 0).bit_length() + 1
    numbers = dates.select("race_year", F.col("file_date").alias("since"), F.col("number").alias("first"))
    ends = numbers.select("race_year", F.col("since").alias("until"), F.col("first").alias("end"))
    periods = totals.join(numbers, ["race_year", "since"]).join(ends, ["race_year", "until"], "left")
    periods = periods.withColumn("end", F.coalesce("end", F.lit(1 << levels)))
    ranges = periods.select("race_year", "driver_id", "leader_points", F.explode(_aligned_ranges("first", "end", levels)).alias("range"))
    best = F.max("leader_points").over(Window.partitionBy("race_year", "range"))
    ranges = ranges.withColumn("best", best).where(F.col("leader_points") == F.col("best"))

    around = F.explode(F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright("number", k).alias("place")) for k in range(levels + 1))))
    found = dates.select("race_year", "file_date", "races_known", around.alias("range")).join(ranges, ["race_year", "range"])
    leading = F.max("leader_points").over(Window.partitionBy("race_year", "file_date"))
    return (
        found.withColumn("leading", leading)
        .where(F.col("leader_points") == F.col("leading"))
        .select("file_date", "race_year", F.col("driver_id").alias("leader_driver_id"), "leader_points", "races_known")
    )


def _aligned_ranges(first: str, end: str, levels: int) -> Column:
    """The numbers from ``first`` to before ``end`` as ranges (level, place): 2**level numbers from place * 2**level on."""
    ranges = []
    for k in range(levels + 1):
        low, high = F.shiftright(F.col(first) + (1 << k) - 1, k), F.shiftright(end, k)
        odd = low % 2
        for place, taken in ((low, (odd == 1) & (low < high)), (high - 1, (high % 2 == 1) & (low + odd < high))):
            ranges.append(F.when(taken, F.struct(F.lit(k).alias("level"), place.cast("int").alias("place"))))
    return F.array_compact(F.array(*ranges))


# Jobs over a delivery folder.


def run_results_corrections(spark: SparkSession, source: str) -> DataFrame:
    return results_corrections(Archive(spark, source).table("results"))


def run_season_leaders_as_delivered(spark: SparkSession, source: str) -> DataFrame:
    archive = Archive(spark, source)
    return season_leaders_as_delivered(archive.table("results"), archive.table("races"))


# Reference SQL (DuckDB, over the raw tables registered under their names).

RESULTS_CORRECTIONS_SQL = """
WITH sent AS (
    SELECT DISTINCT raceId, resultId, file_date, driverId, position, points
    FROM results WHERE raceId IS NOT NULL AND resultId IS NOT NULL
), pairs AS (
    SELECT raceId, file_date, lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS before
    FROM (SELECT DISTINCT raceId, file_date FROM sent)
), new AS (
    SELECT s.*, p.before FROM sent s JOIN pairs p ON s.raceId = p.raceId AND s.file_date = p.file_date
    WHERE p.before IS NOT NULL
), old AS (
    SELECT s.* EXCLUDE (file_date), p.file_date FROM sent s JOIN pairs p ON s.raceId = p.raceId AND s.file_date = p.before
)
SELECT coalesce(n.raceId, o.raceId) AS race_id, coalesce(n.resultId, o.resultId) AS result_id,
       coalesce(n.file_date, o.file_date) AS file_date,
       CASE WHEN n.raceId IS NULL THEN o.driverId ELSE n.driverId END AS driver_id,
       CASE WHEN n.raceId IS NULL THEN 'removed' WHEN o.raceId IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.position AS old_position, n.position AS new_position, o.points AS old_points, n.points AS new_points
FROM new n FULL JOIN old o ON n.raceId = o.raceId AND n.resultId = o.resultId AND n.file_date = o.file_date
WHERE n.raceId IS NULL OR o.raceId IS NULL OR n.driverId IS DISTINCT FROM o.driverId
   OR n.position IS DISTINCT FROM o.position OR n.points IS DISTINCT FROM o.points
"""

SEASON_LEADERS_AS_DELIVERED_SQL = """
WITH sent AS (
    SELECT DISTINCT s.*, r.year FROM results s JOIN races r ON s.raceId = r.raceId
), touched AS (
    SELECT DISTINCT file_date, year FROM sent
), latest AS (
    SELECT t.file_date AS known_on, t.year, s.raceId, max(s.file_date) AS file_date
    FROM touched t JOIN (SELECT DISTINCT raceId, year, file_date FROM sent) s
      ON s.year = t.year AND s.file_date <= t.file_date
    GROUP BY ALL
), totals AS (
    SELECT l.known_on, l.year, s.driverId, sum(coalesce(CAST(s.points AS DOUBLE), 0)) AS points
    FROM latest l JOIN sent s ON s.raceId = l.raceId AND s.file_date = l.file_date
    WHERE s.driverId IS NOT NULL
    GROUP BY ALL
), races_known AS (
    SELECT known_on, year, count(*) AS n FROM latest GROUP BY ALL
)
SELECT t.known_on AS file_date, t.year AS race_year, t.driverId AS leader_driver_id,
       t.points AS leader_points, k.n AS races_known
FROM totals t JOIN races_known k ON k.known_on = t.known_on AND k.year = t.year
QUALIFY t.points = max(t.points) OVER (PARTITION BY t.known_on, t.year)
"""
