"""How much of a driver's dominance is the driver's own, and how much the cars'.

Every scored finish is explained by a common mean, a number for its driver and
a number for its car (a team in one season). The numbers minimize the squared
errors plus a penalty on their own squares, which keeps them near zero where
there is little data. Drivers who changed teams link the cars, and so the eras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.plans.model import Archive, calculated_race_results

PENALTY = 5.0
#: Largest error left in any driver's or car's number, in points per race.
TOLERANCE = 1e-4


def _key(name: str):
    """A text that is never null and differs for different names, null being one of them."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def driver_vs_car(scored: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per driver name: scored finishes, mean score, driver_level and car_level.

    The rows are first added up per driver and car. The numbers then solve one
    linear equation per driver and per car, by conjugate gradients: each round
    is one join of the pairs with the current direction. No eigenvalue of the
    equations is below the penalty, so the remainder divided by it bounds the
    error left and tells when to stop.
    """
    pairs = (
        scored.groupBy("driver_name", "team_name", "race_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("calculated_points").cast("double").alias("points"))
        .select("driver_name", _key("driver_name").alias("driver"), F.struct(_key("team_name"), "race_year").alias("car"), "n", "points")
        .checkpoint()
    )
    rows, points = pairs.agg(F.sum("n"), F.sum("points")).first()
    mean = points / rows if rows else 0.0
    parts = _solve(pairs, mean, penalty)
    drivers = parts.where(F.col("of.driver").isNotNull()).select("of.driver", F.col("value").alias("driver_part"))
    cars = parts.where(F.col("of.car").isNotNull()).select("of.car", F.col("value").alias("car_part"))
    profile = pairs.join(cars, "car").groupBy("driver", "driver_name").agg(
        F.sum("n").alias("total_races"),
        (F.sum("points") / F.sum("n")).alias("avg_points"),
        (mean + F.sum(F.col("n") * F.col("car_part")) / F.sum("n")).alias("car_level"),
    )
    return profile.join(drivers, "driver").select(
        "driver_name", "total_races", "avg_points", (mean + F.col("driver_part")).alias("driver_level"), "car_level"
    )


def _solve(pairs: DataFrame, mean: float, penalty: float) -> DataFrame:
    """of (driver, car), value: the number of each driver and car, ``of`` holding one of the two."""
    nobody, no_car = F.lit(None).cast("string").alias("driver"), F.lit(None).cast(pairs.schema["car"].dataType).alias("car")
    driver, car = F.struct("driver", no_car), F.struct(nobody, "car")
    links = pairs.select(
        F.inline(F.array(F.struct(driver.alias("of"), car.alias("to"), "n", "points"), F.struct(car.alias("of"), driver.alias("to"), "n", "points")))
    ).checkpoint()
    weight = F.sum("n") + penalty
    rest = F.sum("points") - mean * F.sum("n")
    state = links.groupBy("of").agg(weight.alias("weight"), rest.alias("rest")).select(
        "of", "weight", F.lit(0.0).alias("value"), "rest", (F.col("rest") / F.col("weight")).alias("step")
    ).checkpoint()
    scaled = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    size = F.sum(F.col("rest") * F.col("rest"))
    before, left = state.agg(scaled, size).first()
    while left and left**0.5 > TOLERANCE * penalty:
        pulled = links.join(state.select(F.col("of").alias("to"), "step"), "to").groupBy("of").agg(F.sum(F.col("n") * F.col("step")).alias("pull"))
        state = state.join(pulled, "of").withColumn("pull", F.col("pull") + F.col("weight") * F.col("step")).checkpoint()
        length = before / state.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        state = state.withColumns({"value": F.col("value") + length * F.col("step"), "rest": F.col("rest") - length * F.col("pull")}).drop("pull")
        after, left = state.agg(scaled, size).first()
        state = state.withColumn("step", F.col("rest") / F.col("weight") + after / before * F.col("step"))
        before = after
    return state.select("of", "value")


def run_driver_vs_car(spark: SparkSession, source: str) -> DataFrame:
    return driver_vs_car(calculated_race_results(Archive(spark, source).race_results()))
