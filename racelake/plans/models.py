"""Learned predictions from pre-race information: finishing order and the
chance of not being classified.

Features use only what is known before a race: the car's grid slot (a
pit-lane start, grid 0, counts as the back of the field), its best qualifying
place, the size of the field, and form from earlier races (the driver's
running average earlier in the same season and last season's average; the
driver's and team's non-classification rate last season). Form windows are
per (driver, season), never a driver's whole career in one partition.

Models are Spark ML estimators trained on seasons up to ``TRAIN_LAST_YEAR``, and
every later entry is scored by them. Without any entry to learn from, fitting
fails.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.plans.careers import calendar
from racelake.plans.model import Archive

TRAIN_LAST_YEAR = 2020
ORDER_FEATURES = ["grid_slot", "qual_slot", "field", "season_form", "last_season_form"]
RETIRE_FEATURES = ["grid_share", "qual_missing", "field", "driver_dnf_last", "team_dnf_last"]


def race_entries(current: DataFrame, cal: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Current results rows with their race's season and date and the pre-race features."""
    rows = current.where(F.col("driver_id").isNotNull()).join(
        cal.select("race_id", "race_year", "race_date"), "race_id"
    )
    field = F.count(F.lit(1)).over(Window.partitionBy("race_id"))
    rows = rows.withColumn("field", field.cast("double"))
    rows = rows.withColumn(
        "grid_slot",
        F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field")).cast("double"),
    )
    quali = qualifying.where(F.col("driver_id").isNotNull()).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("qual_place")
    )
    rows = rows.join(quali, ["race_id", "driver_id"], "left").withColumn(
        "qual_slot", F.coalesce(F.col("qual_place").cast("double"), F.col("grid_slot"))
    ).withColumn("qual_missing", F.col("qual_place").isNull().cast("double"))
    rows = rows.withColumn("grid_share", F.col("grid_slot") / F.col("field"))
    rows = rows.withColumn("not_classified", F.col("position").isNull().cast("double"))

    earlier = (
        Window.partitionBy("driver_id", "race_year")
        .orderBy("race_date", "race_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("__season_form", F.avg("position_order").over(earlier))
    per_season = rows.groupBy("driver_id", "race_year").agg(
        F.avg("position_order").alias("last_season_form"),
        F.avg("not_classified").alias("driver_dnf_last"),
    ).withColumn("race_year", F.col("race_year") + 1)
    team_season = rows.where(F.col("constructor_id").isNotNull()).groupBy("constructor_id", "race_year").agg(
        F.avg("not_classified").alias("team_dnf_last")
    ).withColumn("race_year", F.col("race_year") + 1)
    rows = rows.join(per_season, ["driver_id", "race_year"], "left").join(
        team_season, ["constructor_id", "race_year"], "left"
    )
    return rows.select(
        "race_id",
        "driver_id",
        "race_year",
        "grid",
        "position_order",
        "not_classified",
        "grid_slot",
        "qual_slot",
        "qual_missing",
        "field",
        "grid_share",
        F.coalesce("__season_form", "last_season_form", "grid_slot").alias("season_form"),
        F.coalesce("last_season_form", "grid_slot").alias("last_season_form"),
        "driver_dnf_last",
        "team_dnf_last",
    )


def _split(entries: DataFrame, last_year: int) -> tuple[DataFrame, DataFrame]:
    return entries.where(F.col("race_year") <= last_year), entries.where(F.col("race_year") > last_year)


def predict_finish_position(entries: DataFrame) -> DataFrame:
    """race_id, driver_id, predicted_order: the expected finishing place of every later entry with a grid slot and a place."""
    usable = entries.where(F.col("position_order").isNotNull() & F.col("grid").isNotNull())
    assembler = VectorAssembler(inputCols=ORDER_FEATURES, outputCol="features")
    train, scored = _split(usable, TRAIN_LAST_YEAR)
    learner = LinearRegression(featuresCol="features", labelCol="position_order", regParam=0.01)
    out = learner.fit(assembler.transform(train)).transform(assembler.transform(scored))
    return out.select("race_id", "driver_id", F.col("prediction").alias("predicted_order"))


def predict_retirement(entries: DataFrame) -> DataFrame:
    """race_id, driver_id, p_not_classified: the chance of every later entry not to be classified."""
    train, scored = _split(entries, TRAIN_LAST_YEAR)
    base_rate = train.agg(F.avg("not_classified")).first()[0] or 0.0
    filled = {c: base_rate for c in ("driver_dnf_last", "team_dnf_last")}
    assembler = VectorAssembler(inputCols=RETIRE_FEATURES, outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="not_classified", regParam=0.01)
    out = learner.fit(assembler.transform(train.fillna(filled))).transform(assembler.transform(scored.fillna(filled)))
    return out.select("race_id", "driver_id", vector_to_array("probability")[1].alias("p_not_classified"))


# Jobs over a delivery folder.


def _entries(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    return race_entries(a.current_results(), calendar(a), a.table("qualifying")).checkpoint(eager=True)


def run_predict_finish_position(spark: SparkSession, source: str) -> DataFrame:
    return predict_finish_position(_entries(spark, source))


def run_predict_retirement(spark: SparkSession, source: str) -> DataFrame:
    return predict_retirement(_entries(spark, source))
