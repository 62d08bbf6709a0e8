"""Lap-time profile clusters: typical shapes of a driver's race.

Each (race, driver) with enough timed laps gets shape features from its lap
times relative to its own median lap, leaving out laps with a pit stop:

* ``trend``: slope of relative lap time over race distance (positive = fading),
* ``spread``: standard deviation of relative lap time,
* ``slow_share``: share of laps 20% or more over the median (safety cars,
  incidents),
* ``late_vs_early``: mean relative time of the last third over the first third,
* ``stops``: pit stops made.

Features are standardised and grouped with Spark ML k-means. Every step is a
per-(race, driver) aggregate or a distributed ML pass; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.partitions import spread
from racelake.plans.model import Archive

CLUSTERS = 4
SEED = 7
SLOW_FACTOR = 1.2
FEATURES = ["trend", "spread", "slow_share", "late_vs_early", "stops"]


def profile_features(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    key = ["race_id", "driver_id"]
    known = F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    timed = lap_times.where(known & F.col("milliseconds").isNotNull()).select(*key, "lap", "milliseconds", F.lit(0).alias("__stop"))
    stops = pit_stops.where(known).select(*key, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("__stop"))
    per_car = Window.partitionBy(*key)
    # Stops travel with the laps, so that one shuffle by car serves every step.
    each = spread(timed.unionByName(stops), *key).distinct()
    on_stop = F.col("lap").isNotNull() & (F.max("__stop").over(Window.partitionBy(*key, "lap")) == 1)
    clean = (
        each.withColumn("__on_stop", on_stop)
        .withColumn("stops", F.sum("__stop").over(per_car).cast("double"))
        .where((F.col("__stop") == 0) & ~F.col("__on_stop"))
    )
    scaled = (
        clean.withColumn("__median", F.percentile_approx("milliseconds", 0.5, 1000).over(per_car))
        .withColumn("__rel", F.col("milliseconds") / F.col("__median"))
        .withColumn("__laps", F.max("lap").over(per_car))
        .withColumn("__frac", F.col("lap") / F.col("__laps"))
    )
    feats = scaled.groupBy(*key).agg(
        F.count(F.lit(1)).alias("laps"),
        F.try_divide(F.covar_pop("__frac", "__rel"), F.var_pop("__frac")).alias("trend"),
        F.stddev_pop("__rel").alias("spread"),
        F.avg((F.col("__rel") >= SLOW_FACTOR).cast("double")).alias("slow_share"),
        (
            F.avg(F.when(F.col("__frac") > 2 / 3, F.col("__rel")))
            / F.avg(F.when(F.col("__frac") <= 1 / 3, F.col("__rel")))
        ).alias("late_vs_early"),
        F.first("stops").alias("stops"),
    )
    return feats.fillna(0.0, subset=["trend", "late_vs_early"])


def lap_profile_clusters(features: DataFrame) -> DataFrame:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(featuresCol="__features", predictionCol="cluster", k=CLUSTERS, seed=SEED),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("race_id", "driver_id", "laps", *FEATURES, "cluster")


def run_lap_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    a = Archive(spark, source)
    features = profile_features(a.table("lap_times"), a.table("pit_stops")).checkpoint(eager=True)
    return lap_profile_clusters(features)
