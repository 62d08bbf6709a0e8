"""Graph measures over drivers: teammate components and a finish-order PageRank.

Both are iterative Spark jobs over small per-iteration tables (one row per
driver) and never build all pairs of a group:

* Components: every driver is linked to one driver of each team and season it
  was in, which connects the same drivers as all teammate pairs would.
* PageRank: in a race, every driver behind v sends to v. The sum of those
  contributions is a suffix sum over the race's finishing order (race total
  minus the running sum up to v's place), so each iteration is one window per
  race plus an aggregate per driver, linear in result rows.

Each iteration's driver table is checkpointed to the shared checkpoint folder,
cutting lineage so an iteration never replays the ones before it after an
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.operators.components import connected_components
from racelake.plans.model import CURRENT_RESULTS_SQL, Archive
from racelake.sources.lake import stored

DAMPING = 0.85
# Largest total error of the scores.
PAGERANK_TOLERANCE = 1e-12


def _current_in_races(archive: Archive) -> DataFrame:
    return archive.current_results().join(archive.table("races").select("race_id", "race_year"), "race_id")


def teammate_memberships(current_with_year: DataFrame) -> DataFrame:
    return (
        current_with_year.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
        .select("driver_id", "race_year", "constructor_id")
        .distinct()
    )


def teammate_components(memberships: DataFrame) -> DataFrame:
    """driver_id, component_id (smallest driver id of its component), component_size."""
    members = stored(memberships)
    first = members.groupBy("race_year", "constructor_id").agg(F.min("driver_id").alias("first_id"))
    # Links to one driver of each team and season connect the same drivers as all pairs.
    roots = connected_components(members.join(first, ["race_year", "constructor_id"]), "driver_id", "first_id")
    labels = members.select("driver_id").distinct().join(roots.withColumnRenamed("node", "driver_id"), "driver_id", "left")
    labels = stored(labels.select("driver_id", F.coalesce("component", "driver_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("driver_id", "component_id", "component_size")


def finish_places(current_with_year: DataFrame) -> DataFrame:
    """One place per (race, driver): the smallest classified position."""
    return (
        current_with_year.where(F.col("driver_id").isNotNull() & F.col("position").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("place"))
    )


def finish_order_pagerank(places: DataFrame, spark: SparkSession) -> DataFrame:
    """PageRank over 'finished behind' edges, weights summed over races.

    The scores solve a linear system, here by stabilized biconjugate gradients,
    which take a fraction of the rounds that following the links over and over
    does. A remainder of ``r`` leaves an error of at most ``r / (1 - DAMPING)``.
    """
    by_race = Window.partitionBy("race_id")
    # Out-weight of a: drivers strictly ahead of a, summed over a's races.
    ahead = places.withColumn(
        "__ahead", F.count(F.lit(1)).over(by_race.orderBy("place").rangeBetween(Window.unboundedPreceding, -1))
    )
    weights = ahead.groupBy("driver_id").agg(F.sum("__ahead").alias("out_weight")).checkpoint(eager=True)
    table = places.repartition("race_id").checkpoint(eager=True)
    n = weights.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id bigint, score double")
    upto_place = by_race.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)

    def total(state: DataFrame, *values) -> tuple[float, ...]:
        return tuple(state.agg(*(F.coalesce(F.sum(value), F.lit(0.0)) for value in values)).first())

    def without_links(state: DataFrame, column: str, name: str) -> DataFrame:
        """``state`` with ``name``: ``column`` less what drivers pass on to each other of it, damped."""
        (dangling,) = total(state, F.when(F.col("out_weight") == 0, F.col(column)))
        share = state.select("driver_id", F.when(F.col("out_weight") > 0, F.col(column) / F.col("out_weight")).otherwise(0.0).alias("x"))
        behind = F.sum("x").over(by_race) - F.sum("x").over(upto_place)
        sent = table.join(share, "driver_id").withColumn("__behind", behind).groupBy("driver_id").agg(F.sum("__behind").alias("received"))
        passed = F.coalesce("received", F.lit(0.0)) + dangling / n
        return state.join(sent, "driver_id", "left").withColumn(name, F.col(column) - DAMPING * passed).drop("received").checkpoint(eager=True)

    score, rest, first, step, pull, half, turn = map(F.col, ("score", "rest", "first", "step", "pull", "half", "turn"))
    state = without_links(weights.withColumn("score", F.lit(1.0 / n)), "score", "linked")
    state = state.withColumn("rest", (1.0 - DAMPING) / n - F.col("linked")).drop("linked").withColumns({"first": rest, "step": rest})
    along, left = total(state, first * rest, F.abs(rest))
    while left > PAGERANK_TOLERANCE * (1 - DAMPING):
        state = without_links(state, "step", "pull")
        length = along / total(state, first * pull)[0]
        state = without_links(state.withColumn("half", rest - length * pull), "half", "turn")
        common, size = total(state, turn * half, turn * turn)
        bend = common / size if size else 0.0
        state = state.withColumns({"score": score + length * step + bend * half, "rest": half - bend * turn})
        before, (along, left) = along, total(state, first * rest, F.abs(rest))
        if along and bend:
            onward = rest + along / before * length / bend * (step - bend * pull)
            state = state.withColumn("step", onward).drop("pull", "half", "turn")
        else:  # no direction left from this start
            state = state.withColumns({"first": rest, "step": rest}).drop("pull", "half", "turn")
            (along,) = total(state, rest * rest)
    return state.select("driver_id", "score")


# Jobs over a delivery folder.


def run_teammate_components(spark: SparkSession, source: str) -> DataFrame:
    return teammate_components(teammate_memberships(_current_in_races(Archive(spark, source))))


def run_finish_order_pagerank(spark: SparkSession, source: str) -> DataFrame:
    return finish_order_pagerank(finish_places(_current_in_races(Archive(spark, source))), spark)


# Reference SQL (DuckDB, over the raw tables registered under their names):
# components by reachability over explicit teammate links.

TEAMMATE_COMPONENTS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT c.driverId AS driver_id, r.year, c.constructorId
    FROM ({CURRENT_RESULTS_SQL}) c JOIN races r ON c.raceId = r.raceId
    WHERE c.driverId IS NOT NULL AND c.constructorId IS NOT NULL
), links AS (
    SELECT DISTINCT a.driver_id AS a, b.driver_id AS b
    FROM members a JOIN members b ON a.year = b.year AND a.constructorId = b.constructorId
), reach(driver_id, other) AS (
    SELECT DISTINCT driver_id, driver_id FROM members
    UNION
    SELECT reach.driver_id, links.b FROM reach JOIN links ON links.a = reach.other
), labelled AS (
    SELECT driver_id, min(other) AS component_id FROM reach GROUP BY driver_id
)
SELECT driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled
"""
