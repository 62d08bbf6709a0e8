"""Reports written in Spark SQL over the registered views agree with the
DataFrame jobs."""

from __future__ import annotations

from racelake.plans import dominance
from racelake.plans.model import Archive
from tests.compare import assert_same, spark_rows

DOMINANT_TEAMS_BY_YEAR_SPARK_SQL = """
SELECT team_name, race_year, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results
WHERE team_name IN (
    SELECT team_name FROM (
        SELECT team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS team_rank
        FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 50)
    WHERE team_rank <= 5)
GROUP BY team_name, race_year
ORDER BY race_year, avg_points DESC
"""


def test_sql_over_views_matches_dataframe_job(spark, sf01):
    names = Archive(spark, sf01).register_views()
    assert "calculated_race_results" in names
    by_sql = spark.sql(DOMINANT_TEAMS_BY_YEAR_SPARK_SQL)
    assert_same(by_sql, spark_rows(dominance.run_dominant_teams_by_year(spark, sf01)))
    assert spark.sql("SELECT count(*) FROM driver_standings WHERE rank = 1").first()[0] > 0


def test_register_stored_table_in_catalog(spark, sf001):
    from racelake.plans import ingest
    from racelake.sources.deliveries import Deliveries
    from racelake.sources.lake import Lake

    lake = Lake.scratch(spark, "catalog")
    ingest.load_dataset(Deliveries(spark, sf001), lake, "races")
    lake.register(spark, "processed", "races", "racelake_processed")
    stored = spark.table("racelake_processed.races")
    assert stored.count() == Deliveries(spark, sf001).races().count()
    # Partitioned by season: the catalog knows every season folder.
    assert spark.sql("SHOW PARTITIONS racelake_processed.races").count() == stored.select("race_year").distinct().count()


def test_whole_table_overwrite_drops_missing_seasons(spark, sf001):
    from pyspark.sql import functions as F

    from racelake.sources.lake import Lake, overwrite

    lake = Lake.scratch(spark, "overwrite")
    path = lake.processed("seasons")
    seasons = spark.range(5).select((F.col("id") + 2000).cast("int").alias("race_year"), F.col("id").alias("n"))
    overwrite(seasons, path, ["race_year"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        overwrite(seasons.where("race_year < 2002"), path, ["race_year"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert sorted(r.race_year for r in spark.read.parquet(path).collect()) == [2000, 2001]
