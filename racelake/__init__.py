"""racelake: motor-racing results analytics on Spark.

Raw deliveries (circuits, races, constructors, drivers, results, lap times,
pit stops, qualifying) are loaded into typed processed tables, joined into one
race-results table, scored and summarised into standings, dominance reports
and lap, pit-stop and qualifying analytics. Every job is a DataFrame plan that
Spark optimises and distributes; nothing is computed on the Spark driver.

Layout:
    sources/    raw schemas, delivery readers, table writers, the lake layout
    functions/  column expressions (names, timestamps, lap-time parsing, lineage)
    operators/  reusable DataFrame operators (current results, ranks, runs,
                graph iterations, approximate summaries)
    plans/      the jobs: ingestion, presentation tables, reports, analytics
    streaming/  Structured Streaming jobs over results, laps and pit stops
"""

__version__ = "0.1.0"
