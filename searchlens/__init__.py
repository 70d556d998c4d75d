"""searchlens: search-interest analytics on Spark.

The package lands daily search-interest extracts (interest by country, related
queries, related topics) into partitioned Parquet, stages and ranks them, and
publishes top and rising leaderboards in batch or incrementally.  It also ships
general DataFrame operators (pivot, unpivot, aligned unions, spines, keys, date,
URL and distance columns, load by period) and data-quality checks.

Layout:
    sources/    reading landed tables and CSV files, raw-zone and core-table sinks
    functions/  Column expressions (dates, text, URLs, keys, numbers)
    operators/  DataFrame -> DataFrame operators (ranking, reshaping, set ops, checks)
    plans/      the pipeline's jobs: staging, leaderboards, reports, landing, publishing
    streaming/  Structured Streaming jobs (continuous landing, incremental refresh)
"""

__version__ = "0.1.0"
