"""The jobs: staging, leaderboards, reports, column jobs, checks, landing and publishing.

Every job is a function of (spark, tables_dir) returning a DataFrame."""
