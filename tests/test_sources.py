"""CSV landing files, generated series and spines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchlens.operators.generate import date_spine, generate_series
from searchlens.schemas import RELATED_QUERIES, TREND_REGIONS
from searchlens.sources.fetch_results import shape_region_interest
from searchlens.sources.landing_csv import read_landing_csv, write_landing_csv
from searchlens.sources.tables import read_table
from tests.helpers import assert_same, rows_of


def test_csv_round_trip_keeps_quotes_and_separators(spark, sf_dir, tmp_path):
    rows = read_table(spark, sf_dir, "related_queries")
    # Made-up rows for the test: text holding the separator, quotes and a country code NA.
    odd = spark.createDataFrame(
        [('a;b "c"', 5, "top", 20240101, "NA", 'x"y', "20240101NA_t1_related_queries.csv",
          dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
         ("hörbuch", None, "rising", 20240101, "DE", "hörbuch",
          "20240101DE_t2_related_queries.csv", dt.datetime(2024, 1, 2))], RELATED_QUERIES)
    both = rows.unionByName(odd)
    folder = str(tmp_path / "landing")
    write_landing_csv(both, folder)
    back = read_landing_csv(spark, folder, "related_queries", pattern="part-*.csv")
    assert_same(rows_of(back), rows_of(both), "round trip")
    # Spark's part files do not follow the landing names, so the default glob skips them.
    assert read_landing_csv(spark, folder, "related_queries").count() == 0
    assert read_landing_csv(spark, str(tmp_path / "missing"), "trends").count() == 0


def test_csv_day_filter_by_file_name(spark, sf_dir, tmp_path):
    rows = read_table(spark, sf_dir, "trend_regions").filter(F.col("date") == 20240101)
    folder = tmp_path / "day"
    write_landing_csv(rows, str(folder / "tmp"))
    part = next((folder / "tmp").glob("part-*.csv"))
    part.rename(folder / "20240101US_tabc_trends.csv")
    got = read_landing_csv(spark, str(folder), "trends", day=20240101)
    assert_same(rows_of(got), rows_of(rows), "day files")
    assert read_landing_csv(spark, str(folder), "trends", day=20240102).count() == 0


def test_region_frame_named_by_position(spark):
    api = spark.createDataFrame([("Spain", "ES", 40, 20240101, "es-ES")],
                                "name string, code string, v long, date long, hl string")
    out = shape_region_interest(api)
    assert out.columns == ["geoName", "geoCode", "value", "date", "hl"]
    assert out.schema["value"].dataType == TREND_REGIONS["value"].dataType


def test_series_and_spine(spark):
    assert [r[0] for r in generate_series(spark, 4).collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    days = [r[0] for r in date_spine(spark, "day", dt.date(2018, 1, 1),
                                      dt.date(2018, 1, 10)).orderBy("date_day").collect()]
    assert len(days) == 9 and days[-1] == dt.date(2018, 1, 9)
    months = date_spine(spark, "month", dt.date(2018, 1, 31), dt.date(2018, 4, 1))
    assert sorted(r[0] for r in months.collect()) == [
        dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31)]
    with pytest.raises(ValueError):
        date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 2))


def _write_fetcher_files(rows_df, folder, with_file_columns):
    """Write one ';'-CSV per landing file, named as the fetcher names them, dated by loaded_at."""
    import os
    pdf = rows_df.toPandas()
    pdf["value"] = pdf["value"].astype("Int64")
    for (name, landed), part in pdf.groupby(["source_file", "loaded_at"]):
        out = part if with_file_columns else part.drop(columns=["source_file", "loaded_at"])
        path = folder / name
        out.to_csv(path, sep=";", index=False)
        stamp = landed.to_pydatetime().replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def test_land_landing_files_of_one_day(spark, sf_dir, tmp_path):
    from searchlens.plans.landing import land_landing_files
    from searchlens.operators.ranking import current_landings
    from searchlens.sources import raw_zone
    day = 20240315
    rows = read_table(spark, sf_dir, "trend_regions").filter(F.col("date") == day)
    # Only the latest landing of each file is kept as a file (files are replaced on disk).
    current = current_landings(rows)
    landing = tmp_path / "landing"
    landing.mkdir()
    _write_fetcher_files(current, landing, with_file_columns=True)
    days = land_landing_files(spark, str(landing), str(tmp_path / "raw"), day=day)
    assert days["trends"] == [day] and days["related_queries"] == []
    got = raw_zone.read_zone(spark, str(tmp_path / "raw" / "trend_regions"), TREND_REGIONS)
    assert_same(rows_of(got), rows_of(current), "csv day landed")


def test_landing_file_name_and_time_fill_missing_columns(spark, sf_dir, tmp_path):
    day = 20240315
    rows = read_table(spark, sf_dir, "trend_regions").filter(F.col("date") == day)
    landing = tmp_path / "landing"
    landing.mkdir()
    _write_fetcher_files(rows, landing, with_file_columns=False)
    got = read_landing_csv(spark, str(landing), "trends", day=day, from_file=True)
    assert got.columns == list(TREND_REGIONS.fieldNames())
    # Modification times keep milliseconds, so compare landing times at that precision.
    ms = F.date_trunc("millisecond", F.col("loaded_at").cast("timestamp")).cast("timestamp_ntz")
    keys = ["source_file", "geoCode", "value"]
    expected = rows.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    want = rows.join(expected, ["source_file", "loaded_at"]).select(*keys, ms.alias("t"))
    assert_same(rows_of(got.select(*keys, ms.alias("t"))), rows_of(want.distinct()), "from file")


def test_current_landings_take_more_tasks_for_more_rows(spark, monkeypatch):
    from searchlens.operators import ranking
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 20)
    rows = spark.range(1200).selectExpr("concat('f', id % 300) AS source_file", "id % 4 AS value",
                                        "timestamp_ntz'2024-01-01' + make_dt_interval(id div 600) AS loaded_at")
    current = ranking.current_landings(rows.unionByName(rows))
    sizes = current.groupBy(F.spark_partition_id()).count().collect()
    # 2,400 rows in; of each file one distinct row of its second landing stays.
    assert current.count() == 300 and {str(r.loaded_at) for r in current.collect()} == {"2024-01-02 00:00:00"}
    assert len(sizes) > 60 and max(r["count"] for r in sizes) <= 20


def test_ranking_takes_more_tasks_for_more_rows(spark, monkeypatch):
    from searchlens.operators import ranking
    session = spark.newSession()  # Its settings are its own.
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 20)
    rows = session.range(1200).selectExpr("concat('f', id) AS source_file", "id % 300 AS item", "timestamp_ntz'2024-01-01' AS loaded_at")
    ranked = ranking.rank_within(ranking.current_landings(rows), ["item"], [F.col("source_file")])
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) < 100  # 300 or more with 4 parts
    ranking.current_landings(rows.limit(40))
    assert session.conf.get("spark.sql.shuffle.partitions") == "60"
