"""The promotion forecast: better than the overall share, and blind to the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from searchlens.plans import forecast
from searchlens.plans.reports import rising_to_top_promotions
from searchlens.plans.staging import stage_related_queries
from searchlens.session import run_dir
from searchlens.sources.tables import read_table
from tests.conftest import data_dir


def test_forecast_beats_the_overall_share(spark):
    staged = stage_related_queries(read_table(spark, data_dir("sf0.1"), "related_queries")).persist()
    keys = [*forecast.KEYS, "rising_day"]
    promoted = rising_to_top_promotions(staged).select(*keys, F.lit(1.0).alias("promoted"))
    past = staged.filter("results_type = 'rising' and date <= '2024-02-22'").select(*forecast.KEYS, F.col("date").alias("rising_day")).distinct()
    share = past.join(promoted, keys, "left").agg(F.avg(F.coalesce("promoted", F.lit(0.0)))).first()[0]
    found = forecast.promotion_forecast(spark, data_dir("sf0.1"))
    expected = staged.filter("results_type = 'rising' and date between '2024-03-01' and '2024-03-31'").select(*forecast.KEYS, "date").distinct()
    outcome = F.coalesce("promoted", F.lit(0.0))
    scored = found.join(promoted, keys, "left").agg(
        F.count("*"), F.count_if(F.expr("probability is null or probability not between 0 and 1")),
        F.avg((F.col("probability") - outcome) ** 2), F.avg((F.lit(share) - outcome) ** 2)).first()
    staged.unpersist()
    assert scored[0] == expected.count() > 1000 and scored[1] == 0
    assert scored[2] < 0.95 * scored[3]


def test_forecast_ignores_what_comes_later(spark, sf_dir):
    staged = stage_related_queries(read_table(spark, sf_dir, "related_queries"))
    path, middle = f"{run_dir(spark, 'test-forecast')}/estimator", dt.date(2024, 3, 15)
    forecast.learn_promotions(staged, forecast.FIRST_DAY, path)
    whole = forecast.forecast_promotions(staged, path, forecast.FIRST_DAY, forecast.LAST_DAY).filter(F.col("rising_day") <= middle)
    early = forecast.forecast_promotions(staged.filter(F.col("date") <= middle), path, forecast.FIRST_DAY, middle)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, early.collect())) != []
    empty = f"{run_dir(spark, 'test-forecast')}/estimator"
    forecast.learn_promotions(staged.limit(0), forecast.FIRST_DAY, empty)
    assert {r.probability for r in forecast.forecast_promotions(staged, empty, forecast.FIRST_DAY, middle).collect()} == {0.5}
