"""Reports over the staged and landed tables, for the dashboards and for watching the fetcher.

All are aggregations whose partial half runs map-side, so a hot key (the
``US`` country code holds about a tenth of the region rows) is combined before
it is shuffled.  Windows partition by keys that include a term or a day,
never by one global key; the range lookup in `rising_to_top_promotions` is an
equi-join on weekly buckets, so it compares each rising day with at most two
weeks of top days rather than with every day of its query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import boundaries_crossed, month_start, parse_day
from searchlens.functions.text import normalize_text, trim_lower
from searchlens.operators.generate import date_spine
from searchlens.operators.ordered import number_in_order
from searchlens.operators.ranking import current_landings, top_k_per_group
from searchlens.plans.leaderboards import home_country_rows
from searchlens.plans.staging import (
    CURRENT_LANDINGS_SQL,
    RISING,
    STG_QUERIES_SQL,
    STG_TRENDS_SQL,
    TOP,
    stage_region_interest,
    stage_related_queries,
)
from searchlens.schemas import LANDED_KINDS
from searchlens.session import checkpointed
from searchlens.sources.tables import read_table

# Length of the longest related-query list the fetcher returns.
MAX_LIST_SLOTS = 25
# How far ahead a rising query may reach the top list to count as promoted.
PROMOTION_DAYS = 7
# Last day of the tracked span; open tracking periods run to it.
SPAN_END = dt.date(2024, 12, 31)
# Growth (percent) from which a rising query counts as a breakout.
BREAKOUT_GROWTH = 5000
# Days before a spike that make up its baseline, and how many of them need a value.
SPIKE_BASE_DAYS = 28
SPIKE_MIN_HISTORY = 7
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


# --- dashboard trend lines -------------------------------------------------------------

def country_interest_monthly(staged_trends: DataFrame) -> DataFrame:
    return (staged_trends.groupBy(month_start("date").alias("month"), "hl", "search_term",
                                  "geoCode")
            .agg(F.count_distinct("date").alias("days"),
                 F.avg("value").alias("avg_value"),
                 F.max("value").alias("max_value")))


def country_interest_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean interest and days present per country, language and term."""
    return country_interest_monthly(
        stage_region_interest(read_table(spark, tables_dir, "trend_regions")))


def home_rank_monthly(home_rows: DataFrame) -> DataFrame:
    return (home_rows.groupBy(month_start("date").alias("month"), "geoCode", "search_term")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.min("rank").alias("best_rank"),
                 F.max("rank").alias("worst_rank"),
                 F.avg("rank").alias("avg_rank"),
                 F.count_if(F.col("rank") == 1).alias("days_first")))


def home_rank_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each market's own country ranks for its terms, month by month."""
    staged = stage_region_interest(read_table(spark, tables_dir, "trend_regions"))
    markets = read_table(spark, tables_dir, "markets")
    return home_rank_monthly(home_country_rows(staged, markets))


def term_reach_by_continent(trend_regions: DataFrame, countries: DataFrame) -> DataFrame:
    continents = countries.select(F.col("geo_code").alias("geoCode"), "continent")
    return (trend_regions.filter(F.col("value") > 0)
            .join(continents, "geoCode", "left")
            .groupBy("hl", "search_term", "continent")
            .agg(F.count_distinct("geoCode").alias("countries"),
                 F.count(F.lit(1)).alias("rows")))


def term_reach_by_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many countries per continent showed interest in each term over the span."""
    return term_reach_by_continent(read_table(spark, tables_dir, "trend_regions"),
                                   read_table(spark, tables_dir, "countries"))


def approx_interest_quantiles(staged_trends: DataFrame) -> DataFrame:
    return (staged_trends.filter(F.col("value").isNotNull())
            .groupBy("hl", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).cast("long").alias("p50"),
                 F.percentile_approx("value", 0.9, QUANTILE_ACCURACY).cast("long").alias("p90")))


def approx_interest_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of interest per language and month."""
    return approx_interest_quantiles(
        stage_region_interest(read_table(spark, tables_dir, "trend_regions")))


def rank_change_day_over_day(staged_trends: DataFrame) -> DataFrame:
    """Each staged row with the country's rank on the term's previous landed day.

    The previous day comes from the term's distinct days (a small frame); the
    previous rank from an equi-join on (hl, term, day, country), so no window
    spans a term's whole history of rows.
    """
    keys = ["hl", "search_term"]
    days = staged_trends.select(*keys, "date").distinct()
    days = days.withColumn("prev_date", F.lag("date").over(
        Window.partitionBy(*keys).orderBy("date")))
    previous = (staged_trends.groupBy(*keys, F.col("date").alias("prev_date"), "geoCode")
                .agg(F.min("rank").alias("prev_rank")))
    return (staged_trends.join(days, [*keys, "date"])
            .join(previous, [*keys, "prev_date", "geoCode"], "left")
            .select("date", "hl", "search_term", "geoCode", "rank", "prev_date", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change")))


def rank_change_day_over_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each country's rank moved since the term's previous landed day.

    The staged table feeds three branches; it is checkpointed to the shared
    folder once so its scan, de-duplication and ranking run a single time.
    """
    staged = stage_region_interest(read_table(spark, tables_dir, "trend_regions"))
    return rank_change_day_over_day(checkpointed(staged))


def top_terms_per_country(trend_regions: DataFrame, k: int = 5) -> DataFrame:
    """For each (day, country), the ``k`` tracked terms with most interest there.

    Groups are keyed by country, and one country code holds a large share of
    the rows; the ``rank <= k`` filter is planned as a ``WindowGroupLimit``
    before the shuffle as well as after it, so a hot country sends at most k
    rows per day from each map task instead of all of its rows.
    """
    rows = (current_landings(trend_regions)
            .select(parse_day("date").alias("date"), "geoCode", "hl", "search_term",
                    "value", "source_file")
            .filter(F.col("date").isNotNull() & F.col("value").isNotNull()))
    ranked = top_k_per_group(rows, ["date", "geoCode"],
                             [F.col("value").desc(), F.col("hl").asc(),
                              F.col("search_term").asc(), F.col("source_file").asc()], k)
    return ranked.select("date", "geoCode", "rank", "hl", "search_term", "value")


def top_k_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country and day, the five tracked terms showing most interest there."""
    return top_terms_per_country(read_table(spark, tables_dir, "trend_regions"))


# --- related queries -------------------------------------------------------------------

def query_text_variants(related_queries: DataFrame) -> DataFrame:
    return (related_queries.filter(F.col("query").isNotNull())
            .groupBy(normalize_text("query").alias("query_norm"))
            .agg(F.count_distinct("query").alias("variants"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("geo").alias("markets")))


def query_text_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related queries grouped by normalised text: raw spellings, rows and markets."""
    return query_text_variants(read_table(spark, tables_dir, "related_queries"))


def cross_market_shared_queries(staged_queries: DataFrame, k: int = 10) -> DataFrame:
    return (staged_queries.filter((F.col("results_type") == TOP) & (F.col("rank") <= k))
            .groupBy("date", normalize_text("query").alias("query_norm"))
            .agg(F.count_distinct("geo").alias("markets"), F.min("rank").alias("best_rank"))
            .filter(F.col("markets") >= 2))


def cross_market_shared_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries in the top lists of two or more markets on the same day."""
    return cross_market_shared_queries(
        stage_related_queries(read_table(spark, tables_dir, "related_queries")))


def rising_to_top_promotions(staged_queries: DataFrame,
                             within_days: int = PROMOTION_DAYS) -> DataFrame:
    """Rising days whose query reached the top list within the next ``within_days`` days.

    Top days are keyed by bucket = day // within_days; a rising day r can only
    match tops in (r, r + within_days], which lie in the buckets of r + 1 and
    r + within_days, so each rising row is joined to at most two buckets.
    """
    keys = ["geo", "search_term", "query"]
    day_num = F.datediff("date", F.lit("1970-01-01").cast("date"))
    rising = (staged_queries.filter(F.col("results_type") == RISING)
              .select(*keys, F.col("date").alias("rising_day")).distinct())
    tops = (staged_queries.filter(F.col("results_type") == TOP)
            .select(*keys, F.col("date").alias("top_day"),
                    F.floor(day_num / within_days).alias("bucket")).distinct())
    r_num = F.datediff("rising_day", F.lit("1970-01-01").cast("date"))
    probes = rising.withColumn("bucket", F.explode(F.array_distinct(F.array(
        F.floor((r_num + 1) / within_days), F.floor((r_num + within_days) / within_days)))))
    matched = (probes.join(tops, [*keys, "bucket"])
               .filter((F.col("top_day") > F.col("rising_day"))
                       & (F.col("top_day") <= F.date_add("rising_day", within_days))))
    return (matched.groupBy(*keys, "rising_day").agg(F.min("top_day").alias("top_day"))
            .select(*keys, "rising_day", "top_day",
                    F.datediff("top_day", "rising_day").alias("days_to_top")))


def rising_to_top_promotions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising queries that reached their market's top list within seven days."""
    return rising_to_top_promotions(
        stage_related_queries(read_table(spark, tables_dir, "related_queries")))


def rising_query_streaks(staged_queries: DataFrame) -> DataFrame:
    """Runs of consecutive days a (trimmed, lower-cased) query stays in a rising list."""
    keys = ["geo", "search_term", "query_norm"]
    daily = (staged_queries.filter(F.col("results_type") == RISING)
             .groupBy("geo", "search_term", trim_lower("query").alias("query_norm"), "date")
             .agg(F.min("rank").alias("best_rank")))
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    islands = daily.withColumn("island", F.date_sub("date", order))
    return (islands.groupBy(*keys, "island")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                 F.count(F.lit(1)).alias("days"), F.min("best_rank").alias("best_rank"))
            .select(*keys, "first_day", "last_day", "days", "best_rank"))


def rising_query_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaks of consecutive days a query stays in a market's rising list."""
    return rising_query_streaks(
        stage_related_queries(read_table(spark, tables_dir, "related_queries")))


def breakout_queries(staged_queries: DataFrame, threshold: int = BREAKOUT_GROWTH) -> DataFrame:
    """Rising queries whose growth reached ``threshold`` percent, per market, term and month."""
    return (staged_queries.filter((F.col("results_type") == RISING)
                                  & (F.col("value") >= threshold))
            .groupBy("geo", "search_term", "query", month_start("date").alias("month"))
            .agg(F.min("date").alias("first_day"), F.count_distinct("date").alias("days"),
                 F.max("value").alias("best_value"), F.min("rank").alias("best_rank")))


def breakout_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakout rising queries per market, term and month: first day, days, best growth."""
    return breakout_queries(
        stage_related_queries(read_table(spark, tables_dir, "related_queries")))


def list_length_profile(related_queries: DataFrame, slots: int = MAX_LIST_SLOTS) -> DataFrame:
    """For slots 1..n, how many lists (file, list type) reach that length; zeros included.

    Lists are first reduced to a histogram of lengths per list type (small),
    which is then spread over the slots it reaches.
    """
    lengths = (current_landings(related_queries)
               .groupBy("source_file", "results_type").count()
               .groupBy("results_type", F.col("count").alias("length"))
               .agg(F.count(F.lit(1)).alias("lists")))
    reached = (lengths.select("results_type", "lists",
                              F.explode(F.sequence(F.lit(1), F.least("length", F.lit(slots))))
                              .alias("slot"))
               .groupBy("results_type", "slot").agg(F.sum("lists").alias("lists")))
    grid = (lengths.select("results_type").distinct()
            .select("results_type", F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("slot")))
    return (grid.join(reached, ["results_type", "slot"], "left")
            .select("results_type", F.col("slot").cast("long").alias("slot"),
                    F.coalesce("lists", F.lit(0)).cast("long").alias("lists")))


def list_length_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many related-query lists reach each rank slot 1 to 25, per list type."""
    return list_length_profile(read_table(spark, tables_dir, "related_queries"))


def approx_distinct_queries_monthly(related_queries: DataFrame) -> DataFrame:
    return (related_queries
            .select("geo", parse_day("date").alias("day"), "query")
            .filter(F.col("day").isNotNull() & F.col("query").isNotNull())
            .groupBy("geo", month_start("day").alias("month"))
            .agg(F.approx_count_distinct("query", DISTINCT_RSD).alias("distinct_queries")))


def approx_distinct_queries_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct related-query texts per market and month."""
    return approx_distinct_queries_monthly(read_table(spark, tables_dir, "related_queries"))


def landing_lateness(landed: dict[str, DataFrame]) -> DataFrame:
    """Distribution of days between the fetched day and the landing day, per kind."""
    parts = [df.select(F.lit(kind).alias("kind"), "source_file", "loaded_at", "date").distinct()
             for kind, df in landed.items()]
    landings = parts[0]
    for part in parts[1:]:
        landings = landings.unionByName(part)
    day = parse_day("date")
    return (landings.filter(day.isNotNull())
            .groupBy("kind", F.datediff(F.to_date("loaded_at"), day).cast("long")
                     .alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("landings")))


def landing_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the fetched day each file landed, per kind."""
    return landing_lateness({
        "trends": read_table(spark, tables_dir, "trend_regions"),
        "related_queries": read_table(spark, tables_dir, "related_queries"),
        "related_topics": read_table(spark, tables_dir, "related_topics"),
    })


def daily_landing_counts(spark: SparkSession, landed: dict[str, DataFrame]) -> DataFrame:
    """Files landed per kind and fetched day over the whole landed span; empty days give 0.

    The calendar is a date spine from the first to the last landed day; each
    kind's counts are one aggregate, joined to the spine on (kind, day).
    """
    parts = [df.select(F.lit(kind).alias("kind"), parse_day("date").alias("day"), "source_file")
             for kind, df in landed.items()]
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    files = files.filter(F.col("day").isNotNull())
    counts = files.groupBy("kind", "day").agg(F.count_distinct("source_file").alias("files"))
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return counts.select("kind", "day", F.col("files").cast("long"))
    spine = date_spine(spark, "day", first, last + dt.timedelta(days=1))
    grid = spine.select(F.explode(F.array(*[F.lit(k) for k in landed])).alias("kind"),
                        F.col("date_day").alias("day"))
    return (grid.join(counts, ["kind", "day"], "left")
            .select("kind", "day", F.coalesce("files", F.lit(0)).cast("long").alias("files")))


def daily_landing_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per kind and day across the span, zeros included, to spot gaps."""
    return daily_landing_counts(spark, {
        "trends": read_table(spark, tables_dir, "trend_regions"),
        "related_queries": read_table(spark, tables_dir, "related_queries"),
        "related_topics": read_table(spark, tables_dir, "related_topics"),
    })


# --- the fetcher -------------------------------------------------------------------------

def fetch_reliability_monthly(fetch_runs: DataFrame) -> DataFrame:
    state = F.col("state")
    return (fetch_runs.groupBy("geo", "kind", month_start("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(state == "failed").alias("failed"),
                 F.count_if(state == "running").alias("stuck"),
                 F.count_if((F.col("try_number") == 1) & (state == "success"))
                 .alias("first_try_ok"),
                 (F.count_if(state == "success") / F.count(F.lit(1))).alias("success_rate")))


def fetch_reliability_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts, failures and first-try successes per market, kind and month."""
    return fetch_reliability_monthly(read_table(spark, tables_dir, "fetch_runs"))


def fetch_run_outcomes(fetch_runs: DataFrame) -> DataFrame:
    """Per (term, kind, day): tries, final state, whether a file landed, retry flag.

    The final state is the state of the highest try, ties to the latest start
    (then the higher run id), taken with ``max_by`` over a struct key, so no
    window sorts a group.
    """
    latest_key = F.struct("try_number", "started_at", "run_id")
    agg = (fetch_runs.groupBy("term_id", "kind", "date")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.max_by("state", latest_key).alias("final_state"),
                F.max(F.col("state") == "success").alias("landed"),
                F.min("started_at").alias("first_started_at"),
                F.max("ended_at").alias("last_ended_at")))
    return agg.withColumn("needs_retry",
                          ~F.col("landed") & (F.col("final_state") != "running"))


def fetch_run_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of fetch attempts per term, kind and day, to drive retries."""
    return fetch_run_outcomes(read_table(spark, tables_dir, "fetch_runs"))


def missing_fetch_days(tracked_terms: DataFrame, fetch_runs: DataFrame,
                       span_end: dt.date = SPAN_END, kind: str = "trends") -> DataFrame:
    """Every expected (term, day) without a successful fetch, and whether it was attempted.

    Expected days run from ``added_on`` to the day before ``retired_on`` (or to
    ``span_end`` while the term is active).
    """
    last = F.coalesce(F.date_sub("retired_on", 1), F.lit(span_end))
    expected = (tracked_terms.filter(last >= F.col("added_on"))
                .select("term_id", "geo",
                        F.explode(F.sequence("added_on", last)).alias("day")))
    runs = (fetch_runs.filter(F.col("kind") == kind)
            .select("term_id", parse_day("date").alias("day"), "state")
            .filter(F.col("day").isNotNull())
            .groupBy("term_id", "day")
            .agg(F.max(F.col("state") == "success").alias("covered")))
    return (expected.join(runs, ["term_id", "day"], "left")
            .filter(F.col("covered").isNull() | ~F.col("covered"))
            .select("term_id", "geo", "day", F.col("covered").isNotNull().alias("attempted")))


def fetch_coverage_monthly(tracked_terms: DataFrame, fetch_runs: DataFrame,
                           span_end: dt.date = SPAN_END, kind: str = "trends") -> DataFrame:
    """Per tracked term and month: expected days and how each was (or was not) fetched.

    expected: days in the term's tracking period; landed_first_try: a try-1
    success; landed_after_retry: success only on a later try; failed: attempted,
    never successful; not_attempted: no attempt at all.  The four parts sum to
    ``expected``.
    """
    last = F.coalesce(F.date_sub("retired_on", 1), F.lit(span_end))
    expected = (tracked_terms.filter(last >= F.col("added_on"))
                .select("term_id", "geo", F.explode(F.sequence("added_on", last)).alias("day")))
    success = F.col("state") == "success"
    outcomes = (fetch_runs.filter(F.col("kind") == kind)
                .select("term_id", parse_day("date").alias("day"), "state", "try_number")
                .filter(F.col("day").isNotNull())
                .groupBy("term_id", "day")
                .agg(F.max(success).alias("landed"),
                     F.max(success & (F.col("try_number") == 1)).alias("first_try")))
    days = expected.join(outcomes, ["term_id", "day"], "left")
    return (days.groupBy("term_id", "geo", month_start("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("expected"),
                 F.count_if(F.col("first_try")).alias("landed_first_try"),
                 F.count_if(F.col("landed") & ~F.col("first_try")).alias("landed_after_retry"),
                 F.count_if(~F.col("landed")).alias("failed"),
                 F.count_if(F.col("landed").isNull()).alias("not_attempted")))


def fetch_coverage_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fetch coverage of each tracked term, to spot terms the fetcher neglects."""
    return fetch_coverage_monthly(read_table(spark, tables_dir, "tracked_terms"),
                                  read_table(spark, tables_dir, "fetch_runs"))


def missing_fetch_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day a tracked term should have region interest but none landed."""
    return missing_fetch_days(read_table(spark, tables_dir, "tracked_terms"),
                              read_table(spark, tables_dir, "fetch_runs"))


# --- alerts and filters ------------------------------------------------------------------

def interest_spikes(staged_trends: DataFrame) -> DataFrame:
    """Days on which a series exceeds twice its average over the days before.

    A series (language, term, country) has one value a day, its highest, so a window holds no
    more rows than the calendar has days.
    """
    series = ["hl", "search_term", "geoCode"]
    daily = (staged_trends.filter(F.col("value").isNotNull())
             .groupBy(*series, "date").agg(F.max("value").alias("value")))
    before = Window.partitionBy(*series).orderBy(F.unix_date("date")).rangeBetween(-SPIKE_BASE_DAYS, -1)
    return (daily.withColumn("baseline", F.avg("value").over(before))
            .withColumn("history", F.count("value").over(before))
            .filter((F.col("history") >= SPIKE_MIN_HISTORY) & (F.col("value") > 2 * F.col("baseline"))))


def interest_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps of a country's interest in a term above twice its average of the last 28 days."""
    return interest_spikes(stage_region_interest(read_table(spark, tables_dir, "trend_regions")))


def dashboard_filter_lists(staged_trends: DataFrame) -> DataFrame:
    """Every choice of the language, term and country filters, numbered by interest."""
    names = ["hl", "search_term", "geoCode"]
    totals = staged_trends.groupBy(*names).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("interest"))
    choices = (totals.unpivot("interest", names, "filter", "choice")
               .groupBy("filter", "choice").agg(F.sum("interest").alias("interest")))
    return number_in_order(choices, ["filter"], [F.desc("interest"), F.asc("choice")]).select(
        "filter", "position", "choice", "interest")


def dashboard_filter_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's filter choices, those with most interest first."""
    return dashboard_filter_lists(stage_region_interest(read_table(spark, tables_dir, "trend_regions")))


# --- watching the fetcher: files and durations ---------------------------------------------

def reconcile_fetch_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a successful attempt names but that never landed, and the other way round."""
    reported = (read_table(spark, tables_dir, "fetch_runs")
                .filter((F.col("state") == "success") & F.col("source_file").isNotNull())
                .select("kind", "source_file", F.lit(1).alias("attempt"), F.lit(0).alias("row")))
    files = reported
    for kind, (table, _, _) in LANDED_KINDS.items():
        files = files.unionByName(read_table(spark, tables_dir, table).select(
            F.lit(kind).alias("kind"), "source_file", F.lit(0).alias("attempt"), F.lit(1).alias("row")))
    sides = files.groupBy("kind", "source_file").agg(F.sum("attempt").alias("attempts"),
                                                     F.sum("row").alias("landed_rows"))
    issue = (F.when(F.col("landed_rows") == 0, "nothing_landed")
             .when(F.col("attempts") == 0, "not_reported"))
    return (sides.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("kind", "source_file", "issue", "attempts", "landed_rows"))


def fetch_duration_monthly(fetch_runs: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and longest duration of finished attempts, with their total.

    Attempts are first counted per duration, so a busy market's month shrinks to its distinct
    milliseconds before it is ordered.
    """
    group = ["geo", "kind", "month"]
    counts = (fetch_runs.filter(F.col("ended_at").isNotNull())
              .groupBy("geo", "kind", month_start("started_at").alias("month"),
                       boundaries_crossed("millisecond", "started_at", "ended_at").alias("ms"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(boundaries_crossed("microsecond", "started_at", "ended_at")).alias("us")))
    of_group = Window.partitionBy(*group)
    ranked = (counts.withColumn("upto", F.sum("n").over(of_group.orderBy("ms")))
              .withColumn("total", F.sum("n").over(of_group)))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("ms")))

    return ranked.groupBy(*group).agg(
        F.sum("n").alias("finished"), percentile(50).alias("median_ms"), percentile(95).alias("p95_ms"),
        F.max("ms").alias("longest_ms"), F.sum("us").alias("busy_us"))


def fetch_duration_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long fetches take per market, kind and month."""
    return fetch_duration_monthly(read_table(spark, tables_dir, "fetch_runs"))


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

COUNTRY_INTEREST_MONTHLY_SQL = f"""
WITH s AS ({STG_TRENDS_SQL})
SELECT date_trunc('month', date)::DATE AS month, hl, search_term, geoCode,
       count(DISTINCT date) AS days, avg(value) AS avg_value, max(value) AS max_value
FROM s GROUP BY ALL
"""

HOME_RANK_MONTHLY_SQL = f"""
WITH s AS ({STG_TRENDS_SQL}),
h AS (SELECT * FROM s WHERE EXISTS (SELECT 1 FROM markets m WHERE m.geo = s.geoCode
                                                           AND m.hl = s.hl))
SELECT date_trunc('month', date)::DATE AS month, geoCode, search_term, count(*) AS days,
       min(rank) AS best_rank, max(rank) AS worst_rank, avg(rank) AS avg_rank,
       count(*) FILTER (WHERE rank = 1) AS days_first
FROM h GROUP BY ALL
"""

TERM_REACH_BY_CONTINENT_SQL = """
SELECT t.hl, t.search_term, c.continent, count(DISTINCT t.geoCode) AS countries,
       count(*) AS rows
FROM trend_regions t LEFT JOIN countries c ON c.geo_code = t.geoCode
WHERE t.value > 0 GROUP BY ALL
"""

APPROX_INTEREST_QUANTILES_SQL = None  # approximate: tested against exact ranks instead

RANK_CHANGE_DAY_OVER_DAY_SQL = f"""
WITH s AS ({STG_TRENDS_SQL}),
d AS (SELECT hl, search_term, date,
             lag(date) OVER (PARTITION BY hl, search_term ORDER BY date) AS prev_date
      FROM (SELECT DISTINCT hl, search_term, date FROM s)),
p AS (SELECT hl, search_term, date AS prev_date, geoCode, min(rank) AS prev_rank
      FROM s GROUP BY ALL)
SELECT s.date, s.hl, s.search_term, s.geoCode, s.rank, d.prev_date, p.prev_rank,
       p.prev_rank - s.rank AS rank_change
FROM s JOIN d USING (hl, search_term, date)
LEFT JOIN p ON p.hl = s.hl AND p.search_term = s.search_term AND p.prev_date = d.prev_date
           AND p.geoCode = s.geoCode
"""

_NORM_SQL = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"

QUERY_TEXT_VARIANTS_SQL = f"""
SELECT {_NORM_SQL.format(c='query')} AS query_norm, count(DISTINCT query) AS variants,
       count(*) AS rows, count(DISTINCT geo) AS markets
FROM related_queries WHERE query IS NOT NULL GROUP BY 1
"""

CROSS_MARKET_SHARED_QUERIES_SQL = f"""
WITH s AS ({STG_QUERIES_SQL})
SELECT date, {_NORM_SQL.format(c='query')} AS query_norm, count(DISTINCT geo) AS markets,
       min(rank) AS best_rank
FROM s WHERE results_type = 'top' AND rank <= 10
GROUP BY 1, 2 HAVING count(DISTINCT geo) >= 2
"""

RISING_TO_TOP_PROMOTIONS_SQL = f"""
WITH s AS ({STG_QUERIES_SQL}),
r AS (SELECT DISTINCT geo, search_term, query, date AS rising_day FROM s
      WHERE results_type = 'rising'),
t AS (SELECT DISTINCT geo, search_term, query, date AS top_day FROM s WHERE results_type = 'top')
SELECT r.geo, r.search_term, r.query, r.rising_day, min(t.top_day) AS top_day,
       CAST(min(t.top_day) - r.rising_day AS INTEGER) AS days_to_top
FROM r JOIN t ON r.geo = t.geo AND r.search_term = t.search_term AND r.query = t.query
 AND t.top_day > r.rising_day AND t.top_day <= r.rising_day + INTERVAL 7 DAY
GROUP BY r.geo, r.search_term, r.query, r.rising_day
"""

RISING_QUERY_STREAKS_SQL = f"""
WITH s AS ({STG_QUERIES_SQL}),
d AS (SELECT geo, search_term, lower(trim(query)) AS query_norm, date, min(rank) AS best_rank
      FROM s WHERE results_type = 'rising' GROUP BY ALL),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY geo, search_term, query_norm
                                               ORDER BY date) AS INTEGER) AS island FROM d)
SELECT geo, search_term, query_norm, min(date) AS first_day, max(date) AS last_day,
       count(*) AS days, min(best_rank) AS best_rank
FROM i GROUP BY geo, search_term, query_norm, island
"""

LIST_LENGTH_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_LANDINGS_SQL.format(table='related_queries')}),
l AS (SELECT source_file, results_type, count(*) AS length FROM cur GROUP BY ALL),
g AS (SELECT DISTINCT l.results_type, s.slot FROM l, range(1, 26) s(slot))
SELECT g.results_type, g.slot,
       (SELECT count(*) FROM l WHERE l.results_type = g.results_type AND l.length >= g.slot)
         AS lists
FROM g
"""

APPROX_DISTINCT_QUERIES_MONTHLY_SQL = None  # approximate: tested against exact counts

LANDING_LATENESS_SQL = """
WITH l AS (
  SELECT DISTINCT 'trends' AS kind, source_file, loaded_at, date FROM trend_regions
  UNION ALL SELECT DISTINCT 'related_queries', source_file, loaded_at, date FROM related_queries
  UNION ALL SELECT DISTINCT 'related_topics', source_file, loaded_at, date FROM related_topics),
p AS (SELECT kind, loaded_at, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day
      FROM l WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}'))
SELECT kind, CAST(CAST(loaded_at AS DATE) - day AS BIGINT) AS lateness_days,
       count(*) AS landings
FROM p WHERE day IS NOT NULL GROUP BY ALL
"""

FETCH_RELIABILITY_MONTHLY_SQL = """
SELECT geo, kind, date_trunc('month', started_at)::DATE AS month, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'running') AS stuck,
       count(*) FILTER (WHERE try_number = 1 AND state = 'success') AS first_try_ok,
       (count(*) FILTER (WHERE state = 'success')) / count(*) AS success_rate
FROM fetch_runs GROUP BY ALL
"""

FETCH_RUN_OUTCOMES_SQL = """
SELECT term_id, kind, date, count(*) AS attempts,
       arg_max(state, (try_number, started_at, run_id)) AS final_state,
       bool_or(state = 'success') AS landed,
       min(started_at) AS first_started_at, max(ended_at) AS last_ended_at,
       NOT bool_or(state = 'success')
         AND arg_max(state, (try_number, started_at, run_id)) <> 'running'
         AS needs_retry
FROM fetch_runs GROUP BY term_id, kind, date
"""

MISSING_FETCH_DAYS_SQL = """
WITH e AS (
  SELECT term_id, geo, unnest(generate_series(added_on,
           coalesce(retired_on - 1, DATE '2024-12-31'), INTERVAL 1 DAY))::DATE AS day
  FROM tracked_terms WHERE coalesce(retired_on - 1, DATE '2024-12-31') >= added_on),
r AS (
  SELECT term_id, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day,
         bool_or(state = 'success') AS covered
  FROM fetch_runs WHERE kind = 'trends' GROUP BY 1, 2)
SELECT e.term_id, e.geo, e.day, r.covered IS NOT NULL AS attempted
FROM e LEFT JOIN r ON r.term_id = e.term_id AND r.day = e.day
WHERE r.covered IS NULL OR NOT r.covered
"""

DAILY_LANDING_COUNTS_SQL = """
WITH f AS (
  SELECT 'trends' AS kind, date, source_file FROM trend_regions
  UNION ALL SELECT 'related_queries', date, source_file FROM related_queries
  UNION ALL SELECT 'related_topics', date, source_file FROM related_topics),
p AS (SELECT kind, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day, source_file
      FROM f WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')),
c AS (SELECT kind, day, count(DISTINCT source_file) AS files FROM p
      WHERE day IS NOT NULL GROUP BY ALL),
d AS (SELECT unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c),
                                    INTERVAL 1 DAY))::DATE AS day),
g AS (SELECT k.kind, d.day FROM d,
      (VALUES ('trends'), ('related_queries'), ('related_topics')) k(kind))
SELECT g.kind, g.day, coalesce(c.files, 0) AS files
FROM g LEFT JOIN c ON c.kind = g.kind AND c.day = g.day
"""

TOP_K_PER_GROUP_SQL = f"""
WITH cur AS ({CURRENT_LANDINGS_SQL.format(table='trend_regions')}),
p AS (SELECT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day, * FROM cur
      WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{{8}}')),
r AS (SELECT day AS date, geoCode, hl, search_term, value,
             row_number() OVER (PARTITION BY day, geoCode
                                ORDER BY value DESC, hl, search_term, source_file) AS rank
      FROM p WHERE day IS NOT NULL AND value IS NOT NULL)
SELECT date, geoCode, rank, hl, search_term, value FROM r WHERE rank <= 5
"""

FETCH_COVERAGE_MONTHLY_SQL = """
WITH e AS (
  SELECT term_id, geo, unnest(generate_series(added_on,
           coalesce(retired_on - 1, DATE '2024-12-31'), INTERVAL 1 DAY))::DATE AS day
  FROM tracked_terms WHERE coalesce(retired_on - 1, DATE '2024-12-31') >= added_on),
r AS (
  SELECT term_id, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day,
         bool_or(state = 'success') AS landed,
         bool_or(state = 'success' AND try_number = 1) AS first_try
  FROM fetch_runs WHERE kind = 'trends' GROUP BY 1, 2)
SELECT e.term_id, e.geo, date_trunc('month', e.day)::DATE AS month, count(*) AS expected,
       count(*) FILTER (WHERE r.first_try) AS landed_first_try,
       count(*) FILTER (WHERE r.landed AND NOT r.first_try) AS landed_after_retry,
       count(*) FILTER (WHERE NOT r.landed) AS failed,
       count(*) FILTER (WHERE r.landed IS NULL) AS not_attempted
FROM e LEFT JOIN r ON r.term_id = e.term_id AND r.day = e.day
GROUP BY ALL
"""

BREAKOUT_QUERIES_SQL = f"""
WITH s AS ({STG_QUERIES_SQL})
SELECT geo, search_term, query, date_trunc('month', date)::DATE AS month,
       min(date) AS first_day, count(DISTINCT date) AS days, max(value) AS best_value,
       min(rank) AS best_rank
FROM s WHERE results_type = 'rising' AND value >= 5000 GROUP BY ALL
"""

INTEREST_SPIKES_SQL = f"""
WITH daily AS (SELECT hl, search_term, geoCode, date, max(value) AS value FROM ({STG_TRENDS_SQL})
               WHERE value IS NOT NULL GROUP BY ALL)
SELECT d.hl, d.search_term, d.geoCode, d.date, d.value, avg(b.value) AS baseline, count(*) AS history
FROM daily d JOIN daily b ON b.hl = d.hl AND b.search_term = d.search_term AND b.geoCode = d.geoCode
  AND b.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.hl, d.search_term, d.geoCode, d.date, d.value
HAVING count(*) >= 7 AND d.value > 2 * avg(b.value)
"""
DASHBOARD_FILTER_LISTS_SQL = f"""
WITH s AS ({STG_TRENDS_SQL}), choices AS (
  SELECT 'hl' AS filter, hl AS choice, value FROM s
  UNION ALL SELECT 'search_term', search_term, value FROM s
  UNION ALL SELECT 'geoCode', geoCode, value FROM s)
SELECT filter, row_number() OVER (PARTITION BY filter ORDER BY interest DESC, choice), choice, interest
FROM (SELECT filter, choice, coalesce(sum(value), 0)::BIGINT AS interest FROM choices GROUP BY ALL)
"""
RECONCILE_FETCH_LANDING_SQL = """
WITH reported AS (SELECT kind, source_file, count(*) AS attempts FROM fetch_runs
                  WHERE state = 'success' AND source_file IS NOT NULL GROUP BY ALL),
landed AS (SELECT kind, source_file, count(*) AS n FROM (
  SELECT 'trends' AS kind, source_file FROM trend_regions
  UNION ALL SELECT 'related_queries', source_file FROM related_queries
  UNION ALL SELECT 'related_topics', source_file FROM related_topics) GROUP BY ALL)
SELECT kind, source_file, CASE WHEN n IS NULL THEN 'nothing_landed' ELSE 'not_reported' END,
       coalesce(attempts, 0), coalesce(n, 0)
FROM reported FULL JOIN landed USING (kind, source_file) WHERE n IS NULL OR attempts IS NULL
"""
FETCH_DURATION_MONTHLY_SQL = """
WITH d AS (SELECT geo, kind, date_trunc('month', started_at)::DATE AS month,
                  epoch_us(ended_at) // 1000 - epoch_us(started_at) // 1000 AS ms, epoch_us(ended_at) - epoch_us(started_at) AS us
           FROM fetch_runs WHERE ended_at IS NOT NULL)
SELECT geo, kind, month, count(*), list_sort(list(ms))[(count(*) + 1) // 2],
       list_sort(list(ms))[(95 * count(*) + 99) // 100], max(ms), sum(us)::BIGINT
FROM d GROUP BY ALL
"""
