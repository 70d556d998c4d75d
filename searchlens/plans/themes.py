"""Terms of different markets that stand for one theme, matched by the topics people look for around them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_text
from searchlens.operators.ranking import top_k_per_group
from searchlens.plans.staging import STG_TOPICS_SQL, stage_related_topics
from searchlens.session import checkpointed
from searchlens.sources.tables import read_table

MATCHES = 5
# Two blocks of terms make at most a million pairs, about 100 MB, for a task to count.
TERMS_PER_BLOCK = 1000


def term_blocks(terms: int, cores: int) -> int:
    """Into how many blocks terms are dealt: small ones, and enough pairs of blocks to keep all cores busy."""
    return max(math.ceil(terms / TERMS_PER_BLOCK), math.ceil(math.sqrt(2 * cores)))


def shared_topics(terms: DataFrame, blocks: int) -> DataFrame:
    """``(term, topics, other, others, shared)`` for all pairs of ``terms(number, geo, topics, names)`` of different markets that share a topic.

    Each pair is counted once, in the task of its two blocks, which gets all their topics. So topics cross the network once per
    block, but pairs, whose number grows with the square of that of terms, don't.
    """
    member = F.struct("number", "geo", "topics")
    dealt = terms.withColumn("block", F.pmod(F.hash("number"), F.lit(blocks))).select(
        "block", member.alias("member"), F.explode("names").alias("topic")).withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    low, high = F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")
    # Several parts for each pair of blocks, so that few parts get two.
    met = dealt.select(low, high, "block", "member", "topic").repartition(2 * blocks * blocks, "low", "high")
    lists = met.groupBy("low", "high", "topic").agg(
        F.collect_list(F.when(F.col("block") == F.col("low"), F.col("member"))).alias("ours"),
        F.collect_list(F.when(F.col("block") == F.col("high"), F.col("member"))).alias("theirs"))
    pairs = lists.select("low", "high", F.explode("ours").alias("a"), "theirs").select("low", "high", "a", F.explode("theirs").alias("b")).filter(
        "a.geo <> b.geo and (low < high or a.number < b.number)")
    return pairs.groupBy("low", "high", F.col("a.number").alias("term"), F.col("a.topics").alias("topics"), F.col("b.number").alias("other"),
                         F.col("b.topics").alias("others")).agg(F.count("*").alias("shared")).drop("low", "high")


def matched_terms(topics: DataFrame, k: int = MATCHES) -> DataFrame:
    """For every term of staged ``topics`` the ``k`` terms of other markets with the most alike sets of topics.

    Terms that share no topic never meet. Of the pairs that a task counts, only the ``k`` best of each term leave it.
    """
    named = topics.select("geo", "search_term", normalize_text("topic_title").alias("topic")).distinct()
    sets = named.groupBy("geo", "search_term").agg(F.count("*").alias("topics"), F.collect_list("topic").alias("names"))
    # Numbered in the order of their names, which settles ties; stored, so that the numbers stay.
    terms = checkpointed(sets.orderBy("geo", "search_term").withColumn("number", F.monotonically_increasing_id()))
    pairs = shared_topics(terms, term_blocks(terms.count(), topics.sparkSession.sparkContext.defaultParallelism))
    alike = pairs.withColumn("similarity", F.col("shared") / (F.col("topics") + F.col("others") - F.col("shared")))
    both = alike.select("term", "other", "shared", "similarity").union(alike.select("other", "term", "shared", "similarity"))
    listed = top_k_per_group(both, ["term"], [F.desc("similarity"), F.col("other")], k, "position")
    others = terms.select(F.col("number").alias("other"), F.col("geo").alias("other_geo"), F.col("search_term").alias("other_search_term"))
    return listed.join(terms.select(F.col("number").alias("term"), "geo", "search_term"), "term").join(others, "other").select(
        "geo", "search_term", "position", "other_geo", "other_search_term", "shared", "similarity")


def equivalent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest terms of other markets for every term."""
    return matched_terms(stage_related_topics(read_table(spark, tables_dir, "related_topics")))


# Reference SQL (DuckDB) over the landed tables.
EQUIVALENT_TERMS_SQL = f"""
WITH t AS (SELECT DISTINCT geo, search_term,
  lower(regexp_replace(regexp_replace(topic_title, '[\\s\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g')) AS topic FROM ({STG_TOPICS_SQL})),
n AS (SELECT geo, search_term, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT a.geo, a.search_term, b.geo AS other_geo, b.search_term AS other_search_term, count(*) AS shared
      FROM t a JOIN t b ON a.topic = b.topic AND a.geo <> b.geo GROUP BY ALL),
j AS (SELECT s.*, shared / (n.n + m.n - shared) AS similarity FROM s JOIN n ON n.geo = s.geo AND n.search_term = s.search_term
      JOIN n m ON m.geo = other_geo AND m.search_term = other_search_term)
SELECT geo, search_term, row_number() OVER (PARTITION BY geo, search_term
  ORDER BY similarity DESC, other_geo, other_search_term) AS position, other_geo, other_search_term, shared, similarity
FROM j QUALIFY position <= 5
"""
