"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_one_row_of_each_group_stays(spark):
    def words(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(300))

    rows = [(None, words("a"), "x"), (5, words("b"), "x"), (5, words("b"), "x"), (5, words("b") + " end", "x"), (None, words("b"), "x"),
            (9, words("c"), "x"), (8, words("c").upper(), "x"), (7, words("d"), "x"), (7, words("e"), "x"),
            (None, words("f"), "x"), (None, words("f"), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0].lower(), r.doc_id or 0) for r in kept.collect()) == [("a", 0), ("b", 5), ("c", 8), ("d", 7), ("e", 7), ("f", 0)]


def test_short_good_documents_stay(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    short = docs.filter(F.size(F.split("text", " ")) < 20).join(good, "doc_id", "left_semi").select("doc_id")
    kept = corpus_pipeline.select_quality(spark, docs, folder)
    assert short.count() > 100 and short.join(kept, "doc_id", "left_anti").count() == 0
    assert kept.count() < 0.9 * docs.count()


def test_language_stage_keeps_learned_languages(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    letters = " ".join("".join("bcdfghjklmnpqrstvwxyz"[(i * i * 7 + j * (i + 3)) % 21] for j in range(2 + i % 7)) for i in range(80))
    foreign = ["人人生而自由在尊严和权利上一律平等他们赋有理性和良心", "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิ", letters, "12 34", None]
    odd = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.select_language(spark, docs.union(odd), folder)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    assert kept.filter("doc_id < 0").count() == 0 and kept.count() == lettered.count() > 9000
