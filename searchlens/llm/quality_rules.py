"""Quality rules kept as a ledger: measurements and one bit for each failed rule.

Every rule is evaluated once per document. Policies are bit masks over the ledger, so
a new policy, or the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.source_mix import words

WINDOW = 5

# A rule's place in this list is its bit. Add rules at the end only: stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "exclamations": "10 * n_exclamations > n_words",
}


def mask(*rules: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


BASE = mask("few_words", "repeated_words")
# Policy versions: a document is kept if none of these bits is set.
POLICIES: dict[str, int] = {"base": BASE, "v1": mask(*RULES)}


def _repeat_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hash. Only texts with a repeated window sort theirs.
    """
    count = F.size("words")
    window = F.transform(F.sequence(F.lit(0), count - WINDOW),
                         lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    docs = docs.withColumn("hashes", F.when(count >= WINDOW, window))
    docs = docs.withColumn("ordered", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))))
    twice = F.filter("ordered", lambda x, i: (x["hash"] == F.get("ordered", i - 1)["hash"])
                     | F.coalesce(x["hash"] == F.get("ordered", i + 1)["hash"], F.lit(False)))
    docs = docs.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get("places", i - 1), F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("hashes", "ordered", "places")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed`` (a long, one bit per rule) for every row of ``docs(doc_id, text)``.

    A NULL text counts as empty. Rows with equal ids or texts stay apart; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = _repeat_words(docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"), lines.alias("lines")))
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"))
    # Behind a generator, filters on the ledger don't push the whole measurement down with them.
    measured = measured.select(F.inline(F.array(F.struct(*measured.columns))))
    bits = [F.when(F.expr(fails), 1 << i).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: int) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy) == 0


def ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """For each rule of the policy: documents failing it, and those that only it rejects."""
    failed = F.col("failed").bitwiseAND(policy)
    counts = [F.struct(F.lit(rule).alias("rule"), F.count_if(failed.bitwiseAND(1 << i) != 0).alias("fails"),
                       F.count_if(failed == 1 << i).alias("only_this"))
              for i, rule in enumerate(RULES) if policy >> i & 1]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict for every document: the base rules and the full policy."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), passes(POLICIES["v1"]).alias("kept"),
                         "n_lines", "n_exclamations", "failed")
