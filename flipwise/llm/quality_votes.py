"""Quality filtering by weak supervision, with Spark expressions only.

Rules look at counts per document and vote for good, for bad, or abstain.  No rule
has to be right: expectation-maximisation over how the votes agree estimates each
rule's accuracy and the share of good documents, and a document is kept if its
posterior probability of being good is high enough.  The estimate needs only how
often each combination of votes occurs, at most 3 to the number of rules.

Two hard limits apply before: very few words, or too many words in repeated runs.

Defined results: a null text has no words and fails; texts without words fail;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.session import cut_lineage

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Name, measure, bad from, good up to; between them the rule abstains.
RULES = (
    ("symbols", "try_divide(n_symbols, word_chars)", 0.05, 0.005),
    ("marks", "try_divide(n_symbol_runs, n_words)", 0.15, 0.05),
    ("repeats", "try_divide(n_repeat_words, n_words)", 0.2, 0.02),
    ("lines", "try_divide(n_dup_lines, n_lines)", 0.6, 0.1),
    ("capitals", "try_divide(n_capitals, word_chars)", 0.3, 0.1),
    ("length", "abs(try_divide(word_chars, n_words) - 6)", 6.0, 3.0),
)
#: First belief about how good and bad documents are voted on: a bad one breaks few rules.
VOTES_OF_GOOD = {-1: 0.01, 0: 0.04, 1: 0.95}
VOTES_OF_BAD = {-1: 0.25, 0: 0.05, 1: 0.7}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts that rules use."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("doc_id", whole.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != ""))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_replace("text", r"[^#*$%&|<>]+", " ").alias("symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)))
    return with_repeats(rows.select(
        "doc_id", "n_words", "word_chars", "n_capitals",
        F.length(F.replace("symbols", F.lit(" "), F.lit(""))).cast("long").alias("n_symbols"),
        F.size(F.split(F.trim("symbols"), " ")).alias("n_symbol_runs"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))).alias("windows")))


def with_repeats(rows: DataFrame) -> DataFrame:
    """Replace ``windows`` by the number of words in windows that occur twice or more.

    Equal windows are neighbours once sorted; each repeated window covers its words up
    to where the next one begins.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def twice(p: Column, k: Column) -> Column:
        before, after = F.get("placed", k - 1)["w"], F.get("placed", k + 1)["w"]
        return F.when(F.coalesce(before == p["w"], F.lit(False)) | F.coalesce(after == p["w"], F.lit(False)), p["i"])

    rows = rows.withColumn("places", F.sort_array(F.array_compact(F.transform("placed", twice)))).drop("placed")
    covered = F.transform("places", lambda p, k: F.least(F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("places")


def votes(rows: DataFrame) -> DataFrame:
    """Add a column per rule: 1 good, -1 bad, 0 abstains."""
    def vote(measure: str, bad: float, good: float) -> Column:
        x = F.expr(measure)
        return F.when(x >= bad, -1).when(x <= good, 1).otherwise(0)

    return rows.withColumns({f"vote_{name}": vote(*rule) for name, *rule in RULES})


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document before any vote, and what each rule's votes add.

    ``patterns`` counts combinations of votes.  A rule's accuracy is how often it
    gives each vote to good and to bad documents; both start from the rule's meaning,
    and a vote never counts against its meaning.
    """
    rules = range(len(patterns[0][0]) if patterns else 0)
    prior, weights = math.log(0.8 / 0.2), [{v: math.log(VOTES_OF_GOOD[v] / VOTES_OF_BAD[v]) for v in VOTES_OF_GOOD} for _ in rules]
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good = [n * posterior(v, prior, weights) for v, n in patterns]
        share = min(0.98, max(0.5, sum(good) / total))
        prior = math.log(share / (1 - share))
        belief = 0.01 * total
        for j in rules:
            for vote in VOTES_OF_GOOD:
                of_good = belief * VOTES_OF_GOOD[vote] + sum(g for (v, _), g in zip(patterns, good) if v[j] == vote)
                of_bad = belief * VOTES_OF_BAD[vote] + sum(n - g for (v, n), g in zip(patterns, good) if v[j] == vote)
                weight = math.log(of_good / (sum(good) + belief)) - math.log(of_bad / (total - sum(good) + belief))
                weights[j][vote] = vote * max(0.0, vote * weight)
    return prior, weights


def posterior(votes_cast: tuple[int, ...], prior: float, weights: list[dict[int, float]]) -> float:
    return 1 / (1 + math.exp(-prior - sum(w[v] for v, w in zip(votes_cast, weights))))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts, votes, ``quality`` (posterior), ``base_failed`` and ``kept`` per document."""
    rows = cut_lineage(votes(measured(docs)))
    names = [f"vote_{name}" for name, *_ in RULES]
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in rows.groupBy(*names).count().collect()]
    prior, weights = estimate(sorted(patterns))
    odds = sum((F.when(F.col(n) == vote, x).otherwise(0.0) for n, w in zip(names, weights) for vote, x in w.items()), F.lit(prior))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document with the counts behind it."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
