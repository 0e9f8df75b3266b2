"""Incremental secret scans over content-addressed text versions.

Every version of a document is addressed by the SHA-256 of its text, a blob.  A
ledger table remembers which blobs were scanned under which version of the
rules.  A run scans only blobs that the ledger lacks for the present rules,
appends what it found, and joins the findings back to every document that holds
the blob.

Spans count code points, the end exclusive.  Per kind, matches are leftmost and do
not overlap; a match that fails its kind's least length is dropped.

Defined results: a null or empty text has no findings; documents with equal texts
share one scan and get equal findings; repeated rows are all kept; empty tables
give empty results; columns named like the result's are replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.session import output_dir

#: Kind, pattern, the group whose length counts, its least length.  Order breaks ties.
BASE_RULES = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Further kinds of credentials with a fixed form.
FORM_RULES = (
    ("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1),
    ("hosted_token", r"(?:gh[opsur]|glpat|xox[abprs])[_-][A-Za-z0-9_-]+", 0, 20),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", 0, 40),
)
RULES = BASE_RULES + FORM_RULES
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def rule_version(rules: tuple) -> str:
    """A short digest that changes with any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: list[tuple]) -> list[dict]:
    """Spans by start, then by the order of the kinds.  ``rules`` hold compiled patterns."""
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(rules)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def compiled(rules: tuple) -> list[tuple]:
    """Rules with compiled patterns.

    A pattern that is one run of characters skips short runs already while matching.
    """
    return [(kind, re.compile(re.sub(r"^((?:AKIA)?)(\[[^]]+\])\+$", lambda m: f"{m[1]}{m[2]}{{{least - len(m[1])},}}", pattern)),
             group, least) for kind, pattern, group, least in rules]


def secret_spans(text: Column, rules: tuple) -> Column:
    """All findings in a text column."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = compiled(rules)
        for batch in batches:
            yield pa.array([find_secrets(x.as_py() or "", ready) for x in batch], kind)

    return spans(text)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger; empty if nothing was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_documents(docs: DataFrame, ledger: str, rules: tuple = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``; blobs new to the ledger at ``ledger`` are scanned and added to it."""
    spark, version = docs.sparkSession, rule_version(rules)
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    known = read_ledger(spark, ledger).where(F.col("rules") == version)
    blobs = docs.select(blob.alias("blob"), F.col(text).alias("text")).dropDuplicates(["blob"])
    unseen = blobs.join(known.select("blob"), "blob", "left_anti")
    (unseen.select("blob", F.lit(version).alias("rules"), secret_spans(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    findings = (read_ledger(spark, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
                .dropDuplicates(["blob"]).select("blob", F.col("spans").alias("_found")))
    found = docs.drop("spans").withColumn("_blob", blob).join(findings, F.col("_blob") == F.col("blob"), "left")
    none = F.array().cast(SPANS)
    return found.withColumn("spans", F.coalesce("_found", none)).drop("_blob", "blob", "_found")


def masked(text: Column, spans: Column) -> Column:
    """The text with each finding replaced by its kind in brackets; overlapping ones become one.

    The text is cut at the findings once, so long texts with many findings stay cheap.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts.to_pylist(), found.to_pylist()):
            kept, at = [], 0
            for span in s or ():
                if span["start"] >= at:
                    kept += [t[at:span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            out.append("".join([*kept, t[at:]]) if s else t)
        return pa.array(out, pa.string())

    return F.when(F.size(spans) > 0, cut(text, spans)).otherwise(text)


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(kinds: list[str]) -> Column:
    """The findings of some kinds."""
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Findings per document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_documents(docs, ledger or output_dir(spark, "secret_ledger"))
    kinds = [kind for kind, *_ in BASE_RULES]
    counts = [F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds(kinds)), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
