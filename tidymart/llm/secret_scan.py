"""Secret scans over every version of every file, each distinct content once per rule version.

A ledger holds one row per content digest, rule and rule version that was scanned, with the spans found. A
scan reads only contents that lack a row for a current rule, adds theirs, and joins the findings
back to all paths and versions that have the content. Kept in a folder, the ledger lasts between runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents, stored
from tidymart.session import new_location


@dataclass(frozen=True)
class Rule:
    """``pattern`` has one group: the value, of which at least ``min_value`` characters are needed.
    Raise ``version`` with every change, so that contents are scanned again."""

    kind: str
    pattern: str
    min_value: int = 1
    version: int = 1


#: Assigned values, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", min_value=6),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
)

#: Private keys with their headers, up to the end mark if there is one, and tokens in the published formats of their issuers.
ISSUER_RULES = (
    Rule("private_key", r"(-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----\s*+(?:[A-Za-z-]++: [^\n]*+\s++){0,9}[A-Za-z0-9+/=\s\\]*+(?:-----END (?:[A-Z]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----)?)"),
    Rule("github", r"(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("gitlab", r"(glpat-[A-Za-z0-9_-]{20,})"),
    Rule("slack", r"(xox[abeoprs]-[A-Za-z0-9-]{10,})"),
    Rule("google", r"(AIza[A-Za-z0-9_-]{35})"),
    Rule("stripe", r"([rs]k_(?:live|test)_[A-Za-z0-9]{16,})"),
    Rule("jwt", r"(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,256}:([^\s:/@]{1,256})@"),
)

RULES = BASE_RULES + ISSUER_RULES

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start: int, end: int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the matches from left to right that keep to the rule.

    What lies before each match is extracted too, and so is the rest of the text after the last one.
    """
    pieces = [F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)(?:({rule.pattern})|\z)"), F.lit(group)) for group in (1, 2, 3)]
    matches = F.arrays_zip(*(p.alias(name) for p, name in zip(pieces, ("gap", "match", "value"))))
    none = F.lit(None).cast("array<struct<start: int, end: int>>")
    empty = F.coalesce(none, F.array().cast("array<struct<start: int, end: int>>"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.min_value, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def with_blobs(files: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(keys, blob): the SHA-256 digest of each file version's content; a null text is an empty one."""
    return files.select(*keys, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))


def scan_unseen(files: DataFrame, blobs: DataFrame, keys: list[str], ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: every content and rule version that ``ledger`` lacks, with an empty list if nothing was found.

    One file version stands for all with the same content, so a text is moved and scanned once. Keys may be null
    or repeated; a file is told from others with its keys by its content.
    """
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    chosen = blobs.groupBy("blob").agg(F.min(F.struct(*keys)).alias("file"))
    due = chosen.select("blob", "file", F.explode(current).alias("rule")).select("blob", "file", "rule.*")
    if ledger is not None:
        due = due.join(ledger.select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
    due = due.groupBy("blob", "file").agg(F.collect_set("kind").alias("kinds"))
    content = F.coalesce(F.col(text_col), F.lit(""))
    texts = files.select(F.struct(*keys).alias("of"), content.alias("content"), F.sha2(content, 256).alias("digest"))
    same = [F.col("digest") == F.col("blob"), *(F.col("of")[k].eqNullSafe(F.col("file")[k]) for k in keys)]
    unseen = texts.join(due, same)
    found = F.array(*(
        F.when(F.array_contains("kinds", r.kind), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("content"), r).alias("spans")))
        for r in rules
    ))
    rows = unseen.select("blob", F.explode(found).alias("r")).where("r is not null").select("blob", "r.*")
    return rows.dropDuplicates(["blob", "kind", "version"])


def findings(blobs: DataFrame, ledger: DataFrame, keys: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(keys, spans): each file version with its secrets (start, end, kind) by start, then order of the rules."""
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}:{r.version}", i)))
    spans = ledger.where(F.size("spans") > 0).select("blob", "kind", order[F.concat_ws(":", "kind", "version")].alias("rank"), F.explode("spans").alias("s")).where("rank is not null")
    by_blob = spans.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "rank", "s.end", "kind"))).alias("found"))
    joined = blobs.join(by_blob, "blob", "left")
    return joined.select(*keys, F.coalesce(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))), F.array().cast("array<struct<start: int, end: int, kind: string>>")).alias("spans"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """The ledger kept in ``folder``; none before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_files(files: DataFrame, keys: list[str], ledger_dir: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``findings`` for every row of ``files``, after adding to the ledger in ``ledger_dir`` what it lacks.

    Files that an earlier run scanned by the same rules are only looked up. A failed run adds nothing;
    two at once may add the same rows, which changes no finding. A null text is an empty one. Repeated rows
    each get their findings, rows with null keys too.
    """
    spark = files.sparkSession
    blobs = stored(with_blobs(files, keys, text_col), "blobs")
    scan_unseen(files, blobs, keys, read_ledger(spark, ledger_dir), text_col, rules).write.mode("append").parquet(ledger_dir)
    return findings(blobs, read_ledger(spark, ledger_dir), keys, rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, scanned with a new ledger: counts and a digest of the base rules' spans, and all spans."""
    found = scan_files(documents(spark, data_dir).select("doc_id", "text"), ["doc_id"], new_location(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
