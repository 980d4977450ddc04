"""Secret scans with an incremental ledger of text versions.

Texts are addressed by their content, so however many documents, branches
or releases hold a version, it is scanned once.  A ledger records which
rules have seen which version; a later run scans only unseen pairs, and
findings are joined back to every document that holds the version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import scratch_path

#: Name, revision, pattern and least length of what the named group (or all) matches.
#: Raise a rule's revision when its pattern changes: known versions are then scanned for it again.
RULES = (
    ("assign", 1, re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 6),
    ("access", 1, re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", 1, re.compile(r"[0-9a-f]{24,}"), 24),
    ("key_block", 1, re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"), 20),
    ("host_token", 1, re.compile(r"\b(?:gh[pousr]_|xox[abprs]-|glpat-)[A-Za-z0-9_-]+"), 20),
    ("web_token", 2, re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 30),
    ("login_url", 1, re.compile(r"\b(?:https?|ftp|postgres|mysql|mongodb|redis)://[^\s/:@]{1,100}:[^\s/@]{1,100}@"), 12),
)
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(name for name, *_ in RULES)

LEDGER_SCHEMA = "blob_id string, rules array<string>, findings array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(text: str, seen: frozenset[str] = frozenset()) -> tuple[list[str], list[tuple[str, int, int]]]:
    """Rules applied (those not in ``seen``) and their (kind, start, end) spans in code points."""
    applied, found = [], []
    for kind, revision, pattern, least in RULES:
        if (rule := f"{kind}:{revision}") not in seen:
            applied.append(rule)
            for m in pattern.finditer(text):
                value = m["value"] if "value" in pattern.groupindex else m[0]
                if len(value) >= least:
                    found.append((kind, *m.span()))
    return applied, found


def empty_ledger(spark) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings per row of ``versions`` and the ledger rows that this run adds.

    ``versions`` needs doc_id (any document or path id, repeated for each of
    its versions) and text.  Findings hold doc_id, blob_id and the array
    ``findings`` of (kind, start, end), one row per input row, an empty
    array where nothing was found.  A missing text counts as empty; a
    missing doc_id is kept.  Only rows with unseen pairs move their text.
    """
    spark = versions.sparkSession
    ledger = ledger if ledger is not None else empty_ledger(spark)
    current = [f"{kind}:{revision}" for kind, revision, *_ in RULES]
    addressed = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob_id", F.sha2("text", 256))
    paths = addressed.select("doc_id", "blob_id")
    # One document stands for each version, so a version that a third of all
    # documents share is neither moved nor scanned more than once.
    seen = ledger.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    todo = (
        paths.groupBy("blob_id")
        .agg(F.min("doc_id").alias("holder"))
        .join(seen, "blob_id", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        .where(F.size(F.array_except(F.array(*map(F.lit, current)), "seen")) > 0)
        .withColumnRenamed("blob_id", "wanted")
    )
    unseen = addressed.join(todo, F.col("holder").eqNullSafe(F.col("doc_id")) & (F.col("wanted") == F.col("blob_id")))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [find_secrets(t, frozenset(s)) for t, s in zip(batch["text"], batch["seen"], strict=True)]
            yield pd.DataFrame(
                {
                    "blob_id": batch["blob_id"],
                    "rules": [applied for applied, _ in done],
                    "findings": [[{"kind": k, "start": a, "end": b} for k, a, b in found] for _, found in done],
                }
            )

    # Written once: the new rows serve both the findings and the next run's ledger.
    path = scratch_path(spark, "secret-ledger")
    unseen.select("blob_id", "text", "seen").mapInPandas(rows, LEDGER_SCHEMA).dropDuplicates(["blob_id"]).write.parquet(path)
    added = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    # Findings of revised rules replace those of their earlier revisions.
    valid = F.filter(
        F.transform("findings", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))),
        lambda f: F.exists("rules", lambda r: r.isin(current) & (F.substring_index(r, ":", 1) == f["kind"])),
    )
    per_blob = (
        ledger.select(*added.columns)
        .unionByName(added)
        .select("blob_id", valid.alias("findings"))
        .where(F.size("findings") > 0)
        .groupBy("blob_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
    )
    nothing = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    found = paths.join(per_blob, "blob_id", "left").select("doc_id", "blob_id", F.coalesce("findings", nothing).alias("findings"))
    return found, added


def spans_text(findings, kinds: tuple[str, ...] = KINDS):
    """``kind:start:end`` of the findings of some kinds, by start and then by the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    placed = F.transform(
        F.filter(findings, lambda f: f["kind"].isin(*kinds)),
        lambda f: F.struct(f["start"].alias("start"), F.array_position(order, f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")),
    )
    return F.array_join(F.transform(F.array_sort(placed), lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def mask_secrets(text, findings):
    """The text with every finding replaced by ``[secret]``; overlapping findings become one."""
    ordered = F.array_sort(F.transform(findings, lambda f: F.struct(f["start"].alias("a"), f["end"].alias("b"))))
    # State: the text so far and where the next piece of the input begins.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    piece = F.aggregate(
        ordered,
        start,
        lambda s, f: F.when(f["b"] <= s["at"], s).otherwise(
            F.struct(
                F.when(f["a"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"].cast("int") + 1, (f["a"] - s["at"]).cast("int")), F.lit("[secret]")))
                .otherwise(s["out"])
                .alias("out"),
                f["b"].alias("at"),
            )
        ),
    )
    return F.when(F.size(findings) == 0, text).otherwise(F.concat(piece["out"], F.substring(text, piece["at"].cast("int") + 1, F.length(text))))
