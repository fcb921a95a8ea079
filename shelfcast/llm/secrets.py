"""Finding credentials in every version of every document.

Texts are addressed by the hash of their content. A ledger keeps what every
text and rule version was found to hold, so a new run looks only at texts or
rules that are new, at each distinct text once, and old and new findings are
joined back to all documents that have the text.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import keyed_texts, read_documents, stored
from shelfcast.sources.layers import run_root, table_exists


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its ``group`` has at least ``least``
    characters. ``hint`` occurs in every text with a match, and ``strict``
    matches only what is long enough."""

    kind: str
    hint: str
    pattern: str
    group: int
    least: int
    strict: str


_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = rf"""{_NAMES}["']?\x20*[:=]\x20*["']?"""
_HEX = "[0-9a-f]{16,}+"
# A private key runs through its END line. If the next marker is another one or
# none, it runs to the end of its base64 lines. The last of them can be short, so
# a word that follows at once is masked too.
_KEY_MARK = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""(?:\\+[nrt]|[\x20\t\r\n"'>#*|,\\])*+"""
_KEY_HEADERS = rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\n\\]*+)*+"
_KEY_LINES = rf"(?:{_KEY_GAP}[A-Za-z0-9+/=]{{20,}}+)++(?:{_KEY_GAP}[A-Za-z0-9+/=]++)?+"
_KEY_CUT_SHORT = rf"{_KEY_GAP}[A-Za-z0-9+/=]++{_KEY_GAP}(?![\s\S])"
_PEM = (
    f"-----BEGIN {_KEY_MARK}"
    f"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----+END {_KEY_MARK}|{_KEY_HEADERS}(?:{_KEY_LINES}|{_KEY_CUT_SHORT})?+)"
)
_JWT = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"

# Secrets are masked in this order: whole keys go before what looks like another
# secret inside them.
RULES = (
    Rule("pem", "-----BEGIN", _PEM, 0, 1, _PEM),
    Rule("assign", _NAMES, _ASSIGN + "([A-Za-z0-9+/_.=-]+)", 1, 12, _ASSIGN + "[A-Za-z0-9+/_.=-]{12,}"),
    Rule("access", "AKIA", "AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16}", _HEX, 0, 16, _HEX),
    Rule("jwt", "eyJ", _JWT, 0, 1, _JWT),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob binary, spans {SPANS}, rules string"


def rule_version(rules: tuple[Rule, ...] = RULES) -> str:
    """A name that changes with any change to the rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def content_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _matches(rank: int, rule: Rule) -> Column:
    """All leftmost non-overlapping matches with the length of the text
    between them, from which their positions follow."""
    between = F.split("text", rule.pattern, -1)
    found = F.arrays_zip(
        between.alias("before"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    return F.transform(
        found,
        lambda m, i: F.struct(
            F.lit(rank).alias("rank"),
            i.alias("turn"),
            F.length(m["before"]).alias("before"),
            F.length(m["whole"]).alias("length"),
            (F.length(m["value"]) >= rule.least).alias("counts"),
        ),
    )


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` of the rows of ``(blob, text)`` with findings:
    structs of ``start``, ``rank`` (of the rule), ``kind`` and ``end``, in
    characters, end exclusive, by start and then by rule."""
    hints = "|".join(rule.hint for rule in rules)
    matches = (
        blobs.where(F.col("text").rlike(hints))
        .select("blob", F.explode(F.concat(*[_matches(k, rule) for k, rule in enumerate(rules)])).alias("m"))
        .select("blob", "m.*")
        .where("length is not null")
    )
    upto = Window.partitionBy("blob", "rank").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.col("length")).over(upto).cast("int")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = matches.withColumn("end", end).where("counts").select(
        "blob",
        F.struct((F.col("end") - F.col("length")).alias("start"), "rank", kinds[F.col("rank")].alias("kind"), "end").alias("span"),
    )
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def scan_unseen(versions: DataFrame, scanned: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan the texts of ``(doc_id, text)`` that ``scanned`` doesn't list under
    these rules.

    Returns the findings, one row per text that has any, and the pairs of
    ``blob`` and ``rules`` to add to the ledger. A NULL text counts as empty.
    """
    version = rule_version(rules)
    texts = versions.select(content_key(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if scanned is not None:
        texts = texts.join(scanned.where(F.col("rules") == version), "blob", "left_anti")
    # The grouping keeps one copy per task before anything is shuffled.
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    pairs = texts.select("blob", F.lit(version).alias("rules")).distinct()
    return scan(blobs, rules), pairs


def ledger_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the ledger of the texts of one data folder is kept."""
    return posixpath.join(run_root(spark, data_dir), "secret_ledger")


def recorded_findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` of all texts with findings that were ever scanned
    under these rules, after scanning those of ``versions`` that weren't.

    ``ledger`` is a folder that all executors reach. Every scanned text gets a
    row there, with NULL ``spans`` if it is clean. A run that is interrupted
    leaves whole rows only; the next one scans the rest.
    """
    spark = versions.sparkSession
    old = spark.read.schema(LEDGER).parquet(ledger) if table_exists(spark, ledger) else None
    found, pairs = scan_unseen(versions, old, rules)
    pairs.join(found, "blob", "left").select("blob", "spans", "rules").write.mode("append").partitionBy("rules").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == rule_version(rules)) & F.col("spans").isNotNull())
    return known.select("blob", "spans").dropDuplicates(["blob"])


def _labels(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and positions of the base kinds,
    and the positions of all kinds."""
    documents = keyed_texts(read_documents(spark, data_dir))
    findings = recorded_findings(documents, ledger_folder(spark, data_dir))
    keyed = documents.select("doc_id", content_key(F.col("text")).alias("blob"))
    spans = F.coalesce("spans", F.array().cast(SPANS))
    joined = keyed.join(findings, "blob", "left").select("doc_id", spans.alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return joined.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_labels(base).cast("binary"), 256).alias("base_sha256"),
        _labels(F.col("spans")).alias("spans"),
    )


def without_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """The documents with every secret replaced by ``<secret>``; texts without
    findings and all other columns stay as they are. With a ``ledger`` folder
    only texts that it doesn't know are scanned."""
    texts = documents.select("text")
    findings = recorded_findings(texts, ledger, rules) if ledger else scan_unseen(texts, rules=rules)[0]
    found = stored(findings.select(F.col("blob").alias("_blob"), F.lit(True).alias("_found")))
    masked = F.col("text")
    for rule in rules:
        masked = F.regexp_replace(masked, rule.strict, "<secret>")
    joined = documents.withColumn("_blob", content_key(F.col("text"))).join(found, "_blob", "left")
    return joined.withColumn("text", F.when(F.col("_found"), masked).otherwise(F.col("text"))).select(*documents.columns)

