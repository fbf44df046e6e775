"""Find secrets in documents, scanning each distinct text once per rule version.

Texts are addressed by their content.  A ledger remembers which rule versions
have scanned which content, so a later run scans only content or rules that
are new; what was found is joined back to every document that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetline.llm.text import checkpointed


@dataclass(frozen=True)
class Rule:
    """What to look for; a match counts if ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: The order of rules is the order of findings that start at the same place.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule, order: int, text: Column) -> Column:
    """Lengths of the text between matches, of the matches and of the group that counts."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda x: F.length(x))

    return F.struct(
        F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
        F.lit(rule.min_chars).alias("min_chars"),
        F.arrays_zip(
            lengths(F.split(text, rule.pattern, -1)).alias("gap"),
            lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("match"),
            lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("counted"),
        ).alias("parts"))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
             text_column: str = "text") -> DataFrame:
    """Ledger rows for the content of ``versions`` that the ledger has not seen under some rule version.

    A ledger row holds ``blob`` (address of the content), ``scanned`` (rule
    versions run on it) and ``findings`` (kind, version, start, end; code
    points, end exclusive; by start, then in the order of the rules).  Append
    the rows to the ledger to save the next run their work.  A null text counts
    as empty.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = versions.select(content_address(F.col(text_column)).alias("blob"),
                            F.coalesce(text_column, F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        pending = blobs.withColumn("pending", keys)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("key")).groupBy("blob").agg(
            F.collect_set("key").alias("seen"))
        pending = blobs.join(seen, "blob", "left").withColumn(
            "pending", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        ).where(F.size("pending") > 0).drop("seen")
    text = F.col("text")
    hits = pending.select("blob", "pending", F.explode_outer(F.array_compact(F.array(*[
        F.when(F.array_contains("pending", r.key) & text.rlike(r.pattern), _matches(r, i, text))
        for i, r in enumerate(rules)
    ]))).alias("hit"))
    # Positions are running sums of lengths, taken over the few texts that match.
    parts = hits.select("blob", "pending", "hit.rule", "hit.kind", "hit.version", "hit.min_chars",
                        F.posexplode_outer("hit.parts").alias("i", "part"))
    so_far = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.coalesce("part.match", F.lit(0))).over(so_far).cast("long")
    finding = F.struct((F.col("end") - F.col("part.match")).alias("start"), "rule", "end", "kind", "version")
    return (
        parts.withColumn("end", end)
        .groupBy("blob").agg(
            F.first("pending").alias("scanned"),
            F.array_sort(F.collect_list(F.when(F.col("part.counted") >= F.col("min_chars"), finding))).alias("found"))
        .select("blob", "scanned", F.transform("found", lambda x: F.struct(
            x["kind"].alias("kind"), x["version"].alias("version"), x["start"].alias("start"), x["end"].alias("end"),
        )).alias("findings"))
    )


def findings_by_version(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                        text_column: str = "text") -> DataFrame:
    """All rows and columns of ``versions`` with ``findings``, what the ledger knows of their content.

    Findings of rule versions that are no longer in ``rules`` are left out.
    """
    order = {r.key: i for i, r in enumerate(rules)}
    position = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    known = (
        ledger.where(F.size("findings") > 0)
        .select(F.col("blob").alias("_blob"), F.explode("findings").alias("f"))
        .withColumn("rule", F.try_element_at(position, F.concat_ws("@", "f.kind", "f.version")))
        .where(F.col("rule").isNotNull())
        .groupBy("_blob").agg(F.array_sort(F.collect_set(F.struct(
            F.col("f.start").alias("start"), "rule", F.col("f.end").alias("end"), F.col("f.kind").alias("kind")))
        ).alias("findings"))
    )
    # Written first: a text with very many copies can then be split over tasks.
    known = checkpointed(known)
    joined = versions.select(*[F.col(f"`{c}`") for c in versions.columns if c != "findings"]).join(
        known, content_address(F.col(text_column)) == F.col("_blob"), "left").drop("_blob")
    return joined.withColumn("findings", F.coalesce(
        "findings", F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>")))


def redact(versions: DataFrame, ledger: DataFrame, mask: str = "[secret]", text_column: str = "text") -> DataFrame:
    """``versions`` with every finding in the text replaced by ``mask``; overlapping findings become one mask."""
    # The row waits in one column, so that none of its own can be taken for the findings.
    row = F.struct(*[F.col(f"`{c}`") for c in versions.columns]).alias("_row")
    found = findings_by_version(versions.select(row, F.col(text_column).alias("_text")), ledger, text_column="_text")
    text = F.col("_text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        apart = (x["start"] >= done["at"]) & ((x["start"] > done["at"]) | (done["at"] == 0))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("findings", start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return found.select(*[
        F.when(F.size("findings") > 0, clean).otherwise(text).alias(c) if c == text_column
        else F.col("_row").getField(c).alias(c) for c in versions.columns])


def secrets_digest(docs: DataFrame) -> DataFrame:
    """Per document: findings per basic kind, a hash of their places, and the places of all findings."""
    basic = ("assign", "access", "hex")
    found = findings_by_version(docs.select("doc_id", "text"), checkpointed(scan_new(docs.select("text"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in basic],
        F.sha2(places(F.filter("findings", lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"))
