"""Quality rules judged per host.

Each document is measured and tested against a few rules.  Failures are added
up per host, and each host's failure rates are shrunk towards the rate of all
hosts with a beta prior fitted to them, so that a host with few documents is
not condemned by chance.  A host over the limit in any rule loses all its
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import SPACE, SPACE_RUN, checkpointed, document_id, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A host goes if its shrunk failure rate in one rule exceeds this.
HOST_LIMIT = 0.6
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _paired(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: each element with the one ``step`` later."""
    return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of counts over the whole text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``; ``n_lines``:
    lines with a word; ``n_dup_lines``: those equal to an earlier one;
    ``n_repeat_words``: words inside an 8-word run that the text holds twice or
    more.  A null text counts as empty: all zero.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    hashed = (
        docs.withColumn("_words", F.transform(words_of(text), lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumn("_runs", _paired(F.col("_words"), 1))
        .withColumn("_runs", _paired(F.col("_runs"), 2))
        .withColumn("_runs", _paired(F.col("_runs"), 4))
        .withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
        # Only texts that repeat a run need their runs sorted.
        .withColumn("_sorted", F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_starts", F.array_sort(F.transform(F.filter(
            F.col("_sorted"),
            lambda x, i: (F.coalesce(F.get(F.col("_sorted"), i - 1)["h"] == x["h"], F.lit(False)))
            | (F.coalesce(F.get(F.col("_sorted"), i + 1)["h"] == x["h"], F.lit(False)))),
            lambda x: x["i"])))
    )
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(
            F.coalesce(F.get(F.col("_starts"), i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return hashed.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).alias("measures"))


def rule_failures() -> dict[str, Column]:
    """The rules, each true where the document fails it."""
    m = {name: F.col(f"measures.{name}") for name in MEASURES}
    return {
        "short": m["n_words"] < 20,
        "repetitive": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "same_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
        "odd_words": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    }


def host_verdicts(measured: DataFrame, host_column: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: documents, shrunk failure rate per rule, and whether its documents stay.

    The prior of each rule is a beta distribution whose mean and variance are
    those of the hosts' own rates.  Where hosts differ no more than chance
    would have it, every host gets nearly the common rate.  Documents without a
    host are judged as one host.
    """
    rules = list(rule_failures())
    hosts = measured.select(F.col(f"`{host_column}`").cast("string").alias("host"), *[
        failed.cast("long").alias(rule) for rule, failed in rule_failures().items()
    ]).groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(r).alias(r) for r in rules])
    sums = [F.count(F.lit(1)).alias("n_hosts"), F.sum("documents").alias("all_documents"),
            F.sum(F.col("documents") * F.col("documents")).alias("squares")]
    for r in rules:
        rate = F.col(r) / F.col("documents")
        sums += [F.sum(r).alias(f"{r}_sum"), F.sum(F.col(r) * rate).alias(f"{r}_square")]
    hosts = checkpointed(hosts)
    total = hosts.agg(*sums).first()  # one row of sums
    documents = total["all_documents"] or 1
    keep = F.lit(True)
    rates = []
    for r in rules:
        mean = (total[f"{r}_sum"] or 0) / documents
        noise = mean * (1 - mean)
        # Variance between hosts beyond that of drawing their documents, by moments.
        spread = (total[f"{r}_square"] or 0) - documents * mean**2 - (total["n_hosts"] - 1) * noise
        size = documents - (total["squares"] or 0) / documents
        between = max(spread / size if size > 0 else 0.0, noise * 1e-4)
        strength = max(noise / between - 1, 1.0) if between > 0 else 1.0
        rate = (F.col(r) + strength * mean) / (F.col("documents") + strength)
        rates.append(rate.alias(f"{r}_rate"))
        keep = keep & (rate <= limit)
    return hosts.select("host", "documents", *rates, keep.alias("host_kept"))


def judge(measured: DataFrame, verdicts: DataFrame, host_column: str = "source") -> DataFrame:
    """``measured`` with ``base_failed`` (too short or repetitive by itself) and ``kept``.

    A document stays if it passes by itself and its host passes.
    """
    failures = rule_failures()
    host = verdicts.select(F.col("host").alias("_host"), "host_kept")
    joined = measured.join(host, F.col(f"`{host_column}`").cast("string").eqNullSafe(F.col("_host")), "left")
    failed = failures["short"] | failures["repetitive"]
    return joined.select(*[F.col(f"`{c}`") for c in measured.columns], failed.alias("base_failed"),
                         (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"))


def good_documents(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source",
                   text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass by themselves and come from a host that passes."""
    key = [document_id(id_column).alias("_id"), F.xxhash64(text_column).alias("_version"),
           F.col(host_column).cast("string").alias("_source")]
    # Measured once and written: a filter on the verdict would otherwise measure every text again.
    measured = checkpointed(measure(docs.select(*key, F.col(text_column).alias("_text")), "_text").drop("_text"))
    bad = judge(measured, host_verdicts(measured, "_source"), "_source").where(~F.col("kept")).select(
        "_id", "_version", "_source").distinct()
    same = ((document_id(id_column) == F.col("_id")) & (F.xxhash64(text_column) == F.col("_version"))
            & F.col(host_column).cast("string").eqNullSafe(F.col("_source")))
    return docs.join(bad, same, "left_anti")


def quality_digest(docs: DataFrame) -> DataFrame:
    """Per document: the counts, whether it fails by itself, and whether it stays."""
    measured = checkpointed(measure(docs.select("doc_id", "source", "text")).drop("text"))
    return judge(measured, host_verdicts(measured)).select(
        "doc_id", *[f"measures.{m}" for m in MEASURES if m != "n_lines"], "base_failed", "kept")
