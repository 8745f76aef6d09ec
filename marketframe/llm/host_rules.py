"""Quality rules whose failures count for a document's whole host.

What is junk on one host is normal on another: pages about code are full of symbols. So the failures of each rule are
added up by host, and each host's failure rate is drawn towards the rate of all hosts by a beta prior fitted to them (a
host with few documents is judged mostly by the others). A document that fails a rule is dropped unless most of its host's
documents fail it too. Some hosts publish little but junk, and rules on single documents miss part of it: hosts with too
many failures that aren't normal there lose all their documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
# The rules that some hosts' documents fail without being junk.
HOST_RULES = ("symbols", "repeated_lines", "word_length")


def text_counts(documents: DataFrame, host: str = "source") -> DataFrame:
    """Counts that the rules use: doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    `n_repeat_words` counts the words inside windows of five words that occur twice or more in the text. A null text has no
    words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<long>"))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    twice = F.filter("placed", lambda x, i: (F.get("placed", i + 1)["hash"] == x["hash"]) | ((i > 0) & (F.get("placed", F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"])))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda x: x["at"])), F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
                          lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at + WINDOW - seen["upto"])).alias("words"),
                                                    (at + WINDOW).alias("upto")), lambda seen: seen["words"])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (documents.select("doc_id", F.col(host).alias("host"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                             F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"), lines.alias("lines"))
            .select("*", windows.alias("windows")).select("*", placed.alias("placed"))
            .select("doc_id", "host", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def rule_failures() -> dict[str, Column]:
    """The rules, each true for a document that fails it."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
        "word_length": (F.col("word_chars") > 15 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
    }


def _priors(hosts: DataFrame, failures: Sequence[str]) -> list[tuple[float, float]]:
    """Mean and weight, in documents, of the beta prior of each column of failure counts.

    The weight follows from how much likelier two documents of one host are to fail together than two of different hosts.
    Chance alone makes small hosts look different, but not such pairs alike; hosts with one document have no pair and take no
    part. Where there are no two larger hosts to compare, or their documents are no more alike than others, the prior has the
    weight of a million documents.
    """
    several, n = F.col("documents") > 1, F.col("documents")
    sums = [F.sum(F.when(several, x)) for name in failures
            for x in (F.col(name) / n, (F.col(name) / n) ** 2, F.col(name) / n * (F.col(name) - 1) / F.nullif(n - 1, F.lit(0)))]
    row = hosts.agg(F.count_if(several), *[F.sum(name) / F.sum(n) for name in failures], *sums).first()  # one row
    count, rates, sums, priors = row[0], row[1:len(failures) + 1], row[len(failures) + 1:], []
    for i, rate in enumerate(rates):
        if count < 2:
            priors.append((rate or 0.0, 1e6))
            continue
        total, squares, pairs = sums[3 * i:3 * i + 3]
        mean, apart, together = total / count, (total ** 2 - squares) / (count * (count - 1)), pairs / count
        alike = (together - apart) / (mean - apart) if mean > apart else 0.0
        priors.append((mean, min(max(1 / alike - 1, 1.0), 1e6) if alike > 0 else 1e6))
    return priors


def host_verdicts(counts: DataFrame, limit: float = 0.5) -> DataFrame:
    """(host, host_rate, host_kept, and normal_<rule> for each of HOST_RULES).

    Failing a rule is normal at a host where the shrunken rate of its other documents is above `limit`, like symbols where
    code is published. So no document speaks for itself, and one alone at its host is judged by the average host.
    `host_rate` is the shrunken rate of documents that fail any other rule, and a host is kept while it stays at or below
    `limit`. Without hosts the result is empty. A null host is a host of its own.
    """
    rules = {name: F.coalesce(rule, F.lit(False)) for name, rule in rule_failures().items()}
    alone = reduce(or_, [rule for name, rule in rules.items() if name not in HOST_RULES])
    # documents by host and the rules they fail: a few rows for each host
    kinds = materialize(counts.select("host", alone.alias("alone"), *[rules[name].alias(name) for name in HOST_RULES])
                        .groupBy("host", "alone", *HOST_RULES).agg(F.count("*").alias("n")))
    hosts = materialize(kinds.groupBy("host").agg(F.sum("n").alias("documents"), *[
        F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in HOST_RULES]))
    normal = hosts.select("host", *[((F.col(name) - 1 + mean * weight) / (F.col("documents") - 1 + weight) > limit).alias(f"normal_{name}")
                                    for name, (mean, weight) in zip(HOST_RULES, _priors(hosts, HOST_RULES))])
    failed = reduce(or_, [F.col(name) & ~F.col(f"normal_{name}") for name in HOST_RULES], F.col("alone"))
    judged = materialize(kinds.alias("k").join(normal.alias("h"), F.col("k.host").eqNullSafe(F.col("h.host"))).drop(F.col("h.host"))
                         .groupBy("host", *[f"normal_{name}" for name in HOST_RULES])
                         .agg(F.sum("n").alias("documents"), F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failures")))
    (mean, weight), = _priors(judged, ["failures"])
    rate = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return judged.select("host", rate.alias("host_rate"), (rate <= limit).alias("host_kept"), *[f"normal_{name}" for name in HOST_RULES])


def judge_documents(documents: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Counts and verdict of every document: the columns of `text_counts` but the host, base_failed, kept, host_rate.

    A document with under 10 words, or over a fifth of them in repeated windows, fails by itself. Every other one is kept if
    its host is and it fails no further rule, except those that documents of its host normally fail.
    """
    counts = materialize(text_counts(documents, host))
    rules = rule_failures()
    failed = rules["few_words"] | rules["repeated_words"]
    unusual = reduce(or_, [rules[name] & ~F.col(f"normal_{name}") for name in HOST_RULES])
    return (counts.alias("c").join(host_verdicts(counts, limit).alias("h"), F.col("c.host").eqNullSafe(F.col("h.host")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & ~unusual & F.col("host_kept")).alias("kept"), "host_rate"))
