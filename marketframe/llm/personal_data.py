"""Personal data and credentials in texts: strict patterns, and a span classifier trained without labels.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns and are always reported. Keys,
tokens and other identifiers have no such pattern. For them, labelers (shape, word lists, context) vote on every
candidate; expectation-maximisation estimates how reliable each labeler is from where they agree; and a logistic
classifier on the candidates' features learns from the resulting probabilities, so that it also decides where most
labelers are silent.

All work on texts is SQL expressions. What reaches the driver are counts by combination of votes and features, whose
number is fixed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Runs are matched possessively and only from where they begin (or where the last match ended), so that no text makes the
# search go back.
_MAILBOX = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}
_CONTEXT = "token|secret|password|passwd|pwd|key|credential|bearer|session|account|iban|ssn|passport|licence|login"
#: Runs of 16 or more letters, digits, `_` and `-`, and of 6 or more that a context word assigns, as in `password = x`.
CANDIDATE = (r"(?<![A-Za-z0-9_-])(?:[A-Za-z0-9_-]{16,}+"
             rf"|(?<=[=:][ \"']{{0,2}})(?<=(?i:{_CONTEXT})[ \"']{{0,2}}[=:][ \"']{{0,2}})[A-Za-z0-9_-]{{6,}}+)")

_SECRET_WORDS = rf"(?i)({_CONTEXT})\W{{0,6}}$"
_OTHER_WORDS = r"(?i)(version|commit|revision|checksum|isbn|issn|doi|figure|table|page|chapter)\W{0,6}$"


def _places(text: Column, pattern: str, kind: str, gate: Column) -> Column:
    """Matches as array<struct<start, end, kind, value>>, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    spans = F.aggregate(
        F.arrays_zip(found.alias("value"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + x["gap"]).alias("start"), (seen["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                F.lit(kind).alias("kind"), x["value"].alias("value"))))).alias("spans")),
        lambda seen: seen["spans"])
    return F.when(gate, spans).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def find_patterns(documents: DataFrame) -> DataFrame:
    """`documents` with one more column for each of KINDS and for "candidates": the spans in order of their start."""
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    found = documents.select(
        "*", _places(text, PATTERNS["email"], "email", F.contains(text, F.lit("@"))).alias("email"),
        _places(text, PATTERNS["ip"], "ip", text.rlike(PATTERNS["ip"])).alias("ip"),
        _places(text, PATTERNS["card"], "card", text.rlike(PATTERNS["card"])).alias("card"),
        _places(text, PATTERNS["phone"], "phone", F.contains(text, F.lit("+"))).alias("phone"),
        _places(text, CANDIDATE, "secret", digit & text.rlike(CANDIDATE)).alias("candidates"))
    small = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])){3}$"
    valid = found.withColumns({
        "ip": F.filter("ip", lambda s: s["value"].rlike(small)),
        "card": F.filter("card", lambda s: F.call_function("luhn_check", F.regexp_replace(s["value"], "[ -]", "")))})
    known = F.concat(*KINDS)
    apart = F.filter("candidates", lambda c: c["value"].rlike("[0-9]")
                     & ~F.exists(known, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return valid.withColumn("candidates", F.transform(apart, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), c["value"].alias("value"),
        F.substring(text, F.greatest(c["start"] - 23, F.lit(1)), F.least(c["start"], F.lit(24))).alias("before"))))


def votes(c: Column) -> list[Column]:
    """What each labeler says of a candidate: 1 private, -1 not, 0 nothing."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return [
        vote(c["value"].rlike("^([0-9a-f]{32,}|[0-9A-F]{32,})$"), c["value"].rlike("^[A-Za-z]+[0-9]{1,4}$")),
        vote(c["before"].rlike(_SECRET_WORDS), c["before"].rlike(_OTHER_WORDS)),
        vote(c["before"].rlike("[=:]\\s*[\"']?$"), c["before"].rlike("[a-z,.]\\s+$")),
        vote(c["value"].rlike("[0-9].*[A-Za-z].*[0-9].*[A-Za-z]"), c["value"].rlike("^[0-9]+(-[0-9]+)*$|^[A-Za-z]+([_-][A-Za-z]+)+[0-9]*$")),
    ]


def features(c: Column) -> list[Column]:
    """What the span classifier sees of a candidate, each 0 or 1."""
    return [x.cast("int") for x in (
        c["value"].rlike("^[0-9a-fA-F]+$"), c["value"].rlike("^[0-9_-]+$"), c["value"].rlike("[_-]"), F.length(c["value"]) >= 24,
        F.length(c["value"]) >= 36, c["value"].rlike("([0-9][A-Za-z]+){3}"), c["before"].rlike("[=:\"']\\s*$"), c["before"].rlike(_SECRET_WORDS))]


def _estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """P(private) for each combination of votes, by expectation-maximisation over labelers that err independently."""
    belief = {v: 0.9 if sum(v) > 0 else 0.1 if sum(v) < 0 else 0.5 for v, _ in patterns}
    for _ in range(rounds):
        total = {1: 1.0, 0: 1.0}
        said = [{(side, vote): 1 / 3 for side in (0, 1) for vote in (-1, 0, 1)} for _ in (patterns[0][0] if patterns else ())]
        for v, n in patterns:
            for side, part in ((1, belief[v] * n), (0, (1 - belief[v]) * n)):
                total[side] += part
                for labeler, vote in enumerate(v):
                    said[labeler][side, vote] += part
        for v, _ in patterns:
            odds = math.log(total[1] / total[0]) + sum(
                math.log(said[i][1, x] / total[1]) - math.log(said[i][0, x] / total[0]) for i, x in enumerate(v))
            belief[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return belief


def train_spans(found: DataFrame) -> list[float]:
    """Weights of the span classifier, the constant first, from the candidates of `find_patterns`.

    Without candidates, or with labelers that never call one private, no candidate will be reported.
    """
    c = F.col("c")
    table = (found.select(F.explode("candidates").alias("c")).select(F.array(*votes(c)).alias("votes"), F.array(*features(c)).alias("features"))
             .groupBy("votes", "features").count().collect())  # at most 3**4 * 2**8 rows
    by_votes: dict[tuple[int, ...], int] = {}
    for row in table:
        by_votes[tuple(row["votes"])] = by_votes.get(tuple(row["votes"]), 0) + row["count"]
    belief = _estimate(sorted(by_votes.items()))
    rows = sorted(((1, *r["features"]), belief[tuple(r["votes"])], r["count"]) for r in table)
    weights = [-1.0] + [0.0] * 8
    total = sum(n for _, _, n in rows)
    for _ in range(400 if total else 0):
        slope = [0.001 * w for w in weights]
        for x, target, n in rows:
            error = (1 / (1 + math.exp(-max(min(sum(a * b for a, b in zip(weights, x)), 30), -30))) - target) * n / total
            slope = [s + error * a for s, a in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def mark_spans(found: DataFrame, weights: list[float]) -> DataFrame:
    """`found` with the column `secret`: the candidates that the classifier calls private."""
    def private(c: Column) -> Column:
        return sum((w * x for w, x in zip(weights[1:], features(c))), F.lit(weights[0])) > 0

    return found.withColumn("secret", F.transform(F.filter("candidates", private), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), c["value"].alias("value")))).drop("candidates")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with array columns email, ip, card, phone and secret: spans as (start, end, kind, value).

    Positions count code points, the end is exclusive. A null text counts as empty. Spans of one kind never overlap.
    """
    documents = documents.select("doc_id", "text")
    return mark_spans(find_patterns(documents), train_spans(find_patterns(documents)))


def redact(documents: DataFrame) -> DataFrame:
    """`documents` with every span in `text` replaced by its kind in angle brackets; other columns stay as they are."""
    rows = documents.select("text", F.struct("*").alias("row"))
    found = mark_spans(find_patterns(rows), train_spans(find_patterns(documents.select("text"))))
    spans = F.sort_array(F.concat(*KINDS, "secret"))
    masked = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("upto")), lambda seen, s: F.struct(
        F.when(s["end"] <= seen["upto"], seen["out"]).otherwise(F.concat(
            seen["out"], F.substring("text", seen["upto"] + 1, F.greatest(s["start"] - seen["upto"], F.lit(0))),
            F.lit("<"), s["kind"], F.lit(">"))).alias("out"), F.greatest(s["end"], seen["upto"]).alias("upto")),
        lambda seen: F.concat(seen["out"], F.substring("text", seen["upto"] + 1, F.length("text"))))
    any_span = sum((F.size(k) for k in (*KINDS, "secret")), F.lit(0)) > 0
    text = F.when(any_span, masked).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
