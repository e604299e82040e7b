"""Personal data in texts, found by labelers that vote.

Patterns with exact checks give the base spans: emails, addresses of machines,
payment cards and phone numbers. Looser patterns propose further spans: names,
secrets and bare account or phone numbers. Three weak labelers judge every
span, none of them reliable alone: its exact shape, a gazetteer of known
beginnings, and cue words in front of it. Expectation-maximisation estimates
from their agreement how far each can be trusted, and so how likely each
combination of votes marks personal data. These likelihoods train the
classifier that accepts or drops the proposed spans; base spans always stay.

All work on texts is done by Spark's own functions. The two estimates work on
counts of vote and feature combinations, of which there are at most some
hundreds whatever the size of the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from changejoin.config import new_run_dir
from changejoin.sources.sinks import write_and_read

#: Kind and pattern, in the order in which spans are listed. Possessive loops and the
#: condition on where a match may begin keep the matches of the plain patterns
#: but make long runs of letters or digits cost no more than their length.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "name": r"(?<!\p{L})\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\p{L})",
    "secret": r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{20,}+",
    "number": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}+\)?(?:[\x20/.-][0-9]{2,6}+){1,5}+(?![0-9A-Za-z])",
}
KINDS = [*BASE, *PROPOSED]
#: What a text must hold for a pattern to be worth trying.
NEEDS = {"email": "@", "phone": "+"}

#: Known beginnings by kind: mail hosts' last parts, card issuers, country codes, given names, key prefixes.
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5])",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "name": r"^(Anna|Ana|Antonio|Carlos|Carmen|Charles|Claire|David|Elena|Emma|Eva|Francisco|Hans|James|Jan|Jean|"
            r"John|José|Juan|Julia|Karl|Laura|Linda|Louis|Lucas|Luis|Marie|María|Martin|Mary|Michael|Michel|Miguel|"
            r"Nina|Olga|Paul|Peter|Pierre|Robert|Sarah|Sofia|Sophie|Stefan|Susan|Thomas|William) ",
    "secret": r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abp]-|eyJ)",
    "number": r"^\(?0",
}
#: Cue words in the text just before a span.
CUES = {
    "email": r"(?i)(mail|contact|write|schreib|courriel|correo)",
    "ip": r"(?i)(\bip\b|host|server|address|login)",
    "card": r"(?i)(card|visa|master|amex|karte|carte|tarjeta)",
    "phone": r"(?i)(call|phone|tel|fax|mobile|cell|anruf)",
    "name": r"(?i)(\bmr|\bmrs|\bms\b|\bdr\b|name|herr|frau|monsieur|madame|señor|dear|by\b)",
    "secret": r"(?i)(token|secret|passw|key|auth|credential)",
    "number": r"(?i)(call|phone|tel|fax|mobile|ssn|social|account|iban|konto|passport)",
}
#: The exact shape of proposed kinds; base kinds have passed their own checks.
SHAPES = {
    "name": r"^\p{Lu}\p{Ll}{2,11} \p{Lu}\p{Ll}{2,14}$",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_/+=-]{24,}$",
    "number": r"^(\(?0[0-9]{1,4}\)?[ /-][0-9]{3,}.*|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4})$",
}
VOTES = ("shape", "listed", "cued")
CUE_CHARS = 24


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """The check that a base match must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True),
            "ip": match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
            "card": F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(9, 15)}[kind]


def _matches(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """A row per match: what it matched, its place and the text just before it.

    Positions follow from the lengths of the matches and of what lies between.
    """
    need = F.contains("text", F.lit(NEEDS[kind])) if kind in NEEDS else F.col("text").rlike(
        r"\p{Lu}\p{Ll}+ \p{Lu}" if kind == "name" else "[0-9]")
    between = F.transform(F.split("text", pattern, -1), lambda p: F.struct(
        F.length(p).alias("chars"), F.right(p, F.lit(CUE_CHARS)).alias("before")))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return (texts.where(need).select("id", F.posexplode(F.arrays_zip(between.alias("gap"), found.alias("match"))))
            .where("col.match IS NOT NULL")
            .select("id", F.lit(KINDS.index(kind)).alias("kind"), "pos", "col.gap.*", "col.match"))


def find_spans(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans, base and proposed: id, kind (its place in KINDS), start, end, votes and features.

    start and end count code points from 0, end is exclusive. Null texts have
    no spans. The table is stored, so the estimates and the result read it
    instead of searching the texts again.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = reduce(DataFrame.union, [_matches(texts, k, p) for k, p in {**BASE, **PROPOSED}.items()])
    ends = F.sum(F.col("chars") + F.length("match")).over(
        W.partitionBy("id", "kind").orderBy("pos").rowsBetween(W.unboundedPreceding, 0))

    def by_kind(check) -> Column:
        return F.coalesce(*[F.when(F.col("kind") == i, check(k)) for i, k in enumerate(KINDS)])
    match, before = F.col("match"), F.col("before")
    spans = (found.withColumn("end", ends).withColumn("start", F.col("end") - F.length("match"))
             .where(by_kind(lambda k: _holds(k, match) if k in BASE else F.lit(True)))
             .select("id", "kind", "start", "end",
                     by_kind(lambda k: match.rlike(SHAPES[k]) if k in SHAPES else F.lit(True)).cast("int").alias("shape"),
                     by_kind(lambda k: match.rlike(GAZETTEER[k])).cast("int").alias("listed"),
                     by_kind(lambda k: before.rlike(CUES[k])).cast("int").alias("cued"),
                     F.least(F.lit(3), F.floor(F.length("match") / 12)).cast("int").alias("size"),
                     before.rlike(r"[\"'=:(]\s?$").cast("int").alias("set_off"))
             # Two capitalised words alone are no proposal: they open every other sentence.
             .where((F.col("kind") != KINDS.index("name")) | (F.col("listed") + F.col("cued") > 0)))
    return write_and_read(spark, spans, f"{new_run_dir(spark, 'personal-data')}/spans")


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote combinations: how likely each marks personal data.

    `counts` has the number of spans for each combination. Votes are taken to
    be independent given the truth; each labeler starts out as right nine
    times in ten and is never taken to be worse than chance.
    """
    n = len(next(iter(counts), ()))
    prior, hit, false_hit = 0.5, [0.9] * n, [0.1] * n
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes = prior * math.prod(p if v else 1 - p for v, p in zip(votes, hit))
            no = (1 - prior) * math.prod(p if v else 1 - p for v, p in zip(votes, false_hit))
            likely[votes] = yes / (yes + no)
        true = sum(c * likely[v] for v, c in counts.items())
        false = sum(counts.values()) - true
        # One imagined span of either vote keeps every rate between 0 and 1.
        hit = [(1 + sum(c * likely[v] for v, c in counts.items() if v[i])) / (2 + true) for i in range(n)]
        false_hit = [(1 + sum(c * (1 - likely[v]) for v, c in counts.items() if v[i])) / (2 + false) for i in range(n)]
        hit = [max(p, q) for p, q in zip(hit, false_hit)]
        prior = (1 + true) / (2 + true + false)
    return likely


def _features(row: Row | None = None) -> list:
    """Inputs of the span classifier: of a counted combination, or as columns."""
    value = (lambda c: row[c]) if row else F.col
    same = (lambda c, x: float(row[c] == x)) if row else (lambda c, x: (F.col(c) == x).cast("double"))
    return [*map(value, VOTES), value("set_off"), *[same("size", i) for i in range(4)],
            *[same("kind", i) for i in range(len(KINDS))]]


def train_classifier(rows: list[Row], likely: dict[tuple[int, ...], float], steps: int = 2000) -> list[float]:
    """Logistic weights, the constant last, fitted to the likelihoods; each row weighs as many spans as it counts."""
    inputs = [([float(x) for x in _features(r)] + [1.0], likely[tuple(r[v] for v in VOTES)], r["count"]) for r in rows]
    total, weights = sum(c for *_, c in inputs) or 1, [0.0] * (len(VOTES) + 6 + len(KINDS))
    for _ in range(steps):
        slope = [1e-4 * w for w in weights]
        for x, target, count in inputs:
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - target
            for i, v in enumerate(x):
                slope[i] += count / total * error * v
        weights = [w - 0.8 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  accept: float = 0.5) -> DataFrame:
    """Personal data of every document: id, n_<kind> for base kinds, base and spans.

    base and spans list kind:start:end, by kind and start, joined by commas;
    spans also has the proposed spans that the classifier accepts. Null texts
    and texts without personal data have empty lists; an empty table gives an
    empty result.
    """
    spans = find_spans(spark, docs, id_col, text_col)
    rows = spans.groupBy("kind", *VOTES, "size", "set_off").count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for r in rows:
        votes = tuple(r[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + r["count"]
    weights = train_classifier(rows, estimate_votes(counts))
    total = reduce(lambda a, b: a + b, [F.lit(w) * x for w, x in zip(weights, _features())]) + F.lit(weights[-1])
    is_base = F.col("kind") < len(BASE)

    named = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])
    listed = lambda c: F.array_join(F.transform(F.array_sort(c), named), ",")
    span = F.struct("kind", "start", "end")
    found = (spans.where(is_base | (1 / (1 + F.exp(-total)) >= accept)).groupBy("id").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(BASE)],
        listed(F.collect_list(F.when(is_base, span))).alias("base"), listed(F.collect_list(span)).alias("spans")))
    return (docs.select(F.col(id_col).alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE],
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("base", "spans")]))
