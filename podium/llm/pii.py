"""Find personal data with plain patterns and weakly supervised spans, in built-in functions only.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns and checks. Other runs of
digits are candidates on which labelers vote: their shape, a gazetteer of words that introduce personal
numbers, words that introduce other numbers, and shapes of dates and amounts. Expectation-maximisation over
the counts of vote patterns estimates how reliable each labeler is; a logistic classifier, trained on the
resulting chances, decides on each span. Only vote and feature patterns, whose number is fixed, reach the driver.

A null or empty text has no spans. Rows that repeat a doc_id must be avoided: their spans add up.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.lookup import materialize

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone", "number"]

# Look-behinds and possessive quantifiers keep the time linear on long runs; the matches are those of the plain patterns.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = r"(?:(?<![0-9])|\G)\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
#: For each kind: a quick test that a text must pass, and the pattern.
PATTERNS = {
    "email": ("@", _EMAIL), "ip": (r"[0-9]\.[0-9]+\.[0-9]", _IP), "card": (r"[0-9](?:[\x20-]?[0-9]){11}", _CARD),
    "phone": (r"\+[0-9]", _PHONE), "number": (r"[0-9](?:[\x20().-]{0,2}[0-9]){6}", _NUMBER),
}

#: Words that introduce a personal number, and words that introduce others.
PERSONAL_CUES = r"(?i)\b(tel|telefon|teléfono|téléphone|phone|call|fax|mobile|cell|handy|móvil|ssn|social security|passport|iban|account|konto|cuenta|compte|whatsapp|dni|steuer)\W{0,3}\w{0,6}\W{0,3}$"
OTHER_CUES = r"(?i)(isbn|issn|doi|version|page|seite|page|figure|fig|table|order|invoice|nr|no|\$|€|£)\W{0,3}$"
_GROUPED = r"^\(?[0-9]{2,4}\)?[\x20.-]{1,2}[0-9]{2,4}([\x20.-][0-9]{2,4}){1,3}$"
_DATE = r"^[0-9]{1,4}[.-][0-9]{1,2}[.-][0-9]{1,4}|^[0-9]+\.[0-9]+$"
LABELERS = ["grouped", "identity", "cue", "other_cue", "amount", "unbroken"]
FEATURES = ["short", "usual", "long", "bracket", "dash", "blank", "dot", "introduced"]


def _votes() -> list[Column]:
    """What each of :data:`LABELERS` says: 1 for personal, 0 against, null for no opinion."""
    match, before = F.col("match"), F.col("before")
    return [F.when(match.rlike(_GROUPED), 1), F.when(match.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1), F.when(before.rlike(PERSONAL_CUES), 1),
            F.when(before.rlike(OTHER_CUES), 0), F.when(match.rlike(_DATE), 0), F.when(match.rlike(r"^[0-9]+$"), 0)]


def _features() -> list[Column]:
    """The classifier's inputs, in the order of :data:`FEATURES`."""
    digits, match = F.col("digits"), F.col("match")
    flags = [digits <= 8, digits.between(9, 12), digits > 16, *[match.contains(c) for c in "(- ."], F.col("before").rlike(PERSONAL_CUES)]
    return [f.cast("double") for f in flags]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def find_matches(docs: DataFrame) -> DataFrame:
    """Every match that passes its kind's checks: doc_id, kind (its place in :data:`KINDS`), start, end, match, before, digits."""
    text = F.col("text")
    found = [F.when(text.rlike(gate), F.struct(
        F.lit(i).alias("kind"), F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).alias("size"), F.right(gap, F.lit(40)).alias("before"))).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))) for i, (gate, pattern) in enumerate(PATTERNS[k] for k in KINDS)]
    each = docs.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("f"))
    each = each.select("doc_id", "f.kind", F.posexplode(F.arrays_zip("f.gaps", "f.matches")).alias("i", "m")).select("doc_id", "kind", "i", "m.gaps.*", F.col("m.matches").alias("match")).where("match is not null")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("end", F.sum(F.col("size") + F.length("match")).over(so_far)).withColumn("start", F.col("end") - F.length("match"))
    each = each.withColumn("plain", F.regexp_replace("match", "[^0-9]", "")).withColumn("digits", F.length("plain"))
    small = F.forall(F.split("match", r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= F.lit(3)) & F.forall(F.split("match", r"\."), lambda p: F.right(p, F.lit(3)).cast("int") <= 255)
    right = (F.when(F.col("kind") == 0, F.lit(True)).when(F.col("kind") == 1, small).when(F.col("kind") == 2, F.when(F.col("digits").between(12, 19), _luhn(F.col("plain"))))
             .when(F.col("kind") == 3, F.col("digits").between(9, 15)).otherwise(F.lit(True)))
    return each.where(right).select("doc_id", "kind", "start", "end", "match", "before", "digits")


def estimate_reliability(patterns: list[tuple[tuple, int]], rounds: int = 50) -> list[float]:
    """Chance that each vote pattern marks personal data, by expectation-maximisation over the patterns' counts."""
    n = len(LABELERS)
    chance = [0.5 + 0.4 * ((s := sum(1 if v else -1 for v in votes if v is not None)) > 0) - 0.4 * (s < 0) for votes, _ in patterns]
    for _ in range(rounds):
        weight = [sum(c * (p if side else 1 - p) for (_, c), p in zip(patterns, chance)) for side in (0, 1)]
        rates = [[(sum(c * (p if side else 1 - p) for (votes, c), p in zip(patterns, chance) if votes[k] is not None) + 1) / (weight[side] + 2) for k in range(n)] for side in (0, 1)]
        odds = math.log((weight[1] + 1) / (weight[0] + 1))
        # a labeler speaks up at one rate on personal data and at another on the rest
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, odds + sum(
            math.log(rates[1][k] / rates[0][k]) if votes[k] is not None else math.log((1 - rates[1][k]) / (1 - rates[0][k])) for k in range(n)))))) for votes, _ in patterns]
    return chance


def _judge(candidates: DataFrame) -> DataFrame:
    """The candidates that the classifier takes for personal data."""
    voted = candidates.select("*", *[v.alias(f"vote_{k}") for k, v in zip(LABELERS, _votes())], *[v.alias(f"is_{k}") for k, v in zip(FEATURES, _features())])
    votes, features = [f"vote_{k}" for k in LABELERS], [f"is_{k}" for k in FEATURES]
    counts = voted.groupBy(*votes, *features).count().collect()  # at most a fixed number of patterns
    if not counts:
        return candidates
    chances = estimate_reliability([(tuple(r[v] for v in votes), r["count"]) for r in counts])
    rows = [(*[r[f] for f in features], float(side), r["count"] * (p if side else 1 - p)) for r, p in zip(counts, chances) for side in (0, 1)]
    training = candidates.sparkSession.createDataFrame(rows, [*features, "label", "weight"]).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(VectorAssembler(inputCols=features, outputCol="features").transform(training))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients):
        odds = odds + F.col(name) * float(weight)
    return voted.where(odds > 0).select(*candidates.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data: doc_id, kind (name), rank (the kind's place), start and end."""
    matches = materialize(find_matches(docs), "personal-matches")
    plain, other = matches.where("kind < 4"), matches.where("kind = 4")
    taken = plain.select("doc_id", F.col("start").alias("s"), F.col("end").alias("e"))
    free = other.join(taken, (other["doc_id"] == taken["doc_id"]) & (F.col("s") < F.col("end")) & (F.col("start") < F.col("e")), "left_anti")
    names = F.array(*[F.lit(k) for k in KINDS])
    return plain.unionByName(_judge(materialize(free, "number-candidates"))).select("doc_id", names[F.col("kind")].alias("kind"), F.col("kind").alias("rank"), "start", "end")


def list_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of the plain kinds, their spans and all spans as ``kind:start:end`` lists."""
    entry = F.struct("start", "rank", "end", F.concat_ws(":", "kind", "start", "end").alias("name"))
    join = lambda rows: F.array_join(F.transform(F.sort_array(rows), lambda r: r["name"]), ",")
    spans = find_personal_data(docs).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS[:4]],
        join(F.collect_list(F.when(F.col("rank") < 4, entry))).alias("base_spans"), join(F.collect_list(entry)).alias("spans"))
    return docs.select("doc_id").join(spans, "doc_id", "left").fillna({**{f"n_{k}": 0 for k in KINDS[:4]}, "base_spans": "", "spans": ""})
