"""Personal data and credentials in text, as character spans.

E-mail and IP addresses, card and phone numbers have fixed patterns. Passwords, tokens and keys do
not: they are found by weak supervision. Several labelers (formats, word lists, the text around)
vote on every candidate, none of them reliable alone. Expectation-maximisation estimates from their
agreement how far each can be trusted, and a classifier of the candidate's own form and surroundings
is trained on the outcome.

Everything runs as Spark expressions. Only counts of vote patterns reach the driver; there are at
most 3^5 patterns for each of 2^7 forms.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns of the fixed kinds. The look-behinds and possessive quantifiers only keep the matcher
#: from retrying inside a run, so that long texts take time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A word of at least 8 letters, digits and joining signs, with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"

#: Characters before a candidate that labelers see.
BEFORE = 24

#: Words that introduce credentials, in English, French, German and Spanish.
CREDENTIAL_WORDS = (
    "password|passwd|pwd|passphrase|secret|token|api.?key|access.?key|private.?key|bearer|"
    "credential|mot de passe|jeton|passwort|kennwort|schlüssel|contraseña|clave")

#: Words that introduce harmless numbers and names.
PLAIN_WORDS = "version|page|chapter|figure|table|section|isbn|issn|doi|model|license|licence|http"

#: Beginnings that cloud and code-hosting services give their keys.
KEY_FORMATS = "^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk-|sk_live_|xox[abprs]-|eyJ)"


def _labelers(value: Column, before: Column) -> dict[str, Column]:
    """Votes on a candidate: 1 private, -1 not, 0 no opinion."""
    return {
        "format": F.when(value.rlike(KEY_FORMATS), 1).otherwise(0),
        "gazetteer": F.when(before.rlike(f"(?i)(?:{CREDENTIAL_WORDS})[^A-Za-z]*$"), 1).when(
            before.rlike(rf"(?i)(?:{PLAIN_WORDS})\W*$"), -1).otherwise(0),
        "context": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(
            before.rlike(r"[/#.]$"), -1).otherwise(0),
        "mixture": F.when(value.rlike("(?:[A-Za-z]+[0-9]+){3}"), 1).when(
            value.rlike("^[A-Za-z_-]+[0-9]{1,4}$|^[0-9/-]+$"), -1).otherwise(0),
        "length": F.when(F.length(value) >= 16, 1).when(F.length(value) < 10, -1).otherwise(0),
    }


VOTES = ("format", "gazetteer", "context", "mixture", "length")


def _form(value: Column, before: Column) -> dict[str, Column]:
    """Yes-or-no features of a candidate that the final classifier sees."""
    return {
        "known": value.rlike(KEY_FORMATS),
        "long": F.length(value) >= 16,
        "longer": F.length(value) >= 32,
        "mixed": value.rlike("(?:[A-Za-z]+[0-9]+){3}"),
        "one_case": ~value.rlike("[a-z]") | ~value.rlike("[A-Z]"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "introduced": before.rlike(f"(?i)(?:{CREDENTIAL_WORDS})[^A-Za-z]*$"),
    }


FORM = ("known", "long", "longer", "mixed", "one_case", "assigned", "introduced")


def _spans(text: Column, pattern: str, valid: Callable[[Column, Column], Column]) -> Column:
    """Spans (code points, end exclusive) of the matches that are valid, left to right.

    Matches are fenced with two control characters and the text is split there, so every second
    part is a match. Those characters are first replaced in the text itself; no pattern has them.
    """
    fenced = F.regexp_replace(F.translate(text, "\x01\x02", "\x03\x03"), pattern, "\x01$0\x02")
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"),
                     none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), (~state["inside"]).alias("inside"),
            F.right(part, F.lit(BEFORE)).alias("before"),
            F.when(state["inside"] & valid(part, state["before"]),
                   F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.split(fenced, "[\x01\x02]"), start, step, lambda state: state["found"])


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike(
            "^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _tagged(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end")))


def with_fixed_spans(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the e-mail, IP, card and phone spans of each whole text as ``into``, in that order.

    Kinds are matched apart from each other, so their spans may overlap. A null or empty text has
    none. A column named ``into`` is replaced.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*(_tagged(kind, _spans(source, pattern, lambda m, _, k=kind: _valid(k, m)))
                       for kind, pattern in PATTERNS.items()))
    return df.withColumn(into, F.when(source.rlike("[0-9@]"), found).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int>>")))


def _outside(spans: Column, taken: Column) -> Column:
    """The spans that don't touch any of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(
        taken, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def vote_counts(df: DataFrame, text: str = "text", fixed: str = "spans") -> DataFrame:
    """How many candidates got each pattern of votes and have each form."""
    candidates = _outside(_spans(F.col(text), CANDIDATE, lambda m, b: F.lit(True)), F.col(fixed))
    rows = df.where(F.col(text).rlike("[0-9]")).select(
        F.col(text).alias("text"), F.explode(candidates).alias("span")).select(
        F.substring("text", F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))
        .alias("value"),
        F.substring("text", F.greatest(F.col("span.start") - BEFORE, F.lit(0)) + 1,
                    F.least(F.col("span.start"), F.lit(BEFORE))).alias("before"))
    value, before = F.col("value"), F.col("before")
    return rows.select(
        *(vote.alias(f"vote_{name}") for name, vote in _labelers(value, before).items()),
        *(F.coalesce(x, F.lit(False)).cast("int").alias(name)
          for name, x in _form(value, before).items())
    ).groupBy(*(f"vote_{name}" for name in VOTES), *FORM).count()


def label_probabilities(patterns: list[tuple[tuple[int, ...], int]],
                        rounds: int = 50) -> list[float]:
    """Probability that candidates with each pattern of votes are private.

    Expectation-maximisation for labelers that err independently. It starts from, and is held
    near, the belief that every labeler is right in four votes of five, which decides where
    candidates are few.
    """
    width, weight = len(patterns[0][0]) if patterns else 0, 10.0
    share = 0.5
    # Chance of each vote (-1, 0, 1) from each labeler, for candidates that are not and are private.
    prior = {0: {-1: 0.4, 0: 0.5, 1: 0.1}, 1: {-1: 0.1, 0: 0.5, 1: 0.4}}
    chance = [{y: dict(prior[y]) for y in (0, 1)} for _ in range(width)]
    out: list[float] = []
    for _ in range(rounds):
        out = []
        for votes, _n in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(chance[k][1][v] / chance[k][0][v]) for k, v in enumerate(votes))
            out.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
        total = sum(n for _, n in patterns)
        private = sum(p * n for p, (_, n) in zip(out, patterns))
        share = (private + weight / 2) / (total + weight)
        for k in range(width):
            for y in (0, 1):
                mass = {v: weight * prior[y][v] for v in (-1, 0, 1)}
                for p, (votes, n) in zip(out, patterns):
                    mass[votes[k]] += n * (p if y else 1 - p)
                chance[k][y] = {v: m / sum(mass.values()) for v, m in mass.items()}
    return out


def train_classifier(rows: list[tuple[tuple[int, ...], float, int]],
                     rounds: int = 400) -> list[float]:
    """Logistic weights (constant first) from forms, their probabilities and counts.

    Before any data, each feature speaks for a private span and four are needed.
    """
    width = len(FORM) + 1
    start = [-3.5] + [1.0] * len(FORM)
    weights, total = list(start), sum(n for _, _, n in rows) + 10.0
    for _ in range(rounds):
        slope = [10.0 / total * 0.1 * (w - s) for w, s in zip(weights, start)]
        for form, probability, n in rows:
            x = (1, *form)
            guess = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for k in range(width):
                slope[k] += (guess - probability) * x[k] * n / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def fit(df: DataFrame, text: str = "text", fixed: str = "spans") -> list[float]:
    """Weights of the credential classifier, learned from all of ``df`` without any labels."""
    counted = [tuple(row) for row in vote_counts(df, text, fixed).collect()]
    votes = [(row[:len(VOTES)], row[-1]) for row in sorted(counted)]
    forms = [(row[len(VOTES):-1], p, row[-1])
             for row, p in zip(sorted(counted), label_probabilities(votes))]
    return train_classifier(forms)


def find_personal_data(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add all private spans of each whole text as ``into``: array of (kind, start, end).

    Kinds are email, ip, card, phone and secret, in this order, then by start. Offsets count code
    points, and ends are exclusive. Secrets never touch a span of another kind. A null or empty
    text has no spans; a column named ``into`` is replaced.
    """
    fixed = with_fixed_spans(df, text, into)
    constant, *weights = fit(fixed, text, into)

    def private(value: Column, before: Column) -> Column:
        line = F.lit(constant)
        for weight, feature in zip(weights, _form(value, before).values()):
            line = line + F.when(feature, F.lit(weight)).otherwise(F.lit(0.0))
        return line > 0

    secrets = _tagged("secret", _outside(_spans(F.col(text), CANDIDATE, private), F.col(into)))
    return fixed.withColumn(into, F.when(F.col(text).rlike("[0-9]"), F.concat(into, secrets))
                            .otherwise(F.col(into)))


def redact(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span of ``text`` by its kind in angle brackets, such as ``<email>``.

    Of overlapping spans the first counts, and what others add behind it goes as well.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], F.concat(
                state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["out"]).alias("out"))

    changed = F.aggregate(ordered, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return df.withColumn(text, F.when(F.size(spans) > 0, changed).otherwise(F.col(text)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the fixed kinds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(documents).select("doc_id", "spans")
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != "secret")), 256)
        .alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
