"""Find personal data in texts: fixed patterns, and a span classifier that learns from the votes of weak labelers."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.llm.scratch import Scratch

# Patterns with a fixed meaning.  A search never starts inside a run it has already tried, and repeats that nothing
# follows are possessive, so time and stack stay small on long runs of one kind of character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
# Other strings that may identify someone: long runs of letters and digits with at least one digit.
CANDIDATE = r"(?<![0-9A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{12,}+"
# Words of a gazetteer that tell names and addresses.
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme"
GIVEN_NAMES = ("Anna|Carlos|Carmen|David|Elizabeth|Emma|Hans|James|Jean|John|José|Juan|Jürgen|Klaus|Laura|Lucía|Luis|"
               "Maria|María|Marie|Mary|Michael|Patricia|Paul|Peter|Pierre|Robert|Sarah|Sophie|Thomas|William")
CAPITALIZED = r"\p{Lu}\p{Ll}++"
NAME = rf"(?:(?:{TITLES})\.?\x20{CAPITALIZED}|(?:{GIVEN_NAMES})\x20{CAPITALIZED})(?:\x20{CAPITALIZED})?+"
ADDRESS = (rf"(?:[0-9]{{1,5}}+\x20(?:{CAPITALIZED}\x20){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive)(?!\p{{L}})"
           r"|\p{Lu}\p{Ll}{1,30}?(?:straße|strasse|weg|platz|gasse|allee)\x20[0-9]{1,4}+"
           rf"|(?:Calle|Avenida|Plaza|Rue|Via)\x20(?:(?:de|del|la|las|los|du|des)\x20){{0,2}}{CAPITALIZED},?\x20[0-9]{{1,4}}+)")
# Strings that CANDIDATE misses: names, addresses, what follows "password:", and short or grouped strings with a digit.
LOOSE = (rf"(?=[\p{{Lu}}0-9])(?<![\p{{L}}0-9])(?:{NAME}|{ADDRESS})"
         r"|(?<=[=:][\x20\"']{0,2})(?<=(?i:password|passwort|contraseña|secret)\x20?[=:]\x20?[\"']?)[^\s\"',;]{4,}+"
         r"|(?<![0-9A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{2,}+(?:[\x20-](?:(?=[A-Z]*+[0-9])[0-9A-Z]++|[A-Z]{4})(?![0-9A-Za-z]))*+")
# Social security number, IBAN in groups, passport number.
NUMBER_SHAPES = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:[\x20-][0-9A-Z]{4}){2,7}(?:[\x20-][0-9A-Z]{1,3})?|[A-Z][0-9A-Z]{7,8})$"
AROUND = 24
# Words that announce a secret or an account, and words that announce a harmless number.
PRIVATE_WORDS = ("account", "apikey", "auth", "iban", "key", "passport", "password", "secret", "ssn", "token")
PUBLIC_WORDS = ("build", "doi", "isbn", "issn", "license", "order", "page", "release", "sha", "version")


Labelers = Callable[[Column], dict[str, Column]]


def _found(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of `start`, `end` (code points, end exclusive) and `value`, in order."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]


def _valid(kind: str, spans: Column) -> Column:
    """The spans of a kind whose values also pass its check."""
    return F.filter(spans, lambda span: _passes(kind, span["value"]))


def _passes(kind: str, value: Column) -> Column:
    digits = F.translate(value, "+ ().-", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _only_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: its id, an array of spans for each fixed pattern, and `candidates` and `loose` ones with the words before them."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    has_digit = text.rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains(text, F.lit("+"))}
    base = [_valid(kind, _only_if(needs[kind], _found(text, pattern))).alias(kind)
            for kind, pattern in PATTERNS.items()]
    before = lambda s: F.substring(text, F.greatest(s["start"] - AROUND, F.lit(0)) + 1, F.least(s["start"], F.lit(AROUND)))
    candidates = F.transform(_only_if(has_digit, _found(text, CANDIDATE)), lambda s: F.struct(
        s["start"], s["end"], s["value"], F.lower(before(s)).alias("before")))
    loose = F.transform(F.filter(_found(text, LOOSE), lambda s: F.length(s["value"]) >= 6), lambda s: F.struct(
        s["start"], s["end"], s["value"], F.lower(before(s)).alias("before")))
    return docs.select(F.col(id_column).alias("id"), *base, candidates.alias("candidates"), loose.alias("loose"))


def votes(span: Column) -> dict[str, Column]:
    """The labelers: 1 for private, 0 for harmless, -1 for no opinion."""
    last_words = rf"(?:^|[^a-z])(?:{{}})[^a-z0-9]*$"
    value, before = span["value"], span["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    yes, no, none = F.lit(1), F.lit(0), F.lit(-1)
    return {
        "pattern": F.when(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[A-Z]{2}[0-9]{13,32})$"), yes).when(F.length(value) < 20, no).otherwise(none),
        "gazetteer": F.when(before.rlike(last_words.format("|".join(PRIVATE_WORDS))), yes)
        .when(before.rlike(last_words.format("|".join(PUBLIC_WORDS))), no).otherwise(none),
        "context": F.when(before.rlike("[=:][\\x20\"']*$"), yes).otherwise(no),
        "mixture": F.when(digits == F.length(value), no).when(digits * 5 > F.length(value), yes).otherwise(none),
    }


def _announced(before: Column, words: tuple[str, ...]) -> Column:
    return before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(words)})(?:\x20(?:number|no|nr|is))?[^a-z0-9]*$")


def loose_votes(span: Column) -> dict[str, Column]:
    """The labelers of short strings, grouped ones, names and addresses; see `votes`."""
    value, before = span["value"], span["before"]
    yes, no, none = F.lit(1), F.lit(0), F.lit(-1)
    named = value.rlike(f"^(?:{NAME}|{ADDRESS})$")
    return {
        "pattern": F.when(named | value.rlike(NUMBER_SHAPES), yes).otherwise(no),
        "gazetteer": F.when(_announced(before, PUBLIC_WORDS), no).when(named | _announced(before, PRIVATE_WORDS), yes).otherwise(no),
        "context": F.when(before.rlike("[=:][\\x20\"']*$"), yes).when(named, none).otherwise(no),
    }


def loose_features(span: Column) -> dict[str, Column]:
    """What the classifier of the loose candidates sees."""
    return {name: vote for name, vote in loose_votes(span).items()} | {"length": F.least(F.length(span["value"]) / 4, F.lit(12)).cast("int")}


def estimate_labels(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns and their counts: the probability that a span with each is private.

    Every labeler has two reliabilities, how often it votes private on private
    spans and harmless on harmless ones.  They start at 0.8, and one imagined
    span of either outcome keeps them off 0 and 1.
    """
    labelers = len(next(iter(patterns), ()))
    hits, rejections, prior = [0.8] * labelers, [0.8] * labelers, 0.5
    private: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for pattern in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, hit, rejection in zip(pattern, hits, rejections):
                if vote >= 0:
                    odds += math.log(hit / (1 - rejection)) if vote else math.log((1 - hit) / rejection)
            private[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        share = lambda k, vote, weight: sum(n * weight(private[p]) for p, n in patterns.items() if p[k] == vote)
        yes, no = (lambda p: p), (lambda p: 1 - p)
        hits = [(share(k, 1, yes) + 1.6) / (share(k, 1, yes) + share(k, 0, yes) + 2) for k in range(labelers)]
        rejections = [(share(k, 0, no) + 1.6) / (share(k, 1, no) + share(k, 0, no) + 2) for k in range(labelers)]
        total = sum(patterns.values())
        prior = (sum(n * private[p] for p, n in patterns.items()) + 1) / (total + 2)
    return private


def features(span: Column) -> dict[str, Column]:
    """What the span classifier sees, each as a small whole number."""
    value, before = span["value"], span["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "length": F.least(F.length(value) / 4, F.lit(12)).cast("int"),
        "digits": (10 * digits / F.length(value)).cast("int"),
        "hexadecimal": value.rlike("^[0-9A-Fa-f]+$").cast("int"),
        "quoted": before.rlike("[\"']$").cast("int"),
        "assigned": before.rlike("[=:][\\x20\"']*$").cast("int"),
        "announced": before.rlike(rf"(?:{'|'.join(PRIVATE_WORDS)})[^a-z0-9]*$").cast("int"),
    }


def train_classifier(spans: DataFrame, votes: Labelers = votes, features: Labelers = features) -> tuple[float, dict[tuple[str, int], float]]:
    """Naive Bayes over `features`, fitted to the estimated labels of all candidates; returns bias and weights.

    `spans` has one candidate in each row, in column `span`.  What comes to the
    driver is one row for each pattern of votes and each feature value.
    """
    cast = F.array(*votes(F.col("span")).values()).alias("votes")
    seen = F.array(*features(F.col("span")).values()).alias("values")
    counted = spans.select(cast, seen).groupBy("votes", "values").agg(F.count(F.lit(1)).alias("n"))
    patterns = {tuple(r["votes"]): r["n"] for r in counted.groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    private = estimate_labels(patterns)
    if not private:
        return -1.0, {}
    labels = F.create_map(*[F.lit(x) for pattern, p in private.items() for x in ("/".join(map(str, pattern)), p)])
    soft = counted.withColumn("p", labels[F.array_join(F.col("votes").cast("array<string>"), "/")])
    each = soft.select("n", "p", F.posexplode("values").alias("feature", "value")).groupBy("feature", "value").agg(
        F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect()
    yes = sum(n * private[p] for p, n in patterns.items())
    no = sum(patterns.values()) - yes
    names = list(features(F.col("span")))
    weights = {(names[r["feature"]], r["value"]): math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2)) for r in each}
    return math.log((yes + 1) / (no + 1)), weights


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `spans`, structs of `start`, `kind` and `end` in order.

    Kinds `email`, `ip`, `card` and `phone` are the matches of fixed patterns
    that pass their checks.  Kind `secret` is added by the span classifier:
    labelers that look at the string, at words known to announce it and at its
    surroundings vote on every candidate, their reliabilities are estimated
    from how they agree, and the classifier learns from the resulting labels.
    Short or grouped strings, names and addresses have labelers and a classifier
    of their own.
    A candidate inside one of the other spans is left out.  Positions are code
    points, ends exclusive.  A null text counts as an empty one.
    """
    scratch = Scratch(docs.sparkSession)
    scanned = scratch.store(scan(docs, id_column, text_column))
    strict = train_classifier(scanned.select(F.explode("candidates").alias("span")))
    loose = train_classifier(scanned.select(F.explode("loose").alias("span")), loose_votes, loose_features)

    def score(span: Column, model: tuple[float, dict[tuple[str, int], float]], features: Labelers) -> Column:
        bias, weights = model
        total = F.lit(bias)
        for name, value in features(span).items():
            known = [(v, w) for (feature, v), w in sorted(weights.items()) if feature == name]
            if known:
                table = F.create_map(*[F.lit(x) for pair in known for x in pair])
                total += F.coalesce(F.element_at(table, value), F.lit(0.0))
        return total

    typed = lambda kind, spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    base = F.concat(*[typed(kind, F.col(kind)) for kind in PATTERNS])
    free = lambda s, spans: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.concat(
        F.filter("candidates", lambda s: (score(s, strict, features) > 0) & free(s, "_base")),
        F.filter("loose", lambda s: (score(s, loose, loose_features) > 0) & free(s, "_base") & free(s, "candidates")))
    return scanned.withColumn("_base", base).select(
        F.col("id").alias(id_column), F.sort_array(F.concat("_base", typed("secret", added))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
