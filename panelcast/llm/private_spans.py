"""Personal data and secrets in documents, as spans or masked text.

Four kinds with a fixed form (email, ip, card, phone) are found by pattern and
check. Names, keys and account numbers have no single form, so they are found
by weak supervision: labelers that look at a span's shape, at word lists and
at the words before it each vote or abstain; expectation-maximisation
estimates from their agreement how far each can be trusted; and a naive Bayes
classifier trained on the resulting probabilities decides every span.

All work on texts is done by Spark column functions. The driver only sees
counts of vote and feature combinations, of which there are a fixed number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import let

# Patterns start only where a run begins or the last match ended and never
# give characters back, so each text is read in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GIVEN_NAMES = ["Anna", "Maria", "Peter", "Thomas", "Michael", "John", "James", "Robert", "David", "William", "Mary", "Patricia",
               "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Sarah", "Karen", "Daniel", "Hans", "Klaus", "Wolfgang",
               "Ursula", "Sabine", "Monika", "Jean", "Pierre", "Marie", "Nathalie", "Isabelle", "François", "Juan", "José",
               "Carlos", "Carmen", "Javier", "Antonio", "Manuel", "Lucía"]
TITLES = ["Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra"]
KEY_NAMES = ["token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "access_key", "auth", "bearer", "ssn", "iban",
             "account", "passport"]
# Words before a person's name, and capitalised words that no person is called.
NAME_CUES = ["name is", "named", "contact", "dear", "signed"]
NO_NAMES = ["Us", "Our", "Your", "The", "Sir", "Madam", "Team", "Support", "Service", "Services", "Customer", "Customers", "Manager",
            "Department", "Office", "University", "Institute", "College", "School", "Press", "Group", "Company", "Bank", "Sales", "Center",
            "Centre", "Committee", "Council", "Ministry", "Agency", "Editor", "Editors", "Reader", "Readers", "Information", "Street",
            "New", "North", "South", "United", "States"]
_NO_NAME = rf"^\D*\b({'|'.join(NO_NAMES)})\b\D*$"
_KEY = rf"(?i:{'|'.join(KEY_NAMES)})"
# From a key name to its value: password: x, "password": "x", password = x, password is x.
_TO_VALUE = r"[\"']?(?:\s{0,2}(?:[:=]{1,2}>?|\x20is)\s{0,2}|\x20)[\"']?"
_GROUPS = r"[A-Z]{2}[0-9]{2}(?:[\x20][A-Z0-9]{4}){3,7}+(?:[\x20][A-Z0-9]{1,3}(?![A-Z0-9]))?+|[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_VALUE = r"(?:[A-Za-z0-9_+/=!?#$%&*@-]|\.(?=[A-Za-z0-9]))"
_NAME = r"\p{Lu}\p{Ll}++(?:[\x20]\p{Lu}\p{Ll}++){0,2}+"
# What may be a name, a key or an account number. Values of key names may be
# short; one joined to its key name by = is taken without it.
CANDIDATE = (
    r"(?<![\p{L}0-9_+/=@.-])(?:"
    r"(?=[0-9_+/=-]*+[A-Za-z])(?=[A-Za-z_+/=-]*+[0-9])"
    rf"(?![A-Za-z0-9_-]{{0,32}}{_KEY}=[A-Za-z0-9_+/-]{{1,15}}+(?![A-Za-z0-9_+/=-]))[A-Za-z0-9_+/=-]{{16,}}+(?!@)"
    rf"|{_GROUPS}"
    rf"|(?=\p{{Lu}})(?:(?:{'|'.join(GIVEN_NAMES)})[\x20]{_NAME}"
    rf"|(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.?[\x20]){_NAME}"
    rf"|(?=\p{{Lu}}\p{{Ll}}++[\x20]\p{{Lu}}\p{{Ll}})(?<=(?<!\p{{L}})(?:(?i:{'|'.join(NAME_CUES)})|by)[.:,]?\s{{1,2}}){_NAME}))"
    rf"|(?<=[\s:=>\"'])(?=[^\s0-9]{{0,64}}+[0-9])(?<={_KEY}{_TO_VALUE})(?:{_GROUPS}"
    rf"|(?<!\+)[0-9]{{6,12}}+(?!{_VALUE})"
    rf"|(?=[^\sA-Za-z]*+[A-Za-z])(?![^\s@]++@[A-Za-z0-9-]++\.[A-Za-z])(?={_VALUE}{{0,64}}[0-9]){_VALUE}{{4,}}+)")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        twice = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


CHECKS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"),
    "card": lambda hit: F.when(F.length(_digits(hit)).between(13, 19), let(_digits(hit), _luhn)).otherwise(False),
    "phone": lambda hit: F.length(_digits(hit)).between(9, 15),
}


def matches(text: Column, pattern: str) -> Column:
    """Array of (gap, hit): the text cut at every match of ``pattern``; the
    last entry has the rest and no hit. Null if nothing matches. Texts without
    an @ are not searched for email addresses."""
    if pattern == PATTERNS["email"]:
        text = F.when(text.contains("@"), text)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, F.zip_with(
        F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))))


def running_starts(lengths: Column, block: int = 128) -> Column:
    """Sum of the entries before each one, taken block by block so that an
    array of any length needs few steps per entry."""
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(block)), lambda i: F.slice(lengths, i, block))
    return let(blocks, lambda bs: let(F.transform(bs, total), lambda sums: F.flatten(F.transform(bs, lambda b, k: let(
        total(F.slice(sums, 1, k)), lambda before: F.transform(b, lambda _, i: before + total(F.slice(b, 1, i))))))))


def spans(kind, found: Column, valid) -> Column:
    """Array of (kind, start, end) of the valid hits of ``matches``; ``kind``
    is a name or gives one for a hit."""
    lengths = F.transform(found, lambda m: (F.length(m.gap) + F.coalesce(F.length(m.hit), F.lit(0))).cast("long"))

    def placed(m: Column, start: Column) -> Column:
        begin = start + F.length(m.gap)
        name = F.lit(kind) if isinstance(kind, str) else kind(m)
        return F.struct(name.alias("kind"), begin.alias("start"), (begin + F.length(m.hit)).alias("end"), valid(m).alias("valid"))

    located = F.zip_with(found, let(lengths, lambda each: running_starts(each)), lambda m, s: F.when(m.hit.isNotNull(), placed(m, s)))
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,valid:boolean>>")
    return F.coalesce(F.filter(located, lambda s: s.valid), nothing)


# --- weak supervision -------------------------------------------------------

def _cue(m: Column) -> Column:
    """The last characters before a candidate, in lower case."""
    return F.lower(F.right(m.gap, F.lit(32)))


def votes(m: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 private, -1 not, 0 abstains."""
    hit, cue = m.hit, _cue(m)
    shape = (F.when(hit.rlike(r"^[0-9a-fA-F]{32,}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[A-Z]{2}[0-9]{2}( [A-Z0-9]{4}){3}|^(sk|pk|ghp|AKIA)[_-]?[A-Za-z0-9]{12,}"), 1)
             .when(hit.rlike(rf"^[A-Za-z]+([-_/=+]+[A-Za-z]*[0-9]{{0,4}})+$|{_NO_NAME}"), -1).otherwise(0))
    listed = (F.when(hit.rlike(rf"^({'|'.join(GIVEN_NAMES)}) "), 1)
              .when(hit.rlike(_NO_NAME), -1)
             .when(cue.rlike(rf"({'|'.join(KEY_NAMES)})( is)?[^a-z0-9]{{0,6}}$"), 1).otherwise(0))
    context = (F.when(cue.rlike(r"[=:][\x20]*[\"']?$"
                         rf"|\b({'|'.join(NAME_CUES)}|by)[.:,]?\s{{1,2}}$|\b(mr|mrs|ms|dr|prof|herr|frau|mme|sra?)\.?[\x20]$"), 1)
               .when(cue.rlike(r"(https?:|www|/|#)[^\x20]*$"), -1).otherwise(0))
    n_digits = F.length(_digits(hit))
    mixed = (F.when(hit.contains(" ") & (n_digits == 0), 0)
             .when((n_digits * 5 >= F.length(hit)), 1).otherwise(-1))
    return {"shape": shape, "listed": listed, "context": context, "mixed": mixed}


def features(m: Column) -> dict[str, Column]:
    """Span features of the final classifier, each with a few values. What
    stands around a span counts by its form: a name is no assigned value."""
    hit, cue = m.hit, _cue(m)
    form = (F.when(hit.rlike("^[0-9a-fA-F]+$"), "hex").when(hit.rlike(r"^[0-9 -]+$"), "number").when(~hit.rlike("[0-9]"), "words")
            .when(hit.contains(" "), "groups").when(hit.rlike("[-_/=+]"), "joined").otherwise("mixed"))
    before = (F.when(cue.rlike(r"[=:][\x20]*[\"']?$"), "assigned").when(cue.rlike(r"[a-z]\.?[\x20]$"), "word")
              .when(cue.rlike(r"[/#?&]$"), "address").otherwise("other"))
    known = (F.when(hit.rlike(_NO_NAME), "no name")
             .when(cue.rlike("|".join(KEY_NAMES)), "key").otherwise("none"))
    size = F.least(F.floor(F.length(hit) / 8), F.lit(6)).cast("string")
    return {"form": form, **{name: F.concat_ws("/", form, value) for name, value in (("before", before), ("known", known), ("size", size))}}


def estimate(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50, trust: float = 0.8, weight: float = 20.0) -> list[float]:
    """Probability that a span with each vote combination is private.

    Expectation-maximisation of one prior and, per labeler, the chance of each
    vote given the truth. Every labeler starts out right in ``trust`` of
    ``weight`` assumed votes, which keeps the two classes apart even where all
    candidates are of one class.
    """
    start = [{(truth, vote): weight * (0.3 if vote == 0 else 0.7 * (trust if (vote > 0) == truth else 1 - trust))
              for truth in (True, False) for vote in (-1, 0, 1)} for _ in (counts[0][0] if counts else ())]
    table, prior, chance = start, 0.5, []
    for _ in range(rounds):
        chance = []
        for combination, _n in counts:
            odds = math.log(prior / (1 - prior))
            for t, vote in zip(table, combination):
                sums = {truth: sum(t[truth, v] for v in (-1, 0, 1)) for truth in (True, False)}
                odds += math.log(t[True, vote] / sums[True]) - math.log(t[False, vote] / sums[False])
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        table = [dict(t) for t in start]
        for (combination, n), p in zip(counts, chance):
            for t, vote in zip(table, combination):
                t[True, vote] += n * p
                t[False, vote] += n * (1 - p)
        total = sum(n for _, n in counts)
        prior = (weight / 2 + sum(n * p for (_, n), p in zip(counts, chance))) / (weight + total)
    return chance


@dataclass
class SpanClassifier:
    """Naive Bayes over ``features``: log odds per value, and of the classes."""

    prior: float
    odds: dict[str, dict[str, float]]

    def private(self, m: Column) -> Column:
        total = F.lit(self.prior)
        for name, value in features(m).items():
            known = self.odds.get(name)
            if known:
                table = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(known.items()))])
                total = total + F.coalesce(F.try_element_at(table, value), F.lit(0.0))
        return total > 0


def train(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Fit the labelers' reliabilities and the classifier on the candidates of
    all rows. Without candidates nothing is held private."""
    found = docs.select(F.explode(matches(F.col(text_column), CANDIDATE)).alias("m")).filter("m.hit IS NOT NULL")
    m = F.col("m")
    combos = found.select(*[v.alias(f"vote_{k}") for k, v in votes(m).items()], *[v.alias(k) for k, v in features(m).items()])
    rows = combos.groupBy(*combos.columns).count().collect()
    vote_names = [c for c in combos.columns if c.startswith("vote_")]
    by_votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        key = tuple(r[c] for c in vote_names)
        by_votes[key] = by_votes.get(key, 0) + r["count"]
    counts = sorted(by_votes.items())
    chance = dict(zip((k for k, _ in counts), estimate(counts)))
    if not counts:
        return SpanClassifier(-1.0, {})
    names = [c for c in combos.columns if not c.startswith("vote_")]
    sums = {name: {} for name in names}
    yes = no = 0.0
    for r in rows:
        p = chance[tuple(r[c] for c in vote_names)] * r["count"]
        yes, no = yes + p, no + r["count"] - p
        for name in names:
            a, b = sums[name].get(r[name], (0.0, 0.0))
            sums[name][r[name]] = (a + p, b + r["count"] - p)
    odds = {name: {value: math.log((a + 1) / (yes + len(values))) - math.log((b + 1) / (no + len(values)))
                   for value, (a, b) in values.items()} for name, values in sums.items()}
    return SpanClassifier(math.log((yes + 1) / (no + 1)), odds)


def _kind(m: Column) -> Column:
    return F.when(~m.hit.rlike("[0-9]"), "name").when(m.hit.rlike(r"^[0-9 -]+$|^[A-Z]{2}[0-9]{2} "), "account").otherwise("secret")


def private_spans(docs: DataFrame, classifier: SpanClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, base, more) per row: arrays of (kind, start, end, valid) in
    characters, end exclusive. ``base`` has the kinds of fixed form in the
    order of ``PATTERNS``, ``more`` what the classifier adds. A null text has no
    spans; rows are judged alone, so repeated rows give repeated results."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def fixed(kind: str) -> Column:
        return let(matches(F.col("text"), PATTERNS[kind]), lambda found: spans(kind, found, lambda m: CHECKS[kind](m.hit)))

    base = [fixed(kind) for kind in PATTERNS]
    more = let(matches(F.col("text"), CANDIDATE), lambda found: spans(_kind, found, classifier.private))
    return rows.select("doc_id", F.concat(*base).alias("base"), more.alias("more"))


def mask_private(docs: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """``docs`` with every private span of the text replaced by its kind in
    angle brackets, kind after kind; a null text stays null."""
    def masked(text: Column, pattern: str, tag, valid) -> Column:
        return let(text, lambda t: let(matches(t, pattern), lambda found: F.when(found.isNull(), t).otherwise(F.array_join(F.transform(
            found, lambda m: F.concat(m.gap, F.when(m.hit.isNull(), "").when(valid(m), tag(m)).otherwise(m.hit))), ""))))

    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(text_column, masked(F.col(text_column), pattern, lambda m, k=kind: F.lit(f"<{k}>"), lambda m, k=kind: CHECKS[k](m.hit)))
    return docs.withColumn(text_column, masked(F.col(text_column), CANDIDATE, lambda m: F.concat(F.lit("<"), _kind(m), F.lit(">")), classifier.private))
