"""Find and mask personal data with DataFrame expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
fixed rules.  Other strings that may be secrets or personal numbers are
candidates.  Five labelers vote on each: two patterns, a gazetteer of nearby
words and two kinds of context.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, and the resulting soft
labels train a logistic classifier of spans.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from inclusio.llm.arrays import bound, excerpt, running, text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "number")

#: Possessive quantifiers keep Java's matcher from recursing on long runs.  A
#: match can only begin at a run's start or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
NUMBER = r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,5}\)?[\x20-][0-9]{2,5}[\x20-][0-9]{2,5}(?![0-9A-Za-z-])"

#: Words before a span that speak for or against personal data.
PERSONAL_WORDS = "token|secret|password|passwd|pwd|api[_-]?key|key|auth|bearer|credential|ssn|social security|passport|iban|account|phone|tel|mobile|call|fax"
OTHER_WORDS = "sha|commit|checksum|version|build|isbn|issn|page|pages|order|item|figure|table|year|total|id"
KNOWN_PREFIX = r"^(AKIA|ASIA|ghp_|gho_|sk-|sk_|pk_|xox[abp]-|eyJ)"

#: Characters before a span that context labelers read.
BEFORE = 24

VOTES = ("shape", "prefix", "gazetteer", "assignment", "surroundings")
FEATURES = ("secret", "long", "hex", "mixed", "quoted", "assigned", "personal_word", "other_word")


def _located(text: Column, matches: Column, pattern: str) -> Column:
    """Start, end and value of each match, from the lengths of the texts
    between them; offsets count code points."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.filter(F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), lambda m: m.value.isNotNull())

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda m: m.gap + F.length(m.value)), lambda a, b: a + b)
        return F.zip_with(ends, pairs, lambda end, m: F.struct((end - F.length(m.value)).alias("start"), end.alias("end"), m.value.alias("value")))

    return F.when(F.size(matches) > 0, bound(pairs, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def step(acc: Column, x: Column) -> Column:
        doubled = x.cast("int") * F.when(acc.even, 2).otherwise(1)
        return F.struct((acc.total + doubled - F.when(doubled > 9, 9).otherwise(0)).alias("total"), (~acc.even).alias("even"))

    start = F.struct(F.lit(0).alias("total"), F.lit(False).alias("even"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, step, lambda acc: acc.total % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros do not count; a pattern also takes parts too long for a number.
        return F.forall(F.split(value, r"\."), lambda x: x.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _found(text: Column, pattern: str, needs: str | None = None) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains(needs), matches).otherwise(F.array().cast("array<string>")) if needs else matches


def with_candidates(texts: DataFrame) -> DataFrame:
    """Adds ``base`` (rule-based spans, ordered) and ``candidates`` (other spans
    with their ``before`` context) to a table with ``text``, never null."""
    text = F.col("text")
    patterns = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+"), "secret": (SECRET, None), "number": (NUMBER, None)}
    raw = texts.select("*", *(_found(text, *p).alias(f"_{kind}") for kind, p in patterns.items()))

    def spans(kind: str) -> Column:
        found = F.filter(_located(text, F.col(f"_{kind}"), patterns[kind][0]), lambda s: _valid(kind, s.value))
        return F.transform(found, lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s.end.alias("end"), F.lit(kind).alias("kind"), s.value.alias("value")))

    drop = [f"_{kind}" for kind in patterns]
    based = raw.select("*", F.array_sort(F.concat(*map(spans, BASE_KINDS))).alias("base"))
    apart = based.select("*", _apart(F.col("base"), F.concat(spans("secret"), spans("number"))).alias("_apart"))
    start = lambda c: F.greatest(c.start - BEFORE, F.lit(0))
    blocks = F.when(F.size("_apart") > 0, text_blocks(text))
    near = bound(blocks, lambda b: F.transform("_apart", lambda c: c.withField("before", F.lower(excerpt(b, start(c), c.start)))))
    return apart.select("*", near.alias("candidates")).drop("_apart", *drop)


def _apart(base: Column, others: Column) -> Column:
    """The ``others`` that overlap no span of ``base``, ordered.

    In order of their starts, a span overlaps one of the base if one before it
    ends after its start, or one behind it starts before its end.
    """
    far = F.lit(2**31 - 1)
    is_base = lambda s: s["rank"] < len(BASE_KINDS)

    def free(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(is_base(s), s.end).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(is_base(s), s.start).otherwise(far))), F.least))
        looked = F.struct(spans.alias("spans"), ends.alias("ends"), starts.alias("starts"))
        return bound(looked, lambda x: F.filter(x.spans, lambda s, i: ~is_base(s) & (F.get(x.ends, i) <= s.start) & (F.get(x.starts, i) >= s.end)))

    return bound(others, lambda o: F.when((F.size(base) > 0) & (F.size(o) > 0), bound(F.array_sort(F.concat(base, o)), free)).otherwise(F.array_sort(o)))


def _flags(c: Column) -> dict[str, Column]:
    value = c.value
    return {
        "secret": c.kind == "secret",
        "long": F.length(value) >= 24,
        "hex": value.rlike("^[0-9a-fA-F-]+$"),
        # Each part runs up to the next one and never backtracks, so long values take one pass.
        "mixed": value.rlike("^[^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9][^A-Za-z]*+[A-Za-z]"),
        "quoted": c.before.rlike("[\"'`]$"),
        "assigned": c.before.rlike("[=:]\\s*[\"'`]?$"),
        "personal_word": c.before.rlike(rf"\b({PERSONAL_WORDS})\b[^a-z0-9]*$"),
        "other_word": c.before.rlike(rf"\b({OTHER_WORDS})\b[^a-z0-9]*$"),
    }


def _votes(c: Column) -> dict[str, Column]:
    """1 for personal data, -1 against, 0 for no opinion."""
    f = _flags(c)
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return {
        "shape": vote(f["secret"] & f["mixed"], f["secret"] | (F.length(_digits(c.value)) < 9)),
        "prefix": vote(c.value.rlike(KNOWN_PREFIX) | c.value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), F.lit(False)),
        "gazetteer": vote(f["personal_word"], f["other_word"]),
        "assignment": vote(f["assigned"] | f["quoted"], c.before.rlike("[a-z,]\\s$")),
        "surroundings": vote(c.before.rlike(r"(^|\s)\S*[=:(]\s*[\"'`]?$"), c.before.rlike(r"[/?&#]$")),
    }


def reliabilities(rows: list[Row], rounds: int = 30) -> list[float]:
    """Chance that each row's spans are personal data.  Rows hold one pattern of
    votes and its count ``n``; the chance of each vote under either answer is
    re-estimated in every round."""
    mean = lambda r: sum(r[v] for v in VOTES)
    chance = [1 / (1 + exp(-mean(r))) for r in rows]
    for _ in range(rounds):
        yes = sum(p * r.n for p, r in zip(chance, rows)) + 1
        no = sum((1 - p) * r.n for p, r in zip(chance, rows)) + 1
        table = {}
        for v in VOTES:
            for vote in (-1, 0, 1):
                # A labeler's vote counts a little as what it says, whatever the data.
                a = sum(p * r.n for p, r in zip(chance, rows) if r[v] == vote) + (2 if vote > 0 else 1)
                b = sum((1 - p) * r.n for p, r in zip(chance, rows) if r[v] == vote) + (2 if vote < 0 else 1)
                table[v, vote] = log(a / (yes + 3)) - log(b / (no + 3))
        score = [log(yes / no) + sum(table[v, r[v]] for v in VOTES) for r in rows]
        chance = [1 / (1 + exp(-max(-30.0, min(30.0, s)))) for s in score]
    return chance


def learn_spans(docs: DataFrame, steps: int = 150) -> list[float]:
    """Weights of the span classifier: an intercept, then one per feature.

    Only counts per pattern of votes and features reach the driver: at most
    3**5 * 2**8 rows at any scale.
    """
    found = with_candidates(docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    c = F.col("c")
    patterns = found.select(F.explode("candidates").alias("c")).select(*(e.alias(k) for k, e in _votes(c).items()), *(e.cast("int").alias(f"f_{k}") for k, e in _flags(c).items()))
    rows = patterns.groupBy(*patterns.columns).agg(F.count("*").alias("n")).orderBy(*patterns.columns).collect()
    weights = [-1.0] + [0.0] * len(FEATURES)
    if not rows:
        return weights
    votes: dict[tuple, int] = {}
    for r in rows:
        key = tuple(r[v] for v in VOTES)
        votes[key] = votes.get(key, 0) + r.n
    keys = sorted(votes)
    label = dict(zip(keys, reliabilities([Row(**dict(zip(VOTES, k)), n=votes[k]) for k in keys])))
    total = sum(votes.values())
    data = [([1.0, *(r[f"f_{k}"] for k in FEATURES)], label[tuple(r[v] for v in VOTES)], r.n / total) for r in rows]
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, y, n in data:
            miss = n * (1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - y)
            slope = [s + miss * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def with_spans(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``base`` and ``spans`` to documents: ordered arrays of ``start``,
    ``rank``, ``end``, ``kind`` and ``value``.  ``spans`` also holds the
    candidates that the classifier accepts.  A null text is read as empty."""

    def accepted(c: Column) -> Column:
        flags = _flags(c)
        return sum((F.when(flags[k], w).otherwise(0.0) for k, w in zip(FEATURES, weights[1:])), F.lit(weights[0])) > 0

    found = with_candidates(docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))))
    more = F.transform(F.filter("candidates", accepted), lambda c: c.dropFields("before"))
    return found.withColumn("spans", F.array_sort(F.concat("base", more))).drop("candidates")


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every whole text (see
    :func:`with_spans`).  Other columns are ignored; repeated rows each keep a
    line; an empty table gives none."""
    return with_spans(docs.select("doc_id", "text"), learn_spans(docs)).drop("text")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every found span replaced by its kind, as in
    ``<email>``; a null text stays null.  All columns are kept."""
    text, row = F.col("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = with_spans(docs.select(row, "text"), learn_spans(docs))

    def cleaned(x: Column) -> Column:
        # A span that begins inside an earlier one goes with it.
        before = lambda i: F.coalesce(F.get(x.ends, i - 1), F.lit(0))
        kept = F.transform(x.spans, lambda s, i: F.when(s.start >= before(i), F.concat(excerpt(x.blocks, before(i), s.start), F.lit("<"), s.kind, F.lit(">"))))
        return F.concat(F.array_join(kept, ""), excerpt(x.blocks, before(F.size(x.spans)), F.length(text)))

    ends = running(F.transform("spans", lambda s: s.end), F.greatest)
    cleaned = bound(F.struct(F.col("spans"), ends.alias("ends"), text_blocks(text).alias("blocks")), cleaned)
    new = F.when(F.col("row.text").isNotNull(), F.when(F.size("spans") > 0, cleaned).otherwise(text))
    return found.select(*(new.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
