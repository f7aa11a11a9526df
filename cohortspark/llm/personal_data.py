"""Find personal data and secrets in whole texts, with DataFrame functions only.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers; these always count. Further
candidates (long codes and bare numbers) are voted on by three weak labelers: the shape of the text, a list of
telling words nearby, and the signs around it. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and its posteriors train the classifier that makes the decision.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.columns import all_of, unused

# Each is equal to the plain pattern in the comment. The forms without backtracking keep long runs linear.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret", "number"]
# Candidates of the labelers: codes of letters and digits from 20 characters on, and bare numbers of 9 to 19 digits.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
    "number": r"(?<![0-9.+-])[0-9]{9,19}+(?![0-9.-])",
}
TELLING_WORDS = {
    "secret": "token|key|secret|password|passwd|pwd|auth|bearer|credential|apikey",
    "number": "card|account|iban|phone|tel|call|fax|mobile|ssn|passport|customer|member",
}
PART = 1000  # code points of the parts from which redacted texts are put together
NEARBY = 24  # characters before a candidate that the labelers see
_SPAN = "array<struct<begin:int,kind:int,end:int,text:string,before:string,after:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it or for how many elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge each number with all before it (say, into running sums), in about log2(n) passes over the array."""

    def passes(v: Column) -> Column:
        last = F.length(F.bin(F.size(v).cast("long") - 1)) - 1
        steps = F.when(F.size(v) > 1, F.sequence(F.lit(0), last)).otherwise(F.expr("cast(array() as array<int>)"))
        back = lambda k: F.call_function("shiftleft", F.lit(1), k)
        return F.aggregate(steps, v, lambda a, k: F.transform(a, lambda x, i: F.coalesce(merge(x, F.get(a, i - back(k))), x)))

    return _bound(values, passes)


def _found(text: Column, matches: Column, pattern: str, kind: str) -> Column:
    """Places of the matches: the text is split at them, and the lengths of the pieces add up."""

    def spans(split: Column) -> Column:
        pieces, found = split["pieces"], split["matches"]
        lengths = F.zip_with(pieces, found, lambda piece, match: F.length(piece) + F.coalesce(F.length(match), F.lit(0)))
        span = lambda ends: lambda match, i: F.struct(
            (F.get(ends, i) - F.length(match)).alias("begin"), F.lit(KINDS.index(kind)).alias("kind"), F.get(ends, i).alias("end"), match.alias("text"),
            F.right(F.get(pieces, i), F.lit(NEARBY)).alias("before"), F.substring(F.get(pieces, i + 1), 1, 2).alias("after"),
        )
        return _bound(_running(lengths, operator.add), lambda ends: F.transform(found, span(ends)))

    split = F.struct(F.split(text, pattern, -1).alias("pieces"), matches.alias("matches"))
    return F.when(F.size(matches) > 0, _bound(split, spans)).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def _apart(certain: Column, added: Column) -> Column:
    """All certain spans and the added ones that overlap none of them, in order."""
    exact = lambda s: s["kind"] < len(PATTERNS)

    def chosen(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: F.when(exact(s), s["end"]).otherwise(-1)), F.greatest)
        begins = _running(F.transform(F.reverse(spans), lambda s: F.when(exact(s), s["begin"]).otherwise((1 << 31) - 1)), F.least)
        clear = lambda near: lambda s, i: exact(s) | (
            (F.get(near["ends"], i) <= s["begin"]) & (F.get(near["begins"], F.size(near["begins"]) - 1 - i) >= s["end"])
        )
        return _bound(F.struct(ends.alias("ends"), begins.alias("begins")), lambda near: F.filter(spans, clear(near)))

    return F.when(F.size(added) == 0, F.array_sort(certain)).otherwise(_bound(F.array_sort(F.concat(certain, added)), chosen))


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["text"], "[^0-9]", "")
    if kind == "ip":
        part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(F.concat(F.lit("00"), p), F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(span["text"], r"\."), part)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    """What the three labelers say of a candidate: 1 for, -1 against, 0 nothing."""
    text = span["text"]
    if kind == "secret":
        shape = F.when(text.rlike("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"), 1).when(~text.rlike("[0-9]") | ~text.rlike("[A-Za-z]"), -1).otherwise(0)
        signs = F.when(span["before"].rlike("[=:]\\s*[\"']?$"), 1).when(span["before"].rlike("[/.]$"), -1).otherwise(0)
    else:
        shape = F.when(F.length(text).between(13, 16), 1).when(text.rlike("^(.)\\1+$"), -1).otherwise(0)
        signs = F.when(span["before"].rlike("(?:[:#]|[Nn]o\\.)\\s*$"), 1).when(span["after"].rlike("^[%/*]"), -1).otherwise(0)
    words = F.when(F.lower(span["before"]).rlike(rf"\b(?:{TELLING_WORDS[kind]})\b"), 1).otherwise(-1 if kind == "number" else 0)
    return [shape, words, signs]


def _spans_in(df: DataFrame, text: Column, patterns: dict[str, str], checked: bool) -> tuple[DataFrame, list[str]]:
    """Add one column of spans for each pattern."""
    names = {kind: unused(df, f"_{kind}") for kind in patterns}
    hits = {kind: unused(df, f"_{kind}_hits") for kind in patterns}
    body = F.coalesce(text, F.lit(""))
    out = df.select(*all_of(df), *[F.regexp_extract_all(body, F.lit(p), F.lit(0)).alias(hits[k]) for k, p in patterns.items()])
    columns = []
    for kind, pattern in patterns.items():
        spans = _found(body, F.col(hits[kind]), pattern, kind)
        columns.append((F.filter(spans, partial(_valid, kind)) if checked else spans).alias(names[kind]))
    return out.select(*all_of(df), *columns), [*names.values()]


def label_patterns(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that candidates of each vote pattern are personal data, by expectation-maximisation.

    Labelers are taken to err independently and, at the start, to be right in 7 of 10 votes.
    """
    if not counts:
        return {}
    votes = len(next(iter(counts)))
    rates = [{1: {1: 0.6, 0: 0.25, -1: 0.15}, 0: {1: 0.15, 0: 0.25, -1: 0.6}} for _ in range(votes)]
    share, posterior = 0.5, {}
    for _ in range(rounds):
        for pattern in counts:
            yes, no = share, 1 - share
            for rate, vote in zip(rates, pattern):
                yes, no = yes * rate[1][vote], no * rate[0][vote]
            posterior[pattern] = yes / (yes + no)
        total = sum(counts.values())
        weight = {1: sum(n * posterior[p] for p, n in counts.items()), 0: sum(n * (1 - posterior[p]) for p, n in counts.items())}
        share = min(0.99, max(0.01, weight[1] / total))
        for k, rate in enumerate(rates):
            for truth, vote in product((0, 1), (-1, 0, 1)):
                mass = sum(n * (posterior[p] if truth else 1 - posterior[p]) for p, n in counts.items() if p[k] == vote)
                prior = {1: 0.6, 0: 0.25, -1: 0.15}[vote if truth else -vote]
                rate[truth][vote] = (mass + 20 * prior) / (weight[truth] + 20)  # the start counts as 20 candidates
    return posterior


def _features(kind: str, span: Column) -> Column:
    """What the classifier sees of a candidate: its votes, length and share of digits, as a few classes each."""
    digits = F.length(F.regexp_replace(span["text"], "[^0-9]", ""))
    return F.array(
        *[v.cast("int") for v in _votes(kind, span)],
        F.least(F.length(span["text"]) / 8, F.lit(8)).cast("int"),
        (4 * digits / F.length(span["text"])).cast("int"),
    )


def _counted_row(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), _features(kind, span).alias("features"))


def train_span_classifier(df: DataFrame, text: Column) -> dict[str, list[dict[int, float]]]:
    """Weights of each feature value by kind of candidate, learned from all candidates of ``df``.

    Spark counts the candidates by their features; at most a few thousand such rows reach the driver. A
    decision adds up the weights: the naive Bayes log-odds under the labelers' posteriors.
    """
    spans, names = _spans_in(df.select(text.alias("text")), F.col("text"), CANDIDATES, False)
    weights = {}
    rows = []
    for kind, name in zip(CANDIDATES, names):
        rows.append(F.transform(name, partial(_counted_row, kind)))
    counted = spans.select(F.explode(F.concat(*rows)).alias("c")).groupBy("c.kind", "c.features").count().collect()
    for kind in CANDIDATES:
        mine = {tuple(r["features"]): r["count"] for r in counted if r["kind"] == kind}
        patterns: dict[tuple[int, ...], int] = {}
        for features, n in mine.items():
            patterns[features[:3]] = patterns.get(features[:3], 0) + n
        posterior = label_patterns(patterns)
        yes = sum(n * posterior[f[:3]] for f, n in mine.items())
        no = sum(n * (1 - posterior[f[:3]]) for f, n in mine.items())
        table: list[dict[int, float]] = [{0: math.log((yes + 1) / (no + 1))}]
        for k in range(5):
            values = {f[k] for f in mine}
            column = {}
            for value in values:
                a = sum(n * posterior[f[:3]] for f, n in mine.items() if f[k] == value)
                b = sum(n * (1 - posterior[f[:3]]) for f, n in mine.items() if f[k] == value)
                column[value] = math.log((a + 1) / (yes + len(values))) - math.log((b + 1) / (no + len(values)))
            table.append(column)
        weights[kind] = table
    return weights


def _accepted(kind: str, weights: list[dict[int, float]], span: Column) -> Column:
    features, total = _features(kind, span), F.lit(weights[0][0])
    for k, column in enumerate(weights[1:]):
        if column:
            table = F.create_map(*[F.lit(x) for pair in column.items() for x in pair])
            total = total + F.coalesce(F.element_at(table, features[k]), F.lit(0.0))
    return total > 0


def find_personal_data(df: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add ``name``: the spans of personal data in each text, by place and then kind, as structs of begin, end (code
    points, end exclusive), kind and text. A null or empty text has none. A column of that name is replaced.
    """
    df = df.drop(name) if name != text else df
    weights = train_span_classifier(df, F.col(f"`{text}`"))
    exact, kinds = _spans_in(df, F.col(f"`{text}`"), PATTERNS, True)
    both, more = _spans_in(exact, F.col(f"`{text}`"), CANDIDATES, False)
    certain = F.concat(*[F.col(k) for k in kinds])
    added = F.concat(*[F.filter(c, partial(_accepted, kind, weights[kind])) for kind, c in zip(CANDIDATES, more)])
    k_certain, k_added = unused(both, "_certain"), unused(both, "_added")
    gathered = both.select(*all_of(df), certain.alias(k_certain), added.alias(k_added))
    # What an exact pattern covers isn't reported again.
    kind_names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform(
        _apart(F.col(k_certain), F.col(k_added)),
        lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), F.get(kind_names, s["kind"]).alias("kind"), s["text"].alias("text")),
    )
    return gathered.select(*all_of(df), spans.alias(name))


def spelled_spans(spans: Column) -> Column:
    """The spans as text: kind:begin:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in each text by its kind in brackets, such as [email]; other texts stay as they are."""
    name = unused(df, "_personal")
    found = find_personal_data(df, text, name)
    body = F.col(f"`{text}`")
    # Cutting at a place takes time in proportion to it, so pieces are cut from parts of a fixed length.
    parts = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))

    def between(parts: Column, begin: Column, end: Column) -> Column:
        first = F.floor(begin / PART).cast("int")
        near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
        return near.substr(begin - first * PART + 1, end - begin)

    def clean(known: Column) -> Column:
        spans, ends, parts = known["spans"], known["ends"], known["parts"]
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        marked = F.transform(
            spans,
            lambda s, i: F.when(s["begin"] >= before(i), F.concat(between(parts, before(i), s["begin"]), F.lit("["), s["kind"], F.lit("]"))).otherwise(""),
        )
        return F.concat(F.array_join(marked, ""), between(parts, F.get(ends, F.size(ends) - 1), known["length"]))

    ends = _running(F.transform(name, lambda s: s["end"]), F.greatest)
    known = F.struct(F.col(name).alias("spans"), ends.alias("ends"), parts.alias("parts"), F.length(body).alias("length"))
    return found.withColumn(text, F.when(F.size(name) > 0, _bound(known, clean)).otherwise(body)).select(*all_of(df))
