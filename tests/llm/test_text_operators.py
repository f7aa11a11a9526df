from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import decontamination, fingerprints, language, licenses, personal_data
from cohortspark.llm.words import WORD_PATTERN, words_of

from .conftest import ODD_TEXTS


def words(text):
    return re.findall(WORD_PATTERN, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_words_equal_the_pattern():
    found = []
    for run in words_of(pa.array(ODD_TEXTS)):
        data = run.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(run.begin, run.end)]
        found += [spelled[a:b] for a, b in zip(run.bounds, run.bounds[1:])]
        assert len(set(run.hash.tolist())) == len(set(spelled))
    assert found == [words(t) for t in ODD_TEXTS]


# -- fingerprints


def test_common_extensions_equal_comparing_bytes():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 2, 300).astype(np.uint8), rng.integers(0, 2, 300).astype(np.uint8)
    b[50:150] = a[50:150]
    at_a, at_b = rng.integers(0, 300, 200), rng.integers(0, 300, 200)
    at_a[:50] = at_b[:50] = np.arange(50, 100)
    got = fingerprints.common_extensions(fingerprints.PrefixHashes(a), at_a, 300 - at_a, fingerprints.PrefixHashes(b), at_b, 300 - at_b)
    for x, y, n in zip(at_a, at_b, got):
        room = min(300 - x, 300 - y)
        differ = np.flatnonzero(a[x : x + room] != b[y : y + room])
        assert n == (differ[0] if len(differ) else room)


def test_spans_of_one_width_equal_spans_at_places():
    hashes, begin = fingerprints.PrefixHashes(np.arange(300).astype(np.uint8)), np.arange(291)
    assert (hashes.span(slice(291), slice(10, 301)) == hashes.span(begin, begin + 10)).all()


def fingerprint_by_hand(text):
    """The one hash of a text shorter than a span is spelled from its low byte on."""
    data, width = (text or "").encode(), fingerprints.SPAN
    seen, found = collections.Counter(), set()
    short = lambda x: int(fingerprints.mixed(np.array([x], np.uint64))[0]) >> 32
    for at in range(max(1, len(data) - width + 1) if data else 0):
        span = [sum((b + 1) * pow(base, k, fingerprints.PRIME) for k, b in enumerate(data[at : at + width])) % fingerprints.PRIME for base in fingerprints.BASES]
        once = short(span[0] << 31 | span[1])
        found.add(short(once << 32 | seen[once]) if seen[once] else once)
        seen[once] += 1
    order = "big" if len(data) >= width else "little"
    return "".join(x.to_bytes(4, order).hex() for x in sorted(found)[: fingerprints.KEPT])


def test_fingerprints_equal_those_by_hand(spark):
    # Made-up texts: absent, empty, shorter than a span, repeating themselves, with longer characters, and longer than a run.
    texts = [None, "", "a", "elf letters", "twelve bytes", "x" * 500, "again and again, " * 40, "ü€😀" * 9, " ".join(map(str, range(400))), "0123456789" * 3 + "end"]
    texts += ["", None, "".join(map(str, range(52000)))]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").coalesce(1)
    got = dict(df.select("k", fingerprints.fingerprint("text")).collect())
    assert [got[k] for k in range(len(texts))] == [fingerprint_by_hand(t) for t in texts]


def test_likeness_follows_shared_text(spark):
    rng = np.random.default_rng(4)
    text = lambda: " ".join(f"w{x}" for x in rng.integers(0, 10**6, 400))
    base, other = text(), text()
    rows = [(base, base), (base, base[: len(base) // 2] + other[len(base) // 2 :]), (base, other), ("", ""), ("", base), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in df.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert near[0] == near[3] == near[5] == 1.0 and 0.3 < near[1] < 0.7 and near[2] < 0.1 and near[4] == 0.0


@pytest.mark.parametrize("range_bytes", [1 << 25, 60])
def test_next_row_in_descending_order(spark, range_bytes):
    rows = [(k * 3, f"text {k}") for k in range(40)] + [(None, "no id"), (9, "text 3"), (9, "another")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = fingerprints.with_next(df, "doc_id", F.octet_length("text"), {"following": "text"}, range_bytes).collect()
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -1), r[1]))
    want = [(*r, order[(k + 1) % len(order)][1]) for k, r in enumerate(order)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


# -- benchmark text


ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve"), (2, "short item of six plain words"), (3, None), (None, "lost item"), (4, "..."), (2, "short item of six plain words")]


def by_hand(text, window=10):
    w, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        p = words(passage) if item is not None else []
        n = min(window, len(p))
        for k in range(len(p) - n + 1 if n else 0):
            for i in range(len(w) - n + 1):
                if w[i : i + n] == p[k : k + n]:
                    hit |= {*range(i, i + n)}
                    items.add(str(item))
    return len(w), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_text_is_found(spark, odd_docs, no_docs, block_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = [
        "zero ONE two, three four five six seven eight nine ten eleven twelve thirteen", "two three four five six seven eight nine ten",
        "a short item of six plain words; short item of six plain words short item of six plain words", "short item of six", *ODD_TEXTS,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = decontamination.find_benchmark_text(df, benchmark, block_bytes=block_bytes)
    for text, n_words, n_hit, items in found.select("text", "found.n_words", decontamination.n_hit(), "found.items").collect():
        assert (n_words, n_hit, items) == by_hand(text)
    assert decontamination.find_benchmark_text(no_docs, benchmark).count() == 0
    empty = decontamination.find_benchmark_text(df, benchmark.where("false"))
    assert empty.where(F.size("found.spans") > 0).count() == 0


def test_passages_or_documents_are_removed(spark, odd_docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    df = spark.createDataFrame([(1, "é before. One two three four five six seven eight nine ten. After"), (2, "clean"), (3, None)], "doc_id long, text string")
    kept = decontamination.decontaminate(df, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(df, benchmark, "spans").collect()}
    assert cut == {1: "é before. . After", 2: "clean", 3: None}
    assert decontamination.decontaminate(odd_docs, benchmark).collect().__len__() == odd_docs.count()


# -- languages


def test_languages_are_told_by_all_evidence(spark, no_docs, odd_docs):
    rng = np.random.default_rng(6)
    parts = {"en": ["the", "ing", "and", "wh", "ou"], "fr": ["que", "eau", "les", "oi", "é"], "de": ["sch", "ung", "ein", "ä", "der"]}
    text = lambda code, n: " ".join("".join(rng.choice(parts[code], 3)) for _ in range(n))
    rows = [(k, code, text(code, 40), code if k % 3 else None, f"https://{code}{k % 5}.example.{code}/x") for k in range(300) for code in parts]
    rows += [(900, "de", "ok abc", None, "https://de1.example.de/x"), (901, None, "123 456", "en", None), (902, None, None, "en", None)]
    df = spark.createDataFrame(rows, "id long, truth string, text string, declared string, url string")
    found = language.identify_languages(df, F.col("text"), F.col("declared"), F.col("url"))
    got = {(r["id"], r["truth"]): r["language"] for r in found.collect()}
    right = sum(got[k] == k[1] for k in got)
    assert right >= len(got) - 2 and got[900, "de"] == "de" and got[901, None] is None and got[902, None] is None
    odd = language.identify_languages(odd_docs, F.col("text"), F.col("lang"), F.col("source"))
    assert odd.count() == odd_docs.count() and "`dotted.name`" not in odd.columns
    assert language.identify_languages(no_docs, F.col("text"), F.col("lang"), F.col("source")).count() == 0


def test_a_rare_language_is_known_among_many_rows(spark):
    rng = np.random.default_rng(7)
    parts = {"en": ["the", "ing", "and", "wh", "ou"], "fr": ["que", "eau", "les", "oi", "é"], "fi": ["kää", "yö", "ssa", "lla", "uo"]}
    text = lambda code: " ".join("".join(rng.choice(parts[code], 3)) for _ in range(8))
    rows = [(code, text(code)) for code in ("en", "fr") for _ in range(15000)] + [("fi", text("fi"))] * 2
    df = spark.createDataFrame(rows, "declared string, text string")
    found = language.identify_languages(df, F.col("text"), F.col("declared"), F.lit(None).cast("string"))
    wrong = found.where("language is distinct from declared or text_language is distinct from declared")
    assert found.count() == len(rows) and wrong.count() == 0
    few = language.train_text_model(df, F.col("text"), F.col("declared"), 10)
    assert few.languages == ["en", "fi", "fr"]


def test_declared_language_of_a_page(spark):
    df = spark.createDataFrame([('<html class="a" lang="FR-ca">',), ("<p lang=de>",), (None,)], "html string")
    assert [r[0] for r in df.select(language.declared_language(F.col("html"))).collect()] == ["fr", None, None]


# -- personal data; addresses and numbers are made up


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PERSONAL = [
    "é mail a.b@c.de_f@g.hi, x@y and z@a.b.c.", "at 1.2.3.4.5.6.7.8 or 300.1.1.1 or 001.2.3.255", "card 4111 1111-1111 1111, not 4111111111111112",
    "call +1 (555) 010-9999 now +12", 'token = "0123456789abcdef0123456789abcdef01234567"', "+49 30 1234567890 4111111111111111",
]


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_exact_patterns_are_found_in_place(spark, odd_docs, no_docs):
    texts = PERSONAL * 2 + ODD_TEXTS
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text, spans in found.collect():
        want = [(m.start(), m.end(), k, m[0]) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        got = [tuple(s) for s in spans if s["kind"] in PLAIN]
        assert sorted(got) == sorted(want)
        assert all((text or "")[s["begin"] : s["end"]] == s["text"] for s in spans)
    assert personal_data.find_personal_data(no_docs).count() == 0
    assert personal_data.redact(odd_docs).columns == odd_docs.columns


def test_secrets_are_learned_and_redacted(spark):
    rows = [f'x token = "{hashlib.sha1(bytes([k])).hexdigest()}" y' for k in range(40)] + ["Donaudampfschifffahrtsgesellschaft is long"] * 40 + [PERSONAL[0], None]
    out = [r[0] for r in personal_data.redact(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    assert out[0] == 'x token = "[secret]" y' and out[40] == rows[40] and out[81] is None
    assert out[80] == "é mail [email][email], x@y and [email]."


def test_secrets_of_any_length_are_redacted(spark):
    # Made-up session tokens.
    code = "".join(hashlib.sha256(bytes([k])).hexdigest() for k in range(160))
    rows = [f'x token = "{code[:n]}" y' for n in (40, 200, 201, 1000, 10000)] * 10 + ["Donaudampfschifffahrtsgesellschaft is long"] * 40
    out = [r[0] for r in personal_data.redact(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    assert out == ['x token = "[secret]" y'] * 50 + rows[50:]


def test_reliable_labelers_decide():
    counts = {(1, 1, 0): 50, (-1, -1, 0): 100, (1, -1, 0): 5, (0, 0, 0): 10}
    posterior = personal_data.label_patterns(counts)
    assert posterior[1, 1, 0] > 0.9 and posterior[-1, -1, 0] < 0.1


# -- licenses


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    notice = "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    texts = ["Under the MIT-License. Apache license!", "CC BY: cc by", notice, "the license of mit", *ODD_TEXTS]
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for text, found in rows:
        w = words(text)
        want = [(k, label) for k in range(len(w)) for phrase, label in licenses.PHRASES.items() if w[k : k + len(phrase.split())] == phrase.split()]
        assert found["n_words"] == len(w) and [tuple(p) for p in found["places"]] == want
    notices = {text: {n["label"] for n in found["notices"]} for text, found in rows}
    assert notices[notice] == {"bsd"} and not notices["the license of mit"]
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


def test_many_numbers_in_one_text_take_time_in_proportion(spark):
    # Made-up numbers and addresses; a method that looks back over all earlier ones would take hours for these.
    numbers = [f"10.0.{k % 256}.{k % 250}" if k % 3 else f"call {10**9 + k}" for k in range(100_000)]
    df = spark.createDataFrame([(" é; ".join(numbers),), ("short 10.0.0.1 text",)], "text string")
    found, short = personal_data.find_personal_data(df).collect()
    spans = found["personal_data"]
    assert [s["text"] for s in spans if s["kind"] == "ip"] == [n for n in numbers if n.startswith("10.0.")]
    assert all(found["text"][s["begin"] : s["end"]] == s["text"] for s in spans) and len(short["personal_data"]) == 1
    clean = personal_data.redact(df).collect()
    want, at = [], 0
    for s in spans:
        want += [found["text"][at : s["begin"]], f"[{s['kind']}]"]
        at = s["end"]
    assert clean[0]["text"] == "".join(want) + found["text"][at:] and clean[1]["text"] == "short [ip] text"
