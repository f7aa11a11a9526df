"""Language identification that weighs the text against what its page and host suggest.

Four kinds of evidence are multiplied, each as a probability for every language:

- the text: byte trigram frequencies, learned from a bounded sample of the rows that declare each language
- the language that the markup or the record declares, as reliable as it proves to be over all rows
- the host's usual languages, smoothed towards those of its domain suffix, and these towards all rows'
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.columns import all_of, unused
from cohortspark.llm.tokens import runs, text_buffers
from cohortspark.llm.words import grouped
from cohortspark.llm.session import prepare, release_memory

LANGUAGE_ROWS = 5_000  # labelled rows of each language for the text model, in expectation; all of a rarer language
DRAWS = 1 << 30
BUCKETS = 1 << 15  # hashed trigrams
TEXT_TRIGRAMS = 300  # a longer text counts as so many independent trigrams at most
PRIOR_ROWS = 20.0  # rows by which a host's and a suffix's prior is smoothed
LEAST_LETTERS = 3  # of a text whose language can be told
BROADCAST_NUMBERS = 4_000_000  # priors of up to so many numbers (32 MB) go to every task, more are joined by shuffles
RUN_BYTES = 1 << 18

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLDED = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint32)  # all but letters count as a space
_FOLDED[0x41:0x5B] += 0x20

MARKUP_LANGUAGE = r"(?i)<html[^>]{0,300}?\blang\s*=\s*[\"']?([a-z]{2,3})"


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = _FOLDED[data]
    code = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    return (code * np.uint32(2654435761) >> np.uint32(17)).astype(np.int32)


def declared_language(text: Column) -> Column:
    """The language that a page's html tag declares, as a lower-case code; null without one."""
    found = F.lower(F.regexp_extract(text, MARKUP_LANGUAGE, 1))
    return F.when(text.contains("<html") & (found != ""), found)


class TextModel:
    """Log-probabilities of trigrams in each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([counts[name] for name in self.languages]) + 0.5
        logs = np.log(table / table.sum(axis=1, keepdims=True))
        self.table = np.ascontiguousarray((logs - logs.mean(axis=0)).astype(np.float32))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """For each text its probability in each language; an empty list where it has too few letters."""
        data, offsets = text_buffers(texts)
        values, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
        for first, last in runs(offsets, RUN_BYTES):
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            letters = np.concatenate([[0], np.cumsum(_LETTER[part])])
            clear = letters[at[1:]] - letters[at[:-1]] >= LEAST_LETTERS
            grams = _trigrams(part) if len(part) > 2 else np.zeros(0, np.int32)
            stop = np.maximum(np.minimum(at[1:] - 2, len(grams)), 0)
            begin = np.minimum(at[:-1], stop)
            n = stop - begin
            scores = np.empty((last - first, len(self.languages)))
            for k, row in enumerate(self.table):
                sums = np.concatenate([[0], np.cumsum(row[grams], dtype=np.float64)])
                scores[:, k] = (sums[stop] - sums[begin]) * np.minimum(1, TEXT_TRIGRAMS / np.maximum(n, 1))
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            scores /= scores.sum(axis=1, keepdims=True)
            values.append(scores[clear].ravel())
            sizes.append(clear * len(self.languages))
        return grouped(np.concatenate(values), np.concatenate(sizes), pa.float64())


def train_text_model(df: DataFrame, text: Column, language: Column, rows: int = LANGUAGE_ROWS) -> TextModel | None:
    """Count trigrams over about ``rows`` rows of each ``language`` that is declared, or all it has; None without any.

    Each language is sampled by itself, so that a rare one is known however many rows the others have.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(DRAWS))
    labelled = df.select(text.alias("text"), language.alias("language")).where("language is not null and text is not null")
    # The lowest draw always counts: equal texts share theirs, so a language of few distinct texts could miss them all.
    limits = labelled.groupBy("language").agg(F.greatest(F.min(draw), F.lit(rows * DRAWS) / F.count("*")).alias("limit"))
    drawn = labelled.join(F.broadcast(limits), "language").where(draw <= F.col("limit")).select("text", "language")

    def counted(batches):
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for name in sorted(set(names)):
                data, _ = text_buffers(batch.column(0).filter(pa.array(names == name)))
                n = np.bincount(_trigrams(data), minlength=BUCKETS) if len(data) > 2 else np.zeros(BUCKETS, np.int64)
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["language", "gram", "n"])

    found = drawn.mapInArrow(counted, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for name, part in found.toPandas().groupby("language"):  # at most BUCKETS rows for each language
        counts[name] = np.bincount(part["gram"], part["n"], minlength=BUCKETS)
    return TextModel(counts) if counts else None


def identify_languages(
    df: DataFrame, text: Column, declared: Column, address: Column, least: float = 0.5,
    names: tuple[str, str, str] = ("language", "confidence", "text_language"),
) -> DataFrame:
    """Add three columns, called ``names``: the language, its probability, and the language by the text alone.

    ``declared`` is a language code or null, ``address`` a URL or host name or null. The language is null where
    no language reaches the probability ``least``, or the text is null or has fewer than three letters.
    Columns of these names are replaced. Where no row declares a language, none can be told.
    """
    spark = df.sparkSession
    prepare(spark)
    plain = df.drop(*names)
    code = F.lower(F.regexp_extract(declared, "^[A-Za-z]{2,3}", 0))
    code = F.when(code != "", code)
    host = F.lower(F.regexp_extract(F.coalesce(address, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1))
    model = train_text_model(df, text, code)
    if model is None:
        nothing = F.lit(None).cast("string")
        return plain.select(*all_of(plain), nothing.alias(names[0]), F.lit(0.0).alias(names[1]), nothing.alias(names[2]))
    languages, shared = model.languages, spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def by_text(texts: pa.Array) -> pa.Array:
        found = shared.value.probabilities(texts)
        release_memory()
        return found

    k_text, k_code, k_host, k_prior = (unused(df, n) for n in ("_by_text", "_declared", "_host", "_prior"))
    scored = df.select(*all_of(df), by_text(text).alias(k_text), code.alias(k_code), host.alias(k_host))

    # Expected rows of each language by host and declared code. The result has a row for each such pair.
    told = scored.where(F.size(k_text) > 0)
    sums = [F.sum(F.col(k_text)[i]).alias(f"n{i}") for i in range(len(languages))]
    seen = told.groupBy(F.col(k_host).alias("host"), F.col(k_code).alias("code")).agg(*sums, F.count("*").alias("rows")).checkpoint()
    columns = [f"n{i}" for i in range(len(languages))]
    added = [F.sum(c).alias(c) for c in columns]

    # How often each code is declared where the text speaks for each language.
    codes = {r["code"]: np.array([r[c] for c in columns]) for r in seen.where(F.col("code").isin(languages)).groupBy("code").agg(*added).collect()}
    table = np.stack([codes.get(name, np.zeros(len(languages))) for name in languages]) + np.eye(len(languages)) + 0.1
    table /= table.sum(axis=0)
    k_of, k_reliable = unused(df, "_of_code"), unused(df, "_reliable")
    # From Arrow columns Spark makes a local table; from rows it would start further Python workers.
    reliable = spark.createDataFrame(pa.table({k_of: pa.array(languages, pa.string()), k_reliable: pa.array(table.tolist(), pa.list_(pa.float64()))}))

    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise(F.lit(""))
    hosts = seen.groupBy("host").agg(*added, F.sum("rows").alias("rows")).withColumn("suffix", suffix)
    everywhere = np.array(hosts.agg(*added).head() or [0.0] * len(languages), float)
    everywhere = (everywhere + 1) / (everywhere.sum() + len(languages))
    overall = F.array(*[F.lit(float(x)) for x in everywhere])
    smoothed = lambda parent: F.zip_with(F.array(*columns), parent, lambda n, p: (n + PRIOR_ROWS * p) / (F.col("rows") + PRIOR_ROWS))
    wide = hosts.groupBy("suffix").agg(*added, F.sum("rows").alias("rows"))
    suffixes = wide.select("suffix", smoothed(overall).alias("wider"))
    priors = hosts.join(suffixes, "suffix").select(F.col("host").alias("_of_host"), smoothed(F.col("wider")).alias(k_prior)).checkpoint()

    if priors.count() * (len(languages) + 8) <= BROADCAST_NUMBERS:  # a host's name takes about eight numbers' room
        priors = F.broadcast(priors)
    joined = scored.join(priors, F.col(k_host) == F.col("_of_host"), "left").join(F.broadcast(reliable), F.col(k_code) == F.col(k_of), "left")
    weight = F.zip_with(F.col(k_text), F.coalesce(F.col(k_prior), overall), lambda a, b: a * b)
    weight = F.when(F.col(k_reliable).isNotNull(), F.zip_with(weight, F.col(k_reliable), lambda a, b: a * b)).otherwise(weight)
    spelled = F.array(*[F.lit(x) for x in languages])
    k_best, k_sum = unused(df, "_best"), unused(df, "_sum")
    ranked = lambda values: F.array_max(F.zip_with(values, spelled, lambda p, name: F.struct(p.alias("p"), name.alias("name"))))
    k_weight = unused(df, "_weight")
    rated = joined.withColumn(k_weight, weight)
    rated = rated.withColumn(k_best, ranked(F.col(k_weight))).withColumn(k_sum, F.aggregate(k_weight, F.lit(0.0), lambda a, x: a + x))
    sure = F.coalesce(F.col(k_best)["p"] / F.greatest(F.col(k_sum), F.lit(1e-300)), F.lit(0.0))
    return rated.select(
        *all_of(plain), F.when(sure >= least, F.col(k_best)["name"]).alias(names[0]), sure.alias(names[1]),
        ranked(F.col(k_text))["name"].alias(names[2]),
    )
