"""The operators applied to the tables of a corpus folder: ``documents``, ``pages`` and ``benchmark``.

Each function takes the session and the folder and returns one row per document (or page), or per piece of one.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    manifest,
    near_duplicates,
    packing,
    pages,
    personal_data,
    prefix_trie,
    sharding,
    token_counts,
    token_files,
)
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.tables import table_path

END_ID = 2
WINDOW_TOKENS = 4096


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: where each document's ids stand, and their CRC-32."""
    path = job_dir(spark, "token_files", root)
    token_files.write_token_files(documents(spark, root), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts in one shard.

    Only a text whose copies alone hold more than an eighth of all bytes is spread over several shards.
    """
    docs = documents(spark, root).select("doc_id", "text")
    body = F.coalesce("text", F.lit(""))
    size = F.octet_length(body) + 1
    sharded = sharding.shard_records(docs, F.xxhash64(body), size, 8)
    return sharded.select(
        "doc_id", size.cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(documents(spark, root).select("doc_id", "text"))
    exact = list(personal_data.PATTERNS)
    spans = F.col("personal_data")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = personal_data.spelled_spans(F.filter(spans, lambda s: s["kind"].isin(exact)))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in exact],
        F.sha2(base, 256).alias("base_sha256"), personal_data.spelled_spans(spans).alias("spans"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens in sequences of at most 4,096: one row per piece."""
    packed = packing.pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"), END_ID, WINDOW_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    return near_duplicates.similarity_classes(documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third is the start of the next document.

    ``common_bytes`` is how far the copy agrees with the original from the start.
    """
    body = F.coalesce("text", F.lit(""))
    docs = documents(spark, root).select("doc_id", body.alias("text")).withColumn("fingerprint", fingerprints.fingerprint("text"))
    both = fingerprints.with_next(docs, "doc_id", F.octet_length("text"), {"next_text": "text", "next_fingerprint": "fingerprint"})
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = both.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    marked = edited.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprints.fingerprint("edited").alias("edited_fingerprint"), "next_fingerprint",
        fingerprints.common_prefix("text", "edited").alias("common_bytes"),
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"), "common_bytes",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text in every document: words hit and the items concerned."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    found = decontamination.find_benchmark_text(documents(spark, root).select("doc_id", "text"), benchmark)
    hit = decontamination.n_hit()
    return found.select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = documents(spark, root).select("doc_id", "text", "lang", "source")
    declared = F.coalesce(language.declared_language(F.col("text")), F.col("lang"))
    found = language.identify_languages(docs, F.col("text"), declared, F.col("source"))
    return found.select("doc_id", "language", "confidence", "text_language", F.col("language").isNotNull().alias("accepted"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, its html tag, its host and the host's domain suffix."""
    stored = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    text = F.regexp_replace("html", "<[^>]*+>", " ")
    found = language.identify_languages(stored, text, language.declared_language(F.col("html")), F.col("url"))
    return found.select("page_id", "language", "confidence", "text_language")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context window."""
    counted = token_counts.token_counts(documents(spark, root).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"), WINDOW_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document. The score is 1 for a phrase, else that of the best notice."""
    found = licenses.scan_licenses(documents(spark, root).select("doc_id", "text"))
    places, notices = F.col("licenses.places"), F.col("licenses.notices")
    spelled = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("licenses.n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places["place"]).cast("long").alias("first_word"), F.array_max(places["place"]).cast("long").alias("last_word"),
        spelled(places["label"]).alias("base_labels"), spelled(F.concat(places["label"], notices["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["score"]), F.lit(0.0))).alias("score"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Check every document against the manifest of all documents, a third of them after a change.

    The change lower-cases A to Z in texts whose id has a CRC-32 divisible by 3. A document is verified if its version
    of the tree still has the manifest's root.
    """
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = documents(spark, root).select(*names)
    leaf = manifest.digest(*map(F.col, names))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    now = F.when(changed, manifest.digest(*map(F.col, names[:-1]), lowered)).otherwise(leaf)
    found = manifest.record_versions(docs, F.col("lang"), F.col("doc_id"), leaf, now)
    folded = F.element_at("copied", -1)
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", folded.alias("folded_root"), (folded == F.col("root")).alias("verified")
    )


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of conversations that branch off a common one.

    Every hundredth conversation is a trunk: up to five of its first turns replace those of the hundred ids from its own on.
    """
    stored = spark.read.parquet(table_path(root, "conversations"))
    own = prefix_trie.turn_paths(stored, F.col("conv_id"), [F.col("turn")], F.col("role"), F.col("text"))
    own = write_table(own, job_dir(spark, "conversation_prefixes/turns", root))
    trunks = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("trunk"), F.slice("turns", 1, 5).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    head = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), taken)
    branched = own.withColumn("trunk", F.col("conv_id") - F.col("conv_id") % 100).join(trunks, "trunk", "left")
    turns = F.concat(head, F.slice("turns", taken + 1, F.size("turns")))
    trie = prefix_trie.prefix_trie(branched.select("conv_id", turns.alias("turns")), job_dir(spark, "conversation_prefixes/trie", root))
    return trie.withColumnRenamed("saved", "saved_tokens")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    stored = spark.read.parquet(table_path(root, "pages"))
    return pages.extract_main_text(stored).withColumn("n_chars", F.length("text").cast("long"))
