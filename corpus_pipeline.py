"""Turn a table of raw documents into packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and the folder of the other input
tables. All stages but the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import decontamination, language, near_duplicates, packing, personal_data
from cohortspark.llm.columns import all_of, unused
from cohortspark.llm.queries import END_ID, WINDOW_TOKENS, documents, tokenizer_file
from cohortspark.sources.outputs import job_dir, write_table
from cohortspark.sources.tables import table_path

CACHED_WORDS = 200_000  # executors still hold memory of the stages before packing


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without text, with hardly a letter, or between languages."""
    names = tuple(unused(docs, n) for n in ("_language", "_confidence", "_text_language"))
    declared = F.coalesce(language.declared_language(F.col("text")), F.col("lang"))
    found = language.identify_languages(docs, F.col("text"), declared, F.col("source"), names=names)
    return found.where(F.col(names[0]).isNotNull()).select(*all_of(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and pack all that is left: one row per piece of a document, with its ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, WINDOW_TOKENS, cached_words=CACHED_WORDS)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, from which the next one starts."""
    docs = documents(spark, root)
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), job_dir(spark, f"corpus_pipeline/{k}", root))
    return docs
