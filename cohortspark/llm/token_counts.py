"""Token counts of whole texts with a SentencePiece model."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.session import prepare

BATCH_BYTES = 1 << 20  # texts encoded together
PART_BYTES = 1 << 16  # longer texts are split into parts of about this size
# A single space between two letters of the basic alphabet: pieces begin at a space and never hold one inside,
# and the model itself puts a space before each part.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


@functools.lru_cache(maxsize=2)
def piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    inner = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    spaced = len(model.encode("a a")) == 2 * len(model.encode("a"))
    return model, spaced and not inner


def parts(text: str, most: int = PART_BYTES) -> list[str]:
    """Split a text, about every ``most`` characters, at spaces where its tokens split too."""
    out, begin = [], 0
    while len(text) - begin > most:
        cut = _SAFE_CUT.search(text, begin + most)
        if not cut:
            break
        out.append(text[begin : cut.start()])
        begin = cut.end()
    return [*out, text[begin:]]


def count_tokens(text: Column, model_path: str) -> Column:
    """The number of tokens of each whole text, without begin or end tokens; 0 for null.

    Only the counts leave the Python workers. Texts are encoded in batches of about ``BATCH_BYTES``.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        model, splits = piece_model(model_path)
        totals, batch, owners, held = np.zeros(len(texts), np.int64), [], [], 0

        def flush() -> None:
            nonlocal batch, owners, held
            np.add.at(totals, owners, [len(ids) for ids in model.encode(batch, num_threads=1)])
            batch, owners, held = [], [], 0

        for k, value in enumerate(texts):
            for part in parts(value.as_py() or "") if splits else [value.as_py() or ""]:
                batch.append(part)
                owners.append(k)
                held += len(part)
                if held >= BATCH_BYTES:
                    flush()
        if batch:
            flush()
        return pa.array(totals)

    return counted(text)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens); null texts are empty."""
    prepare(docs.sparkSession)
    return docs.select(
        "*",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col(text), model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
