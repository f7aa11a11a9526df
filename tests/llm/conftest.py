from __future__ import annotations

import os
from pathlib import Path

import pytest

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
DATA_DIR = os.environ["TEST_DATA_DIR"]

# Made up for the tests: odd texts that every operator has to take.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Ü", "naïve café, déjà vu!", "it's I.'S A.B,c\td　é q̇ J̌", "<|endoftext|> x <|ENDOFTEXT|>",
    "word " * 3000, "x" * 40000, "1 2 3 4 " * 2000, "日本語のテキスト 123", "same text here for two rows", "same text here for two rows", "Kelvin İ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated ids, odd texts, repeated rows and columns whose names operators might use."""
    rows = [(k if k % 7 else None, text, "en", "host", k) for k, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[13]]
    schema = "doc_id long, text string, lang string, source string, `key` long"
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "1 as found", "2 as _digest", "3 as language", "4 as root", "'z' as `dotted.name`").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


def counted(rows):
    """Rows as a multiset, whatever their order."""
    return sorted((tuple(r) for r in rows), key=repr)
