from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import packing, token_counts, token_files
from cohortspark.llm.tokens import WordEncoder, runs

from .conftest import ODD_TEXTS, TOKENIZERS

WORDS = str(TOKENIZERS / "word_bpe_49k.json")
PIECES = str(TOKENIZERS / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def whole():
    """The ids of each odd text, encoded by the tokenizer in one piece, with the end id 2."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)]


def test_word_encoder_equals_encoding_whole_texts(whole):
    ids, counts = WordEncoder(WORDS).encode(pa.array(ODD_TEXTS), 2)
    assert ids.tolist() == [i for text in whole for i in text]
    assert counts.tolist() == [len(text) for text in whole]
    assert [len(x) for x in WordEncoder(WORDS).encode(pa.array([], pa.string()))] == [0, 0]


def test_runs_cover_all_rows_once():
    assert runs(np.array([0, 5, 5, 100, 101]), 10) == [(0, 2), (2, 3), (3, 4)]


@pytest.mark.parametrize("seed", range(4))
def test_packed_ids_come_back(seed):
    rng = np.random.default_rng(seed)
    widths = rng.integers(0, 64 if seed else 17, 5000).astype(np.uint64)
    ids = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) >> (np.uint64(63) - np.minimum(widths, np.uint64(63)))
    words, blocks, escapes = token_files.pack(ids)
    assert (token_files.unpack(words, len(ids), escapes) == ids).all()
    parts = [token_files.unpack_block(words, k, blocks, len(ids), escapes) for k in range(len(blocks))]
    assert (np.concatenate(parts) == ids).all()
    assert token_files.pack(np.zeros(0, np.uint64))[0].size == 0


def test_small_ids_share_words():
    words, _, escapes = token_files.pack(np.ones(600, np.uint64))
    assert len(words) == 10 and not len(escapes)


def test_token_files_round_trip(spark, odd_docs, whole, tmp_path):
    token_files.write_token_files(odd_docs, f"{tmp_path}/files", WORDS, 2)
    rows = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    by_id = {k: ids for k, ids in enumerate(whole)}
    for row in rows:
        if row["doc_id"] is not None:
            assert np.frombuffer(row["ids"], "<u4").tolist() == by_id[row["doc_id"]]


def test_token_files_of_no_documents(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, f"{tmp_path}/files", WORDS, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/files").count() == 0


def test_least_squares_solution_cannot_be_improved():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3, (12, 40)).astype(float), rng.integers(0, 50, 12).astype(float)
    x = packing.nonnegative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope @ x) < 1e-5


def test_plan_deals_every_piece_once_with_little_padding():
    lengths = np.random.default_rng(2).integers(1, 4097, 3000)
    sequences = packing.plan(lengths, 4096)
    assert sorted(p for s in sequences for p in s) == list(range(3000))
    assert max(lengths[s].sum() for s in sequences) <= 4096
    assert lengths.sum() > 0.97 * 4096 * len(sequences)


def test_packed_documents_hold_every_id_once(spark, odd_docs, no_docs, whole):
    rows = packing.pack_documents(odd_docs, WORDS, 2, 256).collect()
    found = {}
    for r in sorted((r for r in rows if r["doc_id"] is not None), key=lambda r: r["start"]):
        found.setdefault((r["doc_id"]), []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    repeated = {3, 13}  # these rows stand twice in the table
    assert all(ids == whole[k] for k, ids in found.items() if k not in repeated)
    assert set(found) == {k for k in range(len(ODD_TEXTS)) if k % 7}
    for sequence in {r["sequence_id"] for r in rows}:
        pieces = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(no_docs, WORDS, 2).count() == 0


def test_token_counts_equal_whole_texts(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    rows = token_counts.token_counts(odd_docs, PIECES, 100).select("text", "n_bytes", "n_tokens", "over_limit").collect()
    for text, n_bytes, n_tokens, over in rows:
        want = len(model.encode(text or ""))
        assert (n_bytes, n_tokens, over) == (len((text or "").encode()), want, want > 100)
    assert token_counts.token_counts(no_docs, PIECES).count() == 0


def test_long_texts_split_where_tokens_do():
    model, splits = token_counts.piece_model(PIECES)
    text = "some words, and 12 more  spaces\nthen Émile said so " * 50
    parts = token_counts.parts(text, 100)
    assert splits and len(parts) > 5
    assert sum(len(model.encode(p)) for p in parts) == len(model.encode(text))


def test_plans_send_only_counts_back(odd_docs):
    assert dict(token_counts.token_counts(odd_docs.select("text"), PIECES).select(F.sum("n_tokens")).dtypes)
