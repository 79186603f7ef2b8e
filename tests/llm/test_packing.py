"""Packed pieces against each text encoded whole, on made-up texts."""

from __future__ import annotations

import os
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantrack.llm.packing import WordEncoder, cut, pack_documents, packed_documents, packed_sequences

FOLDER = Path(os.environ["TOKENIZER_DIR"])
DEFINITION = (FOLDER / "word_bpe_49k.json").read_text()
TOKENIZER = Tokenizer.from_str(DEFINITION)
ENCODER = WordEncoder(DEFINITION)


def _whole(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB's,!$<=é́Σς \n\t\r\x0b\x1c 　1<|>.", max_size=30), st.text(max_size=20)), max_size=6))
def test_words_encoded_apart_equal_whole_texts(texts):
    texts = texts + ["it's  <|endoftext|>, (over) a_b\n"]
    tokens, edges = ENCODER.encode(pa.array(texts, pa.string()), 2)
    assert [tokens[a:b].tolist() for a, b in zip(edges, edges[1:])] == [_whole(t) for t in texts]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        WordEncoder((FOLDER / "byte_bpe_50k.json").read_text())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=30), st.sampled_from([4, 16, 10]))
def test_cuts_cover_every_token_once(tokens, size):
    tokens = np.array(tokens)
    starts, total = np.cumsum(tokens) - tokens, int(tokens.sum())
    run, before, number, offset = cut(starts, tokens, total, size)
    at = starts[run] + before
    assert at[0] == 0 and (np.diff(at) > 0).all() and (np.diff(number) >= 0).all()
    lengths = np.bincount(number, np.diff(np.append(at, total))).astype(int)
    assert (lengths[: total // size] == size).all() and all(n & (n - 1) == 0 for n in lengths[total // size :])
    assert (offset == at - (np.cumsum(lengths) - lengths)[number]).all()


def _check(pieces, texts, size):
    documents, sequences = {}, {}
    for doc, start, length, crc, doc_tokens, sequence, offset in pieces:
        ids = _whole(texts[doc])
        assert doc_tokens == len(ids) and crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
        documents.setdefault(doc, []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    assert documents.keys() == texts.keys()
    for spans, full in [(documents[d], len(_whole(t))) for d, t in texts.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == full if full else at == size or at & (at - 1) == 0


def test_registered_table(spark):
    texts = {1: None, 2: "", 3: "Einmal  um die\nWelt. " * 3000, 4: "one", 5: " \n ", 6: "x" * 5000, 7: "one", 8: "fin " * 4100}
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(k, v, "en", k) for k, v in texts.items()], "doc_id long, text string, ids string, start long")
    docs.repartition(3).write.parquet(f"{tables}/documents.parquet")
    _check([tuple(r) for r in packed_documents(spark, tables).collect()], texts, 4096)


def test_sequences_hold_the_documents_in_order(spark):
    texts = ["a b c d e", "f g", None, "h i j k l m n o p"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").coalesce(1)
    rows = packed_sequences(pack_documents(docs, DEFINITION, size=8)).orderBy("sequence_id").collect()
    assert np.frombuffer(b"".join(r.ids for r in rows), "<i4").tolist() == [x for t in texts for x in _whole(t)]
    assert [len(r.ids) for r in rows] == [32, 32, 16] and rows[0].boundaries == [0, 6]


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), DEFINITION).collect() == []
