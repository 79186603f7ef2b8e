"""Pack documents into training sequences of a fixed number of tokens, without padding.

The tokens of all documents are thought of as laid end to end and cut at every full sequence.
A first pass encodes the documents and numbers the tokens within each task; running sums over
the tasks' totals then give every document its place in the whole, and a second pass cuts it at
the sequences' edges. No task ever sees more than its own documents, and a document of any length
simply crosses several edges. The rest after the last full sequence is cut into sequences whose
lengths are powers of two, as these need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantrack.llm.arrays import pieces
from plantrack.runtime import scratch_folder, written_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Words whose tokens a Python worker remembers, words that it encodes at once, and bytes of text.
KNOWN_WORDS, NEW_WORDS, TEXT_BYTES = 1_000_000, 5_000, 8 << 20
#: A letter before punctuation, between which every pre-tokenizer for words cuts.
BEFORE_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-;?@\[-`{}~])"


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    For tokenizers that drop white space and keep letters apart from punctuation, so that a text's
    ids are those of its words and marks in turn.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._ignores_case = len(set(self._ids(["Ab", "ab", "AB"]))) == 1
        apart = list(self._ids(["ab", ",", "ba", "."]))
        if list(self._ids(["\n ab, \t\r ba. "])) != [b"".join(apart)]:
            raise ValueError("words can be encoded apart only if the tokenizer drops white space and splits off punctuation")

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for k in range(0, len(texts), NEW_WORDS):
            for encoding in self._tokenizer.encode_batch_fast(texts[k : k + NEW_WORDS], add_special_tokens=False):
                yield array("i", encoding.ids).tobytes()

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end`` after each, and the offsets at which texts begin; null texts are empty."""
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), BEFORE_MARK, r"\1 \2")
        )
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._ignores_case:
            distinct = [w.lower() if w.isascii() and w.isalpha() else w for w in distinct]
        new = list({w for w in distinct if w not in self._known})
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known, new = {}, list(set(distinct))
        self._known.update(zip(new, self._ids(new)))
        ids = [self._known[w] for w in distinct] + [array("i", [end]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)

        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        used = np.insert(coded.indices.to_numpy(), ends, len(distinct))
        lengths = sizes[used]
        stops = np.cumsum(lengths)
        first = np.cumsum(sizes) - sizes
        tokens = flat[np.repeat(first[used] - stops + lengths, lengths) + np.arange(stops[-1])]
        return tokens, np.append(0, stops[ends + np.arange(len(ends))])


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _slices(tokens: np.ndarray | pa.Buffer, edges: np.ndarray) -> pa.Array:
    """Runs of 32-bit tokens between ``edges`` as binary values, without a copy."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(tokens)])


def encoded_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of each document, numbered by task: ``part``, and ``before``, the part's ids before it.

    ``tokenizer`` is the tokenizer's definition (JSON), which travels to the tasks.
    """

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, _, _ in pieces(batch.column(1), TEXT_BYTES):
                tokens, edges = _encoder(tokenizer).encode(batch.column(1)[row:end], END_OF_DOCUMENT)
                parts = pa.array(np.full(end - row, part, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], parts, pa.array(before + edges[:-1]), pa.array(np.diff(edges)), _slices(tokens, edges)],
                    ["id", "part", "before", "tokens", "ids"],
                )
                before += int(edges[-1])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, part int, before bigint, tokens bigint, ids binary")


def cut(starts: np.ndarray, tokens: np.ndarray, total: int, size: int) -> tuple[np.ndarray, ...]:
    """The pieces into which runs of tokens, from ``starts`` on, fall at the edges of sequences.

    ``total`` is the number of all tokens. Returns for each piece the number of its run, how many
    of the run's tokens come before it, its sequence, and its offset there.
    """
    full, rest = divmod(total, size)
    powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    edges = full * size + np.append(0, np.cumsum(powers, dtype=np.int64))

    def sequence(token):
        return np.where(token < edges[0], token // size, full - 1 + np.searchsorted(edges, token, "right"))

    first = sequence(starts)
    count = sequence(starts + tokens - 1) - first + 1
    run = np.repeat(np.arange(len(starts)), count)
    number = np.arange(len(run)) + np.repeat(first - np.cumsum(count) + count, count)
    edge = np.where(number < full, number * size, edges[np.maximum(number - full, 0)])
    before = np.maximum(edge - starts[run], 0)
    return run, before, number, starts[run] + before - edge


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document as the pieces that the sequences hold of it.

    A piece has its document's id, ``start`` (the document's tokens before it), ``ids`` (32-bit
    integers, lowest byte first), ``doc_tokens`` (of the whole document, its end token included),
    ``sequence_id`` and ``offset`` in that sequence. Null and empty texts are an end token only. Rows with equal or null ids are
    documents of their own; other columns are left behind. An empty table gives no pieces.
    """
    encoded = encoded_documents(docs, tokenizer, id_col, text_col)
    encoded = written_table(encoded, scratch_folder(docs.sparkSession, "tokens"))
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select(
        "part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_place"), F.sum("_tokens").over(Window.partitionBy()).alias("total")
    )
    # A row for each task of the first pass, which is less than Spark's driver keeps about them.
    placed = encoded.join(F.broadcast(places), "part").select("id", F.expr("_place + before as at"), "tokens", "total", "ids")

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                documents, at, tokens, total, ids = batch.columns
                run, before, number, offset = cut(at.to_numpy(), tokens.to_numpy(), total[0].as_py(), size)
                offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1] // 4
                held = _slices(ids.buffers()[2], np.append(offsets[run] + before, offsets[-1]))
                yield pa.RecordBatch.from_arrays(
                    [documents.take(pa.array(run)), pa.array(before), held, tokens.take(pa.array(run)), pa.array(number), pa.array(offset)],
                    ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return placed.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``ids``, and the offsets at which another document's piece begins."""
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) within group (order by offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("boundaries"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` packed, each piece with a checksum of its ids."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
