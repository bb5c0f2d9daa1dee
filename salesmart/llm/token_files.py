"""Write token ids of documents as binary shards, and read documents back from them.

A shard is one row of a Parquet table: the ids of neighbouring documents as one little-endian
array, 16 bits each where the vocabulary allows, and the ends of the documents in it as an
Elias-Fano sequence.  Shards follow the order of doc_id, so a document's place in the whole
corpus is the size of all earlier shards plus its place in its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.elias_fano import EliasFano
from salesmart.llm.parts import PARTS_BYTES, PartEncoder, Ragged, encode_parts
from salesmart.llm.words import slices

_SHARD = (
    "first_doc long, shard int, n_ids long, id_bytes int, ids binary, doc_ids array<long>, "
    "end_low_bits int, ends_low binary, ends_high binary"
)

#: Parts that are encoded as one text.
JOINED_PARTS = 64


def _begins_token(data: np.ndarray) -> np.ndarray:
    """Spaces before a character that is surely no white space.

    Byte-level BPE puts such a space at the head of the next token, whatever stands around
    it.  UTF-8 white space outside ASCII starts with one of four bytes; texts aren't cut there.
    """
    solid = (data > 0x20) & ~np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    marked = np.zeros(len(data), bool)
    marked[:-1] = (data[:-1] == 0x20) & solid[1:]
    return marked


def _joined_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list]:
    """Encode many short parts as few texts, since every text costs the tokenizer much more than its ids do.

    A part joins the text before it if it begins a token by itself.  Each token stands for a
    fixed number of bytes, which tells the parts' ids apart again.
    """
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)  # a character for each byte

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(parts: list[str]) -> list:
        heads = [k for k, p in enumerate(parts) if k % JOINED_PARTS == 0 or p[0] != " " or (p[1:2] or " ").isspace()]
        texts = ["".join(parts[a:b]) for a, b in zip(heads, [*heads[1:], len(parts)], strict=True)]
        ids = np.concatenate([np.array(x, np.uint32) for x in ids_of(texts)])
        part_ends = np.cumsum([len(p.encode()) for p in parts])
        token_ends = np.cumsum(sizes[ids])
        last = np.searchsorted(token_ends, part_ends)
        if last[-1] != len(ids) - 1 or not np.array_equal(token_ends[last], part_ends):
            return ids_of(parts)  # a vocabulary with tokens of another kind
        held, ends = ids.tobytes(), ((last + 1) * ids.itemsize).tolist()
        return [held[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    return encode


@lru_cache(maxsize=1)
def part_encoder(definition: str) -> PartEncoder:
    """The encoder of a tokenizer's JSON definition; a worker keeps it from task to task."""
    return PartEncoder(_joined_encoder(Tokenizer.from_str(definition)), "I")


def encode_texts(definition: str, texts: pa.Array, end_id: int) -> Ragged:
    """Ids of each text, without special tokens, and ``end_id`` after each."""
    ids = encode_parts(texts.fill_null(""), _begins_token, part_encoder(definition))
    return Ragged(np.insert(ids.values, ids.first[1:], end_id), ids.first + np.arange(len(ids.first)))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, *, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) with a byte-level BPE tokenizer and write them to ``path``.

    Documents are stored in ascending order of doc_id.  NULL texts are stored like empty
    ones, as the end id alone.  Rows with a NULL doc_id are left out; rows that repeat a
    doc_id are all stored.
    """
    definition = Tokenizer.from_file(tokenizer_file).to_str()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    kind = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, batch in enumerate(slices(batches, size=PARTS_BYTES)):
            ids = encode_texts(definition, batch["text"], end_id)
            ends = EliasFano.encode(ids.first[1:])
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "first_doc": batch["doc_id"][0].as_py(),
                        "shard": shard,
                        "n_ids": len(ids.values),
                        "id_bytes": kind.itemsize,
                        "ids": ids.values.astype(kind).tobytes(),
                        "doc_ids": batch["doc_id"].to_numpy(),
                        "end_low_bits": ends.low_bits,
                        "ends_low": ends.low,
                        "ends_high": ends.high,
                    }
                ],
                pa.schema(
                    [("first_doc", pa.int64()), ("shard", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32())]
                    + [("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("end_low_bits", pa.int32())]
                    + [("ends_low", pa.binary()), ("ends_high", pa.binary())]
                ),
            )

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, _SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is over its ids as
    little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One short row per shard of millions of ids.
    before = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        "first_doc", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                low_bits, low, high = (batch[c][row].as_py() for c in ("end_low_bits", "ends_low", "ends_high"))
                doc_ids = batch["doc_ids"][row].values
                ends = EliasFano(len(doc_ids), low_bits, low, high).decode()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(batch["ids"][row].as_buffer(), f"<u{batch['id_bytes'][row].as_py()}")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                place = [np.full(len(ends), batch[c][row].as_py(), np.int64) for c in ("first_doc", "shard")]
                columns = [*place, starts, ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, columns)], names)

    names = ["doc_id", "first_doc", "shard", "start", "n_tokens", "ids_crc32"]
    found = shards.drop("n_ids").mapInArrow(decode, ", ".join(f"{c} long" for c in names))
    start = (F.col("start") + F.col("shard_start")).alias("start")
    return found.join(starts, ["first_doc", "shard"]).select("doc_id", start, "n_tokens", "ids_crc32")
