"""Token files: documents as token ids, packed by byte planes.

A token table is a folder with two Parquet tables.  ``chunks`` holds the ids of whole documents, about
``CHUNK_IDS`` to a row.  The ids are cut into blocks of ``BLOCK_IDS``; each block is transposed, so that
all lowest bytes stand together, then all second bytes and so on, and each of these planes is
compressed with zstandard.  The upper planes are nearly constant and take almost no space.  ``index``
holds where each chunk starts in the whole sequence of ids, so that a reader can go to any position.

Both tables are written and committed by Spark, on any storage that it can write to.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demandscore.llm.hashing import slices
from demandscore.llm.shared import small_side

BLOCK_IDS, CHUNK_IDS = 1 << 16, 1 << 19
CACHED_WORDS = 300_000
#: Rules under which letters, digits and marks never share a token, but for endings such as 's.
LETTERS_APART = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
SPECIAL_TOKEN = re.compile(r"<\|[A-Za-z]+\|>")
LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Kind of each byte.  Words are never cut next to kind 0: other characters, the apostrophe, and < | > of special tokens.
LETTER, MARK, DIGIT = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(string.digits.encode())] = DIGIT
KINDS[[c for c in string.punctuation.encode() if c not in b"'<|>"]] = MARK
CHUNKS = "shard long, chunk long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space, each known part of a word once.

    A tokenizer with the rules ``LETTERS_APART`` never joins ASCII letters, digits and most marks with each other
    either.  Its words are cut there, so that "Word", "word." and "(word)" share what is known of "word".
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        never_cut = all(SPECIAL_TOKEN.fullmatch(token["content"]) for token in rules.get("added_tokens", []))
        self.letters_apart = never_cut and {k: rules.get(k) for k in LETTERS_APART} == LETTERS_APART
        if self.letters_apart:  # the other rules change nothing in a word of Latin letters, and take most of the time
            self.for_letters = Tokenizer.from_file(path)
            self.for_letters.normalizer = normalizers.Lowercase()
            self.for_letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        ends = _offsets(ids)[np.cumsum(np.r_[0, pc.list_value_length(split)])].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if not self.letters_apart:
            return pa.array(self._look_up(words.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        parts, first = _parts(words)
        parts = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts).dictionary_encode()
        found = pa.array(self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ids = found.take(parts.indices)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(_offsets(ids)[first]), ids.buffers()[2]])

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        if len(self.known) > CACHED_WORDS:  # words that come up again move on, the others go at the next turn
            self.known, self.older = {}, self.known
        new = []
        for word in set(words).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        if self.letters_apart:
            letters = list(filter(LATIN_LETTERS.fullmatch, new))
            self._learn(self.for_letters, letters)
            new = list(set(new).difference(letters))
        self._learn(self.tokenizer, new)
        return list(map(self.known.__getitem__, words))

    def _learn(self, tokenizer, words: list[str]) -> None:
        for word, found in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = _little_endian(found.ids)


def _offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a large string or binary array starts in its data, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]


def _parts(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut words where ASCII letters, marks and single digits meet; word i has the parts from ``first[i]`` to ``first[i + 1]``."""
    edges = _offsets(words)
    data = words.buffers()[2] or pa.py_buffer(b"")
    kind = KINDS[np.frombuffer(data, np.uint8)[: edges[-1]]]
    cut = np.zeros(edges[-1] + 1, bool)
    before, after = kind[:-1], kind[1:]
    cut[1:-1] = (before > 0) & (after > 0) & ((before != after) | (after == DIGIT))
    cut[edges] = True
    starts = np.flatnonzero(cut)
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data]), np.searchsorted(starts, edges)


def _little_endian(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process; later tasks start with the words that earlier ones met."""
    return WordEncoder(path)


def pack(ids: np.ndarray) -> list[bytes]:
    """Byte planes of each block of ids, compressed; four to a block."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS))
    return [squeeze(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(4)]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    bytes_of = [np.frombuffer(expand(p), np.uint8) for p in planes]
    blocks = [np.stack(bytes_of[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, order: Sequence[str] = ("doc_id",)) -> None:
    """Encode ``docs(doc_id, text)`` and write them to the new folder ``path``, sorted by ``order``.

    ``tokenizer`` is the file of a tokenizer whose tokens never span white space; every executor must
    be able to read it.  ``end_id`` follows each document.  A null text is empty and leaves only the
    end id.  Rows with equal order keys are sorted by a hash of their text; a null doc_id is stored as null and
    comes first.  An empty table gives empty tables.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, shard = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        held, doc_ids, size, chunk = [], [], 0, 0
        for batch in batches:
            for part in slices(batch):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder(part["text"])):
                    held.append(ids + end)
                    doc_ids.append(doc_id)
                    size += len(held[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield row(shard, chunk, doc_ids, held)
                        held, doc_ids, size, chunk = [], [], 0, chunk + 1
        if held:
            yield row(shard, chunk, doc_ids, held)

    def row(shard: int, chunk: int, doc_ids: list, held: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        one = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in held], "planes": pack(ids)}
        types = {"doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "planes": pa.list_(pa.binary())}
        return pa.record_batch([pa.array([v], types.get(k, pa.int64())) for k, v in one.items()], list(one))

    # Sorting by whole texts would send samples of them to the driver.
    sorted_docs = docs.select("doc_id", "text", *[c for c in order if c != "doc_id"]).orderBy(*order, F.xxhash64("text")).select("doc_id", "text")
    sorted_docs.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.schema(CHUNKS).parquet(f"{path}/chunks").select("shard", "chunk", "n_ids")
    before = F.sum("n").over(W.orderBy("shard")) - F.col("n")  # one row per writing task
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", before.alias("before"))
    start = F.col("before") + F.sum("n_ids").over(W.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    chunks.join(shards, "shard").select("shard", "chunk", "n_ids", start.alias("start")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are the document's ids as little-endian unsigned 32-bit integers, end id included.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = np.asarray(batch["lengths"][i].values)
                ends = np.cumsum(lengths)
                ids = unpack(batch["planes"][i].as_py())
                parts = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths)]
                start = pa.array(batch["start"][i].as_py() + ends - lengths)
                yield pa.record_batch([batch["doc_ids"][i].values, start, pa.array(lengths), pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    index = small_side(spark.read.schema("shard long, chunk long, start long").parquet(f"{path}/index"))
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").join(index, ["shard", "chunk"])
    return chunks.select("doc_ids", "lengths", "planes", "start").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
