"""Token-id files for training: one long id array with compact document borders.

A store is a folder of Parquet files, so that Spark's writers commit it on any
file system and lost tasks leave nothing behind. Its rows are blocks of whole
documents in ascending order of doc_id:

- ``shard``, ``block``: the block's place in the whole array;
- ``doc_ids``: the documents of the block (a null id sorts first);
- ``ids``: all their token ids, end ids included, little-endian, ``id_bytes`` wide;
- ``count``, ``low_bits``, ``low``, ``high``, ``samples``: where each document ends
  in ``ids``, as an Elias-Fano code (see ``elias_fano``);
- ``n_tokens``, ``shard_start``: the block's length and its start in its shard.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.elias_fano import EliasFano
from arrears.llm.encoding import read_definition, worker_tokenizer

BLOCK_TOKENS = 1 << 20
LONGEST_KEPT = 64
WORDS_AT_ONCE = 1_000
# Latin letters, and ASCII punctuation after them, which has tokens of its own. Without U+0130, which is two characters in lower case.
LATIN_WORD = re.compile(r"[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u1e00-\u1eff]+([!-/:-@\[-`{-~]*)")
BLOCK_SCHEMA = ("shard int, block int, doc_ids array<bigint>, id_bytes int, ids binary, count int, low_bits int, "
                "low binary, high binary, samples binary, n_tokens long, shard_start long")
_BLOCK_TYPES = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("id_bytes", pa.int32()),
    ("ids", pa.binary()), ("count", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ("samples", pa.binary()), ("n_tokens", pa.int64()), ("shard_start", pa.int64())])


@lru_cache(maxsize=2)
def word_ends(definition: str) -> np.ndarray | None:
    """Whether each id ends a word, for tokenizers whose vocabulary marks that; else None."""
    tokenizer = worker_tokenizer(definition)[0]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    ends = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    ends[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
    return ends


def text_encoder(definition: str, words_apart: bool, id_type: np.dtype):
    """A function from a text's UTF-8 bytes to the bytes of its ids.

    With ``words_apart``, for tokenizers that lower-case and drop white space,
    each word is looked up in the worker's cache and only new words are encoded.
    """
    tokenizer, cache, special = worker_tokenizer(definition)
    ends_word = word_ends(definition) if words_apart else None

    def encode(text: bytes) -> bytes:
        ids = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return np.array(ids, id_type).tobytes()

    def encode_letters(words: list[bytes]) -> list[bytes]:
        """Ids of words that are letters only, encoded as one text and parted where the tokenizer marks the end of a word."""
        if words and ends_word is not None:
            ids = np.array(tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, np.int64)
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * id_type.itemsize).tolist()
            if len(ends) == len(words):
                joined = ids.astype(id_type).tobytes()
                return [joined[a:b] for a, b in zip([0, *ends], ends)]
        return [encode(word) for word in words]

    def ids_of(words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of some words; letters that the cache lacks are encoded together, which is faster than one by one."""
        known = cache.find(words)
        pieces = {}
        for word in words - known.keys():
            match = LATIN_WORD.fullmatch(word.decode())
            letters = len(word) - len(match[1]) if match else 0
            pieces[word] = word[:letters], word[letters:]
        parts = {b"": b""} | cache.find({part for pair in pieces.values() for part in pair})
        new = list({letters for letters, _ in pieces.values()} - parts.keys())
        parts.update(zip(new, encode_letters(new)))
        parts.update((rest, encode(rest)) for rest in {rest for _, rest in pieces.values()} - parts.keys())
        found = {word: parts[letters] + parts[rest] for word, (letters, rest) in pieces.items()}
        found.update((rest, parts[rest]) for _, rest in pieces.values())
        cache.add({word: ids for word, ids in found.items() if len(word) <= LONGEST_KEPT})
        return known | found

    def encode_by_word(text: bytes) -> bytes:
        lowered = text.lower()
        if special and special.search(lowered.decode()):
            return encode(text)
        words = lowered.split()
        found = list(map(cache.young.get, words))
        if None in found:
            lacking = [i for i, ids in enumerate(found) if ids is None]
            for start in range(0, len(lacking), WORDS_AT_ONCE):
                places = lacking[start:start + WORDS_AT_ONCE]
                ids = ids_of({words[i] for i in places})
                for i in places:
                    found[i] = ids[words[i]]
        return b"".join(found)

    return encode_by_word if words_apart else encode


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, words_apart: bool = False,
                      doc_id: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, end it with ``end_id`` and write the store to the new folder ``path``.

    A null or empty text is its end id alone. Rows with the same doc_id all
    stay, next to each other and ordered by text. A text longer than a block
    gets a longer block. Columns other than the two named are ignored.
    """
    definition = read_definition(tokenizer_file)
    largest = max(worker_tokenizer(definition)[0].get_vocab_size(with_added_tokens=True) - 1, end_id)
    id_type = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = text_encoder(shared.value, words_apart, id_type), np.array([end_id], id_type).tobytes()
        shard = TaskContext.get().partitionId()
        block = start = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def finished() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // id_type.itemsize for x in ids])
            code = EliasFano.encode(ends)
            row = (shard, block, doc_ids, id_type.itemsize, b"".join(ids), code.count, code.low_bits, code.low,
                   code.high, code.samples, int(ends[-1]), start)
            return pa.RecordBatch.from_arrays([pa.array([x], t.type) for x, t in zip(row, _BLOCK_TYPES)],
                                              schema=_BLOCK_TYPES)

        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
            for number, value in zip(batch.column(0).to_pylist(), texts):
                doc_ids.append(number)
                ids.append(to_ids(value.as_py()) + end)
                size += len(ids[-1]) // id_type.itemsize
                if size >= block_tokens:
                    yield finished()
                    block, start, doc_ids, ids, size = block + 1, start + size, [], [], 0
        if ids:
            yield finished()

    # A fixed number of ranges, since encoding is slow for its bytes and small shuffles would be merged.
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document, from the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian
    32-bit integers. An empty store has no rows.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                code = EliasFano(*(row[k] for k in ("count", "low_bits", "low", "high", "samples")))
                ends = code.to_array()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["shard"], np.int32)),
                     pa.array(starts + row["shard_start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "shard", "in_shard", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(spans, "doc_id long, shard int, in_shard long, n_tokens long, ids_crc32 long")
    # One row per shard, so the table is as small as the number of files.
    shards = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, total = [], 0
    for shard in sorted(shards):
        starts.append((shard, total))
        total += shards[shard]
    offsets = spark.createDataFrame(starts, "shard int, shard_start long")
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("in_shard") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
