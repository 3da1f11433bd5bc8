"""Packing documents into training sequences along a space-filling curve.

Each document's words are hashed to a vector, projected to few dimensions and
given a key on a Hilbert curve through them, so documents with like words lie
near each other along the curve. The documents are range-sorted by that key
and cut, in this order, into sequences of full length: neighbours share a
sequence, and no token is padding except where a partition ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.words import RecentResults, binary_array, mix, small_batches, utf8_buffer
from fundlens.session import new_run_folder
from fundlens.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DIMENSIONS = 4
BITS = 12
# Text that a task encodes at a time.
BATCH_BYTES = 4 << 20
# A chunk that begins and ends as at a cut between two chunks, so others may stand on both sides.
INNER_CHUNK = re.compile(rb"[\x20\x09-\x0D].*(?:[\x21-\x7E]|[\xC3-\xDF][\x80-\xBF])", re.DOTALL)
# Punctuation that a byte-level tokenizer never joins to a letter before it.
MARKS = b".,;:!?*%$#&)\""


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (one row each, ``bits`` bits a coordinate).

    Gray-code form: going from the highest bit down, each coordinate's bit either inverts or exchanges the lower bits
    of the first coordinate; the bits are then interleaved and turned from Gray code into a number.
    """
    x = [c.astype(np.int64) for c in np.asarray(points).T]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
    gray = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            gray = (gray << 1) | ((c >> level) & 1)
    shift = 1
    while shift < n * bits:
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_keys(chunks: pa.DictionaryArray, first: np.ndarray, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """The Hilbert key of each text's hashed and projected vector of words. Texts without any lie at the centre."""
    distinct = np.array([c.strip().lower() for c in chunks.dictionary.to_numpy(zero_copy_only=False)], dtype=object)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    counts = np.maximum(np.diff(first), 1)
    points = np.empty((len(first) - 1, dimensions), dtype=np.int64)
    for k in range(dimensions):
        weights = (mix(hashes, k) >> np.uint64(11)).astype(float) / 2.0**52 - 1  # even in -1 to 1
        sums = np.concatenate(([0.0], np.cumsum(weights[chunks.indices.to_numpy()])))
        mean = (sums[first[1:]] - sums[first[:-1]]) / counts
        points[:, k] = np.clip((mean + 1) * 2.0**(bits - 1), 0, 2**bits - 1)
    return hilbert_keys(points, bits)


def token_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pieces of the texts that a byte-level tokenizer encodes alike alone and in place, as a dictionary array.

    Such a tokenizer never joins a solid character and white space after it, so texts are cut there. To be sure that
    the character before isn't Unicode white space, cuts follow ASCII and two-byte characters from U+00C0 on only.
    """
    data, offsets = utf8_buffer(texts)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    plain = (data > 0x20) & (data < 0x7F)
    plain[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = space[1:] & plain[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return binary_array(data, starts).dictionary_encode(), np.searchsorted(starts, offsets)


class ChunkEncoder:
    """Encodes chunks of texts (see ``token_chunks``) with a byte-level tokenizer and keeps recent results.

    The tokenizer's cost for a call exceeds that for a short chunk, so chunks are joined and encoded as one text. As no
    token spans two of them, the numbers of bytes that the tokens stand for tell where each chunk's tokens end.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.recent = Tokenizer.from_str(tokenizer_json), RecentResults()
        special = self.tokenizer.get_added_tokens_decoder()
        # Tokens have a character for each byte, apart from special ones.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {i: len(token.content.encode()) for i, token in special.items()}
        self.sizes = np.zeros(max(sizes, default=0) + 1, dtype=np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        self.marks = bytes(set(MARKS) - set("".join(token.content for token in special.values()).encode()))

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_new(self, chunks: list[bytes]) -> list[bytes]:
        inner = [c for c in chunks if INNER_CHUNK.fullmatch(c)]
        out = {}
        for at in range(0, len(inner), 10_000):  # the tokenizer's results take much more memory than the ids
            part = inner[at:at + 10_000]
            ids, = self._encode([b"".join(part)])
            ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
            edges = np.cumsum([len(c) for c in part])
            if ends[-1] == edges[-1]:  # else the tokenizer changes texts first, and its tokens stand for other bytes
                cuts = [0, *(4 * (np.searchsorted(ends, edges) + 1)).tolist()]
                out.update((c, ids[a:b]) for c, a, b in zip(part, cuts, cuts[1:]))
        alone = [c for c in chunks if c not in out]
        for at in range(0, len(alone), 10_000):
            out.update(zip(alone[at:at + 10_000], self._encode(alone[at:at + 10_000])))
        return [out[c] for c in chunks]

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """The token ids of each chunk, as 32-bit numbers. Marks that end a word are encoded apart from it."""
        words = [c.rstrip(self.marks) for c in chunks]
        cut = []
        for i in [i for i, (w, c) in enumerate(zip(words, chunks)) if len(w) < len(c)]:
            if words[i][-1:].isalpha():
                cut.append(i)
            else:
                words[i] = chunks[i]
        found = self.recent.find(words + [chunks[i][len(words[i]):] for i in cut], self._encode_new)
        for i, marks in zip(cut, found[len(words):]):
            found[i] += marks
        return found[:len(words)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The tokenizer and its recent results, which a Python worker keeps for its next tasks."""
    return ChunkEncoder(tokenizer_json)


def encode_chunks(encoder: ChunkEncoder, chunks: pa.DictionaryArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the offsets of each text's ids."""
    own = encoder.encode(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
    sizes, flat = np.array([len(x) // 4 for x in own], dtype=np.int64), np.frombuffer(b"".join(own), dtype="<u4")
    index = chunks.indices.to_numpy()
    lengths = sizes[index]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    heads = (np.cumsum(sizes) - sizes)[index]
    return flat[np.repeat(heads - ends[:-1], lengths) + np.arange(ends[-1])], ends[first]


def tokenize(docs: DataFrame, tokenizer_json: str, number: str, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, curve_key, ids``: each document's token ids, ``end_token`` last, as numbers of numpy type ``number``."""
    width = np.dtype(number).itemsize
    schema = pa.schema([("doc_id", pa.int64()), ("curve_key", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            chunks, first = token_chunks(batch.column("text"))
            ids, ends = encode_chunks(_encoder(tokenizer_json), chunks, first)
            ids = np.insert(ids, ends[1:], end_token).astype(number)
            own = binary_array(ids.view(np.uint8), width * (ends + np.arange(len(ends)))[:-1]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(curve_keys(chunks, first)), own], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, curve_key long, ids binary")


def cut_sequences(ordered: DataFrame, number: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each partition's documents ``doc_id, ids``, in their order, into sequences of ``length`` tokens.

    ``ids`` come as numbers of type ``number`` and leave as little-endian 32-bit numbers. The rest at a partition's end becomes sequences whose lengths are powers of two, which need no padding.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        open_pieces, used = [], 0  # of the sequence being filled
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.frombuffer(ids, number).astype("<u4").tobytes()
                start, total = 0, len(ids) // 4
                while start < total:
                    n = min(total - start, length - used)
                    open_pieces.append((doc_id, start, n, ids[4 * start:4 * (start + n)], total, sequence, used))
                    start, used = start + n, used + n
                    if used == length:
                        rows += open_pieces
                        open_pieces, used, sequence = [], 0, sequence + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if used:
            yield from last_sequences(open_pieces, used, sequence)

    def last_sequences(pieces, used, sequence):
        """Cut again, at the sums of the powers of two that make up ``used``."""
        sizes = [1 << k for k in reversed(range(used.bit_length())) if used >> k & 1]
        edges = np.concatenate(([0], np.cumsum(sizes))).tolist()
        rows = []
        for doc_id, start, n, ids, total, _, at in pieces:
            for k, (low, high) in enumerate(zip(edges, edges[1:])):
                a, b = max(at, low), min(at + n, high)
                if a < b:
                    rows.append((doc_id, start + a - at, b - a, ids[4 * (a - at):4 * (b - at)], total, sequence + k, a - low))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ordered.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens along the curve; one row per piece of a document.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text`` (null counts as empty); other columns are ignored. Returns
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there. An empty text is the end token alone. Texts with
    equal keys are ordered by ``doc_id``, which also spreads many copies of one text over partitions.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()  # sent along, so executors need no copy of the file
    number = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 2**16 else "<u4"
    folder = new_run_folder(spark, "token-ids")
    tokenize(docs, tokenizer_json, number).write.parquet(folder)
    ordered = (spark.read.schema("doc_id long, curve_key long, ids binary").parquet(folder)
               .repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id"))
    return cut_sequences(ordered, number, length)


def packed_documents_job(spark, root, tokenizer_file: str | None = None):
    """The pieces of all documents with a checksum of their token ids in place of the ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
