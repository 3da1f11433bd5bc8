"""SentencePiece encoding and decoding with a batched Viterbi search.

The segmentation is the one whose pieces have the highest total score, as in
SentencePiece's unigram models; piece tables of other models are searched the
same way with their own scores. Pieces never reach from a word into the blank
before the next one, so each distinct word of a batch is encoded once. Words
of equal length advance together: for each end position, all their substrings
are looked up at once among the sorted hashes of the pieces. Long words, as in
scripts without blanks, are first cut between characters that no piece has side
by side. Results are those of this search, whatever way the model was trained.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fundlens.llm.words import RecentResults, binary_array, mix, small_batches, utf8_buffer
from fundlens.tables import read_table

BLANK = "▁"
# Longer words, in characters, are cut before the search where that can't change the result.
LONG_WORD = 32
# Text that a task encodes at a time.
BATCH_BYTES = 4 << 20
# Ids that a task decodes at a time; each takes some 50 bytes while it is worked on.
BATCH_IDS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _spans_hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of the prefixes of each row; ``h[:, j] - h[:, i] * BASE ** (j - i)`` is that of the characters i to j."""
    h = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    for j in range(codes.shape[1]):
        h[:, j + 1] = h[:, j] * _BASE + mix(codes[:, j])
    return h


def _neighbours(text: str) -> np.ndarray:
    """Each pair of characters side by side, as a number."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return codes[:-1] << 32 | codes[1:]


class PieceTable:
    """The pieces of a SentencePiece model as sorted hash arrays."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        own = [i for i in range(len(sp)) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        texts = [sp.id_to_piece(i) for i in own]
        keys = np.array([_spans_hash(np.array([[ord(c) for c in t]], dtype=np.uint64))[0, -1] for t in texts])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(own)[order]
        self.scores = np.array([sp.get_score(i) for i in own])[order]
        self.longest = max(map(len, texts))
        self.neighbours = np.unique(np.concatenate([_neighbours(t) for t in texts]))
        self.recent = RecentResults()
        self.unknown_score = self.scores.min() - 10
        self.unknown = sp.unk_id()
        byte = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = byte if sp.is_byte(byte[0]) else None
        values = {i: bytes([b]) for b, i in enumerate(self.bytes or [])}
        plain = [values.get(i) or sp.id_to_piece(i).replace(BLANK, " ").encode() for i in range(len(sp))]
        self.plain, self.lengths = pa.array(plain, pa.large_binary()), np.array([len(x) for x in plain])

    def _parts(self, word: str) -> list[str]:
        """A long word cut where no piece can span; whole without byte pieces, as unknown characters then join."""
        if len(word) <= LONG_WORD or not self.bytes:
            return [word]
        cuts = [0, *(np.flatnonzero(~np.isin(_neighbours(word), self.neighbours)) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def segment(self, words: list[str]) -> list[list[int]]:
        """The best pieces of each word. Characters in no piece become bytes, or the unknown id without byte pieces."""
        parts = [self._parts(w) for w in words]
        found = iter(self._segment([p for own in parts for p in own]))
        return [next(found) if len(own) == 1 else [i for _ in own for i in next(found)] for own in parts]

    def _segment(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for length in np.unique(sizes[sizes > 0]).tolist():
            same = np.flatnonzero(sizes == length)
            rows = max(1, 200_000 // length)
            for at in range(0, len(same), rows):
                chosen = same[at:at + rows]
                text = "".join([words[i] for i in chosen])
                codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)
                for i, pieces in zip(chosen, self._paths(codes, text, length)):
                    out[i] = pieces
        return out

    def _paths(self, codes: np.ndarray, text: str, length: int) -> Iterator[list[int]]:
        h = _spans_hash(codes)
        powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)), dtype=np.uint64)
        best = np.zeros((len(codes), length + 1))
        back = np.zeros((len(codes), length + 1), dtype=np.int32)  # length of the last piece
        last = np.full((len(codes), length + 1), -1, dtype=np.int32)  # its id, -1 for a character in no piece
        for j in range(1, length + 1):
            top = np.full(len(codes), -np.inf)
            for size in range(min(self.longest, j), 0, -1):  # of equal scores the longest last piece stays
                keys = h[:, j] - h[:, j - size] * powers[size]
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                hit = self.keys[at] == keys
                score = np.where(hit, self.scores[at], self.unknown_score if size == 1 else -np.inf) + best[:, j - size]
                better = score > top
                top = np.where(better, score, top)
                back[better, j] = size
                last[better, j] = np.where(hit, self.ids[at], -1)[better]
            best[:, j] = top
        back, last = back.tolist(), last.tolist()
        for row in range(len(codes)):
            pieces, j = [], length
            while j:
                size, piece = back[row][j], last[row][j]
                if piece >= 0:
                    pieces.append(piece)
                elif self.bytes:
                    pieces += [self.bytes[b] for b in reversed(text[row * length + j - 1].encode())]
                elif not pieces or pieces[-1] != self.unknown:
                    pieces.append(self.unknown)
                j -= size
            yield pieces[::-1]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each sequence of ids; null ids count as none, and bytes that make no character become U+FFFD."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        lengths = self.lengths[ids.flatten().to_numpy()]
        at = np.concatenate(([0], np.cumsum(lengths)))[ends]
        data = np.frombuffer(self.plain.take(ids.flatten()).buffers()[2] or b"", dtype=np.uint8)[:at[-1]]
        led = np.flatnonzero(at[:-1] < at[1:])
        led = led[data[at[led]] == 0x20]  # the blank that encoding puts before a text
        gone = np.zeros(len(ids), dtype=np.int64)
        gone[led] = 1
        texts = binary_array(np.delete(data, at[led]), (at - np.concatenate(([0], np.cumsum(gone))))[:-1])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())


def blank_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each text cut before its blanks, as a dictionary array, and per text the index of its first word (plus the total)."""
    data, offsets = utf8_buffer(texts)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    before = np.concatenate(([0], np.cumsum(begins, dtype=np.int64)))
    return binary_array(data, np.flatnonzero(begins)).dictionary_encode(), before[offsets]


def encode_texts(table: PieceTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and the offsets of each text's ids. A blank is put before each text, as the model does."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
    led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    words, first = blank_words(led)
    segment = lambda new: [array("I", x).tobytes() for x in table.segment([w.decode().replace(" ", BLANK) for w in new])]
    own = table.recent.find(words.dictionary.to_pylist(), segment)
    sizes, flat = np.array([len(x) // 4 for x in own], dtype=np.int64), np.frombuffer(b"".join(own), dtype="<u4")
    index = words.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes[index])))
    return flat[np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], sizes[index]) + np.arange(ends[-1])], ends[first]


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    """The pieces of a model, which a Python worker keeps for its next tasks."""
    return PieceTable(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids``: each text's piece ids, as an array. Null and empty texts have none; other columns are ignored."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            ids, ends = encode_texts(table, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text``: rows of ``doc_id, ids`` with the texts decoded from their ids; null ids count as none."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in small_batches(batches, "ids", BATCH_IDS):
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, table.decode(ids)], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents_job(spark, root, model_file: str | None = None):
    """Each document's piece ids and the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_documents(encode_documents(read_table(spark, root, "documents"), model_file), model_file)
