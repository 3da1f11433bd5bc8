"""The batched search against SentencePiece's own, and exact round trips."""

import os
import struct

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fundlens.llm import pieces
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def parts(data):
    """The fields of a protocol buffer message: number, value bytes or None, and the field as it stands."""
    at = 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        start, key, value = at, number(), None
        if key & 7 == 2:
            size = number()
            value, at = data[at:at + size], at + size
        else:
            at = {1: at + 8, 5: at + 4}.get(key & 7, at)
            if key & 7 == 0:
                number()
        yield key >> 3, value, data[start:at]


def unigram_model():
    """The model file with its kind (field 3 of the trainer's settings, field 2) set to unigram, so the library searches by score.

    Scores (field 2 of each piece, field 1) become small whole numbers, of which the library's 32-bit sums are exact.
    """
    out, place = b"", 0
    with open(MODEL, "rb") as f:
        for field, value, own in parts(f.read()):
            if field == 1:
                place += 1
                value = b"".join(x for k, _, x in parts(value) if k != 2) + b"\x15" + struct.pack("<f", -(place % 97) - 1)
                own = b"\x0a" + bytes([len(value)]) + value
            if field == 2:
                value = b"".join(x for k, _, x in parts(value) if k != 3) + b"\x18\x01"
                size = len(value)
                own = b"\x12" + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value
            out += own
    return out


def test_ids_equal_those_of_the_library(spark, tmp_path):
    model = tmp_path / "unigram.model"
    model.write_bytes(unigram_model())
    library = SentencePieceProcessor(model_file=str(model))
    odd = ["", " ", "  a  b ", "a\nb\t c", "▁x ▁", "é汉😀 ①x", "\x00", "x" * 3000, "word " * 2000, None, "ﬁ İ ß"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, ids int")
    for table in (docs, spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), spark.read.parquet(f"{data_dir('odd')}/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        encoded = pieces.encode_documents(table, str(model))
        got = {r.doc_id: r.ids for r in encoded.collect()}
        for i, text in texts.items():
            assert got[i] == library.encode(text), text[:100]
        back = {r.doc_id: r.text for r in pieces.decode_documents(encoded, str(model)).collect()}
        assert back == {i: t.replace("▁", " ") for i, t in texts.items()}
    assert pieces.encode_documents(docs.limit(0), MODEL).collect() == []


def test_every_document_is_encoded_and_decoded(spark):
    root = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    rows = pieces.encoded_documents_job(spark, root).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t.replace("▁", " ") for i, t in texts.items()}
    assert all(library.decode(r.ids) == r.text for r in rows)


def test_long_words_are_cut_without_changing_the_result():
    # Made-up text without blanks, in scripts whose characters are seldom side by side in a piece.
    table = pieces.PieceTable(open(MODEL, "rb").read())
    word = "".join(chr(0x4E00 + i * 37 % 3000) + "基金净值"[i % 4] + "abcthe ing"[i % 9] for i in range(300)).replace(" ", "")
    assert len(table._parts(word)) > 100
    assert table.segment([word, "the"]) == table._segment([word, "the"])
    assert len(table.segment([word * 120])[0]) > 10_000  # some 100,000 characters


def test_decoding_of_any_ids():
    table = pieces.PieceTable(open(MODEL, "rb").read())
    a, half = table.segment(["▁a"])[0], table.bytes[0xC3]
    ids = pa.array([None, a, [], a + [half], [half, table.bytes[0xA9]] + a], pa.list_(pa.int32()))
    assert table.decode(ids).to_pylist() == ["", "a", "", "a\ufffd", "é a"]
    assert table.decode(ids[1:2]).to_pylist() == ["a"]


def test_decoding_works_on_part_of_a_large_batch_at_a_time():
    """A task's memory grows with the ids that it decodes together."""
    class Rows:
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    ids = pa.ListArray.from_arrays(pa.array(range(0, 2_000_001, 100_000), pa.int32()), pa.array([1000] * 2_000_000, pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), ids], names=["doc_id", "ids"])
    decoded = list(pieces.decode_documents(Rows(), MODEL)(iter([batch])))
    assert max(len(b.column("ids").flatten()) for b in decoded) <= 1_000_000
    assert [i for b in decoded for i in b.column("doc_id").to_pylist()] == list(range(20))
