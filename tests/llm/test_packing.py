"""Packed sequences hold every document's tokens once, in order, as the tokenizer alone gives them."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from fundlens.llm import packing
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs, pieces, length):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = pieces.collect()
    parts, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        parts.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert parts.keys() == texts.keys()
    for i, own in parts.items():
        ids = [x for _, piece, _ in sorted(own) for x in piece]
        assert ids == tokenizer.encode(texts[i], add_special_tokens=False).ids + [packing.END_TOKEN], texts[i][:80]
        at = 0
        for start, piece, total in sorted(own):
            assert start == at and total == len(ids)
            at += len(piece)
    for own in sequences.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= length and at & (at - 1) == 0, "neither full nor a power of two"


def test_odd_texts(spark):
    texts = ["", None, " ", "\n\n a  b\t\tc \n", "a \n\nb 　 c \n d", "é É\u0085\n\nà  ñ ", "don't  I'm\r\n\r\nx",
             "汉字 汉字\n汉", "a<|endoftext|> b", "x" * 5000, "word " * 3000, " lead", "trail ", "\x1c a\x1d\n b", "😀 😀\n😀  1 234"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "doc_id long, text string, ids string").repartition(3)
    check(docs, packing.pack_documents(docs, TOKENIZER, length=64), 64)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    check(docs, packing.pack_documents(docs, TOKENIZER), packing.SEQUENCE_TOKENS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, TOKENIZER).collect() == []


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_chunks_are_encoded_once_and_together(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = packing.ChunkEncoder(f.read())
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    # Made-up words, with marks, letters beyond ASCII and a special token.
    text = "".join(f" word{k}x, Word{k}y! word{k}x é{k}é don't?' a<|endoftext|>b" for k in range(2000)) + " end \n"
    for _ in range(2):
        ids, ends = packing.encode_chunks(encoder, *packing.token_chunks(pa.array([text, None, text])))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected * 2 and ends.tolist() == [0, len(expected), len(expected), 2 * len(expected)]
    assert len(asked) < 10 and b"".join(asked).count(b" word7x") == 1


def test_tokenizer_that_changes_texts():
    """Composed characters have fewer bytes, so the tokens' bytes don't tell where a chunk ends."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.normalizer = NFC()
    text = "Cafés and résumés, again cafés. Then more"
    ids, _ = packing.encode_chunks(packing.ChunkEncoder(tokenizer.to_str()), *packing.token_chunks(pa.array([text])))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
