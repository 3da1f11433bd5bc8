"""Language identification with character language models.

One interpolated Kneser-Ney model of five-character windows is learned per
language. Letters are lower-cased and hashed to twelve bits, so that a window
fits one 64-bit number; other characters count as one gap. Each model keeps
its windows as sorted arrays of these numbers. A text gets the language whose
model has the lowest cross-entropy per character, and is rejected when that is
higher than nearly all labelled texts of the language have it. Languages with
few labelled texts have a looser limit (see ``entropy_limit``).

Counting windows, calibrating and scoring run as Spark tasks. The driver sees
only the window counts of a training sample whose size is bounded by
``TRAIN_DOCS`` texts a language of about ``TRAIN_CHARS`` characters at most each;
of longer texts, passages from all over the text count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.words import small_batches, utf8_buffer
from fundlens.tables import read_table

ORDER = 5
BITS = 12
TRAIN_DOCS = 400
TRAIN_CHARS = 20_000
TRAIN_PASSAGES = 10
# Text that a task scores at a time: the windows take many times its memory.
BATCH_BYTES = 1 << 20
CALIBRATION_DOCS = 2_000
FALSE_REJECTIONS = 0.001
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point the number of its lower-cased letter, 1 to 4095, or 0 for anything but letters."""
    letters = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)]
    points = np.array(letters, dtype=np.int64)
    return np.where(points > 0, points % (2**BITS - 1) + 1, 0).astype(np.int64)


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``ORDER`` characters as numbers, and the offsets of each text's windows.

    A text starts with a gap of ``ORDER - 1`` and ends with one gap; a text without letters has no windows.
    """
    data, offsets = utf8_buffer(texts)
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))[offsets]
    codes = letter_codes()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")]
    owner = np.repeat(np.arange(len(texts)), np.diff(heads))
    solid = codes > 0
    after = np.zeros(len(codes), dtype=bool)  # a gap counts once, after the letter before it
    after[1:] = ~solid[1:] & solid[:-1] & (owner[1:] == owner[:-1])
    codes, owner = codes[solid | after], owner[solid | after]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    closed = np.zeros(len(texts), dtype=bool)
    closed[ends > np.concatenate(([0], ends[:-1]))] = codes[ends[ends > np.concatenate(([0], ends[:-1]))] - 1] == 0
    sizes = np.diff(np.concatenate(([0], ends)))
    room = np.where(sizes > 0, sizes + (ORDER - 1) + ~closed, 0)
    starts = np.cumsum(room) - room
    line = np.zeros(int(room.sum()), dtype=np.int64)
    line[np.arange(len(codes)) + (starts - (ends - sizes) + ORDER - 1)[owner]] = codes
    found = np.zeros(len(line), dtype=np.int64)
    for k in range(ORDER):
        found[ORDER - 1:] |= line[ORDER - 1 - k:len(line) - k] << (BITS * k)
    inside = np.ones(len(line), dtype=bool)
    first = starts[room > 0]
    inside[(first[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return found[inside], np.concatenate(([0], np.cumsum(np.maximum(room - (ORDER - 1), 0))))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """An interpolated Kneser-Ney model over windows given as numbers, shorter windows being their low bits."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams``: distinct windows of ``ORDER`` characters; ``counts``: how often each occurs."""
        self.levels = []
        for n in range(ORDER, 0, -1):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            histories, owner = np.unique(grams >> BITS, return_inverse=True)
            totals = np.bincount(owner, counts)
            self.levels.insert(0, (grams, (counts - discount) / totals[owner],
                                   histories, discount * np.bincount(owner) / totals))
            # A shorter window counts by how many different characters come before it.
            grams, counts = np.unique(grams & ((1 << BITS * (n - 1)) - 1), return_counts=True)

    def probability(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Of each window's last character after the others."""
        if n == 0:
            return np.full(len(grams), 2.0**-BITS)
        keys, seen, histories, weights = self.levels[n - 1]
        at, hit = _find(keys, grams)
        before, known = _find(histories, grams >> BITS)
        shorter = self.probability(grams & ((1 << BITS * (n - 1)) - 1), n - 1)
        return np.where(hit, seen[at], 0) + np.where(known, weights[before], 1) * shorter


class LanguageModels:
    """The models of all languages, with their log-probabilities of every known window side by side."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.models = [KneserNey(*counts[x]) for x in self.languages]
        self.known = np.unique(np.concatenate([counts[x][0] for x in self.languages]))
        self.logs = [np.log2(m.probability(self.known)).astype(np.float32) for m in self.models]
        self.limits = np.full(len(self.languages), np.inf)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text (rows) under each model, and the texts' numbers of windows."""
        grams, ends = windows(texts)
        n = np.diff(ends)
        at, hit = _find(self.known, grams)
        new, back = np.unique(grams[~hit], return_inverse=True)
        out = np.empty((len(texts), len(self.languages)))
        for k, (model, logs) in enumerate(zip(self.models, self.logs)):
            bits = logs[at].astype(float)
            bits[~hit] = np.log2(model.probability(new))[back]
            sums = np.concatenate(([0.0], np.cumsum(bits)))
            out[:, k] = -(sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(n, 1)
        return out, n

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the best language's index (-1: no letters), a score from 0 to 1, its entropy, whether it is rejected."""
        entropies, n = self.entropies(texts)
        best = entropies.argmin(axis=1)
        least = entropies[np.arange(len(best)), best]
        # The likelihood share of the best language, over a few characters' worth of evidence.
        score = 1 / np.exp2(8 * (least[:, None] - entropies)).sum(axis=1)
        return np.where(n > 0, best, -1), np.where(n > 0, score, 0.0), least, (n == 0) | (least > self.limits[best])


def _samples(docs: DataFrame, learn: Column) -> DataFrame:
    """``lang, text, training``: labelled texts picked by a hash of ``doc_id``, so many a language at most."""
    ids = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    # Each of eight slots of a language gives its share; tasks keep only their own first rows before the shuffle.
    slots = Window.partitionBy("lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(8)))
    turn = F.row_number().over(slots.orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (ids.withColumn("turn", turn).where(F.col("turn") <= (TRAIN_DOCS + CALIBRATION_DOCS) // 8)
              .select("doc_id", (F.col("turn") % (1 + CALIBRATION_DOCS // TRAIN_DOCS) == 1).alias("training")))
    return docs.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")


def entropy_limit(own: np.ndarray, letters: np.ndarray) -> float:
    """The entropy above which a text is unlike a language, from that of labelled texts and the counts of its letters.

    A new text of the language lies above it with a chance of ``FALSE_REJECTIONS`` at most. That takes about 1 /
    ``FALSE_REJECTIONS`` labelled texts. Of fewer, n, the highest entropy counts, which a new text exceeds with a chance
    of up to 1 / (n + 1), but at least the cost of guessing from the letters' frequencies alone. Without any, it is the
    cost of a blind guess.
    """
    if not len(own):
        return float(BITS)
    rank = int(np.ceil((len(own) + 1) * (1 - FALSE_REJECTIONS)))
    if rank <= len(own):
        return float(np.sort(own)[rank - 1])
    share = letters[letters > 0] / letters.sum()
    return float(max(own.max(), -(share * np.log2(share)).sum()))


def learn_languages(docs: DataFrame, learn: Column | None = None) -> LanguageModels | None:
    """Learn one model per value of ``lang`` from the rows for which ``learn`` holds; None without such rows."""
    samples = _samples(docs, F.lit(True) if learn is None else learn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            names = batch.column("lang").to_numpy(zero_copy_only=False)
            for name in set(names):
                grams, n = np.unique(windows(batch.column("text").filter(pa.array(names == name)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    size = TRAIN_CHARS // TRAIN_PASSAGES
    passages = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(TRAIN_PASSAGES - 1)), lambda i: F.substring(
        "text", (1 + i * (F.length("text") - size) / (TRAIN_PASSAGES - 1)).cast("int"), F.lit(size))), "\n")
    found = (samples.where("training").select("lang", F.when(F.length("text") <= TRAIN_CHARS, F.col("text")).otherwise(passages).alias("text"))
             .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = found["lang"].to_numpy()
    counts = {x: (found["gram"].to_numpy()[names == x], found["n"].to_numpy()[names == x]) for x in set(names)}
    if not counts:
        return None
    models = LanguageModels(counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            best, _, entropy, _ = models.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(best), pa.array(entropy)], names=["best", "entropy"])

    measured = samples.where(~F.col("training")).select("text").mapInArrow(measure, "best long, entropy double").toArrow()
    for k, name in enumerate(models.languages):
        grams, n = counts[name]
        models.limits[k] = entropy_limit(measured["entropy"].to_numpy()[measured["best"].to_numpy() == k],
                                         np.bincount(grams & (2**BITS - 1), n))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id, lang_pred, score, entropy, rejected`` for every text.

    Only ``doc_id`` and ``text`` are read. A null text and one without letters get ``und``, score 0, and are rejected;
    so does every text when nothing could be learned. ``entropy`` is in bits per character. Of equally good languages
    the first in alphabetical order is taken. Whole texts are read, whatever their length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            best, score, entropy, rejected = models.judge(batch.column("text"))
            names = np.array([*models.languages, UNKNOWN], dtype=object)[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array(entropy, mask=best < 0), pa.array(rejected)],
                names=["doc_id", "lang_pred", "score", "entropy", "rejected"])

    if models is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("entropy"), F.lit(True).alias("rejected"))
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, entropy double, rejected boolean")


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text isn't rejected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            yield batch.filter(pa.array(~models.judge(batch.column("text"))[3]))

    return docs.where(F.lit(False)) if models is None else docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """One in five documents, chosen by the checksum of ``doc_id``, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages_job(spark, root):
    """Every document's predicted language, learned without the held-out fifth."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, learn_languages(docs, ~held_out())).withColumn("held_out", held_out())
