"""Toxic documents found by how well two dictionaries compress their words.

One zstandard dictionary holds words typical of toxic documents, the other words of
ordinary ones.  A window (a word and its spaces) that the toxic dictionary makes
shorter speaks for toxicity.  Parts of words match too, so new compounds are found.
Lengths are compared window by window, and the three strongest windows of a document,
calibrated on labelled documents, give its score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.bpe import Recent
from tremorlens.llm.calibration import Isotonic, calibrated
from tremorlens.llm.frames import values, with_computed
from tremorlens.llm.words import blocks, split

# Labelled documents learned from at most, those with the smallest key hashes.
SAMPLE_DOCUMENTS = 20_000
# Common ordinary words tried against the first pair of dictionaries, at most.
ORDINARY_WORDS = 20_000
# Content of a dictionary; the words that tell the most, or are the most common, are kept.
DICTIONARY_BYTES = 24_000
# Log-likelihood ratio from which a word is typical of toxic documents, not there by chance.
TYPICAL = 28.0
WHOLE = 4
# Follows every window and ends both dictionaries: zstandard finds no match in the last bytes of its input.
ANCHOR = b"0123456789@ABCDEFGHIJKLMNOPQRSTU#"


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary holds the words, the most important ones last."""
    content = (b" " + b" ".join(words) + b" ")[-DICTIONARY_BYTES:] + ANCHOR
    settings = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=17, chain_log=13, hash_log=13, search_log=4, target_length=64, write_content_size=False, write_dict_id=False, write_checksum=False)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)


def _window(word: bytes) -> bytes:
    return b" " + word + b" " + ANCHOR


@dataclass
class ToxicityModel:
    toxic: list[bytes]
    ordinary: list[bytes]
    calibration: Isotonic | None = None
    _made: tuple = field(default=(), repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_made": ()}

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Bytes by which the toxic dictionary makes each word's window shorter than the ordinary one does.

        A window that the toxic dictionary holds whole gets WHOLE more.
        """
        if not self._made:
            ordinary, toxic = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
            held = sorted(len(toxic(_window(w))) for w in self.toxic)
            self._made = ordinary, toxic, held[len(held) * 9 // 10], Recent()
        ordinary, toxic, whole, known = self._made

        def margin(word: bytes) -> int:
            window = _window(word)
            short = len(toxic(window))
            saved = len(ordinary(window)) - short
            return saved + WHOLE if saved > 1 and short <= whole else saved

        return np.array(known.each(words, margin), np.int64)

    def evidence(self, texts, rows: int) -> np.ndarray:
        """Sum of the three largest margins among each text's distinct words."""
        # Long texts come in several pieces, and a word can recur in each.
        strongest: list[dict[bytes, int]] = [{} for _ in range(rows)]
        if self.toxic:
            for owner, parts in blocks(texts):
                cut = split([p.lower() for p in parts], keep_spaces=False)
                words = cut.words.to_pylist()
                margins = self.margins(words)
                hits = np.flatnonzero((margins > 1)[cut.codes])
                piece = np.searchsorted(cut.offsets, hits, side="right") - 1
                for i, code in set(zip(piece.tolist(), cut.codes[hits].tolist())):
                    best = strongest[owner[i]]
                    best[words[code]] = int(margins[code])
                    if len(best) > 3:
                        del best[min(best, key=best.get)]
        return np.array([sum(best.values()) for best in strongest], float)


def _typical(all_toxic: int, all_ordinary: int) -> Column:
    """Log-likelihood ratio for a word being more frequent in toxic documents; 0 if it is not ten times as frequent."""
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    share = (toxic + ordinary) / (all_toxic + all_ordinary)
    gain = lambda n, every: F.when(n > 0, n * F.log(n / every / share)).otherwise(0.0)
    return F.when(toxic * all_ordinary > 10 * ordinary * all_toxic, 2 * (gain(toxic, all_toxic) + gain(ordinary, all_ordinary))).otherwise(0.0)


def _common_from(counts: DataFrame, most: int) -> int:
    """The smallest count that no more than ``most`` ordinary words reach."""
    held, least = 0, 1
    for r in counts.where("ordinary > 0").groupBy("ordinary").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("ordinary")).collect():
        held += r["words"]
        if held > most:
            return r["ordinary"] + 1
        least = r["ordinary"]
    return least


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn both dictionaries and the calibration from labelled documents (at most SAMPLE_DOCUMENTS).

    A word counts once for each different word before it, so copies of a
    document do not make its words typical.  Without toxic documents the model
    scores everything 0.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("y"))
    sample = known.orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS)
    rows = docs.select(key, text).join(F.broadcast(sample), key).select(F.col(text).alias("text"), "y")

    def contexts(batches):
        for batch in batches:
            label_of = batch.column("y").to_numpy()
            for owner, parts in blocks(values(batch, "text")):
                cut = split([p.lower() for p in parts], keep_spaces=False)
                row = np.repeat(np.array(owner), np.diff(cut.offsets))
                same = row[1:] == row[:-1]
                word, before, toxic = cut.codes[1:][same], cut.codes[:-1][same], label_of[row[1:][same]]
                pairs = np.unique(np.stack([word, before, toxic], 1), axis=0)
                yield pa.RecordBatch.from_arrays([cut.words.take(pa.array(pairs[:, 0])), cut.words.take(pa.array(pairs[:, 1])), pa.array(pairs[:, 2].astype(np.int32))], ["word", "before", "y"])

    pairs = rows.mapInArrow(contexts, "word binary, before binary, y int").select("word", F.xxhash64("before").alias("before"), "y").distinct()
    counts = pairs.groupBy("word").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("ordinary")).cache()
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    all_toxic, all_ordinary = (int(x or 0) for x in totals)
    if not all_toxic or not all_ordinary:
        return ToxicityModel([], [], Isotonic(*(np.zeros(0),) * 3))
    telling = counts.where((F.col("toxic") >= 3) & (F.length("word") >= 3)).withColumn("weight", _typical(all_toxic, all_ordinary)).where(F.col("weight") > TYPICAL)
    toxic = [word for _, word in sorted((r["weight"], bytes(r["word"])) for r in telling.collect())]
    often = counts.where(F.col("ordinary") >= _common_from(counts, ORDINARY_WORDS)).collect()
    common = [word for _, word in sorted((-r["ordinary"], bytes(r["word"])) for r in often)]
    counts.unpersist()
    common = [w for w in common if w not in set(toxic)]
    # Ordinary words that the first pair of dictionaries takes for toxic go where the ordinary one surely holds them.
    model = ToxicityModel(toxic, common[::-1][-4_000:])
    mistaken = [w for w, m in zip(common, model.margins(common)) if m > 1] if toxic else []
    model = ToxicityModel(toxic, [*common[:4_000][::-1], *mistaken[:1_500]])
    scored = with_computed(rows, "raw double", lambda b: [model.evidence(values(b, "text"), b.num_rows)])
    model.calibration = calibrated(scored, "raw", "y", 0, 40)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on); null text counts as empty."""

    def scores(batch: pa.RecordBatch) -> list:
        score = model.calibration(model.evidence(values(batch, text), batch.num_rows))
        return [score, (score >= 0.5).astype(np.int32)]

    return with_computed(docs, "score double, predicted int", scores)
