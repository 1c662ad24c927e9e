"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows; each filter keeps its
largest response, and a softmax layer turns these into language probabilities.  A
filter is a table with one weight for each place and byte, so it is applied by
lookups.  A text's windows vote with their log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.arrays import spread
from tremorlens.llm.frames import values, with_computed
from tremorlens.llm.words import blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
# Learned from at most so many documents of each language, this many windows of each.
# Up to 1,000, Spark trims each partition to that many rows of a language before it shuffles them.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_WINDOWS = 3
UNKNOWN = "und"


def windows(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows of all pieces (the last of each filled with zeros), and how many each piece has."""
    data = [p.encode() for p in parts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    counts = -(-sizes // WINDOW)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[spread((np.cumsum(counts) - counts) * WINDOW, sizes)] = np.frombuffer(b"".join(data), np.uint8)
    return out.reshape(-1, WINDOW), counts


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    output: np.ndarray  # (filters of all widths + 1, languages)

    def responses(self, x: np.ndarray, places: bool = False):
        """Each filter's largest response in each window, and where it was if asked for."""
        best, where = [], []
        for tables in self.filters:
            span = WINDOW - len(tables) + 1
            total = tables[0][x[:, :span]]
            for k in range(1, len(tables)):
                total += tables[k][x[:, k : k + span]]
            best.append(total.max(1))
            if places:
                where.append(total.argmax(1))
        pooled = np.hstack([*best, np.ones((len(x), 1), np.float32)])
        return (pooled, where) if places else pooled

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.output
        z = z - z.max(1, keepdims=True)
        return z - np.log(np.exp(z).sum(1, keepdims=True))


def train(x: np.ndarray, y: np.ndarray, languages: list[str], steps: int = 700, batch: int = 128) -> LanguageModel:
    """Fit the network to windows ``x`` with language numbers ``y`` by Adagrad."""
    draw = np.random.default_rng(3)
    model = LanguageModel(languages, [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], draw.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages))).astype(np.float32))
    seen = [np.full(f.shape, 1e-2, np.float32) for f in [*model.filters, model.output]]

    def step(weights: np.ndarray, past: np.ndarray, slope: np.ndarray) -> None:
        past += slope**2
        weights -= 0.05 * slope / np.sqrt(past)

    share = 1 / np.maximum(np.bincount(y, minlength=len(languages)), 1)[y]
    share /= share.sum()
    for _ in range(steps):
        pick = draw.choice(len(x), batch, p=share)
        pooled, where = model.responses(x[pick], places=True)
        error = np.exp(model.log_probabilities(pooled))
        error[np.arange(batch), y[pick]] -= 1
        error /= batch
        back = error @ model.output.T
        step(model.output, seen[-1], pooled.T @ error)
        for i, (tables, places) in enumerate(zip(model.filters, where)):
            slope = np.zeros_like(tables)
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(tables)):
                np.add.at(slope[k], (x[pick][np.arange(batch)[:, None], places + k], np.arange(FILTERS)), part)
            step(tables, seen[i], slope)
    return model


def fit_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from the documents whose language and text are known.

    A bounded sample of windows is drawn by key hash for each language, so no
    language is left out.
    """

    def drawn(batch: pa.RecordBatch) -> list:
        out = []
        for value in values(batch, text):
            data = (value or "").encode()
            last = max(len(data) - WINDOW, 0)
            out.append(b"".join(data[at : at + WINDOW].ljust(WINDOW, b"\0") for at in (i * last // SAMPLE_WINDOWS for i in range(SAMPLE_WINDOWS))))
        return [pa.array(out, pa.binary())]

    order = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)).alias("order")
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(text, order, F.col(language).alias("y"))
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    if sizes:
        # About twice the sample goes on from common languages, however many documents they have.
        size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("y")]
        known = known.where(F.pmod("order", F.lit(1 << 31)) / float(1 << 31) * size <= 2 * SAMPLE_DOCUMENTS)
    cut = with_computed(known, "sample binary", drawn).select("y", "sample", "order")
    rank = F.row_number().over(Window.partitionBy("y").orderBy("order", "sample"))
    rows = cut.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).select("y", "sample").collect()
    languages = sorted({r["y"] for r in rows})
    if not languages:
        return LanguageModel([], [], np.zeros((1, 0)))
    x = np.frombuffer(b"".join(bytes(r["sample"]) for r in rows), np.uint8).reshape(-1, WINDOW)
    return train(x, np.repeat([languages.index(r["y"]) for r in rows], SAMPLE_WINDOWS), languages)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.
    """

    def predict(batch: pa.RecordBatch) -> list:
        votes = np.zeros((batch.num_rows, max(len(model.languages), 1)))
        counts = np.zeros(batch.num_rows)
        letters = np.zeros(batch.num_rows, bool)
        for rows, parts in blocks(values(batch, text)):
            for row, part in zip(rows, parts):
                letters[row] |= any(c.isalpha() for c in part)
            if model.languages:
                x, each = windows(parts)
                owner = np.repeat(rows, each)
                for at in range(0, len(x), 512):
                    np.add.at(votes, owner[at : at + 512], model.log_probabilities(model.responses(x[at : at + 512])))
                np.add.at(counts, owner, 1)
        mean = np.exp(votes / np.maximum(counts, 1)[:, None])
        best = votes.argmax(1)
        known = letters & (len(model.languages) > 0)
        score = np.where(known, mean[np.arange(len(best)), best] / mean.sum(1), 0.0)
        return [pa.array([model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string()), score]

    return with_computed(docs, "lang_pred string, score double", predict)
