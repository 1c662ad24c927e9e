"""Scores turned into probabilities by isotonic regression over counted bins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


class Isotonic:
    """A rising step function from score to probability."""

    def __init__(self, scores: np.ndarray, positives: np.ndarray, totals: np.ndarray):
        # Two imagined rows, one of each class, keep small bins away from 0 and 1.
        blocks: list[list[float]] = []
        rate = positives.sum() / max(totals.sum(), 1)
        for score, good, all_ in zip(scores, positives, totals):
            blocks.append([score, good, all_])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                _, good, all_ = blocks.pop()
                blocks[-1][1] += good
                blocks[-1][2] += all_
        self.starts = np.array([b[0] for b in blocks])
        self.values = np.array([(b[1] + rate) / (b[2] + 1) for b in blocks])

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(len(scores))
        return self.values[np.maximum(np.searchsorted(self.starts, scores, side="right") - 1, 0)]


def calibrated(scored: DataFrame, score: str, label: str, low: float, high: float) -> Isotonic:
    """Fit over all rows of ``scored``; only the counts of at most BINS score bins reach the driver."""
    step = (high - low) / BINS
    bin_ = F.floor((F.least(F.greatest(F.col(score), F.lit(low)), F.lit(high)) - low) / step)
    rows = scored.groupBy(bin_.alias("bin")).agg(F.sum(F.col(label).cast("double")), F.count(F.lit(1))).orderBy("bin").collect()
    bins, positives, totals = (np.array(x, float) for x in zip(*rows)) if rows else (np.zeros(0),) * 3
    return Isotonic(low + bins * step, positives, totals)
