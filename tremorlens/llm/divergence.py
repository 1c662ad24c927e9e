"""How far the sources of a language differ in the words they use.

Every source of a language gives every common term a share of its words.  Two sources
differ in a term by the squared difference of their shares over the sum.  A source's
share of a term follows from the term's count there (its level), so what matters for two
sources is only how many terms have which pair of levels.  Terms are therefore turned
into indicator columns, one for each (source, level).  The columns multiplied by their
transpose give these numbers for all sources at once, and each pair of levels is priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.arrays import key_runs
from tremorlens.llm.frames import stored, values

SHARE_UNIT = 1_000_000_000
# Terms and sources of one block of the indicator matrix, and columns multiplied at once.
BLOCK_TERMS = 256
BLOCK_SOURCES = 64
BLOCK_COLUMNS = 2_048

# Distinct (source, term) counts that a task holds before it passes them on.
HELD_COUNTS = 200_000
SECTION = 1 << 20
# Bytes that are part of terms: A-Z in lower case, a-z and all of non-ASCII characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, a section at a time."""
    data = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while len(data) - start > SECTION and (cut := data.find(b" ", start + SECTION)) > 0:
        yield data[start:cut].split()
        start = cut
    yield data[start:].split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a source, and documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (seen, within) in held.items():
                if seen:
                    names = pa.array(list(seen), pa.binary()).cast(pa.string())
                    numbers = [pa.array(list(seen.values()), pa.int64()), pa.array([within[t] for t in seen], pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array([source] * len(seen)), names, *numbers], ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(values(batch, c) for c in ("lang", "source", "text"))):
                seen, within = held.setdefault((lang, source), (Counter(), Counter()))
                distinct: set[bytes] = set()
                for terms in terms_of(text):
                    seen.update(terms)
                    distinct.update(terms)
                within.update(distinct)
            if sum(len(seen) for seen, _ in held.values()) > HELD_COUNTS:
                yield from passed_on()
        yield from passed_on()

    counts = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """A term's share of all words in billionths, smoothed by two words for each term; exact for any count."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(28, 0)) * {SHARE_UNIT}) div cast({total} + 2 * {terms} as decimal(28, 0))")


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _one_hot(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms by (source, level) columns, with each column's source and share."""
    source = np.repeat(np.arange(len(shares)), shares.shape[1])
    levels, column = np.unique(np.stack([source, shares.ravel()]), axis=1, return_inverse=True)
    hot = np.zeros((shares.shape[1], levels.shape[1]), np.float32)
    hot[np.tile(np.arange(shares.shape[1]), len(shares)), column.ravel()] = 1
    return hot, levels[0], levels[1]


def block_differences(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Summed differences between each row of x and each of y (shares by source and term)."""
    total = np.zeros((len(x), len(y)), np.int64)
    hot_x, source_x, share_x = _one_hot(x)
    hot_y, source_y, share_y = _one_hot(y)
    for i in range(0, len(share_x), BLOCK_COLUMNS):
        for j in range(0, len(share_y), BLOCK_COLUMNS):
            # Whole numbers up to BLOCK_TERMS, so single precision is exact.
            joint = hot_x[:, i : i + BLOCK_COLUMNS].T @ hot_y[:, j : j + BLOCK_COLUMNS]
            a, b = np.nonzero(joint)
            times = joint[a, b].astype(np.int64)
            p, q = share_x[i + a], share_y[j + b]
            np.add.at(total, (source_x[i + a], source_y[j + b]), times * ((p - q) ** 2 // (p + q)))
    return total


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of all pairs of sources in one block of terms; rows without a term introduce a source."""
    keys = ["lang", "scale", "part", "low", "high"]
    for table, starts in key_runs(batches, keys):
        lang, low_part, high_part, own = (table[c].to_numpy() for c in ("lang", "low", "high", "own"))
        sources, terms, shares, sizes = (table[c].to_numpy() for c in ("source", "term", "p", "terms"))
        for start, end in zip(starts[:-1], starts[1:]):
            at = slice(start, end)
            intro = np.array([t is None for t in terms[at]])
            names, source = np.unique(sources[at].astype(str), return_inverse=True)
            _, term = np.unique(terms[at][~intro].astype(str), return_inverse=True)
            every = np.zeros((len(names), int(sizes[at][intro][0])), np.int64)
            every[source[intro]] = shares[at][intro][:, None]
            every[source[~intro], term] = shares[at][~intro]
            part = np.zeros(len(names), np.int64)
            part[source] = own[at]
            first, second = np.flatnonzero(part == low_part[start]), np.flatnonzero(part == high_part[start])
            total = block_differences(every[first], every[second])
            i, j = np.nonzero(first[:, None] < second[None, :] if low_part[start] == high_part[start] else np.ones(total.shape, bool))
            if len(i):
                yield pa.RecordBatch.from_arrays([pa.array([lang[start]] * len(i)), pa.array(names[first[i]]), pa.array(names[second[j]]), pa.array(total[i, j])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far they differ
    in all terms together.  Part ``term`` ranks the ``top`` terms that a source
    uses more than its language does.  Terms are runs of ASCII letters and of all
    other non-ASCII characters, A-Z in lower case, in at least ``min_docs``
    documents of the language.  Null text, language and source count as empty.
    Sources without any term take part; in a language without common terms
    all pairs differ by 0.  Equal values go by the item's bytes.
    """
    rows = docs.select(*(F.coalesce(F.col(old), F.lit("")).alias(new) for old, new in ((lang, "lang"), (source, "source"), (text, "text"))))
    same = Window.partitionBy("lang", "term")
    counts = term_counts(rows).withColumn("in_docs", F.sum("docs").over(same)).withColumn("all_n", F.sum("n").over(same))
    first = F.row_number().over(same.orderBy("source")) == 1
    counts = stored(counts.withColumn("first", first).where(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "all_n", "first"), "term-counts")

    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("all_words"), F.count_if("first").alias("kept"))
    groups = rows.select("lang", "source").distinct()
    sources = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("parts"))
    groups = groups.join(words, ["lang", "source"], "left").join(langs, "lang", "left").join(sources, "lang").fillna(0, ["words", "all_words", "kept"])
    groups = stored(groups.withColumn("own", F.pmod(F.xxhash64("source"), F.col("parts"))), "sources")

    cells = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "words", "kept")).withColumn("q", share("all_n", "all_words", "kept"))
    typical = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))

    # Terms of similar frequency share a block, so that a block has few levels.
    scale = F.length(F.bin("all_n"))
    scales = counts.where("first").groupBy("lang", scale.alias("scale")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).alias("blocks"))
    cells = cells.withColumn("scale", scale).join(scales, ["lang", "scale"]).withColumn("part", F.pmod(F.xxhash64("term"), F.col("blocks")))
    blocks = cells.where("first").groupBy("lang", "scale", "part").agg(F.count(F.lit(1)).alias("terms"))
    # A block without terms gives the pairs of languages that have no common term.
    blocks = blocks.unionByName(sources.select("lang", F.lit(0).alias("scale"), F.lit(0).cast("bigint").alias("part"), F.lit(0).cast("bigint").alias("terms")))
    unused = F.when(F.col("kept") > 0, share("0", "words", "greatest(kept, 1)")).otherwise(0)
    intro = groups.join(blocks, "lang").withColumn("p", unused).withColumn("term", F.lit(None).cast("string"))
    columns = ["lang", "scale", "part", "source", "own", "parts", "term", "p", "terms"]
    both = intro.select(*columns).unionByName(cells.withColumn("terms", F.lit(None).cast("bigint")).select(*columns))
    # Sources are dealt to parts, and every two parts of a language meet.
    meets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other")
    dealt = both.select("*", meets).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "parts")
    keys = ["lang", "scale", "part", "low", "high"]
    priced = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_priced, "lang string, a string, b string, value bigint")
    pairs = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    apart = pairs.select("lang", "value", sides.alias("side")).select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(apart).unionByName(ranked(typical).where(F.col("rank") <= top))
