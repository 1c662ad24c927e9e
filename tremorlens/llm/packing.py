"""Packing token pieces into full sequences by minimum bin slack.

Only the lengths of the pieces matter for packing, and there are at most
``capacity`` different ones.  So Spark counts the pieces of each length, one small
plan is made from the counts, and each piece finds its place in the plan by its
rank among the pieces of its length.  The plan's size does not depend on the data's.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.arrays import spread
from tremorlens.llm.frames import stored, values, with_computed
from tremorlens.llm.vocabulary import TextRules, Vocabulary
from tremorlens.llm.words import blocks, split

CAPACITY = 4096
END_ID = 1
RANK_BUCKET_ROWS = 20_000


class WordEndTokens:
    """Ids for a vocabulary that marks word ends.

    White space never occurs in its words, so a space stands for the mark and
    all distinct words of a block are encoded in one call.
    """

    def __init__(self, vocab: Vocabulary):
        # Not the vocabulary itself: its tables take more memory than all that is kept here.
        self.rules = TextRules(vocab.special, vocab.marks_ends)

        def plain(token: str) -> bytes:
            end = ord(token[-1]) > 255
            return bytes(ord(c) & 255 for c in token) + b" " * end

        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 32]): 256 + b for b in range(256)}
        for (left, right), rank in vocab.ranks.items():
            # Tokens that merging cannot produce would only mislead the encoder.
            if vocab.merged(left + right) == [left + right]:
                ranks[plain(left + right)] = 512 + rank
        self.encoding = tiktoken.Encoding("word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.zeros(max(ranks.values()) + 1, np.int32)
        self.ends = np.zeros(len(self.ids), bool)
        ids = {plain(t): i for t, i in vocab.ids.items()}
        for token, rank in ranks.items():
            self.ids[rank] = ids.get(token, -1)
            self.ends[rank] = token.endswith(b" ")

    def encode(self, texts) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of successive parts of each text, in order; every row comes at least once."""
        special = self.rules.special
        for rows, parts in blocks(texts):
            plain, owner = [], []
            for row, part in zip(rows, parts):
                for i, between in enumerate(self.rules.between_specials(part)):
                    owner.append((row, special[between] if i % 2 else -1))
                    plain.append("" if i % 2 else self.rules.normalized(between))
            cut = split(plain, keep_spaces=False)
            words = b" ".join([*cut.words.to_pylist(), b""]).decode()
            ranks = np.array(self.encoding.encode_ordinary(words), np.int64)
            stops = np.flatnonzero(self.ends[ranks]) + 1
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
            lengths = (stops - starts)[cut.codes]
            ids = self.ids[ranks][spread(starts[cut.codes], lengths)]
            offsets = np.concatenate([[0], np.cumsum(lengths)])[cut.offsets]
            for i, (row, token) in enumerate(owner):
                yield row, ids[offsets[i] : offsets[i + 1]] if token < 0 else np.array([token], np.int32)


@lru_cache(maxsize=1)
def word_end_tokens(tokenizer: str) -> WordEndTokens:
    return WordEndTokens(Vocabulary(tokenizer))


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The documents' ids, each document ended by id 1, in pieces of at most ``capacity``.

    Returns ``key, piece, start, length, ids_crc32``.  Null text counts as empty
    and gives one piece of length 1.  Ids leave the task only as a checksum.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_end_tokens(tokenizer)
        for batch in batches:
            owner, piece, start, length, crc = [], [], [], [], []
            current, held, number = -1, np.zeros(0, np.int32), 0

            def put(ids: np.ndarray) -> None:
                nonlocal number
                owner.append(current)
                piece.append(number)
                start.append(number * capacity)
                length.append(len(ids))
                crc.append(zlib.crc32(ids.astype("<u4").tobytes()))
                number += 1

            def close() -> None:
                ids = np.append(held, np.int32(END_ID))
                for at in range(0, len(ids), capacity):
                    put(ids[at : at + capacity])

            for row, ids in tokens.encode(values(batch, text)):
                if row != current:
                    if current >= 0:
                        close()
                    current, held, number = row, np.zeros(0, np.int32), 0
                held = np.concatenate([held, ids])
                full = len(held) // capacity * capacity
                for at in range(0, full, capacity):
                    put(held[at : at + capacity])
                held = held[full:]
            if current >= 0:
                close()
            keys = batch.column(key).take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))], [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Available lengths whose sum is the largest that ``room`` holds, longer ones first.

    Bit i of ``reached`` says that some of the lengths looked at add up to i.
    """
    target, reached = 1 << room, 1
    mask = 2 * target - 1
    history = []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        history.append((length, reached))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reached |= reached << length * step & mask
            left -= step
            step *= 2
        if reached & target:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(history):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen[::-1]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(times, lengths) of the sequences to fill, for so many pieces of each length.

    Each step takes the longest piece left, adds the fullest combination that
    fits beside it, and repeats that sequence while its lengths last.
    """
    left = {length: n for length, n in counts.items() if n}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *fullest(left, capacity - longest)]
        left[longest] += 1
        used = Counter(lengths)
        times = min(left[x] // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        plan.append((times, lengths))
    return plan


def _ranked(pieces: DataFrame, key: str, rows: int) -> DataFrame:
    """``pieces`` with ``rank``, 0 to n-1 among the n pieces of one length.

    Pieces are numbered within hash buckets, so a length that many pieces share is spread over tasks.
    """
    buckets = max(64, rows // RANK_BUCKET_ROWS)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(key, "piece", "ids_crc32")) - 1
    return dealt.withColumn("place", place).join(before, ["length", "bucket"]).withColumn("rank", F.col("first") + F.col("place")).drop("bucket", "place", "first")


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with the sequence that holds it and its offset there.

    Returns ``key, piece, start, length, ids_crc32, sequence_id, offset``.
    Repeated documents are packed each; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, key, text, capacity), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots, sequence, used = [], 0, Counter()
    for times, lengths in packing_plan(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots or [(0, 0, 0, 0)], np.int64)
    width = max(used.values(), default=0) + 1
    first = table[:, 0] * width + table[:, 1]

    def places(batch: pa.RecordBatch) -> list:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        slot = np.searchsorted(first, length * width + rank, side="right") - 1
        return [table[slot, 2] + rank - table[slot, 1], table[slot, 3]]

    placed = with_computed(_ranked(pieces, key, sum(counts.values())), "sequence_id bigint, offset bigint", places)
    return placed.select(key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
