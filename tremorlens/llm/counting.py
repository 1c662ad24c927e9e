"""Token counts from a finite-state transducer compiled out of a vocabulary.

Reading one more byte of a word changes its last token and, by a small number,
its count of tokens.  What decides the change is finite: the ends of the prefix
that a longer token may still take up, the token before each of these ends, and
how far the count had come there.  Each such situation is a state, and each
transition carries the change of the count.  States are compiled when first met.

Every word starts afresh.  So the state map of a chunk that starts with a word
is constant, and counts of chunks compose by a prefix sum.  Long words are cut
into chunks inside; their maps from entry state to exit state and count are kept
and composed, so repeated chunks cost one lookup.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.bpe import Recent, TokenMatches
from tremorlens.llm.frames import values, with_computed
from tremorlens.llm.vocabulary import Vocabulary, vocabulary
from tremorlens.llm.words import blocks, split

MAX_STATES = 100_000
MAX_CHUNK_MAPS = 100_000
CHUNK = 32


class CountingTransducer:
    """Counts the tokens of words without listing them."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.matches = TokenMatches(vocab)
        # Paths that a longer token goes on from.
        self.open_paths = {path[:-1] for path in self.matches.longest_in if path}
        self.known = Recent()
        self._clear()

    def _clear(self) -> None:
        # A live end: (bytes since then, how the token before it ends, tokens up to it less tokens so far).
        start = (("", -1, 0),)
        self.live = [start]
        self.numbers = {start: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.chunk_maps: dict[tuple[int, str], tuple[int, int]] = {}

    def _last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """The last token after one more symbol, and the change of the count."""
        tokens, compatible = self.matches.tokens, self.matches.compatible
        for path, before, count in self.live[state]:
            longer = path + symbol
            if longer in tokens and (before < 0 or compatible(before, longer)):
                return longer, count + 1
        raise ValueError("the vocabulary lacks a byte of this word")

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        last, change = self._last_token(state, symbol)
        ends = [(path + symbol, before, count) for path, before, count in self.live[state] if path + symbol in self.open_paths]
        target = (*((path, before, count - change) for path, before, count in ends), ("", self.matches.ending(last), 0))
        number = self.numbers.setdefault(target, len(self.live))
        if number == len(self.live):
            self.live.append(target)
            self.steps.append({})
        self.steps[state][symbol] = number, change
        return number, change

    def _run(self, state: int, symbols: str) -> tuple[int, int]:
        """Exit state and change of the count after ``symbols``."""
        total, steps = 0, self.steps
        for symbol in symbols:
            state, change = steps[state].get(symbol) or self._compile(state, symbol)
            total += change
        return state, total

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self.live) > MAX_STATES or len(self.chunk_maps) > MAX_CHUNK_MAPS:
            self._clear()
        symbols = self.vocab.symbols(word)
        if len(symbols) <= 2 * CHUNK:
            state, total = self._run(0, symbols[:-1])
            return total + self._last_token(state, symbols[-1])[1]  # no state is needed after a word
        state = total = 0
        for at in range(0, len(symbols), CHUNK):
            key = state, symbols[at : at + CHUNK]
            done = self.chunk_maps.get(key)
            if done is None:
                done = self.chunk_maps[key] = self._run(*key)
            state, total = done[0], total + done[1]
        return total

    def counts(self, parts: list[str]) -> np.ndarray:
        """Tokens of each piece."""
        cut = split(parts, keep_spaces=not self.vocab.marks_ends)
        each = np.array(self.known.each(cut.words.to_pylist(), self.count), np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(each[cut.codes])])[cut.offsets])


@lru_cache(maxsize=2)
def transducer(tokenizer: str) -> CountingTransducer:
    """The transducer of a tokenizer file's text, kept in each Python worker."""
    return CountingTransducer(vocabulary(tokenizer))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null text counts as empty.  Special strings inside a text are one token each.
    """

    def counts(batch: pa.RecordBatch) -> list:
        machine = transducer(tokenizer)
        out = np.zeros(batch.num_rows, np.int64)
        for rows, parts in blocks(values(batch, text)):
            owner, plain = [], []
            for row, part in zip(rows, parts):
                between = machine.vocab.between_specials(part)
                out[row] += len(between) // 2
                owner += [row] * len(between[::2])
                plain += map(machine.vocab.normalized, between[::2])
            np.add.at(out, owner, machine.counts(plain))
        return [out]

    counted = with_computed(docs, "n_tokens bigint", counts)
    return counted.withColumns({"n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint"), "over_limit": F.col("n_tokens") > limit})
