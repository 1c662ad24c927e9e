"""Exact byte-pair encoding by backtracking, and decoding with an offset table.

A sequence of tokens is the byte-pair encoding of a word exactly if every two
neighbours are: merging their joined bytes gives the same two tokens.  So the
encoder takes the longest token at each place, checks it against its left
neighbour in a table of compatible pairs, and steps back when no token fits.  A
place it stepped back from is never tried again, so time is linear.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorlens.llm.arrays import spread
from tremorlens.llm.frames import values, with_computed
from tremorlens.llm.vocabulary import NEVER, Vocabulary, vocabulary
from tremorlens.llm.words import blocks, split

# Entries kept in one Python worker; a full table is emptied or replaced and fills again.
MAX_WORDS = 120_000
MAX_PAIRS = 500_000


class TokenMatches:
    """Longest tokens at a place, and which tokens may stand side by side."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        # Tokens that merging can produce; others never occur in an encoding.
        self.tokens = {t for t in vocab.ids if len(t) == 1 or vocab.merged(t) == [t]}
        self.trie = ahocorasick.Automaton()
        self.longest_in: dict[str, str] = {"": ""}
        for token in sorted(self.tokens):
            self.trie.add_word(token, token)
            for size in range(1, len(token) + 1):
                path = token[:size]
                if path not in self.longest_in:
                    self.longest_in[path] = path if path in self.tokens else self.longest_in[path[:-1]]
        self.widest = max(map(len, self.tokens), default=1)
        self.lefts = {left for left, _ in vocab.ranks}
        self.endings: dict[str, int] = {}
        self.ending_parts: dict[tuple, int] = {}
        self.ending_list: list[tuple] = []
        self.starts: dict[str, list] = {}
        self.pairs: dict[tuple[int, str], bool] = {}

    def longest(self, word: str, at: int) -> str:
        """The longest token that starts at ``at``."""
        ahead = word[at : at + self.widest]
        return self.longest_in[ahead[: self.trie.longest_prefix(ahead)]]

    def ending(self, token: str) -> int:
        """A number for how ``token`` ends; tokens with equal numbers have the same right neighbours."""
        number = self.endings.get(token)
        if number is None:
            parts: list[tuple[str, int]] = []
            for part, taken in self.vocab.edges(token)[1]:
                part = part if part in self.lefts else ""
                if parts and not part and not parts[-1][0]:
                    parts.pop()
                parts.append((part, taken))
            number = self.endings[token] = self.ending_parts.setdefault(tuple(parts), len(self.ending_parts))
        return number

    def compatible(self, ending: int, right: str) -> bool:
        """True if ``right`` can follow a token with this ending in an encoding."""
        known = self.pairs.get((ending, right))
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[ending, right] = self._stay_apart(ending, right)
        return known

    def _stay_apart(self, ending: int, right: str) -> bool:
        """True if no merge across the border comes before the merges inside the two tokens.

        Follows what stands on either side of the border while both tokens form.
        Of equal merges the leftmost comes first.
        """
        if len(self.ending_list) < len(self.ending_parts):
            self.ending_list = list(self.ending_parts)
        if right not in self.starts:
            self.starts[right] = self.vocab.edges(right)[0]
        ranks = self.vocab.ranks
        before, after = iter(self.ending_list[ending]), iter(self.starts[right])
        a, a_taken = next(before)
        b, b_taken = next(after)
        while True:
            across = ranks.get((a, b))
            if across is not None and across < a_taken and across <= b_taken:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                a, a_taken = next(before)
            else:
                b, b_taken = next(after)


class Recent:
    """Results for the words met lately: two tables, of which the older one goes when the newer is full."""

    def __init__(self, size: int = MAX_WORDS):
        self.size = size
        self.new: dict = {}
        self.old: dict = {}

    def each(self, words: list[bytes], compute) -> list:
        """``compute(word)`` for every word, looked up where it is known."""
        new, old, out = self.new, self.old, []
        for word in words:
            found = new.get(word)
            if found is None:
                found = old.get(word)
                if found is None:
                    found = compute(word)
                if len(word) <= 32:
                    new[word] = found
            out.append(found)
        if len(new) > self.size:
            self.old, self.new = new, {}
        return out


class Encoder:
    """Token ids of words, pieces and texts."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.matches = TokenMatches(vocab)
        self.known = Recent()

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word, given as the characters that tokens are made of."""
        matches = self.matches
        longest, compatible, ending, shorter, pairs = matches.longest, matches.compatible, matches.ending, matches.longest_in, matches.pairs
        found: list[str] = []
        endings = [-1]
        failed: set[int] = set()
        at, token = 0, longest(word, 0)
        while at < len(word):
            before = endings[-1]
            while token:
                fits = before < 0 or pairs.get((before, token))
                if fits is None:
                    fits = compatible(before, token)
                if fits and at + len(token) not in failed:
                    break
                token = shorter[token[:-1]]
            if token:
                found.append(token)
                at += len(token)
                if at < len(word):
                    endings.append(ending(token))
                    token = longest(word, at)
            elif found:
                failed.add(at)
                token = found.pop()
                endings.pop()
                at -= len(token)
                token = shorter[token[:-1]]
            else:
                raise ValueError("the vocabulary lacks a byte of this word")
        return found

    def _ids(self, word: bytes) -> bytes:
        ids = self.vocab.ids
        return array("i", [ids[t] for t in self.tokens(self.vocab.symbols(word))]).tobytes()

    def piece_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and the offsets at which each piece's ids start."""
        cut = split(parts, keep_spaces=not self.vocab.marks_ends)
        found = self.known.each(cut.words.to_pylist(), self._ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[cut.codes]
        ids = np.frombuffer(b"".join(found), np.int32)[spread(starts[cut.codes], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[cut.offsets]

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of successive parts of each text, in order; every row comes at least once."""
        special = self.vocab.special
        for rows, parts in blocks(texts):
            plain: list[str] = []
            owner: list[tuple[int, int]] = []
            for row, part in zip(rows, parts):
                for i, between in enumerate(self.vocab.between_specials(part)):
                    owner.append((row, special[between] if i % 2 else -1))
                    plain.append("" if i % 2 else self.vocab.normalized(between))
            ids, offsets = self.piece_ids(plain)
            for i, (row, token) in enumerate(owner):
                yield row, ids[offsets[i] : offsets[i + 1]] if token < 0 else np.array([token], np.int32)


class Decoder:
    """Bytes of token ids, gathered from one buffer through a table of offsets."""

    def __init__(self, vocab: Vocabulary):
        size = max(vocab.bytes_of, default=-1) + 1
        pieces = [vocab.bytes_of.get(i, b"") for i in range(size)]
        self.lengths = np.fromiter(map(len, pieces), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.buffer[spread(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer file's text, built once in each Python worker."""
    return Encoder(vocabulary(tokenizer))


@lru_cache(maxsize=2)
def decoder(tokenizer: str) -> Decoder:
    return Decoder(vocabulary(tokenizer))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` of every whole text (null text: no ids)."""

    def ids(batch: pa.RecordBatch) -> list:
        out: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
        for row, part in encoder(tokenizer).encode(values(batch, text)):
            out[row].append(part)
        return [pa.array([np.concatenate(x) for x in out], pa.list_(pa.int32()))]

    return with_computed(docs, "token_ids array<int>", ids)


def decode_ids(rows: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of the token ids (null ids: null).

    Bytes that form no UTF-8 text become U+FFFD.
    """

    def texts(batch: pa.RecordBatch) -> list:
        decode = decoder(tokenizer).decode
        return [pa.array([None if x is None else decode(np.array(x, np.int64)).decode("utf-8", "replace") for x in values(batch, ids)], pa.string())]

    return with_computed(rows, "decoded string", texts)


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with digests of each text's ids and of the text decoded from them.

    Adds ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (UTF-8).  Null text counts as empty.  Ids
    are hashed part by part as they are made, so a long text needs no more
    memory than a short one.
    """

    def digests(batch: pa.RecordBatch) -> list:
        decode = decoder(tokenizer).decode
        counts = np.zeros(batch.num_rows, np.int64)
        hashes = [(hashlib.sha256(), hashlib.sha256()) for _ in range(batch.num_rows)]
        for row, ids in encoder(tokenizer).encode(values(batch, text)):
            counts[row] += len(ids)
            hashes[row][0].update(ids.astype("<u4").tobytes())
            # A part ends where a word ends, so its bytes are whole characters.
            hashes[row][1].update(decode(ids).decode("utf-8", "replace").encode())
        return [counts, [a.hexdigest() for a, _ in hashes], [b.hexdigest() for _, b in hashes]]

    return with_computed(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
