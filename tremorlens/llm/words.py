"""Splitting many texts into words at once.

Texts are cut into pieces at places where every splitting rule here has a word
border, so memory stays bounded however long a text is.  The pieces of a block
are laid end to end as code points and split with array operations, and equal
words get one code, so later work is done once per distinct word.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 20

SPACE, LETTER, NUMBER, OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# A word character and then a plain space or line feed: a word ends here.
_SAFE_CUT = re.compile(r"(?<=\w)[ \n]")


@cache
def char_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[_WHITE_SPACE] = SPACE
    return table


def pieces(text: str, limit: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in pieces of little more than ``limit`` characters, cut only where a word ends."""
    start = 0
    while len(text) - start > limit:
        cut = _SAFE_CUT.search(text, start + limit)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def blocks(texts: Iterable[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of about ``limit`` characters in all, with the row that each comes from.

    Null counts as empty.  Every row has at least one piece.
    """
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for part in pieces(text or "", limit):
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= limit:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


@dataclass
class Split:
    """Words of a block: ``words[codes]`` in text order; ``offsets`` say where each piece's words start."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split(parts: list[str], keep_spaces: bool) -> Split:
    """Words of the pieces as the common byte-pair tokenizers cut them.

    Runs of letters, of numbers and of other signs are words, and so are the
    English endings 's 't 're 've 'm 'll 'd.  With ``keep_spaces`` one space
    before a word belongs to it and other white space forms words of its own;
    without it white space is dropped and every digit is a word.
    """
    text = "".join(parts)
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    if not len(chars):
        return Split(pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(len(parts) + 1, np.int64))
    kind = char_classes()[chars]
    border = np.zeros(len(chars) + 1, dtype=bool)
    border[bounds] = True
    start = border.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(start)
    first, end = runs[:-1], runs[1:]
    run_kind = kind[first]

    if keep_spaces:
        last = end[(run_kind == SPACE) & ~border[end]] - 1
        start[last] = True
        joined = last[chars[last] == 0x20] + 1
        start[joined] = False
    else:
        start[:-1] |= kind == NUMBER

    quote = first[(run_kind == OTHER) & (end - first == 1) & (chars[first] == 0x27) & start[first] & ~border[end]]
    if len(quote):
        padded = np.concatenate([chars, np.zeros(2, np.uint32)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        inside = ~border[np.minimum(quote + 2, len(chars))]
        long = np.zeros(len(quote), dtype=bool)
        for ending in ("re", "ve", "ll"):
            long |= (one == ord(ending[0])) & (two == ord(ending[1])) & inside
        for which, size in ((short, 2), (long, 3)):
            at = quote[which]
            start[at + 1] = False
            after = at + size
            after = after[after < len(chars)]
            start[after[kind[after] == LETTER]] = True

    begin = np.flatnonzero(start[:-1])
    stop = np.append(begin[1:], len(chars))
    if text.isascii():
        data, at = text.encode(), np.append(begin, len(chars))
    else:
        data = text.encode()
        width = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])[np.append(begin, len(chars))]
    every = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    if not keep_spaces:
        kept = kind[begin] != SPACE
        every, begin, stop = every.filter(pa.array(kept)), begin[kept], stop[kept]
    coded = every.dictionary_encode()
    return Split(coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.searchsorted(begin, bounds))
