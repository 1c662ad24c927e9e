"""Byte-pair vocabularies read from a tokenizer file.

A token is held as a string with one character for each byte.  Where a
vocabulary marks word ends, the last byte of a word is a character of its own
(the byte plus 256).  The file is read once where the job starts and its text
travels to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

from pyspark.sql import SparkSession

# Stands for the rank of a merge that does not exist.
NEVER = 1 << 60

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_END_FILE = "word_bpe_49k.json"


def tokenizer_text(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (default: $TOKENIZER_DIR), read by the driver or from shared storage."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextRules:
    """What a vocabulary does to a text before its words are encoded."""

    def __init__(self, special: dict[str, int], marks_ends: bool):
        self.special = special
        self.marks_ends = marks_ends
        self.special_pattern = re.compile("(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")")

    def between_specials(self, text: str) -> list[str]:
        """The text cut at special strings, which stand at the odd places."""
        return self.special_pattern.split(text) if any(s in text for s in self.special) else [text]

    def normalized(self, text: str) -> str:
        """Composed and lower-cased letter by letter where the vocabulary marks word ends; else unchanged."""
        if not self.marks_ends:
            return text
        text = unicodedata.normalize("NFC", text)
        return "".join(c.lower() for c in text) if "Σ" in text else text.lower()


class Vocabulary(TextRules):
    """Tokens, merge ranks and special strings of one tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        letters = _byte_letters()
        suffix = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(special, bool(suffix))

        def plain(token: str) -> str:
            marked = self.marks_ends and token.endswith(suffix)
            out = "".join(chr(letters[c]) for c in (token[: -len(suffix)] if marked else token))
            return out[:-1] + chr(ord(out[-1]) + 256) if marked else out

        self.ids = {plain(t): i for t, i in model["vocab"].items() if t not in special}
        self.ranks = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[plain(left), plain(right)] = rank
        self.bytes_of = {i: bytes(ord(c) & 255 for c in t) for t, i in self.ids.items()} | {i: s.encode() for s, i in special.items()}

    def merged(self, symbols: str) -> list[str]:
        """Tokens by applying the merges in order of rank: the definition, slow for long words."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """What stands at the left and at the right end of ``token`` while its bytes merge.

        Each entry has the part and the rank of the merge that takes it up,
        from single byte to whole token (which no merge takes up).
        """
        parts, never = list(token), NEVER
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, never), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (token, never)], [*right, (token, never)]

    def symbols(self, word: bytes) -> str:
        """A word as the characters that tokens are made of."""
        out = word.decode("latin-1")
        return out[:-1] + chr(word[-1] + 256) if self.marks_ends else out


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, built once in each Python worker."""
    return Vocabulary(text)
