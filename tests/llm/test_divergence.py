"""Differences between sources against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tremorlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_docs: int, top: int) -> set[tuple]:
    counts, within, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [lowered(t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        within[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = sorted(t for t, n in within[lang].items() if n >= min_docs)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(counts[lang, s]) for s in names}
        common = shares(sum((counts[lang, s] for s in names), Counter()))
        for source in names:
            found = {"pair": [], "term": []}
            for other in names - {source}:
                found["pair"].append((sum(apart(own[source][t], own[other][t]) for t in kept), other))
            for t in kept:
                if counts[lang, source][t] and own[source][t] > common[t]:
                    found["term"].append((apart(own[source][t], common[t]), t))
            for part, items in found.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items[: top if part == "term" else None], 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(4)
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + ["Éte", "ß", "中文", "İx", "Aa"]
    out = []
    for i in range(150):
        source = None if i % 11 == 0 else f"s{i % 6}"
        picked = draw.choice(words, size=draw.integers(0, 80), p=np.arange(1, 66) / np.arange(1, 66).sum())
        out.append((" ".join(picked) + "9!_x\x00y", "en" if i % 3 else "de", source))
    # Languages of one source, of no common term, of no text, and null everywhere.
    out += [("aa bb", "one", "s0")] * 12 + [("rare", "few", "a"), ("Words", "few", "b"), (None, "none", "a"), ("", "none", "b"), ("--", "none", None), (None, None, None)]
    return out


@pytest.mark.parametrize("size", [2, 64])
def test_matches_plain_counts(spark, rows, monkeypatch, size):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", size)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4 * size)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = divergence.source_divergence(docs, min_docs=10, top=5).collect()
    assert {tuple(r) for r in found} == expected(rows, 10, 5)
    assert len(found) == len(expected(rows, 10, 5))


def test_blocks_of_columns_add_up(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 3)
    x, y = np.random.default_rng(5).integers(1, 9, (2, 4, 20)) * 100_000_000
    assert (divergence.block_differences(x, y) == ((x[:, None] - y) ** 2 // (x[:, None] + y)).sum(2)).all()


def test_long_texts_are_read_in_sections(monkeypatch):
    monkeypatch.setattr(divergence, "SECTION", 50)
    text = "Some words, été and 9 more. " * 30
    assert [t.decode() for part in divergence.terms_of(text) for t in part] == [lowered(t) for t in TERM.findall(text)]


def test_shares_of_huge_counts_are_exact(spark):
    n, total, terms = 9 * 10**14, 10**16, 10**7
    df = spark.createDataFrame([(n, total, terms)], "n bigint, total bigint, terms bigint")
    assert df.select(divergence.share("n", "total", "terms")).first()[0] == 1 + 1_000_000_000 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
