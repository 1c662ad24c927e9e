"""Merkle manifests against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tremorlens.llm import manifest


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after its branch on every level."""
    branch, steps, nodes = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(branch):
            start = at - at % 3
            steps[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 3])))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        branch = [at // 3 for at in branch]
    return nodes[0], steps


def check(found, key="doc_id"):
    groups: dict = {}
    for r in found:
        groups.setdefault(r["source"], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        rows = sorted(groups[source], key=lambda r: (r[key] is not None, r[key] or 0, r["leaf"]))
        trees[source] = rows, *plain_tree([r["leaf"] for r in rows])
    root, above = plain_tree([trees[s][1] for s in order])
    for i, source in enumerate(order):
        rows, subroot, steps = trees[source]
        for row, own in zip(rows, steps):
            assert (row["subroot"], row["root"]) == (subroot, root)
            assert row["proof"] == [d for step in own + above[i] for d in step]
            assert manifest.fold(row["leaf"], row["proof"]) == root
            assert manifest.fold(h("other"), row["proof"]) != root


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_matches_a_plain_tree(spark, levels):
    rows = [(i, f"s{i % 5}" if i % 4 else "big") for i in range(300)]
    # Null and empty groups, groups of 1 to 4 rows, repeated rows and null keys.
    rows += [(1000 + i, s) for i, s in enumerate([None, None, "", "é", "Z", "Z", *["four"] * 4, *["twelve"] * 12])]
    rows += [(7, "big"), (7, "big"), (None, "big"), (None, None)]
    df = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id bigint, source string, tree string, place int")
    found = manifest.merkle_manifest(df.withColumn("leaf", manifest.row_digest("doc_id", "source")), levels=levels).collect()
    assert len(found) == len(rows)
    assert {(r["tree"], r["place"]) for r in found} == {("mine", 1)}
    check(found)


@pytest.mark.parametrize("rows", [[], [(5, "a")], [(5, "a"), (6, "b")], [(5, None), (6, None), (7, None)]])
def test_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string")
    found = manifest.merkle_manifest(df.withColumn("leaf", manifest.row_digest("doc_id", "source"))).collect()
    assert len(found) == len(rows)
    if rows:
        check(found)


def test_row_digest_tells_values_apart(spark):
    rows = [(1, "é", None), (1, "", ""), (None, "-", "1:x")]
    found = spark.createDataFrame(rows, "a bigint, b string, c string").select(manifest.row_digest("a", "b", "c")).collect()
    assert [r[0] for r in found] == [h("1:1", "2:é", "-"), h("1:1", "0:", "0:"), h("-", "1:-", "3:1:x")]
