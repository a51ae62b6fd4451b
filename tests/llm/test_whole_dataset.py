"""Manifest, mixing and run detection against brute force, on small rows built here; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest, mixing, periodic

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size string, root string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and for each leaf the hashes before and after it on its way up."""
    nodes, members, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            run = nodes[a : a + 3]
            for k in range(len(run)):
                for i in members[a + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        members = [sum(members[a : a + 3], []) for a in runs]
        nodes = [_hash(*nodes[a : a + 3]) for a in runs]
    return nodes[0], proofs


def test_manifest_proofs(spark):
    # 800 rows need more than one block; the others end at all heights of the tree.
    sizes = {None: 10, "a": 1, "ä": 2, "b": 3, "c": 28, "hot": 800, "B": 4}
    rows = [(i if i else None, g, _hash(f"{g}{i}"), "kept") for g, n in sizes.items() for i in range(n)]
    rows.append((5, "hot", _hash("hot5"), "kept"))
    groups = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] or -1, r[2])) for g in sizes}
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([r[2] for r in groups[g]]) for g in names}
    root, tops = _tree([trees[g][0] for g in names])
    expected = [(*r, trees[g][0], root, tuple(p + top)) for g, top in zip(names, tops) for r, p in zip(groups[g], trees[g][1])]
    leaves = spark.createDataFrame(rows, "key long, tree string, hash string, proof_of string").repartition(5)
    found = manifest.prove(leaves, "tree", "key", "hash").withColumn("top", manifest.fold(F.col("hash"), F.col("proof")))
    found = found.collect()
    assert Counter((*r[:6], tuple(map(tuple, r.proof))) for r in found) == Counter(expected)
    assert {r.top for r in found} == {root}


def test_manifest_finds_changed_copies(spark, empty):
    rows = [(1, "s", None, 3, "a\nb", "", ""), (2, None, "en", None, None, "", ""), (3, "s", "de", 0, "", "", ""), (4, "s", "de", 1, "é", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    copied = F.when(F.col("doc_id") == 1, "ab").otherwise(F.col("text"))
    found = {r.doc_id: r for r in manifest.verify_copies(docs.withColumn("copy", copied), "copy").collect()}
    assert {i: r.verified for i, r in found.items()} == {1: False, 2: True, 3: True, 4: True}
    assert found[4].leaf == _hash("1:4", "1:s", "2:de", "1:1", "2:é") and found[2].leaf == _hash("1:2", "-", "2:en", "-", "-")
    assert manifest.verify_copies(empty.withColumn("copy", F.lit("")), "copy").isEmpty()


def _documents() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", "c", None]), None, 0, " x\t" * int(rng.paretovariate(1)), "", "") for i in range(600)]
    return [*rows, (600, "a", None, 0, None, "", ""), (601, "only empty", None, 0, "\n", "", ""), (602, "d", None, 0, "y " * 5000, "", ""), rows[7], rows[7]]


def test_mix_meets_its_targets(spark, empty):
    rows = _documents()
    sizes = Counter()
    for r in rows:
        sizes[r[1]] += len(WORD.findall(r[4] or ""))
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 1.0, "d": 0.001}
    weight_rows = spark.createDataFrame(list(weights.items()), "source string, weight double")
    targets, open_, left = {s: 0.0 for s in sizes}, set(weights), 1.5 * sum(sizes.values())
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) >= 2 * sizes[s]}:
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.plan_mix(docs.repartition(4), weight_rows).collect()
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert len(found) == len(rows) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert Counter(found) == Counter(mixing.plan_mix(docs.coalesce(1), weight_rows).collect())
    assert mixing.plan_mix(empty, weight_rows).isEmpty()


def test_mix_takes_preferred_documents_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("one two").alias("text"))
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    preferred = F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)
    mixed = mixing.plan_mix(docs, weights, share=0.4, preference=preferred)
    counts = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()}
    assert counts[0] + counts[1] == 3200 and counts[0] == pytest.approx(2400, rel=0.08)


def test_mixed_texts_end_after_the_last_word_taken(spark):
    rows = [(1, "a  b\nc ", 3, 5, "x"), (2, "é ü", 2, 2, "y"), (3, "z", 1, 0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, taken long, copy string")
    found = [(r.doc_id, r.copy, r.text) for r in mixing.write_copies(docs).collect()]
    assert sorted(found) == [(1, 0, "a  b\nc "), (1, 1, "a  b"), (2, 0, "é ü")]


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_are_exact(spark, empty):
    rng = random.Random(3)
    texts = [None, "", " \n", "a " * 3000, "a b " * 12, "a b " * 11]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 6)):
            piece = rng.choices("abé", k=rng.randint(1, rng.choice([3, 20, 90])))
            words += piece * rng.choice([1, 1, 2, 3, 4, 9]) + piece[: rng.randint(0, len(piece))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    summary = {r.doc_id: r for r in periodic.summarize_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        expected = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert summary[i][1:] == (len(runs), *expected, _hash(lines), _hash(found[i].collapsed))
    assert periodic.summarize_runs(empty).isEmpty()
