"""Hard negatives, shards and resampling against brute-force versions. All
rows are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eodspark.llm import negatives, resampling, sharding


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, score string")


def brute_force_negatives(rows, is_anchor, k=5):
    held = {}
    for i, label, vector, _ in sorted((r for r in rows if None not in r[:3]), reverse=True):
        held[i] = label, vector
    found = []
    for anchor, (label, query) in held.items():
        if is_anchor(anchor):
            ranked = sorted((-sum(a * b for a, b in zip(query, v)), i, own) for i, (own, v) in held.items() if i != anchor)
            others = [(-s, i) for s, i, own in ranked if own != label]
            for s, positive, _ in [r for r in ranked if r[2] == label][:k]:
                fits = [(score, i) for score, i in others if -80 * s <= 100 * score <= -100 * s][:k]
                found += [(anchor, positive, n, i, -s, score) for n, (score, i) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 20)
    draw = random.Random(4)
    hubs = [[draw.randrange(-90, 90) for _ in range(12)] for _ in range(6)]
    rows = [(i, draw.randrange(3), [x + draw.randrange(-9, 9) for x in draw.choice(hubs)], "clash") for i in range(900)]
    rows += [(1000 + i, i % 2, hubs[0], "copies") for i in range(40)]
    rows += [(2000, 1, None, ""), (2010, None, hubs[0], ""), (None, 1, hubs[0], ""), (2020, 1, [], ""), (2030, 1, [5], ""),
             (0, 9, hubs[1], "another row of an id"), rows[10], rows[10]]
    found = negatives.hard_negatives(vectors(spark, rows).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    alone = [(0, 1, [3, 4], ""), (1, 1, [3, 4], "")]
    assert negatives.hard_negatives(vectors(spark, alone), F.lit(True)).count() == 0


def test_cover_tree_skips_rows_far_from_the_wanted_scores():
    draw = np.random.default_rng(1)
    hubs = draw.integers(-200, 200, (20, 16))
    rows = hubs[draw.integers(0, 20, 2000)] + draw.integers(-4, 5, (2000, 16))
    tree = negatives.cover_tree(np.arange(2000), np.zeros(2000, int), rows)
    points = np.column_stack([tree.vectors, np.sqrt(tree.norm - np.square(tree.vectors).sum(1))])
    for center, radius, first, last in zip(tree.center, tree.radius, tree.first, tree.last):
        assert np.sqrt(np.square(points[first:last] - center).sum(1)).max() <= radius + 1e-6
    anchors = rows[:30]
    hunt = negatives.Hunt(np.full(30, -1), np.zeros(30, int), anchors, np.full((30, 1), -10**9), np.full((30, 1), 10**9), True, 5)
    scored = hunt.search(tree)
    assert [hunt.found[at, 0][1].tolist() for at in range(30)] == np.sort(anchors @ rows.T)[:, :-6:-1].tolist()
    assert scored < 30 * 1000


def test_shards_are_gapless_and_grow_by_taking_rows(spark):
    rows = [(i, "a", 7) for i in range(3000)] + [(None, "b", 7)] * 5 + [(1, "a", 7)] * 500
    records = spark.createDataFrame(rows, "id long, text string, slot int").repartition(5)
    placed = sharding.place(records, "id", [1, 0, 2, 1]).withColumn("grown", sharding.shard(F.col("id"), [1, 0, 2, 1, 1])).collect()
    assert sorted((r.id, r.text) for r in placed if r.id is not None) == sorted((r[0], r[1]) for r in rows if r[0] is not None)
    assert len(placed) == len(rows) and len({r.shard for r in placed if r.id is None}) == 1
    sizes = Counter(r.shard for r in placed)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    by_id = Counter(shard for _, shard in {(r.id, r.shard) for r in placed})
    assert by_id.keys() == {0, 2, 3} and by_id[2] / 3001 == pytest.approx(0.5, abs=0.04)
    assert {r.grown for r in placed if r.grown != r.shard} == {4}
    assert len({r.id for r in placed if r.grown == 4}) / 3001 == pytest.approx(0.2, abs=0.04)
    again = sharding.place(records.repartition(2), "id", [1, 0, 2, 1]).collect()
    assert sorted((r.id or -1, r.shard, r.slot) for r in again) == sorted((r.id or -1, r.shard, r.slot) for r in placed)
    assert sharding.place(records.limit(0), "id", [1]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard(F.col("id"), [0, 0])


def listed_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[at:at + n]).encode())
                        for n in range(1, longest + 1) for at in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_equal_a_pattern_across_blocks(monkeypatch, longest):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 9)
    draw = random.Random(5)
    texts = [None, "", " ", "one", "ÀÉ ß-İ x\x85y 日本語", "a" * 50] + [
        "".join(draw.choice("abZ9 é._\n") for _ in range(draw.randrange(90))) for _ in range(300)]
    for text in texts:
        blocks = list(resampling.hashed_runs(text, longest))
        expected = listed_runs(text, longest)
        assert (sum(n for n, _ in blocks), Counter(run for _, runs in blocks for run in runs)) == (expected[0], Counter(expected[1]))


def test_resampling_equals_brute_force_and_prefers_the_target(spark):
    draw = random.Random(6)
    kinds = ["river stone light paper".split(), "market engine letter copper".split()]
    texts = [" ".join(draw.choice(kinds[i % 2]) for _ in range(10 + i % 40)) for i in range(400)] + [None, "", "One"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(7, texts[7], "clash")]
    target = ["market letter engine", None, *["copper market engine letter"] * 30]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, weight string"),
                                spark.createDataFrame([(x,) for x in target], "text string"), buckets=500)
    corpus, wanted = (Counter(run % 500 for text in listed for run in listed_runs(text, 2)[1])
                      for listed in ([row[1] for row in rows], target))
    sizes = corpus.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(500)]
    expected = []
    for i, text, _ in rows:
        n_words, runs = listed_runs(text, 2)
        weight = sum(gain[run % 500] for run in runs) // len(runs) if runs else 0
        draw_at = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected.append((n_words < 20, -weight - math.floor(-1000 * math.log(-math.log(draw_at))), i, n_words, len(runs), weight))
    quota = sum(not short for short, *_ in expected) * 25 // 100
    expected = [(i, n_words, n_runs, weight, -score, n if n <= quota else None)
                for n, (_, score, i, n_words, n_runs, weight) in enumerate(sorted(expected), 1)]
    got = found.collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[5] or 0)) == sorted(expected, key=lambda r: (r[0], r[5] or 0))
    drawn = [r.doc_id % 2 for r in got if r["rank"]]
    assert sum(drawn) > 0.7 * len(drawn)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
