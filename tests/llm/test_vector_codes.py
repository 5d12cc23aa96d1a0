"""Vector codes against Lloyd's rounds over every distance."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hirelake.llm import reports, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, codes string"


def compressed_plainly(rows, parts=4, entries=256, rounds=4):
    """{(row number): (code, error)} and the codebooks, comparing every part with every entry."""
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in row[1]] for i, row in enumerate(rows)
            if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[width * p:width * (p + 1)] for p in range(parts)] for i, v in kept.items()}
    first = sorted(kept, key=lambda i: (rows[i][0] is None, rows[i][0] or 0))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            for k, parts_of in members.items():
                book[k] = [sum(column) // len(parts_of) for column in zip(*parts_of)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    rows = []
    for i in range(600):
        near = rng.choice(centres)
        rows.append((900 - i, [x + rng.gauss(0, 0.002 if i % 3 else 0.3) for x in near], i % 5 or None, "x", "y"))
    rows += [rows[7], rows[7], (None, rows[9][1], 1, "x", "y"), (5000, None, 1, "x", "y"), (5001, [1.0] * 7 + [None], 1, "x", "y"),
             (5002, [float("nan")] + [0.0] * 7, 1, "x", "y"), (5003, [float("inf")] + [0.0] * 7, None, "x", "y")]
    rng.shuffle(rows)
    return rows


def test_report_matches_every_distance(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    coded, books = compressed_plainly(rows)
    by_label = defaultdict(int)
    for i, (_, error) in coded.items():
        by_label[rows[i][2]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = [(rows[i][0], code, error, by_label[rows[i][2]], digest) for i, (code, error) in coded.items()]
    got = [tuple(row) for row in reports.vector_code_report(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_trees_assign_whole_subtrees(rows):
    vectors = [row[1][:4] for row in rows if row[0] is not None and row[0] <= 900]
    points = vector_codes.whole_numbers(vectors, 4, 1024)
    tree = vector_codes.build_tree(points)
    assert sorted(tree.order.tolist()) == list(range(len(points)))
    for (centre, start, end, first, last), radius in zip(tree.nodes, tree.radius):
        away = np.sqrt(((tree.points[start:end] - tree.points[centre]) ** 2).sum(axis=1))
        assert away.max() <= radius
        assert last == first or (tree.nodes[first, 1], tree.nodes[last - 1, 2]) == (start, end)
    found = vector_codes.assign(tree, points[:5])
    assert len(found) < len(points)  # some subtrees were never opened
    for start, end, entry in found:
        away = ((tree.points[start:end, None] - points[None, :5]) ** 2).sum(axis=2)
        assert (away.argmin(axis=1) == entry).all()


def test_few_large_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [60000.0, -60000.0], 1), (2, [60000.0, 60000.0, 0.5], 1), (3, [70000.0], 1)],
                                "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(few)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, "1", [0, 0, 0, 0], 0), (2, "1", [0, 1, 1, 0], 0)]
    assert books.shape == (4, 2, 1)
    coded, books = vector_codes.compress(few.limit(0))
    assert coded.count() == 0 and books.size == 0
