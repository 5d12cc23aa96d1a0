"""Runs of repeated words, against a version that compares every word at every distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from hirelake.llm import periodic_runs, reports


def every_run(words, min_length=12):
    """(start, length, smallest period) of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(min_length, 2 * period):
                found.setdefault((start, at + period), period)
            at = max(at, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("portion", [1, 5, 1000])
def test_runs_do_not_depend_on_how_words_arrive(portion):
    rng = random.Random(portion)
    for _ in range(150):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 70))]
        if len(words) > 8 and rng.random() < 0.5:
            start, period = rng.randrange(4), rng.randint(1, len(words) // 3)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        least = rng.choice([2, 4, 12])
        catcher = periodic_runs.SquareCatcher(least)
        for at in range(0, len(words), portion):
            catcher.append(np.array(words[at:at + portion]))
        assert [tuple(run) for run in catcher.runs().tolist()] == every_run(words, least)


def test_sums_that_mislead_are_corrected():
    # Sums modulo 2^64 of this sequence agree for different stretches of 2^11 entries.
    words = [bin(i).count("1") % 2 for i in range(1 << 12)] * 2
    catcher = periodic_runs.SquareCatcher(1 << 11)
    catcher.append(np.array(words))
    assert [tuple(run) for run in catcher.runs().tolist()] == every_run(words, 1 << 11)


def test_one_word_in_a_very_long_text():
    [runs] = periodic_runs.runs_of([[b"la"] * 200_000])
    assert runs.tolist() == [[0, 200_000, 1]]


def test_report_matches_word_by_word_search(spark):
    rng = random.Random(3)
    song = " ".join(["na", "na", "hey"] * 9)
    texts = [None, "", " \n", "one", song, f"so {song}  end\t{song}", "x " * 12, "x " * 11, "a b c d e f " * 2]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(4, song, 1, "x"), (None, song, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = every_run(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        want.append((doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                     hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                     hashlib.sha256(left.encode()).hexdigest()))
    got = [tuple(row) for row in reports.run_report(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    found = periodic_runs.find_runs(docs)
    assert found.select("row.*").columns == docs.columns
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
