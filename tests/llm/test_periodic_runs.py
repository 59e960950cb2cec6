"""Periodic runs against a search of all stretches.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from adfunnel.llm import periodic_runs as pr


def all_runs(words):
    """Every maximal stretch at every lag, kept if no smaller lag holds over it."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                found.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(3)
    made = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "x a b a b a b a y", "A a A a a a a a a a",
            "a a a b " * 9, ("u v w u v w u v w u v w " + "u " * 7) * 5, "one two three " * 3000, "so " * 20_000, "é\té\x0bé é é é"]
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 60))]
        at, unit = rng.randrange(len(words)), rng.choices("abcdef", k=rng.randint(1, 9))
        made.append(" ".join(words[:at] + unit * rng.randint(1, 7) + unit[:rng.randint(0, 3)] + words[at:]))
    return made


def test_runs_equal_those_of_a_plain_search(spark):
    made = texts()
    rows = [(i, t, 0, "x") for i, t in enumerate(made)] + [(None, "z " * 8, 0, "x"), (8, made[8], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, runs string")
    found = pr.find_periodic_runs(docs)
    got = found.collect()
    assert len(got) == len(rows)
    short = {r.doc_id: r for r in got if r.doc_id is None or len(made[r.doc_id] or "") < 2000}
    for doc_id, r in short.items():
        words = ("z " * 8 if doc_id is None else made[doc_id] or "").split()
        runs = all_runs(words)
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words), words
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    long = {r.doc_id: r for r in got}
    assert [tuple(x) for x in long[11].runs] == [(0, 9000, 3)] and long[11].collapsed == "one two three"
    assert [tuple(x) for x in long[12].runs] == [(0, 20_000, 1)] and long[12].collapsed == "so"

    for r in pr.summarise_runs(found).collect():
        runs = [tuple(x) for x in long[r.doc_id].runs]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(long[r.doc_id].collapsed.encode()).hexdigest()
    assert pr.summarise_runs(pr.find_periodic_runs(docs.where("false"))).count() == 0


def test_rare_words_split_prose_until_little_is_left():
    rng = np.random.default_rng(5)
    prose = rng.zipf(1.3, 50_000).astype(np.uint64)
    run = np.tile(np.arange(7, dtype=np.uint64) + np.uint64(1 << 40), 6)
    words = np.concatenate([prose[:20_000], run, prose[20_000:]])
    start, length = pr.split_by_frequency(words, np.array([0, len(words)]))
    assert length.sum() < len(words) / 2
    assert any(a <= 20_000 and b >= 20_042 for a, b in zip(start, start + length))
    assert (20_000, 42, 7) in list(zip(*(x.tolist() for x in pr.scan_lags(words, start, length))))
