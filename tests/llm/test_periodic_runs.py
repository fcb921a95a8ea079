"""Periodic runs against a brute-force version on small invented texts."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import periodic_runs


def _plain_runs(words, least=12):
    """Every stretch that keeps a period, tried one after the other."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _plain_rest(words, found):
    gone = {k for s, length, q in found for k in range(s + q, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def _hashes(texts):
    values = np.random.default_rng(1).integers(1, 1 << 63, 100, dtype=np.uint64)
    flat = [w for t in texts for w in t]
    return values[np.array(flat, int)], np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)


def test_every_difference_is_covered():
    cover, period = periodic_runs.COVER, periodic_runs.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=4))
def test_runs_match_brute_force(documents):
    texts = [[w for part, times in document for w in part * times] for document in documents]
    found = periodic_runs.runs(*_hashes(texts)).tolist()
    assert found == [[d, s, s + n, q] for d, t in enumerate(texts) for s, n, q in _plain_runs(t)]


def test_small_grid_steps_change_nothing(monkeypatch):
    rng = np.random.default_rng(2)
    text = [*rng.integers(0, 50, 300), *([1, 2, 3, 4, 5] * 40), *rng.integers(0, 2, 300), *([7] * 90)]
    whole = periodic_runs.runs(*_hashes([text, text[:200], text])).tolist()
    monkeypatch.setattr(periodic_runs, "GRID_PLACES", 50)
    assert periodic_runs.runs(*_hashes([text, text[:200], text])).tolist() == whole
    assert [r[1:] for r in whole if r[0] == 2] == [[s, s + n, q] for s, n, q in _plain_runs(text)]


def test_documents_with_runs(spark):
    texts = [
        "a b c " * 9, "x é\té x\né\x0bx " * 5 + "tail", None, "", " \n ", "one two", "w " * 5000, "a b " * 12 + "c",
        " ".join(f"w{k * k % 31}" for k in range(400)), "a b c " * 9,
    ]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, "k " * 12, 1, "x"), (5, "one two", 2, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    digests = [tuple(r) for r in periodic_runs.run_digests(table).collect()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for (doc_id, text, *_), found in zip(rows, digests):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = _plain_runs(words)
        start, length, period = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = length * 1000 // period if period else None
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in expected)
        assert found == (doc_id, len(expected), start, length, period, milli, sha(lines), sha(_plain_rest(words, expected)))
    assert periodic_runs.run_digests(table.where("false")).count() == 0
