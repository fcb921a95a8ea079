"""Nearest binary codes against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import hamming_search


def _expected(bits, query, k):
    apart = (bits != bits[query]).sum(axis=1)
    order = np.lexsort((np.arange(len(bits)), apart))
    return [(int(apart[i]), int(i)) for i in order if i != query][:k]


def test_many_vectors_with_groups_of_copies(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(6000, 64))
    vectors[1000:3000] = vectors[500]
    vectors[3000:3500] = vectors[0] + 0.4 * rng.normal(size=(500, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = hamming_search.nearest(table, F.col("vec_id") % 500 == 0).collect()
    assert {r.vec_id for r in found} == set(range(0, 6000, 500))
    bits = vectors > 0
    for row in found:
        assert [tuple(n) for n in row.neighbours] == _expected(bits, row.vec_id, 10)


def test_lengths_nulls_and_few_rows(spark):
    rows = [
        (0, [1.0, -1.0, 1.0], "x"), (0, [1.0, -1.0, 1.0], "x"), (1, [1.0, 1.0, 1.0], "y"), (2, [None, float("nan"), 1.0], None),
        (3, [1.0], None), (4, [1.0, 2.0], None), (5, [-1.0, 2.0], None), (6, None, None), (None, [1.0], None), (7, [], None),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    found = {r.vec_id: [tuple(n) for n in r.neighbours] for r in hamming_search.nearest(table, F.lit(True), 2).collect()}
    near = {0: [(1, 1), (1, 2)], 1: [(1, 0), (2, 2)], 2: [(1, 0), (2, 1)], 3: [], 4: [(1, 5)], 5: [(1, 4)]}
    assert {k: v for k, v in found.items() if k != 7} == near
    assert found.get(7, []) == []


def test_probes_flip_every_choice_of_bits(spark):
    # Nine bits in two segments: four and five bits long.
    queries = spark.createDataFrame([([5, 3], 9, 2)], "asked array<int>, size int, needed int")
    for radius in range(6):
        found = [tuple(r) for r in hamming_search.probes(queries, radius).select("segment", "value").collect()]
        expected = {(s, own ^ m) for s, own, n in ((0, 5, 4), (1, 3, 5)) for m in range(1 << n) if m.bit_count() == radius}
        assert len(found) == len(set(found)) and set(found) == expected
    first = hamming_search.probes(queries.withColumn("needed", F.lit(1)), 1).select("segment", "value").collect()
    assert {tuple(r) for r in first} == {(0, 5 ^ 1 << b) for b in range(4)}
