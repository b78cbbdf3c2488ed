"""Vector operators against all-against-all computation in double precision."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.embedding_pairs import near_duplicate_vectors
from ledgerlake.llm.vector_search import highest, nearest_vectors


def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 16)).astype(np.float32)
    x[50:80] = x[:30] + rng.normal(size=(30, 16)).astype(np.float32) * 0.35
    x[80:90] = x[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(200, None, "x"), (201, [0.0] * 16, "x"), (202, [float("nan")] * 16, "x"), (203, [None] + [1.0] * 15, "x"), (204, [], "x")]
    return x.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, kept string").repartition(3)


def test_links_equal_all_pairs(spark):
    x, df = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    part = np.arange(len(x))
    for _ in x:
        part = np.minimum(part, np.where(links, part, len(x)).min(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert len(got) == 155 and all(got[i] == (0, i, True) for i in range(200, 205))
    assert all(got[i] == (links[i].sum(), part[i], part[i] == i) for i in range(len(x)))
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_search_finds_the_nearest(spark):
    x, df = vectors(spark)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id])
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(len(x)), -score))[:10].tolist()))
    assert len(got) == 8 and hits >= 0.9 * 80
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_highest_scores_keep_the_order_of_a_full_sort():
    rng = np.random.default_rng(5)
    for n, k in ((0, 3), (3, 3), (50, 3), (50, 50), (400, 20)):
        score, ids = rng.integers(0, 9, n) / 4, rng.integers(0, 30, n)  # many ties, and ids that repeat
        assert highest(score, ids, k).tolist() == np.lexsort((ids, -score))[:k].tolist()


def test_search_breaks_ties_by_id_and_keeps_repeated_and_null_ids(spark):
    rows = [(i, [1.0, 0.0]) for i in (9, 3, 3, 7, 5)] + [(None, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (4, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(df, F.col("vec_id") == 9, k=6).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2.0), (3, 1.0), (3, 1.0), (5, 1.0), (7, 1.0), (np.iinfo(np.int64).max, 1.0)]
