"""Near-duplicates and nearest neighbours against comparing everything with everything."""

import random

import numpy as np
from pyspark.sql import functions as F

from skuforge.llm import neighbours, simhash


def _components(prints, distance):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(5)
    base = ["".join(pick.choices("etaoinshrdlu ", k=600)) for _ in range(40)]
    texts = [None, "", " ", "one", "one two three"]
    for text in base:  # copies with a few words changed
        texts += [text, text, *(" ".join("new" if pick.random() < 0.02 else w for w in text.split()) for _ in range(6))]
    docs = spark.createDataFrame([(i * 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    expected = _components([simhash.fingerprint((t or "").encode()) for t in texts], 4)
    least = {c: 2 * min(i for i, x in enumerate(expected) if x == c) for c in expected}
    for segments in (2, 3):
        got = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(7), segments=segments).collect()}
        assert [got[2 * i].component_id for i in range(len(texts))] == [least[c] for c in expected]
    assert got[0].fingerprint == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_neighbours_find_nearly_all_and_rank_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)  # full cells are split
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(1500, 24)).astype(np.float32)
    vectors[700:1200] = vectors[700]  # a third are copies of one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000, None, "x"), (5001, [0.0] * 24, "x"), (5002, [float("nan")] * 24, "x"), (5003, [1.0] * 3, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for i in range(0, 1500, 50):
        distance = np.sqrt(((vectors.astype(float) - vectors[i].astype(float)) ** 2).sum(1))
        order = [j for j in np.lexsort([np.arange(1500), distance]) if j != i][:10]
        found = [r for _, r in sorted((r["rank"], r) for r in got if r.query_id == i)]
        assert [r["rank"] for r in found] == list(range(1, 11)) and all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & set(order))
    assert hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(table.where("vec_id < 4"), F.lit(True)).groupBy("query_id").count().collect()
    assert sorted(map(tuple, few)) == [(i, 3) for i in range(4)]
    split, whole = [], []
    for most, found in ((50, split), (20_000, whole)):  # all rows are queries, so their side of a cell is split too
        monkeypatch.setattr(neighbours, "CELL_ROWS", most)
        found += sorted(map(tuple, neighbours.nearest_neighbours(table.where("vec_id < 900"), F.lit(True), 3).collect()))
    assert split == whole and len(whole) == 2700
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    random_ = np.random.default_rng(9)
    centre = random_.normal(size=16)
    near = {i: centre + 0.01 * (i + 1) * random_.normal(size=16) for i in range(40)}
    rows = [(i, v.tolist()) for i, v in near.items()] * 2  # every row twice
    rows += [(1, (near[0] + 1e-4 * random_.normal(size=16)).tolist()) for _ in range(30)]  # one id with many vectors close by
    vectors = np.array([v for _, v in rows])
    distance = np.linalg.norm(vectors - near[0], axis=1)
    least = {}
    for (i, _), d in zip(rows, distance):
        least[i] = min(d, least.get(i, d))
    expected = sorted((d, i) for i, d in least.items() if i)[:10]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r["rank"], r.vec_id, r.score) for r in neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect())
    assert [i for _, i, _ in got] == [i for _, i in expected]
    assert np.allclose([s for _, _, s in got], [d for d, _ in expected])
