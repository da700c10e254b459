from __future__ import annotations

import numpy as np

from chatpulse.llm import embeddings


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres, rows = rng.standard_normal((12, 32)), []
    for k in range(700):
        v = centres[k % 12] + rng.standard_normal(32) * rng.choice([0.05, 0.1, 0.2])
        rows.append([float(x) for x in v * rng.choice([0.01, 1, 50])])
    rows += [rows[0]] * 40 + [rows[5]] * 3
    rows += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32]
    labels = [None if k % 97 == 3 else k % 12 % 5 for k in range(len(rows))]
    return [(k, v, label, "x") for k, (v, label) in enumerate(zip(rows, labels, strict=True))]


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    unit = np.zeros((len(rows), 32))
    for k, v, _, _ in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            unit[k] = np.array(v) / np.linalg.norm(v)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    close = (unit @ unit.T >= embeddings.COSINE) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(close, False)
    component = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(component, np.where(close, component, len(rows)).min(axis=1))
        if (new == component).all():
            break
        component = new
    return {k: (int(close[k].sum()), int(component[k])) for k in range(len(rows))}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 20)  # so that buckets are split into cells
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, body string")
    want = expected(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(frame.repartition(4)).collect()}
    assert set(got) == set(want)
    links, right = sum(n for n, _ in want.values()), sum(n for n, _ in got.values())
    assert all(got[k][0] <= want[k][0] for k in want)
    assert right >= 0.998 * links > 1000
    assert sum(got[k][1] == want[k][1] for k in want) >= 0.99 * len(want)


def test_no_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
