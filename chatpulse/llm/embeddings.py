"""Near-duplicate embeddings: pairs of one label whose cosine reaches a threshold.

Each vector is turned by random rotations and reduced to the signs of its coordinates, together
with a correction factor: how well the signs stand for the vector.  The signs serve twice.

- Slices of them are bucket keys.  Close vectors differ in few signs, so they share a slice in at
  least one of several tables with near certainty; see `TABLES` for the odds.
- Within a bucket, signs and factor give an unbiased estimate of the inner product with another
  vector, and a bound on its error.  Only pairs whose upper bound reaches the threshold are
  computed exactly, in double precision.

Equal vectors are compared once, and a bucket too large for one task is compared in cells of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.components import connected_components
from chatpulse.sources.store import detach

COSINE = 0.98
# A sign differs with probability angle / pi, 0.064 at a cosine of 0.98.  A slice of 12 signs then
# agrees with probability 0.45, and at least one of 12 slices with probability 0.9992.
SIGNS = 12
TABLES = 12
CELL_ROWS = 1000
_CERTAINTY = 5.0  # standard errors that the bound allows for
_PAIRS_AT_ONCE = 200_000


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation; the same for every task and run."""
    return np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))[0]


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def slice_keys(unit: np.ndarray) -> np.ndarray:
    """The bucket of each vector in every table."""
    signs, number = [], 0
    while sum(part.shape[1] for part in signs) < SIGNS * TABLES:
        number += 1
        signs.append(unit @ rotation(unit.shape[1], number) > 0)
    bits = np.concatenate(signs, axis=1)[:, : SIGNS * TABLES].reshape(len(unit), TABLES, SIGNS)
    return bits @ (1 << np.arange(SIGNS))


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per vector and table."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            vectors = part.column("vector").flatten().to_numpy().reshape(-1, size)
            keys = slice_keys(unit_vectors(vectors))
            every = part.take(pa.array(np.repeat(np.arange(len(keys)), TABLES)))
            yield pa.RecordBatch.from_arrays(
                [
                    *(every.column(name) for name in ("id", "label", "copies")),
                    pa.array(((size * TABLES + np.arange(TABLES)) * (1 << SIGNS) + keys).ravel()),
                    pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(keys))),
                    pa.array([row.tobytes() for row in np.repeat(keys.astype(np.int16), TABLES, axis=0)], pa.binary()),
                    pa.array([row.tobytes() for row in np.repeat(vectors, TABLES, axis=0)], pa.binary()),
                ],
                ["id", "label", "copies", "bucket", "table", "keys", "body"],
            )


class _Codes:
    """Unit vectors with the signs of their rotation and the correction factor of each."""

    def __init__(self, unit: np.ndarray):
        self.unit, size = unit, unit.shape[1]
        self.turned = unit @ rotation(size, 0)
        self.signs = np.where(self.turned > 0, 1.0, -1.0) / np.sqrt(size)
        self.factor = np.einsum("ij,ij->i", self.signs, self.turned)
        spread = np.sqrt(np.maximum(1 - self.factor**2, 0)) / self.factor
        self.error = _CERTAINTY * spread / np.sqrt(max(size - 1, 1))

    def close(self, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
        """Which pairs reach the threshold: estimated first, and computed where that may be."""
        found = np.zeros(len(a), bool)
        for k in range(0, len(a), _PAIRS_AT_ONCE):
            x, y = a[k : k + _PAIRS_AT_ONCE], b[k : k + _PAIRS_AT_ONCE]
            estimate = np.einsum("ij,ij->i", self.signs[x], self.turned[y]) / self.factor[x]
            open_ = np.flatnonzero(estimate + self.error[x] >= cosine)
            found[k + open_] = np.einsum("ij,ij->i", self.unit[x[open_]], self.unit[y[open_]]) >= cosine
        return found


def _roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each place reaches through the links `a` - `b`."""
    lowest = ids.copy()
    while True:
        least = np.minimum(lowest[a], lowest[b])
        if (least == lowest[a]).all() and (least == lowest[b]).all():
            return lowest
        np.minimum.at(lowest, a, least)
        np.minimum.at(lowest, b, least)


def _compare(batches: Iterator[pa.RecordBatch], cosine: float, kind: type) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the rows arrive sorted by cell.

    Returns for each vector how many vectors it links to here, copies counted, and the smallest id
    it reaches here.  A pair that shares buckets in several tables counts in the first only.
    """

    def links(cells: pa.Table) -> pa.RecordBatch:
        names = ("cell", "side", "table", "id", "label", "copies")
        cell, side, table, ids, label, copies = (cells.column(c).to_numpy() for c in names)
        keys = np.frombuffer(b"".join(cells.column("keys").to_pylist()), np.int16).reshape(-1, TABLES)
        sizes = pc.binary_length(cells.column("body")).to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(cell))  # rows of the cell from here on
        count, pairs = np.zeros(len(ids), np.int64), [(np.zeros(0, np.int64),) * 2]
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            place = np.full(len(cell), -1)
            place[own] = np.arange(len(own))
            bodies = cells.column("body").take(pa.array(own)).to_pylist()
            codes = _Codes(unit_vectors(np.frombuffer(b"".join(bodies), kind).reshape(len(own), -1)))
            for step in range(1, int(left[own].max())):
                a = own[left[own] > step]
                b = a + step
                # A cell of two blocks compares across them only, as each block has its own cell.
                fits = ((side[a] != side[b]) | (side[a] < 0)) & (label[a] == label[b]) & (place[b] >= 0)
                a, b = a[fits], b[fits]
                first = np.argmax(keys[a] == keys[b], axis=1) == table[a]
                a, b = a[first], b[first]
                close = codes.close(place[a], place[b], cosine)
                pairs.append((a[close], b[close]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        np.add.at(count, a, copies[b])
        np.add.at(count, b, copies[a])
        lowest, some = _roots(ids, a, b), np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, count, lowest)], ["id", "links", "lowest"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        whole = int(np.searchsorted(cell, cell[-1]))
        if whole or (waiting and waiting[-1].column("cell")[-1].as_py() != cell[0]):
            yield links(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
            waiting = []
        waiting.append(batch.slice(whole))
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def _cells(keyed: DataFrame) -> DataFrame:
    """Give each row its cell; the rows of an oversized bucket go to one cell for each pair of blocks."""
    large = keyed.groupBy("label", "bucket").count().filter(F.col("count") > CELL_ROWS)
    large = large.select("label", "bucket", F.ceil(F.col("count") / CELL_ROWS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks)
    spread = keyed.join(large, ["label", "bucket"], "left").withColumn("own", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return spread.select(
        F.xxhash64("label", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).cast("long").alias("side"),
        *["table", "id", "label", "copies", "keys", "body"],
    )


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE
) -> DataFrame:
    """One row per vector: `n_links`, `component_id` and `kept`.

    Vectors of one label link from a cosine of `cosine` on; a component is named by its smallest
    id, and the vector with that id is kept.  Null vectors, zero vectors, vectors with a null or
    non-finite component and rows without a label link with nothing.  Vectors of different length
    do not link.  Links are found with a probability of at least 0.999 each; none is made up.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"), F.col(label).isNotNull().alias("labelled"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.filter(F.col("labelled") & finite & F.exists("vector", lambda x: x != 0))
    groups = detach(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    double = "double" in vectors.schema[vector].dataType.simpleString()
    kind = np.float64 if double else np.float32
    keyed = groups.mapInArrow(_bucketed, "id long, label long, copies long, bucket long, table int, keys binary, body binary")
    found = detach(
        _cells(keyed)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _compare(batches, cosine, kind), "id long, links long, lowest long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "lowest").distinct()).withColumnRenamed("node", "id")
    named = groups.join(links, "id", "left").join(components, "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    return rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
