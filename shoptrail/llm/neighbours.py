"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of codes is a cell.
A vector is stored in its own cell and visits the nearest others, in the order
of how far it would have to move to get there, until the cells hold the target
share of vectors at the threshold.  Every vector found is verified in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import saved
from shoptrail.operators.components import connected_components

#: Vectors of a cell that are compared at once.
BLOCK = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centres for each half, and how far (squared) a vector looks beyond its own cell."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float

    def moves(self, x: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Own code of each row, and the squared distance that it has to move at least to get any other code."""
        centres = self.halves[half]
        far = (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)
        own = far.argmin(axis=1)
        codes, which = np.unique(own, return_inverse=True)
        apart = np.stack([((centres - centres[c]) ** 2).sum(axis=1) for c in codes])[which]
        return own, np.divide((far - far.min(axis=1)[:, None]) ** 2, 4 * apart, out=np.zeros_like(far), where=apart > 0)

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Own codes and moves of unit vectors, for both halves."""
        cut = len(self.halves[0][0])
        (a, to_a), (b, to_b) = self.moves(x[:, :cut], 0), self.moves(x[:, cut:], 1)
        return a, b, to_a, to_b

    def visited(self, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows with both codes of every cell they visit.

        Each code of the first half is paired with those of the second from
        near to far, and ends its sequence where both moves add up to more than
        the reach.  So the work grows with the cells visited, not with the grid.
        """
        order = np.argsort(to_b, axis=1, kind="stable")
        row, a = np.nonzero(to_a <= self.reach)
        found = []
        for b in order.T:
            on = to_a[row, a] + to_b[row, b[row]] <= self.reach
            row, a = row[on], a[on]
            if not len(row):
                break
            found.append((row, a, b[row]))
        row, a, b = (np.concatenate(c) for c in zip(*found))
        return row, a, b


def centres(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres; one that loses all its rows keeps its place."""
    found = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = (-2 * x @ found.T + (found * found).sum(axis=1)).argmin(axis=1)
        counts = np.bincount(own, minlength=len(found))
        sums = np.stack([np.bincount(own, x[:, d], len(found)) for d in range(x.shape[1])], axis=1)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


def train(sample: np.ndarray, k: int, threshold: float, recall: float) -> Codebooks:
    """Codebooks from unit vectors.  The reach is such that ``recall`` of random vectors at the threshold lie within it."""
    rng = np.random.default_rng(5)
    cut = sample.shape[1] // 2
    books = Codebooks((centres(sample[:, :cut], k, rng), centres(sample[:, cut:], k, rng)), 0.0)
    aside = rng.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1)[:, None] * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    near = threshold * sample + np.sqrt(1 - threshold**2) * aside
    _, _, to_a, to_b = books.cells(sample)
    a, b, _, _ = books.cells(near)
    rows = np.arange(len(sample))
    return Codebooks(books.halves, float(np.quantile(to_a[rows, a] + to_b[rows, b], recall)) + 1e-9)


def unit(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    x = x / np.abs(x).max(axis=1)[:, None]  # so that squares neither overflow nor vanish
    return x, np.linalg.norm(x, axis=1)


def links_of_length(classes: DataFrame, length: int, threshold: float, recall: float, sample_rows: int) -> tuple[DataFrame, DataFrame]:
    """(vec_id, links) to add up, and edges that connect what is linked, among vectors of one length."""
    classes = classes.where(F.size("embedding") == length)
    rows = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    x, norms = unit(rows.column("embedding").combine_chunks(), length)
    books = train(x / norms[:, None], max(2, int(np.sqrt(classes.count()) / 8)), threshold, recall)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, 1024):
                b = big.slice(start, 1024)
                x, norms = unit(b.column("embedding"), length)
                a, c, to_a, to_c = books.cells(x / norms[:, None])
                row, to, other = books.visited(to_a, to_c)
                home = (to == a[row]) & (other == c[row])
                width = len(books.halves[1])
                yield pa.RecordBatch.from_arrays([*b.take(pa.array(row)).columns, pa.array(to * width + other), pa.array(home)], names=[*b.schema.names, "cell", "home"])

    posted = saved(classes.mapInArrow(post, "label int, vec_id long, copies long, embedding array<float>, cell long, home boolean"), "cells")
    sizes = posted.where("home").groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = posted.join(sizes, ["label", "cell"]).withColumn("at", F.explode(F.expr("""
        concat(if(home, array(struct(pmod(xxhash64(vec_id), blocks) as block, 0 as visits)), array()),
               transform(sequence(0L, blocks - 1), b -> struct(b as block, 1 as visits)))"""))).select("label", "cell", "at.block", "at.visits", "vec_id", "copies", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, known = None, [], None
        for b in batches:
            keys = np.stack([b.column(c).to_numpy().astype(np.int64) for c in ("label", "cell", "block", "visits")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if tuple(keys[start][:3]) != here:
                    here, members, known = tuple(keys[start][:3]), [], None
                for low in range(start, end, 1024):
                    part = b.slice(low, min(1024, end - low))
                    x, norms = unit(part.column("embedding"), length)
                    rows = part.column("vec_id").to_numpy(), part.column("copies").to_numpy(), x, norms
                    if not keys[start][3]:
                        members.append(rows)
                    elif members:
                        if known is None:
                            known = [np.concatenate(c) for c in zip(*members)]
                            known.append(books.cells(known[2] / known[3][:, None])[2:])
                            known.append(np.arange(len(known[0])))
                        yield from found(rows, known)

    def found(visitors: tuple, known: list) -> Iterator[pa.RecordBatch]:
        ids, copies, x, norms = visitors
        others, other_copies, y, other_norms, (to_a, to_c), group = known
        linked = (x @ y.T / (norms[:, None] * other_norms) >= threshold) & (ids[:, None] != others)
        hit = np.flatnonzero(linked.any(axis=1))
        if not len(hit):
            return
        linked = linked[hit]
        a, c, _, _ = books.cells(x[hit] / norms[hit][:, None])
        unseen = linked & (to_a[:, a] + to_c[:, c] > books.reach).T  # the other vector doesn't visit this one's cell
        back = np.flatnonzero(unseen.any(axis=0))
        counts = [(ids[hit], linked @ other_copies), (others[back], copies[hit] @ unseen[:, back])]
        edges = []
        for i, row in zip(ids[hit].tolist(), linked):
            parts = np.unique(group[row])
            edges += [(i, int(others[p])) for p in parts]
            if len(parts) > 1:
                group[np.isin(group, parts)] = parts[0]
        for nodes, links in counts:
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.nulls(len(nodes), pa.int64())], names=["vec_id", "links", "other"])
        yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in edges], pa.int64()), pa.array([0] * len(edges), pa.int64()), pa.array([e[1] for e in edges], pa.int64())], names=["vec_id", "links", "other"])

    ordered = dealt.repartition("label", "cell", "block").sortWithinPartitions("label", "cell", "block", "visits")
    out = saved(ordered.mapInArrow(compare, "vec_id long, links long, other long"), "links")
    return out.where("other is null").select("vec_id", "links"), out.where("other is not null").select("vec_id", "other")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.9999, sample_rows: int = 10_000) -> DataFrame:
    """Groups of vectors of the same label linked by a cosine of at least ``threshold``.

    ``vectors`` has vec_id (unique, long), embedding and label (int).  Vectors
    that are null, zero or hold a null or non-finite component, and those
    without a label, are linked with nothing; vectors of different lengths
    aren't compared.  Returns one row per vector: vec_id, n_links (vectors
    linked directly), component_id (smallest vec_id reachable over links,
    itself included) and kept (vec_id is component_id).

    Codebooks come from at most ``sample_rows`` vectors, drawn by a hash; every
    vector is indexed.  Equal vectors are stored once and counted.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    usable = rows.where("""label is not null and size(embedding) > 1 and exists(embedding, x -> x <> 0)
        and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))""")
    usable = usable.withColumn("embedding", F.col("embedding").cast("array<float>"))
    classes = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).select("label", "vec_id", "copies", "embedding"), "classes")
    counts = edges = None
    for r in classes.select(F.size("embedding").alias("n")).distinct().collect():
        more = links_of_length(classes, r.n, threshold, recall, sample_rows)
        counts, edges = (more[0], more[1]) if counts is None else (counts.union(more[0]), edges.union(more[1]))
    if counts is None:
        return rows.selectExpr("vec_id", "0L as n_links", "vec_id as component_id", "true as kept")
    known = classes.join(counts.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
    known = known.join(connected_components(edges).toDF("vec_id", "component"), "vec_id", "left").selectExpr(
        "label", "embedding", "copies - 1 + coalesce(links, 0) as n_links", "coalesce(component, vec_id) as component_id")
    placed = usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(placed, "vec_id", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0L) as n_links", "coalesce(component_id, vec_id) as component_id",
    ).withColumn("kept", F.expr("vec_id = component_id"))
