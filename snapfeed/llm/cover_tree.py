"""Near-duplicate embeddings by joining cover trees.

A cover tree nests its points in nodes around centres, with a radius that halves
from level to level. Joining two trees compares nodes from the top: a pair of
nodes whose centres lie further apart than both radii and the threshold together
can hold no link and is dropped with all its points; one that lies within the
threshold as a whole is linked without looking further; only what is left goes
down to single points. The links found are exactly those of a full comparison.

The vectors are dealt to blocks around a few pivots, a tree is built for each
block, and every pair of blocks that can hold a link is joined in a task of its
own. What comes out are counts and a spanning forest, never all pairs. Vectors
that are spread evenly over many dimensions leave little to prune: then the
top-level comparison is all against all, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.links import components, spanning_links
from snapfeed.session import materialize

#: Radii of the levels. Unit vectors in many dimensions lie over 1 apart unless related, so wider nodes would prune nothing.
RADII = (0.5, 0.25, 0.125)
#: Most vectors in a block, and vectors of a length looked at to choose the blocks' pivots.
BLOCK = 8192
PIVOT_SAMPLE = 2048
#: Node pairs are pruned in single precision, and never when they miss by less than this.
SLACK = 1e-5
#: Cells of a distance matrix worked on together.
CELLS = 1 << 20


def unit_vectors(raw: list) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    points = np.array([np.asarray(v, np.float64) for v in raw])
    points /= np.abs(points).max(1, keepdims=True)  # so that no square over- or underflows
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point, its centre: centres are more than ``radius`` apart, and each point is that near to its own."""
    centre = np.full(len(points), -1)
    while len(free := np.flatnonzero(centre < 0)):
        some = free[:256]
        near = _distances(points[some], points[some]) <= radius
        new = []
        for i in range(len(some)):
            if not near[i, new].any():
                new.append(i)
        gap = _distances(points[free], points[some[new]])
        best = gap.argmin(1)
        covered = gap[np.arange(len(free)), best] <= radius
        centre[free[covered]] = some[new][best[covered]]
        centre[some[new]] = some[new]
    return centre


def nest(points: np.ndarray) -> np.ndarray:
    """The centre of each point's node on every level, by position; nodes lie within those above."""
    centres = np.repeat(np.arange(len(points))[:, None], len(RADII), axis=1)
    groups = [np.arange(len(points))]
    for level, radius in enumerate(RADII):
        below = []
        for group in groups:
            own = _net(points[group], radius)
            centres[group, level] = group[own]
            order = np.argsort(own, kind="stable")
            parts = np.split(group[order], np.flatnonzero(np.diff(own[order])) + 1)
            below += [part for part in parts if len(part) > 1]
        groups = below
    return centres


class _Tree:
    """Points sorted so that every node is a run, with each level's runs, centres and radii."""

    def __init__(self, rows: pd.DataFrame):
        path = np.stack(rows["path"].to_numpy())
        order = np.lexsort(path.T[::-1])
        at = rows["place"].to_numpy()
        where = np.empty(at.max() + 1, np.int64)
        where[at[order]] = np.arange(len(rows))
        path = path[order]
        self.ids = rows["node"].to_numpy(np.int64)[order]
        self.copies = rows["copies"].to_numpy(np.float64)[order]
        self.points = unit_vectors([rows["vector"].iloc[i] for i in order])
        self.found = np.zeros(len(rows))
        self.levels = []
        for level in range(len(RADII)):
            new = np.any(np.diff(path[:, : level + 1], axis=0, prepend=-1) != 0, axis=1)
            start = np.flatnonzero(new)
            centre = self.points[where[path[start, level]]]
            size = np.diff(start, append=len(rows))
            away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", self.points, np.repeat(centre, size, axis=0)), 0))
            self.levels.append((start, start + size, centre, np.maximum.reduceat(away, start)))


def join_trees(a: _Tree, b: _Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the points of two trees, reduced to what connects them; ``found`` counts each point's links."""
    reach = float(np.sqrt(2 - 2 * cosine))
    same = a is b

    def pairs(level: int, i0: int, i1: int, j0: int, j1: int) -> Iterator[tuple[int, int, int, float]]:
        (_, _, ca, ra), (_, _, cb, rb) = a.levels[level], b.levels[level]
        single = a.levels[level][1] - a.levels[level][0] == 1
        left, right = ca[i0:i1].astype(np.float32), cb[j0:j1].astype(np.float32).T
        far, wide = ra[i0:i1].astype(np.float32), (rb[j0:j1] + reach).astype(np.float32)
        step = max(1, CELLS // max(1, j1 - j0))
        for i in range(0, i1 - i0, step):
            dots = left[i : i + step] @ right
            limit = far[i : i + step, None] + wide
            limit *= limit
            dots *= 2
            dots += limit  # squared distance 2 - 2 dot <= limit
            p, q = np.nonzero(dots >= 2 - SLACK)
            x, y = p + i + i0, q + j0
            if same:
                once = (x < y) | (x == y) & ~single[x]
                x, y = x[once], y[once]
            gap = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", ca[x], cb[y]), 0))
            yield from zip([level] * len(x), x.tolist(), y.tolist(), gap.tolist())

    waiting = [pairs(0, 0, len(a.levels[0][0]), 0, len(b.levels[0][0]))]
    while waiting:
        step = next(waiting[-1], None)
        if step is None:
            waiting.pop()
            continue
        level, x, y, gap = step
        (start_a, stop_a, _, ra), (start_b, stop_b, _, rb) = a.levels[level], b.levels[level]
        p, q = slice(start_a[x], stop_a[x]), slice(start_b[y], stop_b[y])
        twice = same and x == y
        if gap + ra[x] + rb[y] < reach - SLACK:
            a.found[p] += b.copies[q].sum() - (a.copies[p] if twice else 0)
            if not twice:
                b.found[q] += a.copies[p].sum()
            members = np.concatenate([a.ids[p], b.ids[q]])
            yield members, np.full(len(members), members.min())
        elif level + 1 < len(RADII) and (p.stop - p.start) * (q.stop - q.start) > 4096:
            i, j = a.levels[level + 1][0], b.levels[level + 1][0]
            waiting.append(pairs(level + 1, *np.searchsorted(i, [p.start, p.stop]), *np.searchsorted(j, [q.start, q.stop])))
        else:
            step = max(1, CELLS // (q.stop - q.start))
            for i in range(p.start, p.stop, step):
                part = slice(i, min(i + step, p.stop))
                linked = a.points[part] @ b.points[q].T >= cosine
                if twice:
                    linked[np.arange(part.start, part.stop) - part.start, np.arange(part.start, part.stop) - q.start] = False
                a.found[part] += linked @ b.copies[q]
                if not twice:
                    b.found[q] += a.copies[part] @ linked
                left, right = np.nonzero(linked)
                if len(left):
                    yield spanning_links(a.ids[part][left], b.ids[q][right])


def near_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """(id, n_links, component_id, kept) for each row; ids must be whole numbers.

    ``n_links`` counts the other vectors with at least this cosine,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the
    row that bears it. Vectors link only with others of their length; null, empty,
    zero and not finite ones link with nothing. Equal vectors are compared once
    and counted each. Rows with a null id link and are counted, but name no group.
    """
    v = F.col(vector_col)
    fit = F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(fit, v).alias("vector"))
    # One row for equal vectors. Its number is the smallest id; those without any take a negative hash.
    number = F.coalesce(F.min("id"), -F.abs(F.xxhash64("vector")) - 1)
    distinct = materialize(
        rows.where("vector is not null").groupBy("vector").agg(number.alias("node"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    )
    totals = {r["n"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("n")).count().collect()}
    if not totals:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    # Pivots are numbered through all lengths. Vectors that fit one block need only one.
    size = F.size("vector")
    large = size.isin([n for n, count in totals.items() if count > BLOCK])
    spread = F.when(large, F.pmod(F.xxhash64("node"), F.lit(PIVOT_SAMPLE))).otherwise(0)
    sample = distinct.groupBy(size.alias("n"), spread.alias("k")).agg(F.min_by("vector", "node").alias("vector")).orderBy("n", "k").collect()
    centres: list[np.ndarray] = []
    pivots: dict[int, tuple[int, np.ndarray]] = {}
    for n, some in groupby(sample, key=lambda r: r["n"]):
        points = unit_vectors([r["vector"] for r in some])
        own = points[:1]
        while len(own) < min(-(-totals[n] // BLOCK), 64, len(points)):  # each next pivot as far as possible from the others
            own = np.vstack([own, points[_distances(points, own).min(1).argmax()]])
        pivots[n] = len(centres), own
        centres.extend(own)

    @F.pandas_udf("pivot int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        lengths = np.array([len(v) for v in vectors], np.int64)
        pivot, away = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            start, own = pivots[int(n)]
            gap = _distances(unit_vectors([vectors.iloc[i] for i in at]), own)
            pivot[at], away[at] = start + gap.argmin(1), gap.min(1)
        return pd.DataFrame({"pivot": pivot, "away": away})

    placed = materialize(distinct.withColumn("at", nearest("vector")).select("node", "copies", "vector", "at.*"))
    cells = placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).orderBy("pivot").collect()
    parts = {c["pivot"]: -(-c["n"] // BLOCK) for c in cells}
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    partners = {
        c["pivot"]: [
            first[d["pivot"]] + k
            for d in cells
            if len(centres[c["pivot"]]) == len(centres[d["pivot"]])
            and _distances(centres[c["pivot"]][None], centres[d["pivot"]][None])[0, 0] <= c["radius"] + d["radius"] + reach
            for k in range(parts[d["pivot"]])
        ]
        for c in cells
    }
    as_map = lambda d: F.create_map([x for k, v in d.items() for x in (F.lit(k), F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v))])
    block = as_map(first)[F.col("pivot")] + F.pmod(F.xxhash64("node"), as_map(parts)[F.col("pivot")]).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        path = nest(unit_vectors(list(rows["vector"])))
        return rows.assign(place=np.arange(len(rows)), path=list(path.astype(np.int32)))

    kind = distinct.schema["vector"].dataType.simpleString()
    schema = f"node long, copies long, vector {kind}, partners array<int>, block int, place int, path array<int>"
    trees = placed.select("node", "copies", "vector", as_map(partners)[F.col("pivot")].alias("partners"), block.alias("block"))
    trees = materialize(trees.groupBy("block").applyInPandas(build, schema))
    met = trees.withColumn("other", F.explode("partners")).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "node", "copies", "vector", "place", "path"
    )

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [_Tree(part) for _, part in rows.groupby("block")]
        if rows["a"].iloc[0] != rows["b"].iloc[0] and len(sides) < 2:
            return pd.DataFrame({"node": [], "other": [], "links": []})
        links = list(join_trees(sides[0], sides[-1], cosine))
        node, other = spanning_links(*map(np.concatenate, zip(*links))) if links else (np.zeros(0, np.int64),) * 2
        counted = [pd.DataFrame({"node": t.ids, "other": t.ids, "links": t.found.astype(np.int64)})[t.found > 0] for t in dict.fromkeys(sides)]
        return pd.concat([pd.DataFrame({"node": node, "other": other, "links": 0}), *counted])

    found = materialize(met.groupBy("a", "b").applyInPandas(join, "node long, other long, links long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(found.where("node <> other").select("node", "other"))
    grouped = distinct.join(labels, "node", "left").join(links, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    members = grouped.join(named, "label").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(members, rows["vector"] == members["same"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )
