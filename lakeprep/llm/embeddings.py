"""Near-duplicate embeddings by a dual traversal of cover trees, exact at the threshold.

Vectors of length 1 lie on a sphere, where a cosine of 0.9 is a distance of sqrt(0.2). They are dealt
into cells around pivots and each cell into tiles of bounded size, so a hot region spreads over many
tiles. Each tile grows one cover tree, which is stored with its vectors: levels of centres with halving
radii, where the centres of a level stay centres below it. A task compares two blocks of a few tiles,
by walking the trees of two tiles together. A pair of nodes is dropped, with all that hangs below, when
their centres are further apart than both covering radii and the link distance; what reaches the bottom
is compared in double precision. Pairs of cells whose radii rule out a link are never sent to a task.

A task returns each vector's number of links and one edge per linked vector, not the pairs, so a
group of thousands of equal vectors costs a row per vector and tile.

Defined results: vectors that are NULL, empty, zero, or hold NULL, NaN or infinite components link
with nothing, and neither do vectors of different length. Of rows with equal ids the largest vector
counts. Rows with a NULL id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.components import connected_components
from lakeprep.session import WorkTable

# Vectors per tile: bounds the memory that comparing two tiles takes.
TILE = 2048

# Tiles per block. A vector is sent once for each block that it is compared with.
BLOCK_TILES = 4

# Pivots are drawn from the vectors with the smallest hashes of their id; they only group vectors.
MOST_PIVOTS = 64

RADII = (1.0, 0.5, 0.25)

# Pairs whose distances are computed one by one at a time.
STEP = 200_000

# One by one, a pair takes about as long as this many pairs of a matrix product.
PRODUCT_GAIN = 30


def unit_rows(lists: pa.Array) -> np.ndarray:
    """The vectors of a list array as rows of length 1, in double precision."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def cover_tree(points: np.ndarray) -> list[np.ndarray]:
    """For each radius, the centre that every point hangs under, from the widest level down."""
    n = len(points)
    centre_of, seeds = [], np.empty(0, np.int64)
    for radius in RADII:
        near = np.empty((n, n), bool)
        for i in range(0, n, 512):
            near[i : i + 512] = points[i : i + 512] @ points.T >= 1 - radius * radius / 2
        centre = np.full(n, -1)
        centre[seeds] = seeds
        alone = (near.sum(1) <= 1) & (centre < 0)
        centre[alone] = np.flatnonzero(alone)
        for i in [*seeds, *np.flatnonzero(centre < 0)]:
            if centre[i] in (-1, i):
                centre[near[i] & (centre < 0)] = i
                centre[i] = i
        centre_of.append(centre)
        seeds = np.flatnonzero(centre == np.arange(n))
    # A point hangs under its finest centre, that one under its own centre a level up, and so on.
    path = [centre_of[-1]]
    for centre in reversed(centre_of[:-1]):
        path.append(centre[path[-1]])
    return path[::-1]


def _nodes(points: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of a level, their covering radii, and each point's node."""
    centres, node = np.unique(centre, return_inverse=True)
    gaps = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, points[centre])))
    radii = np.zeros(len(centres))
    np.maximum.at(radii, node, gaps)
    return centres, radii, node


def tree_levels(points: np.ndarray, path: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The nodes of each level of a tree, as in :func:`_nodes`, and the points themselves as the last one."""
    every = np.arange(len(points))
    return [_nodes(points, centre) for centre in path] + [(every, np.zeros(len(points)), every)]


def linked_pairs(a: np.ndarray, b: np.ndarray, levels_a: list, levels_b: list, least: float):
    """Yields index arrays of the pairs of rows of ``a`` and ``b`` with a cosine of ``least`` or more."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    left, right = np.zeros(1, np.int64), np.zeros(1, np.int64)
    up_a, up_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    for (ca, ra, na), (cb, rb, nb) in zip(levels_a[:-1], levels_b[:-1]):
        # Nodes stay if 2 - 2 cos <= (r + q)^2, that is cos + rq + r^2 / 2 + q^2 / 2 >= 1, with q = rb + reach.
        q = rb + reach
        wide_a = np.column_stack([a[ca], ra, ra * ra / 2, np.ones(len(ra))])
        wide_b = np.column_stack([b[cb], q, np.ones(len(q)), q * q / 2])
        kept = list(_close(wide_a, wide_b, up_a[ca], up_b[cb], left, right, 1 - 1e-9))
        if not kept:
            return
        left, right = (np.concatenate(k) for k in zip(*kept))
        up_a, up_b = na, nb
    yield from _close(a, b, up_a, up_b, left, right, least)


def _close(a, b, up_a, up_b, left, right, least):
    """The pairs of rows below the node pairs (left, right) whose inner product is ``least`` or more.

    If many pairs are left, all products come from a matrix product; else each pair's is computed alone.
    """
    pairs = np.bincount(up_a)[left] @ np.bincount(up_b)[right]
    if pairs * PRODUCT_GAIN < len(a) * len(b):
        for x, y in _children(left, right, up_a, up_b):
            close = np.einsum("ij,ij->i", a[x], b[y]) >= least
            if close.any():
                yield x[close], y[close]
        return
    open_pairs = np.zeros((up_a.max() + 1, up_b.max() + 1), bool)
    open_pairs[left, right] = True
    for start in range(0, len(a), 256):
        rows = np.arange(start, min(start + 256, len(a)))
        close = a[rows] @ b.T >= least
        if not open_pairs.all():
            close &= open_pairs[up_a[rows]][:, up_b]
        x, y = np.divmod(np.flatnonzero(close), len(b))
        if len(x):
            yield x + start, y


def _children(left: np.ndarray, right: np.ndarray, up_a: np.ndarray, up_b: np.ndarray):
    """All pairs of children of the node pairs (left, right), in runs; ``up`` is each child's parent."""
    order_a, order_b = np.argsort(up_a, kind="stable"), np.argsort(up_b, kind="stable")
    edge_a = np.searchsorted(up_a[order_a], np.arange(up_a.max(initial=0) + 2))
    edge_b = np.searchsorted(up_b[order_b], np.arange(up_b.max(initial=0) + 2))
    many_a, many_b = np.diff(edge_a)[left], np.diff(edge_b)[right]
    ends = np.cumsum(many_a * many_b)
    start = 0
    while start < len(left):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + STEP)))
        size = (many_a * many_b)[start:stop]
        pair = np.repeat(np.arange(start, stop), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        x = order_a[edge_a[left[pair]] + at // many_b[pair]]
        y = order_b[edge_b[right[pair]] + at % many_b[pair]]
        yield x, y
        start = stop


def _links(ids_a, ids_b, pairs, same: bool) -> pa.Table:
    """``id``, ``links`` and ``root``: each linked vector's number of links, and an id that it is connected to."""
    ids = np.concatenate([ids_a, ids_b])
    count, root = np.zeros(len(ids), np.int64), ids.copy()
    found = []
    for x, y in pairs:
        if same:
            x, y = x[x < y], y[x < y]
        y = y if same else y + len(ids_a)
        count += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
        found.append((x, y))
    changed = True
    while changed:  # smallest ids spread along the links until nothing changes
        before = root.copy()
        for x, y in found:
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
        changed = bool((root != before).any())
    some = count > 0
    return pa.table({"id": ids[some], "links": count[some], "root": root[some]})


def near_embeddings(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors with a cosine of ``least`` or more),
    ``component_id`` (smallest id reachable by links) and ``kept``."""
    spark = vectors.sparkSession
    one = (
        vectors.where(F.col(f"`{key}`").isNotNull())
        .groupBy(F.col(f"`{key}`").cast("long").alias("id"))
        .agg(F.max(F.col(f"`{vector}`").cast("array<double>")).alias("v"))
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = one.where((F.size("v") > 0) & finite & F.exists("v", lambda x: x != 0))
    held = WorkTable(usable.withColumn("dim", F.size("v")), "vectors").df
    blocks = max(1, -(-held.count() // (TILE * BLOCK_TILES)))
    drawn = held.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, blocks)).select("v").collect()
    pivots = {}
    for r in drawn:
        pivots.setdefault(len(r.v), []).append(r.v)
    pivots = {d: unit_rows(pa.array(rows, pa.list_(pa.float64()))) for d, rows in pivots.items()}

    @F.arrow_udf("struct<cell:int,gap:double>")
    def nearest(lists: pa.Array) -> pa.Array:
        cells, gaps = np.zeros(len(lists), np.int32), np.full(len(lists), 2.0)
        sizes = np.array([len(x) for x in lists])
        for d in set(sizes.tolist()) & set(pivots):
            rows = np.flatnonzero(sizes == d)
            cosine = unit_rows(lists.take(pa.array(rows))) @ pivots[d].T
            cells[rows] = cosine.argmax(1)
            gaps[rows] = np.sqrt(np.maximum(0, 2 - 2 * cosine.max(1)))
        return pa.StructArray.from_arrays([pa.array(cells), pa.array(gaps)], ["cell", "gap"])

    placed = WorkTable(held.withColumn("at", nearest("v")).select("id", "v", "dim", "at.*"), "vector-cells").df
    cells = placed.groupBy("dim", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("radius")).collect()
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def may_link(p, q) -> bool:
        centres = pivots.get(p.dim)
        if centres is None or p.cell == q.cell:
            return True
        return np.linalg.norm(centres[p.cell] - centres[q.cell]) <= p.radius + q.radius + reach

    # At most MOST_PIVOTS cells for each length of vector, so these tables are small.
    tiles = {(c.dim, c.cell): -(-c.n // TILE) for c in cells}
    sizes = spark.createDataFrame([(*c, n) for c, n in tiles.items()], "dim int, cell int, tiles int")
    partners = spark.createDataFrame(
        [
            (p.dim, p.cell, q.cell, -(-tiles[q.dim, q.cell] // BLOCK_TILES))
            for p in cells
            for q in cells
            if p.dim == q.dim and may_link(p, q)
        ],
        "dim int, cell int, other int, other_blocks int",
    )

    def grow(table: pa.Table) -> pa.Table:
        path = np.stack(cover_tree(unit_rows(table["v"].combine_chunks())), 1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(path.astype(np.int32).ravel()), len(RADII))
        at = pa.array(np.arange(len(path), dtype=np.int32))
        return table.append_column("at", at).append_column("path", lists.cast(pa.list_(pa.int32())))

    tile = F.pmod(F.xxhash64("id"), "tiles").cast("int")
    trees = WorkTable(
        placed.join(F.broadcast(sizes), ["dim", "cell"])
        .select("id", "v", "dim", "cell", tile.alias("tile"))
        .groupBy("dim", "cell", "tile")
        .applyInArrow(grow, "id long, v array<double>, dim int, cell int, tile int, at int, path array<int>"),
        "vector-trees",
    ).df
    sent = (
        trees.join(F.broadcast(partners), ["dim", "cell"])
        .withColumn("mine", F.struct("cell", F.floor(F.col("tile") / BLOCK_TILES).cast("int").alias("block")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        .withColumn("theirs", F.struct(F.col("other").alias("cell"), F.col("block")))
        .select(
            *("id", "v", "dim", "tile", "at", "path"),
            F.least("mine", "theirs").alias("low"),
            F.greatest("mine", "theirs").alias("high"),
            (F.col("mine") <= F.col("theirs")).alias("is_low"),
        )
    )

    def planted(table: pa.Table, is_low: bool) -> list[tuple[np.ndarray, np.ndarray, list]]:
        """Ids, points and tree levels of each tile of a block."""
        low, tile, at = (table[c].to_numpy() for c in ("is_low", "tile", "at"))
        out = []
        for t in np.unique(tile[low == is_low]):
            rows = np.flatnonzero((low == is_low) & (tile == t))
            part = table.take(pa.array(rows[np.argsort(at[rows])]))
            points = unit_rows(part["v"].combine_chunks())
            path = part["path"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            out.append((part["id"].to_numpy(), points, tree_levels(points, list(path.T))))
        return out

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        one_block = table["low"][0] == table["high"][0]
        lows = planted(table, True)
        highs = lows if one_block else planted(table, False)
        found = [_links(np.empty(0, np.int64), np.empty(0, np.int64), [], False)]
        for i, (ids_a, a, levels_a) in enumerate(lows):
            for j, (ids_b, b, levels_b) in enumerate(highs):
                if one_block and j < i:
                    continue
                same = one_block and i == j
                found.append(_links(ids_a, ids_b[:0] if same else ids_b, linked_pairs(a, b, levels_a, levels_b, least), same))
        return pa.concat_tables(found)

    found = WorkTable(
        sent.groupBy("dim", "low", "high").applyInArrow(compare, "id long, links long, root long"), "embedding-links"
    ).df
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(one.select(F.col("id").alias("node")), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    return (
        groups.join(counts, F.col("node") == F.col("id"), "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.col("component").alias("component_id"),
            (F.col("node") == F.col("component")).alias("kept"),
        )
    )
