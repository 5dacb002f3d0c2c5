"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Vectors are dealt into shards, and each shard gets a graph: every vector
links to near ones that lie in different directions, on a ladder of layers
where each holds about a sixteenth of the one below.  A query walks down the
layers with a beam of candidates and then spreads over all vectors within the
threshold; in its own shard it starts from its own place.  Every vector
queries every shard.  A sample of the queries is
also answered by brute force; while too many links are missing, all of them
are repeated with a beam of twice the width.  Cosines are confirmed in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import connected_components
from .tables import stored

# Most vectors of a shard, about; a shard's graph takes some 400 bytes a vector and dimension 64.
SHARD = 65_536
# Vectors that query a shard together in one task.
BLOCK = 8_192
LINKS = 24
_CANDIDATES = 48
# Vectors to a cell, about, and the nearest cells that each vector is a candidate in.
_CELL, _CELLS = 512, 4
_BEAM = 16
_AUDITED = 64
RECALL = 0.98
# Cosines in single precision are this close to the exact ones.
_SLACK = 1e-4


def build_layers(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, links) from the widest layer to the narrowest; links are rows of members, -1 for none.

    The candidates for links are the nearest vectors of a few cells around each one.
    """
    order, layers, size = np.random.default_rng(seed).permutation(len(vectors)), [], len(vectors)
    while True:
        members = order[:size]
        layers.append((members, _link(vectors[members])))
        if size <= _CANDIDATES:
            return layers
        size = max(1, size // 16)


def _cells(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, candidates): each point once as a row, with the points around it, itself included.

    The first points, which come in random order, are the middles of the cells.
    """
    n = len(points)
    count = n // _CELL
    if count <= 2 * _CELLS:
        yield np.arange(n), np.arange(n)
        return
    nearest = np.empty((n, _CELLS), np.int32)
    for at in range(0, n, 4096):
        near = points[at:at + 4096] @ points[:count].T
        top = np.argpartition(-near, _CELLS - 1, 1)[:, :_CELLS]
        nearest[at:at + 4096] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), 1), 1)
    by_home, by_cell = np.argsort(nearest[:, 0], kind="stable"), np.argsort(nearest.ravel(), kind="stable")
    homes, cells = nearest[by_home, 0], nearest.ravel()[by_cell]
    for cell in range(count):
        rows = by_home[slice(*np.searchsorted(homes, [cell, cell + 1]))]
        if len(rows):
            yield rows, by_cell[slice(*np.searchsorted(cells, [cell, cell + 1]))] // _CELLS


def _link(points: np.ndarray) -> np.ndarray:
    """Links of each point to near points that are nearer to it than to one another, and back."""
    n = len(points)
    chosen = np.full((n, LINKS), -1, np.int32)
    for rows, around in ((rows[at:at + 256], around) for rows, around in _cells(points) for at in range(0, len(rows), 256)):
        width = min(_CANDIDATES, len(around) - 1)
        if not width:
            continue
        near = points[rows] @ points[around].T
        near[np.arange(len(rows)), np.searchsorted(around, rows)] = -2
        top = np.argpartition(-near, width - 1, 1)[:, :width]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), 1), 1)
        own, top = np.take_along_axis(near, top, 1), around[top]
        among = np.einsum("bid,bjd->bij", points[top], points[top], optimize=True)
        kept = np.zeros(top.shape, bool)
        for j in range(width):
            kept[:, j] = ~(kept[:, :j] & (among[:, j, :j] > own[:, j, None])).any(1) & (kept[:, :j].sum(1) < LINKS // 2)
        first = np.argsort(~kept, 1, kind="stable")[:, :LINKS // 2]
        chosen[rows, :first.shape[1]] = np.take_along_axis(top, first, 1)
    # The other half of each row takes links back, nearest first, so that every point can be reached.
    source, target = np.repeat(np.arange(n), LINKS // 2), chosen[:, :LINKS // 2].ravel()
    source, target = source[target >= 0], target[target >= 0]
    nearness = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-nearness, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS - LINKS // 2
    chosen[target[fits], LINKS // 2 + place[fits]] = source[fits]
    return chosen


def search(vectors: np.ndarray, layers, queries: np.ndarray, own: np.ndarray, threshold: float,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions found at ``threshold`` or more.

    ``own`` has each query's place among the vectors, -1 for none.  With the
    narrowest beam, queries that have one start there; all others, and all
    with a wider beam, walk down the layers.
    """
    place = np.full(len(vectors), -1)
    place[layers[0][0]] = np.arange(len(vectors))
    at_home = (own >= 0) & (beam <= _BEAM)
    pairs = [np.flatnonzero(at_home) * len(vectors) + place[own[at_home]]]
    if not at_home.all():
        away = np.flatnonzero(~at_home)
        pairs.append((away[:, None] * len(vectors) + place[_descend(vectors, layers, queries[away], beam)]).ravel())
    query, vector = _spread(vectors[layers[0][0]], layers[0][1], queries, np.unique(np.concatenate(pairs)), threshold)
    return query, layers[0][0][vector]


def _descend(vectors, layers, queries, beam) -> np.ndarray:
    """The nearest vectors found from the narrowest layer down to the widest."""
    starts = None
    for members, links in reversed(layers):
        if starts is None:
            entries = np.tile(np.arange(min(len(members), beam)), (len(queries), 1))
        else:
            place = np.full(len(vectors), -1)
            place[members] = np.arange(len(members))
            entries = place[starts]
        starts = members[_walk(vectors[members], links, queries, entries, beam)]
    return starts


def _walk(points, links, queries, entries, beam) -> np.ndarray:
    """Beam search of all queries side by side: the positions of the best ``beam`` points met."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    seen[rows, entries] = True
    best, near = entries, np.einsum("qd,qed->qe", queries, points[entries])
    done = np.zeros(best.shape, bool)
    while not done.all():
        nxt = np.argsort(np.where(done, 2.0, -near), 1)[:, :4]
        fresh_from = np.take_along_axis(best, nxt, 1)
        fresh_from = np.where(np.take_along_axis(done, nxt, 1), -1, fresh_from)
        np.put_along_axis(done, nxt, True, 1)
        fresh = np.where(fresh_from[..., None] >= 0, links[fresh_from], -1).reshape(len(queries), -1)
        fresh = np.sort(fresh, 1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh[seen[rows, fresh]] = -1
        seen[rows, fresh] = True
        nearness = np.where(fresh >= 0, np.einsum("qd,qed->qe", queries, points[fresh]), -3)
        best, near = np.hstack([best, fresh]), np.hstack([near, nearness])
        done = np.hstack([done, fresh < 0])
        if best.shape[1] > beam:
            top = np.argpartition(-near, beam - 1, 1)[:, :beam]
            best, near, done = (np.take_along_axis(x, top, 1) for x in (best, near, done))
    return np.where(best >= 0, best, best[:, :1].clip(0))


def _spread(points, links, queries, pairs, threshold) -> tuple[np.ndarray, np.ndarray]:
    """From the pairs of query and point given, follow links to all further points within the threshold."""
    n = len(points)
    near = lambda p: np.einsum("ij,ij->i", queries[p // n], points[p % n]) >= threshold
    fresh = pairs[near(pairs)]
    kept, seen = fresh, fresh
    while len(fresh):
        nxt = links[fresh % n]
        nxt = np.unique(((fresh // n)[:, None] * n + nxt)[nxt >= 0])
        nxt = np.setdiff1d(nxt, seen, assume_unique=True)
        seen = np.union1d(seen, nxt)
        fresh = nxt[near(nxt)]
        kept = np.concatenate([kept, fresh])
    return kept // n, kept % n


def audited_search(vectors: np.ndarray, layers, queries: np.ndarray, own: np.ndarray,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Search with wider and wider beams until a sample finds ``RECALL`` of its true links."""
    sample = np.random.default_rng(1).permutation(len(queries))[:_AUDITED]
    truth = int((queries[sample] @ vectors.T >= threshold).sum())
    beam = _BEAM
    while truth and beam < len(vectors):
        if len(search(vectors, layers, queries[sample], own[sample], threshold, beam)[0]) >= RECALL * truth:
            break
        beam *= 2
    parts = [search(vectors, layers, queries[i:i + 256], own[i:i + 256], threshold, beam) for i in range(0, len(queries), 256)]
    return (np.concatenate([q + 256 * i for i, (q, _) in enumerate(parts)]), np.concatenate([v for _, v in parts]))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def embedding_links(embeddings: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding", shard_size: int = SHARD) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the row that has it.
    Vectors that are null, zero or hold null or non-finite components link
    with nothing; vectors of different lengths do not link.  Equal vectors
    are searched for once and count as often as they occur.
    """
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    usable = (F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    distinct = stored(rows.filter(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
                      "distinct_vectors")
    n = distinct.count()
    shards, blocks = max(1, -(-n // shard_size)), max(1, -(-n // BLOCK))
    dealt = distinct.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"),
                            F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)).alias("block"))

    def graph(table: pa.Table) -> pa.Table:
        layers = build_layers(_unit(_matrix(table, "vector")).astype(np.float32))
        links = [[] for _ in range(table.num_rows)]
        for members, rows_of_links in layers:
            for m, row in zip(members.tolist(), members[rows_of_links] * (rows_of_links >= 0) - (rows_of_links < 0)):
                links[m].append(row.tolist())
        return (table.select(["shard", "width", "node", "copies", "vector"])
                .append_column("place", pa.array(np.arange(table.num_rows)))
                .append_column("links", pa.array(links, pa.list_(pa.list_(pa.int32())))))

    graphs = stored(dealt.groupBy("shard", "width").applyInArrow(
        graph, "shard long, width int, node long, copies long, vector array<float>, place long, links array<array<int>>"),
        "vector_graphs")

    def answer(shard: pa.Table, block: pa.Table) -> pa.Table:
        none = {"node": [], "found": [], "other": []}
        if not shard.num_rows or not block.num_rows:
            return pa.table(none, schema=answers)
        shard = shard.sort_by("place")
        exact, asked = _unit(_matrix(shard, "vector")), _unit(_matrix(block, "vector"))
        links = shard["links"].to_pylist()
        layers = []
        for level in range(max(map(len, links))):
            members = np.array([i for i, own in enumerate(links) if len(own) > level])
            place = np.full(len(links) + 1, -1, np.int32)
            place[members] = np.arange(len(members))
            layers.append((members, place[np.array([links[i][level] for i in members])]))
        order = np.argsort(shard["node"].to_numpy())
        near = order[np.searchsorted(shard["node"].to_numpy(), block["node"].to_numpy(), sorter=order).clip(max=len(order) - 1)]
        own = np.where(shard["node"].to_numpy()[near] == block["node"].to_numpy(), near, -1)
        q, v = audited_search(exact.astype(np.float32), layers, asked.astype(np.float32), own, threshold - _SLACK)
        node, other = block["node"].to_numpy()[q], shard["node"].to_numpy()[v]
        right = (np.einsum("ij,ij->i", asked[q], exact[v]) >= threshold) & (node != other)
        found = np.bincount(q[right], shard["copies"].to_numpy()[v[right]], block.num_rows).astype(np.int64)
        forest = _forest(node[right], other[right])
        counted = np.flatnonzero(found)
        return pa.table({"node": [*block["node"].to_numpy()[counted].tolist(), *(a for a, _ in forest)],
                         "found": [*found[counted].tolist(), *[None] * len(forest)],
                         "other": [*[None] * len(counted), *(b for _, b in forest)]}, schema=answers)

    answers = pa.schema([("node", pa.int64()), ("found", pa.int64()), ("other", pa.int64())])
    asked_of = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asking = dealt.drop("shard").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = stored(asked_of.groupBy("shard", "width", "block").cogroup(asking.groupBy("shard", "width", "block")).applyInArrow(
        answer, "node long, found long, other long"), "vector_links")

    groups = connected_components(found.filter("other is not null"), "node", "other").withColumnRenamed("node", "in_group")
    counts = found.groupBy("node").agg(F.sum("found").alias("found")).withColumnRenamed("node", "counted")
    nodes = (distinct.join(groups, F.col("node") == F.col("in_group"), "left").join(counts, F.col("node") == F.col("counted"), "left")
             .select(F.col("vector").alias("same"), (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return rows.join(nodes, usable & (F.col("vector") == F.col("same")), "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))
