"""Near-duplicate vectors by search in a pruned neighbour graph.

1. Equal vectors are one point with a number of copies.
2. Points are dealt to shards around sampled centres. A point has its home in the nearest one and
   joins the next ones too, as far as their centres are at most the link angle farther.
3. Each shard links its points to near ones and prunes neighbours that a kept one makes
   redundant. A point's lists from all its shards are united.
4. In each shard, a greedy search runs from the medoid to every point at home there. From the
   points it ends at, the search expands through all that are within or just beyond the link angle.
   Where these are many, the point is compared with the whole shard at once.
5. A shard of more than `BLOCK_POINTS` is split into blocks, and the points at home in each block are
   compared with every other one by a task of its own. Points within half the link angle of the
   centre are all linked with each other: they are counted as a group, and never compared among themselves.
6. Points of groups of every size are compared with all others. If they have less than `MIN_RECALL`
   of their links on average, all is run again with more overlap and a wider beam; a result that
   still has less after the last run is an error.

Every link reported has been computed in double precision, or follows from two such angles to one centre.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import components

SHARD_POINTS = 3000
BLOCK_POINTS = 1 << 14  # of a shard that one task holds
MAX_CENTRES = 2048  # bounds the table of centres that every task holds
DEGREE = 24
CANDIDATES = 96
SLACK = 1.2
BEAM = 16
AUDITED_POINTS = 512
MIN_RECALL = 0.95
WIDENINGS = (1, 2, 4, 8)  # of overlap and beam, tried in turn
OVERLAP = 4  # shards that a point joins at most
BEYOND = 1.3  # the search expands through points up to this many link angles away
CELLS_AT_ONCE = 1 << 24
DENSE = 16  # points in reach from which on a search takes in the whole block

MEMBERS = "dims int, shard int, home boolean, core boolean, point long, copies long, unit binary"
BLOCK = ["dims", "shard", "of", "block"]


def points(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): vectors scaled to length one, as doubles; unit is null where there is no direction.

    That holds for null and zero vectors and for those with null, infinite or not-a-number components.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch.vec_id, "unit": [_unit(v) for v in batch.embedding]})

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInPandas(run, "vec_id long, unit binary"))


def _unit(vector: np.ndarray | None) -> bytes | None:
    if vector is None or not len(vector):
        return None
    vector = np.array(vector, np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or not top:
        return None
    vector = vector / top
    return (vector / np.sqrt(vector @ vector) + 0.0).tobytes()


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _members(distinct: DataFrame, angle: float, overlap: int) -> DataFrame:
    """A row of `MEMBERS` for each point and shard it belongs to. Vectors of different length never share one."""
    sizes = distinct.groupBy(F.octet_length("unit").alias("dims")).count().collect()
    centres = {}
    for dims, n in sizes:
        wanted = min(MAX_CENTRES, -(-n // SHARD_POINTS))
        sample = (distinct.where(F.octet_length("unit") == dims).select("unit", F.xxhash64("unit").alias("h"))
                  .orderBy("h", "unit").limit(4 * wanted).toPandas())
        found = _matrix(sample.unit)
        apart = [0]
        for k in range(1, len(found)):  # centres within the link angle of each other would hold the same points
            if len(apart) < wanted and (found[apart] @ found[k]).max() < math.cos(angle):
                apart.append(k)
        # Centres move to the middle of the sample around them, so that more of a dense group is near its centre.
        around = np.where(found[apart] @ found.T >= math.cos(angle), 1.0, 0.0) @ found
        centres[dims] = around / np.linalg.norm(around, axis=1)[:, None]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch.unit.map(len)):
                away = np.arccos(np.clip(_matrix(rows.unit) @ centres[dims].T, -1, 1))
                nearest = np.argsort(away, axis=1)[:, :overlap]
                away = np.take_along_axis(away, nearest, axis=1)
                row, rank = np.nonzero(away <= away[:, :1] + angle)
                dealt = rows.iloc[row]
                yield pd.DataFrame({"dims": dims, "shard": nearest[row, rank], "home": rank == 0,
                                    "core": (rank == 0) & (away[row, rank] < angle / 2 - 1e-9), "point": dealt.point,
                                    "copies": dealt.copies, "unit": dealt.unit})

    return distinct.mapInPandas(run, MEMBERS)


def _blocks(members: DataFrame) -> DataFrame:
    """`members` with the `block` of its shard that each row is in, and the number of blocks, `rests` and `cores`.

    Blocks of core points have negative numbers. Shards that one task can hold are one block, without a core.
    """
    large = F.count(F.lit(1)) > BLOCK_POINTS
    blocks = lambda n: F.ceil(n / BLOCK_POINTS).cast("int")
    sizes = members.groupBy("dims", "shard").agg(
        F.when(large, blocks(F.count_if(~F.col("core")))).otherwise(1).alias("rests"),
        F.when(large, blocks(F.count_if("core"))).otherwise(0).alias("cores"))
    core = F.col("core") & (F.col("cores") > 0)
    block = F.when(core, -1 - F.pmod("point", F.greatest("cores", F.lit(1)))).otherwise(F.pmod("point", F.greatest("rests", F.lit(1))))
    # One row for each centre at most.
    return members.join(F.broadcast(sizes), ["dims", "shard"]).withColumns({"core": core, "block": block.cast("int")})


def _facing() -> Column:
    """The blocks that a row's own is compared with: all of its shard, but core blocks never with each other."""
    first = F.when(F.col("core"), 0).otherwise(-F.col("cores"))
    return F.when(F.col("rests") > first, F.sequence(first, F.greatest(first, F.col("rests") - 1)))


def _core_links(members: DataFrame) -> DataFrame:
    """(point, links, root) of core points, for the links among them."""
    core = members.where("core")
    whole = core.groupBy("dims", "shard").agg(F.sum("copies").alias("all"), F.min("point").alias("root"))
    return (core.join(F.broadcast(whole), ["dims", "shard"])
            .select("point", (F.col("all") - F.col("copies")).alias("links"), "root"))


def _prune(group: pd.DataFrame) -> pd.DataFrame:
    """Neighbours of each point in a shard: near ones, less those that a nearer kept one leads to."""
    unit, ids = _matrix(group.unit), group.point.to_numpy()
    n, lists = len(group), []
    near = min(CANDIDATES, n - 1)
    for at in range(0, n, max(1, CELLS_AT_ONCE // (8 * n))):
        part = unit[at:at + max(1, CELLS_AT_ONCE // (8 * n))]
        likeness = part @ unit.T
        likeness[np.arange(len(part)), at + np.arange(len(part))] = -2
        found = np.argpartition(-likeness, near - 1, axis=1)[:, :near] if near else np.zeros((len(part), 0), int)
        cosine = np.take_along_axis(likeness, found, axis=1)
        order = np.argsort(-cosine, axis=1)
        found, cosine = np.take_along_axis(found, order, axis=1), np.take_along_axis(cosine, order, axis=1)
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        left, kept = np.ones(found.shape, bool), np.zeros(found.shape, bool)
        for k in range(near):
            kept[:, k] = left[:, k] & (kept.sum(axis=1) < DEGREE)
            chosen = np.flatnonzero(kept[:, k])
            between = np.einsum("pcd,pd->pc", unit[found[chosen, k:]], unit[found[chosen, k]])
            left[chosen, k:] &= SLACK * np.sqrt(np.maximum(2 - 2 * between, 0)) > distance[chosen, k:]
        lists += [ids[f[m]] for f, m in zip(found, kept)]
    return pd.DataFrame({"point": ids, "near": lists})


def _search(queries: pd.DataFrame, block: pd.DataFrame, cosine: float, beam: int) -> pd.DataFrame:
    """(point, links, root): links of the queries found in a block, copies included, and a point that they lead to."""
    ids, place = np.unique(np.concatenate([block.point, queries.point]).astype(np.int64), return_inverse=True)
    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    if len(queries) and len(block):
        there, here = place[:len(block)], place[len(block):]
        unit, wanted, copies = _matrix(block.unit), _matrix(queries.unit), block.copies.to_numpy()
        graph = _graph(pd.Series(np.arange(len(block)), block.point), block.point.to_numpy(), block.near)
        start = int(np.argmax(unit @ unit.sum(axis=0)))
        # The graph of another block has no edges from the queries, so it would miss small groups.
        search = (lambda part: _within(unit, graph, start, part, cosine, beam)) if queries.of[0] == queries.block[0] else (
            lambda part: _compared(unit, part, np.arange(len(part)), cosine))
        step = max(1, CELLS_AT_ONCE // len(block))
        for at in range(0, len(wanted), step):
            for query, hit in search(wanted[at:at + step]):
                a, b = here[at + query], there[hit]
                other = a != b
                label = _joined(label, a[other], b[other])
                links += np.bincount(a[other], copies[hit[other]], minlength=len(ids)).astype(np.int64)
    return pd.DataFrame({"point": ids, "links": links, "root": ids[label]})


def _searcher(cosine: float, beam: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda queries, block: _search(queries, block, cosine, beam)


def _graph(place: pd.Series, ids: np.ndarray, near: pd.Series) -> np.ndarray:
    """Neighbours as rows of positions, in both directions, filled up with the point itself."""
    a = np.repeat(np.arange(len(ids)), [len(x) for x in near])
    b = place.reindex(np.concatenate([*near, np.zeros(0, np.int64)])).to_numpy()
    known = ~np.isnan(b)
    a, b = a[known], b[known].astype(np.int64)
    pairs = np.unique(np.concatenate([a * len(ids) + b, b * len(ids) + a]))
    a, b = pairs // len(ids), pairs % len(ids)
    count = np.bincount(a, minlength=len(ids))
    rank = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
    # Rows have equal width, so a point that very many others list opens only some of them; they still open it.
    width = min(count.max(initial=1), 4 * DEGREE)
    graph = np.repeat(np.arange(len(ids))[:, None], width, axis=1)
    fits = rank < width
    graph[a[fits], rank[fits]] = b[fits]
    return graph


def _within(unit: np.ndarray, graph: np.ndarray, start: int, wanted: np.ndarray, cosine: float,
            beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) with at least this cosine, in parts; `wanted` holds the queries' vectors."""
    n, rows = len(wanted), np.arange(len(wanted))
    seen = np.zeros((n, len(unit)), bool)
    seen[:, start] = True
    best = np.full((n, beam), start)
    score = np.full((n, beam), -2.0)
    score[:, 0] = wanted @ unit[start]
    spent = score < -1.5
    while True:
        open_score = np.where(spent, -3, score)
        pick = open_score.argmax(axis=1)
        busy = np.flatnonzero(open_score[rows, pick] > -3)
        if not len(busy):
            break
        spent[busy, pick[busy]] = True
        further = graph[best[busy, pick[busy]]]
        fresh = ~seen[busy[:, None], further]
        seen[busy[:, None], further] = True
        likeness = np.where(fresh, np.einsum("prd,pd->pr", unit[further], wanted[busy]), -2)
        score_all = np.hstack([score[busy], likeness])
        top = np.argpartition(-score_all, beam - 1, axis=1)[:, :beam]
        score[busy] = np.take_along_axis(score_all, top, axis=1)
        best[busy] = np.take_along_axis(np.hstack([best[busy], further]), top, axis=1)
        spent[busy] = np.take_along_axis(np.hstack([spent[busy], ~fresh]), top, axis=1)
    # Expand from the points found; each one in reach opens its neighbours.
    reach = math.cos(min(math.pi, BEYOND * math.acos(cosine)))
    seen[:] = False
    query, rank = np.nonzero(score >= reach)
    point = best[query, rank]
    seen[query, point] = True
    likeness, pairs = score[query, rank], []
    in_reach = np.zeros(n, np.int64)
    while len(query):
        pairs.append((query[likeness >= cosine], point[likeness >= cosine]))
        in_reach += np.bincount(query[likeness >= reach], minlength=n)
        near = (likeness >= reach) & (in_reach[query] < DENSE)
        cells = np.unique((query[near, None] * len(unit) + graph[point[near]]).ravel())
        query, point = cells // len(unit), cells % len(unit)
        fresh = ~seen[query, point]
        query, point = query[fresh], point[fresh]
        seen[query, point] = True
        likeness = np.einsum("pd,pd->p", wanted[query], unit[point])
    for query, point in pairs:
        few = in_reach[query] < DENSE
        yield query[few], point[few]
    yield from _compared(unit, wanted, np.flatnonzero(in_reach >= DENSE), cosine)


def _compared(unit: np.ndarray, wanted: np.ndarray, chosen: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) with at least this cosine, of the chosen queries with all points."""
    step = max(1, CELLS_AT_ONCE // (8 * len(unit)))
    for at in range(0, len(chosen), step):
        query, point = np.nonzero(wanted[chosen[at:at + step]] @ unit.T >= cosine)
        yield chosen[at + query], point


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a to b: the smallest position of each component."""
    label = label.copy()
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
    return label


def recall(distinct: DataFrame, found: DataFrame, cosine: float) -> float:
    """Average share of its links that a point has in `found` (point, links), over about `AUDITED_POINTS` points.

    They are chosen by hash, as many with few links as with many, so that one large group does not decide the
    figure. Points that have no links do not count.
    """
    points = distinct.join(found, "point").withColumn("size", F.floor(F.log2(F.col("links") + 1)))
    sizes = {size: n for size, n in points.groupBy("size").count().collect()}
    if not sizes:
        return 1.0
    share = F.create_map(*[F.lit(x) for size, n in sizes.items() for x in (size, AUDITED_POINTS / len(sizes) / n)])
    sample = (points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < share[F.col("size")] * (1 << 30))
              .select("unit", "copies", "links").toPandas())
    by_size = {dims: (rows.index.to_numpy(), _matrix(rows.unit)) for dims, rows in sample.groupby(sample.unit.map(len))}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        true = np.zeros(len(sample), np.int64)
        for batch in batches:
            for dims, rows in batch.groupby(batch.unit.map(len)):
                if dims in by_size:
                    at, units = by_size[dims]
                    true[at] += rows.copies.to_numpy() @ (_matrix(rows.unit) @ units.T >= cosine)
        yield pd.DataFrame({"at": np.flatnonzero(true), "links": true[true > 0]})

    true = distinct.mapInPandas(run, "at long, links long").groupBy("at").agg(F.sum("links").alias("links")).toPandas()
    true = true.set_index("at").links.reindex(sample.index, fill_value=0) - sample.copies
    linked = true > 0
    return float((sample.links[linked] / true[linked]).clip(upper=1).mean()) if linked.any() else 1.0


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding).

    Vectors without a direction link with nothing and are their own component. Rows that share a vec_id count
    as copies of their own vectors; null vec_ids are never the smallest; an empty table gives an empty one.
    Raises an error if too many links are missing after the widest search.
    """
    found = points(vectors).checkpoint()
    distinct = (found.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
                .select("unit", "least", "copies", F.xxhash64("unit").alias("point")).checkpoint())
    for wider in WIDENINGS:
        members = _blocks(_members(distinct, math.acos(cosine), OVERLAP * wider).checkpoint())
        near = (members.groupBy("dims", "shard", "block").applyInPandas(_prune, "point long, near array<long>")
                .groupBy("point").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
        queries = members.where("home").withColumn("of", F.col("block")).withColumn("block", F.explode(_facing()))
        blocks = members.withColumn("of", F.explode(_facing())).join(near, "point")
        hits = (queries.select(*BLOCK, "point", "unit").toDF(*BLOCK, "point", "unit").groupBy(*BLOCK)
                .cogroup(blocks.select(*BLOCK, "point", "copies", "unit", "near").groupBy(*BLOCK))
                .applyInPandas(_searcher(cosine, BEAM * wider), "point long, links long, root long")
                .union(_core_links(members)).checkpoint())
        links = hits.groupBy("point").agg(F.sum("links").alias("links"))
        share = recall(distinct, links, cosine)
        if share >= MIN_RECALL:
            break
    else:
        raise RuntimeError(f"only {share:.1%} of the links were found, less than {MIN_RECALL:.0%}")
    whole = components(hits.select(F.col("point").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "point")
    grouped = distinct.join(links, "point").join(whole, "point")
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = grouped.join(smallest, "component").select("unit", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    result = found.join(grouped, "unit", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
