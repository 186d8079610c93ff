"""Near-duplicate vectors, found by NN-descent: neighbours of neighbours are likely neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components
from sheetfold.llm.storage import stored

#: Neighbours that each vector keeps while the graph is refined.
NEIGHBOURS = 8
#: Random orders that start the graph; each puts most near vectors close together.
ORDERS = 6
#: Vectors compared with each other at once.
BLOCK = 512
#: Vectors, fixed by a hash of their ids, whose links are counted in full at a time to audit the search.
AUDITED = 1_000
#: The audit takes further vectors until so many of them have links, but only few; or until it has taken MOST_AUDITED.
FEW_LINKED = 50
MOST_AUDITED = 8_000
#: Share of its links that an audited vector must find on average; below it, the search goes on with new orders.
RECALL = 0.98

EDGES = "a long, b long, cosine double"


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision, padded to one width, and their own widths."""
    widths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(widths), max(widths, default=0)))
    out[np.arange(out.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300), widths


def _best_and_linked(nodes: np.ndarray, rows: np.ndarray, widths: np.ndarray, threshold: float, keep: int) -> list[np.ndarray]:
    """Edges among a few vectors: to the ``keep`` nearest of each, and to the smallest one linked with it in steps.

    The second kind stands for all links at the threshold, however many there are, with one row for each vector.
    """
    cosine = np.where((widths[:, None] == widths) & (nodes[:, None] != nodes), rows @ rows.T, -2.0)
    near = np.argsort(-cosine, axis=1)[:, :keep]
    a = np.repeat(np.arange(len(nodes)), near.shape[1])
    b = near.ravel()
    linked = cosine >= threshold
    some = np.flatnonzero(linked.any(1))
    linked, smallest = linked[np.ix_(some, some)], nodes[some]
    while len(some):
        lower = np.minimum(smallest, np.where(linked, smallest, np.iinfo(np.int64).max).min(1))
        if (lower == smallest).all():
            break
        smallest = lower
    other = smallest != nodes[some]
    value = cosine[a, b]
    fine = value > -2
    # A cosine of 2 marks the second kind, whose ends need not be linked directly.
    return [
        np.concatenate([nodes[a][fine], nodes[some][other]]),
        np.concatenate([nodes[b][fine], smallest[other]]),
        np.concatenate([value[fine], np.full(other.sum(), 2.0)]),
    ]


def _edge_batch(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "cosine"])


def _codes(batches: Iterator[pa.RecordBatch], seed: int, orders: int) -> Iterator[pa.RecordBatch]:
    """For each random order, on which sides of 60 random planes a vector lies, the first plane counting most."""
    for batch in batches:
        rows, _ = unit_rows(batch.column("embedding"))
        for order in range(seed, seed + orders):
            planes = np.random.default_rng(order).standard_normal((rows.shape[1], 60))
            code = (rows @ planes > 0) @ (1 << np.arange(59, -1, -1, dtype=np.int64))
            columns = [pa.array(np.full(len(rows), order)), pa.array(code), batch.column("node"), batch.column("embedding")]
            yield pa.RecordBatch.from_arrays(columns, names=["order", "code", "node", "embedding"])


def _in_blocks(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare successive vectors of an order, ``BLOCK`` at a time."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        block = table.combine_chunks()
        rows, widths = unit_rows(block.column("embedding").combine_chunks())
        return _edge_batch([_best_and_linked(block.column("node").to_numpy(), rows, widths, threshold, NEIGHBOURS)])

    waiting = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        waiting = new if waiting is None else pa.concat_tables([waiting, new])
        while waiting.num_rows >= 2 * BLOCK:
            yield compared(waiting.slice(0, BLOCK))
            waiting = waiting.slice(BLOCK)
    if waiting is not None and waiting.num_rows:
        yield compared(waiting)


def _among_neighbours(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each vector with one another."""
    for batch in batches:
        lists = batch.column("members")
        nodes, vectors = lists.flatten().flatten()
        nodes, (rows, widths) = nodes.to_numpy(), unit_rows(vectors)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        found = [
            _best_and_linked(nodes[a:b], rows[a:b], widths[a:b], threshold, NEIGHBOURS)
            for a, b in zip([0, *ends[:-1]], ends, strict=True)
        ]
        yield _edge_batch(found)


def _nearest(edges: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` nearest of each vector; equally near ones in a random but fixed order."""
    edges = edges.filter("cosine < 2").distinct()
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return edges.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).drop("place")


def _refined(graph: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Edges found by introducing the neighbours of each vector, in either direction, to one another.

    A vector that is a neighbour of very many has them dealt into groups of bounded size.
    """
    around = stored(graph.select("a", "b").union(graph.select("b", "a")).distinct(), "neighbours")
    sizes = stored(around.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / (4 * NEIGHBOURS)).alias("groups")), "neighbour-groups")
    dealt = around.join(sizes, "a").withColumn("group", F.pmod(F.xxhash64("b"), "groups"))
    members = dealt.join(nodes.select(F.col("node").alias("b"), "embedding"), "b")
    members = members.groupBy("a", "group").agg(F.collect_list(F.struct("b", "embedding")).alias("members"))
    return members.select("members").mapInArrow(partial(_among_neighbours, threshold=threshold), EDGES)


def _links_of_some(nodes: DataFrame, skipped: int, threshold: float) -> DataFrame:
    """All links of ``AUDITED`` vectors, from comparing those with every vector."""
    chosen = nodes.orderBy(F.xxhash64("node"), "node").offset(skipped).limit(AUDITED).select("node", "embedding").toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(chosen)

    def compare(queries: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.value.combine_chunks()
        asked = table.column("node").to_numpy()
        for batch in batches:
            both = pa.concat_arrays([table.column("embedding").combine_chunks(), batch.column("embedding")])
            rows, widths = unit_rows(both)
            nodes, n = batch.column("node").to_numpy(), len(asked)
            cosine = np.where(widths[:n, None] == widths[n:], rows[:n] @ rows[n:].T, -2.0)
            # The search may round a cosine at the very threshold the other way, so such links are not asked for.
            a, b = np.nonzero((cosine >= threshold + 1e-12) & (asked[:, None] != nodes))
            yield _edge_batch([[asked[a], nodes[b], cosine[a, b]]])

    return nodes.select("node", "embedding").mapInArrow(partial(compare, shared), EDGES)


def _audit(nodes: DataFrame, threshold: float) -> DataFrame:
    """All links of some vectors, taken until ``FEW_LINKED`` of them have up to ``NEIGHBOURS`` links."""
    links = nodes.sparkSession.createDataFrame([], EDGES)
    for skipped in range(0, min(nodes.count(), MOST_AUDITED), AUDITED):
        links = links.union(stored(_links_of_some(nodes, skipped, threshold), "audited-links"))
        if links.groupBy("a").count().filter(F.col("count") <= NEIGHBOURS).count() >= FEW_LINKED:
            break
    return links


def _recall(audit: DataFrame, groups: DataFrame) -> float:
    """The share of its links that an audited vector finds within its group, on average.

    Vectors with few links and those with many are averaged apart, and the lower share counts, so that a large
    group cannot hide what small ones miss.  Without any audited link it is 1.
    """
    ends = (groups.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    joined = audit.join(next(ends), "a", "left").join(next(ends), "b", "left")
    found = F.coalesce(F.col("component_a") == F.col("component_b"), F.lit(False)).cast("int")
    each = joined.groupBy("a").agg(F.avg(found).alias("share"), (F.count(F.lit(1)) <= NEIGHBOURS).alias("few"))
    return min((r["share"] for r in each.groupBy("few").agg(F.avg("share").alias("share")).collect()), default=1.0)


def _count_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links of every vector, by comparing each component in full, one pair of blocks at a time.

    All links of a vector lie in its component.  Only counts leave a task.
    """
    sizes = stored(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "component-sizes")
    rows = groups.join(nodes, "node").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding"
    )

    def count(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        rows, widths = unit_rows(group.column("embedding").combine_chunks())
        node, block, copies = (group.column(c).to_numpy() for c in ("node", "block", "copies"))
        linked = (rows @ rows.T >= threshold) & (widths[:, None] == widths) & (node[:, None] != node)
        # Pairs within one block are counted where the block meets itself.
        if group.column("low")[0] != group.column("high")[0]:
            linked &= block[:, None] != block
        return pa.table({"node": node, "links": linked @ copies})

    pairs = rows.groupBy("component", "low", "high").applyInArrow(count, "node long, links long")
    return pairs.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of vectors that links of a cosine of ``threshold`` or more connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable over links, itself included) and ``kept``
    (whether that is its own).  Cosines are computed in double precision.

    Equal vectors are searched for as one.  Sorting by random planes and comparing successive vectors
    starts a graph of nearest neighbours; then the neighbours of each vector are compared with one another until
    that neither adds a vector to a group nor merges two.  A neighbour list full of links would hide further ones, so each
    comparison also passes on which vectors it found connected, whatever their number; links are then
    counted within each component in full.  New orders follow until a whole set of them connects nothing
    further, and until an audit, which compares some vectors with all others, finds enough of their links.

    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing; nor do
    vectors of different lengths.  Rows without an id get no component and are kept.  Repeated rows count
    once.  An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    known = vectors.filter(valid).distinct()
    nodes = known.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    audit = _audit(nodes, threshold)

    # Every vector that joins a group and every merger of two groups makes one more vector not the smallest of its own.
    edges, joined, before, seed = nodes.sparkSession.createDataFrame([], EDGES), 0, None, 0
    while joined != before or _recall(audit, groups) < RECALL:
        before = joined
        coded = nodes.mapInArrow(partial(_codes, seed=seed, orders=ORDERS), "order long, code long, node long, embedding array<double>")
        ordered = coded.repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node")
        start = ordered.select("node", "embedding").mapInArrow(partial(_in_blocks, threshold=threshold), EDGES)
        edges = stored(edges.union(start), "neighbour-edges")
        groups, last = connected_components(edges.filter("cosine = 2")), None
        joined = groups.filter("node <> component").count()
        while joined != last:
            last = joined
            found = _refined(stored(_nearest(edges), "neighbour-graph"), nodes, threshold)
            edges = stored(_nearest(edges.union(found)).union(edges.union(found).filter("cosine = 2")), "neighbour-edges")
            groups = connected_components(edges.filter("cosine = 2"))
            joined = groups.filter("node <> component").count()
        seed += ORDERS

    links = stored(_count_links(nodes, groups, threshold), "link-counts")
    judged = nodes.join(groups, "node", "left").join(links, "node", "left").select(
        F.col("embedding").alias("same"),
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    found = vectors.withColumn("same", F.when(valid, F.col("embedding"))).join(stored(judged, "judged-vectors"), "same", "left")
    return found.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
