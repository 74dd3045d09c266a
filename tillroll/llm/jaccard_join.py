"""N-gram Jaccard join over count-vector R-trees.

A document is the set of its word shingles. Shingles are hashed to groups, and the
counts by group are a point. Two sets can share no more shingles than the sum of
their coordinates' minima, so boxes of points whose bound is too low are passed over
together. Pairs that survive are compared shingle by shingle.

Trees are built where documents can meet: two similar sets share one of their first
shingles in any common order, so each of those leads to a tree. Frequent shingles come
last in that order, which keeps shared boilerplate from filling a tree. The first shingle
that two sets share also tells how many more they can: where that rules out all others
with it, a document stays out of its tree, so points travel to few trees.

Only components are asked for. A first pass verifies each point's best neighbour; later
ones look at surviving pairs whose ends are still apart, a bounded number for each point
until only pairs that don't link can be left, then all. Together they miss no link, and
thousands of near copies don't turn into all their pairs.

A shingle that very many points share gets several trees, each over two blocks of its
points. Every two blocks meet unless all their points are in one component by then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.fingerprints import Rolling, Words, mix, text_batches
from tillroll.llm.tables import read_table
from tillroll.llm.text_features import bounded_sample
from tillroll.workspace import materialize

GROUPS = 256
#: Up to so many documents with the same early shingle are compared by size and place before they get a tree.
FEW = 32
#: Points in a leaf of a tree.
LEAF = 32
#: A shingle is frequent if at least this many of the sampled texts have it.
SAMPLED_TEXTS, FREQUENT = 10_000, 8
#: Points in a block; a shingle with more of them gets several trees.
CROWD = 4096
#: In the first pass, a leaf of such a tree meets so many others, those with the best bounds.
NEAR = 8
#: Partners that each pass keeps for a point; the last keeps all.
PASSES = (1, 64, None)
#: Pairs that are held before they are thinned or handed on.
HELD = 1_000_000
TOP = np.uint64(1 << 63)
SHARED = "token long, digest long, crowd long"
PAIRS = "a long, b long"


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's lower-cased runs of ``shingle`` words; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    rolling = Rolling(words.codes)
    grams = rolling.every(shingle)
    sets = []
    for first, last in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
        if last - first >= shingle:
            sets.append(np.unique(grams[first : last - shingle + 1]))
        else:
            sets.append(rolling.runs(np.array([first]), np.array([last])) if last > first else grams[:0])
    return sets


def _digest(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum().view(np.int64)) if len(shingles) else 0


def row_key() -> Column:
    """A hash that tells rows apart by doc_id and text, as ids may be null or used twice."""
    return F.xxhash64("doc_id", F.isnull("doc_id"), "text")


def frequent_shingles(documents: DataFrame, shingle: int) -> np.ndarray:
    """Shingles to put last, from a bounded sample. They set the order only, so any choice gives the same links."""

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(texts, shingle)).view(np.int64))], ["token"])

    texts = bounded_sample(documents.select("text"), F.col("text"), SAMPLED_TEXTS)
    counted = texts.mapInArrow(list_all, "token long").groupBy("token").count().filter(F.col("count") >= FREQUENT)
    return np.sort(counted.toPandas().token.to_numpy(np.int64).view(np.uint64))


def _describe(frequent: np.ndarray, shingle: int, similarity: int) -> Callable:
    """Size, digest, point and first shingles of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches):
            sizes, digests, points, firsts = [], [], [], []
            for shingles in shingle_sets(texts, shingle):
                n = len(shingles)
                counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                seen = np.searchsorted(frequent, shingles)
                last = np.append(frequent, np.uint64(0))[seen] == shingles
                order = np.sort(np.where(last, shingles | TOP, shingles & ~TOP))
                sizes.append(n)
                digests.append(_digest(shingles))
                points.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                # With more than this many other shingles before the first common one, two sets are too different.
                firsts.append(order[: n - -(-similarity * n // 100) + 1].view(np.int64) if n else order.view(np.int64))
            columns = [rows.column("doc_id"), rows.column("row_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(points, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "digest", "point", "firsts"])

    return describe


def _least_common(n: np.ndarray, m: np.ndarray, similarity: int) -> np.ndarray:
    """Shingles that sets of these sizes must share to link."""
    return -(-similarity * (n + m) // (100 + similarity))


def may_link(token: np.ndarray, size: np.ndarray, rest: np.ndarray, similarity: int) -> np.ndarray:
    """Whether another row with the same token can link with a row; equal tokens are adjacent.

    rest counts a set's shingles from the token on. If it is the first that two sets share,
    they share no more than that. Where more than FEW rows have a token, all count as possible.
    """
    possible = np.zeros(len(token), bool)
    rows = np.arange(len(token))
    for step in range(1, FEW + 1):
        rows = rows[rows + step < len(token)]
        rows = rows[token[rows] == token[rows + step]]
        others = rows + step
        near = np.minimum(rest[rows], rest[others]) >= _least_common(size[rows], size[others], similarity)
        possible[rows[near]] = possible[others[near]] = True
    return possible | np.isin(token, token[rows])


def _shared_only(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Rows that may link with others of their token, and how many these are; equal tokens are in one partition."""
    batches = list(batches)
    if batches:
        token, digest, size, rest = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("token", "digest", "n_shingles", "rest"))
        order = np.argsort(token)
        order = order[may_link(token[order], size[order], rest[order], similarity)]
        token, digest = token[order], digest[order]
        _, group, crowd = np.unique(token, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(digest), pa.array(crowd[group])], ["token", "digest", "crowd"])


def _pack(points: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """An order in which every node of a binary tree halves its points where they differ most."""
    order, n = np.arange(len(points)), len(points)
    places = np.column_stack([points, sizes]).astype(np.float32)
    for level in range(depth):
        for node in range(1 << level):
            begin, middle, end = (node * n >> level), ((2 * node + 1) * n >> (level + 1)), ((node + 1) * n >> level)
            rows = order[begin:end]
            widest = places[rows].var(axis=0).argmax()
            order[begin:end] = rows[np.argpartition(places[rows, widest], middle - begin)]
    return order


def _near_leaves(boxes: np.ndarray, spare: np.ndarray, sizes: tuple, parts: tuple, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of leaves that may hold a link between parts, with their bound, found from the root down.

    A node's box is given by its largest coordinates; sizes and parts are the least and the largest.
    """
    levels = [(boxes, spare, *sizes, *parts)]
    joins = (np.maximum, np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
    while len(levels[-1][0]) > 1:
        levels.append(tuple(join(x[::2], x[1::2]) for join, x in zip(joins, levels[-1], strict=True)))
    i = j = np.zeros(1, np.int64)
    for box, more, least, most, low, high in reversed(levels):
        if len(box) > 1:
            i, j = np.concatenate([2 * i, 2 * i, 2 * i + 1, 2 * i + 1]), np.concatenate([2 * j, 2 * j + 1, 2 * j, 2 * j + 1])
        open_pairs = (i <= j) & ~((low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j]))
        i, j = i[open_pairs], j[open_pairs]
        sums = [np.minimum(box[i[k : k + HELD // 64]], box[j[k : k + HELD // 64]]).sum(axis=1, dtype=np.int64) for k in range(0, len(i), HELD // 64)]
        bound = np.minimum(np.concatenate([i[:0], *sums]) + np.minimum(more[i], more[j]), np.minimum(most[i], most[j]))
        alive = bound >= _least_common(least[i], least[j], similarity)
        i, j, bound = i[alive], j[alive], bound[alive]
    return i, j, bound


def tree_join(points: np.ndarray, sizes: np.ndarray, parts: np.ndarray, similarity: int, near: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of points that may link and whose parts differ, with their bound, leaf by leaf.

    With ``near``, a leaf meets only so many of the leaves up to itself. The first point
    of a pair comes earlier in the tree, so partners found that way still chain near copies.
    """
    if len(points) <= LEAF:  # most trees are one leaf
        spare = sizes - points.sum(axis=1, dtype=np.int64)
        a, b = np.nonzero(np.triu(parts[:, None] != parts, 1))
        if len(a):
            common = np.minimum(points[a], points[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            alive = common >= _least_common(sizes[a], sizes[b], similarity)
            yield a[alive], b[alive], common[alive]
        return
    depth = ((len(points) - 1) // LEAF).bit_length()
    order = _pack(points, sizes, depth)
    points, sizes, parts = points[order], sizes[order], parts[order]
    excess = sizes - points.sum(axis=1, dtype=np.int64)  # what counts above 255 leave out
    borders = np.arange((1 << depth) + 1) * len(points) >> depth
    begins = borders[:-1]
    least, most = (f.reduceat(sizes, begins) for f in (np.minimum, np.maximum))
    low, high = (f.reduceat(parts, begins) for f in (np.minimum, np.maximum))
    left, right, bound = _near_leaves(np.maximum.reduceat(points, begins, axis=0), np.maximum.reduceat(excess, begins), (least, most), (low, high), similarity)
    if near:
        ranked = np.lexsort((-bound, right))
        chosen = ranked[np.arange(len(ranked)) - np.searchsorted(right[ranked], right[ranked]) < near]
        left, right = left[chosen], right[chosen]
    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        own, other = slice(borders[i], borders[i + 1]), slice(borders[j], borders[j + 1])
        common = np.minimum(points[own, None], points[None, other]).sum(axis=2, dtype=np.int64) + np.minimum(excess[own, None], excess[None, other])
        alive = (common >= _least_common(sizes[own, None], sizes[None, other], similarity)) & (parts[own, None] != parts[None, other])
        a, b = np.nonzero(np.triu(alive, 1) if i == j else alive)
        yield order[a + borders[i]], order[b + borders[j]], common[a, b]


def _best(pairs: np.ndarray, keep: int) -> np.ndarray:
    """Columns of a, b and bound that are among the best of their a or of their b."""
    kept = np.zeros(pairs.shape[1], bool)
    for own, other in ((0, 1), (1, 0)):
        order = np.lexsort((pairs[other], -pairs[2], pairs[own]))
        ends = pairs[own][order]
        kept[order[np.arange(len(ends)) - np.searchsorted(ends, ends) < keep]] = True
    return pairs[:, kept]


def thinned(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], keep: int | None) -> Iterator[tuple[np.ndarray, bool]]:
    """Pairs in bounded parts, the best ``keep`` of each point or all, and whether any were left out."""
    held, n, fresh, cut = [np.zeros((3, 0), np.int64)], 0, 0, False
    for pairs in found:
        held.append(np.stack(pairs))
        fresh += len(pairs[0])
        if fresh >= HELD:
            n, fresh = n + fresh, 0
            held = [np.concatenate(held, axis=1)]
            if keep is None:
                yield held.pop(), False
                n = 0
            else:
                held = [_best(held[0], keep)]
                cut, n = cut or held[0].shape[1] < n, held[0].shape[1]
    pairs = np.concatenate([np.zeros((3, 0), np.int64), *held], axis=1)
    best = pairs if keep is None or pairs.shape[1] <= keep else _best(pairs, keep)
    yield best, cut or best.shape[1] < pairs.shape[1]


def _find_pairs(keep: int | None, similarity: int) -> Callable:
    """Candidate pairs of the trees of a partition, one tree for each token and tile."""

    def batch(found: list[tuple], digest: np.ndarray) -> pa.RecordBatch:
        a, b = (digest[np.concatenate([np.zeros(0, np.int64), *(f[end] for f in found)])] for end in (0, 1))
        cut = np.repeat(np.array([f[2] for f in found], np.int64), np.array([len(f[0]) for f in found], np.int64))
        pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b), cut]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2] > 0)], ["a", "b", "cut"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        token, tile, digest, size, part = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("token", "tile", "digest", "n_shingles", "part"))
        points = np.frombuffer(b"".join(p for b in batches for p in b.column("point").to_pylist()), np.uint8).reshape(-1, GROUPS)
        order = np.lexsort((digest, size, tile, token))
        change = (np.diff(token[order]) != 0) | (np.diff(tile[order]) != 0)
        borders = np.flatnonzero(np.concatenate([[True], change, [True]]))
        found, n = [], 0
        for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            rows = order[begin:end]
            near = NEAR if keep == 1 and tile[rows[0]] >= 0 else None
            for (a, b, _), cut in thinned(tree_join(points[rows], size[rows], part[rows], similarity, near), keep):
                if len(a):
                    found.append((rows[a], rows[b], cut))
                    n += len(a)
                if n >= HELD:
                    yield batch(found, digest)
                    found, n = [], 0
        yield batch(found, digest)

    return find


def in_tiles(placed: DataFrame, every: bool, block: int = CROWD) -> DataFrame:
    """Rows with the tiles they are in: -1, or for a crowded token each two blocks of its points.

    Unless ``every`` two blocks are to meet, the first one meets each of the others.
    """
    blocks = F.ceil(F.col("crowd") / block)
    own = F.pmod(F.xxhash64("digest"), blocks)
    met = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: (x != own) & (F.lit(every) | (x == 0) | (own == 0)))
    tiles = F.transform(met, lambda x: F.least(x, own) * blocks + F.greatest(x, own))
    return placed.withColumn("tile", F.explode(F.when(F.col("crowd") > block, tiles).otherwise(F.array(F.lit(-1).cast("long")))))


def _sets_of(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Digests and shingle sets of texts."""
    for _, texts in text_batches(batches):
        sets = shingle_sets(texts, shingle)
        yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["digest", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose shingle sets are similar enough."""
    for rows in batches:
        linked = []
        for a, b in zip(rows.column("left").to_pylist(), rows.column("right").to_pylist(), strict=True):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= similarity * (len(both) - common))
        yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    left, right = sets.selectExpr("digest as a", "shingles as left"), sets.selectExpr("digest as b", "shingles as right")
    return materialize(pairs.select("a", "b").distinct().join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(partial(_verify, similarity=similarity), PAIRS), "links")


def group_rows(documents: DataFrame, shingle: int, similarity: int, block: int = CROWD) -> DataFrame:
    """One row per document: doc_id, row_key, n_shingles and group, a number that linked documents share.

    A document without words has no group. Rows equal in text are one node of the graph,
    however many they are. A shingle that more than ``block`` points share is split over tasks.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    described = documents.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        _describe(frequent_shingles(documents, shingle), shingle, similarity),
        f"doc_id {kind}, row_key long, n_shingles long, digest long, point binary, firsts array<long>",
    )
    described = materialize(described, "shingle-points")
    nodes = materialize(described.filter("n_shingles > 0").drop("doc_id").dropDuplicates(["digest"]), "shingle-nodes")
    tokens = nodes.select("digest", "n_shingles", F.posexplode("firsts").alias("place", "token")).withColumn("rest", F.col("n_shingles") - F.col("place"))
    shared = tokens.drop("place").repartition(n, "token").mapInArrow(partial(_shared_only, similarity=similarity), SHARED)
    placed = materialize(shared.join(nodes.select("digest", "n_shingles", "point"), "digest"), "shingle-trees")

    crowded = placed.filter(F.col("crowd") > block).select("token", "digest")

    apart = placed.withColumn("part", F.col("digest"))
    for keep in PASSES:
        trees = in_tiles(apart, keep != 1, block).repartition(n, "token", "tile")
        pairs = materialize(trees.mapInArrow(_find_pairs(keep, similarity), f"{PAIRS}, cut boolean"), "shingle-pairs")
        if keep == 1:
            ends = pairs.selectExpr("a as digest").union(pairs.selectExpr("b")).union(crowded.select("digest")).distinct()
            # Written first, so that Spark knows its size: a short list goes to the texts, not all texts to it.
            chosen = materialize(ends.join(nodes.select("digest", "row_key"), "digest").select("row_key"), "shingle-ends")
            texts = documents.select("text", row_key().alias("row_key")).join(chosen, "row_key", "left_semi").select("text")
            sets = materialize(texts.mapInArrow(partial(_sets_of, shingle=shingle), "digest long, shingles binary").dropDuplicates(["digest"]), "shingle-sets")
            tried, links = pairs.select("a", "b"), _links(pairs, sets, similarity)
        else:
            # Most pairs whose ends are still apart were compared before and don't link.
            links = links.union(_links(pairs.join(tried, ["a", "b"], "left_anti"), sets, similarity))
            tried = tried.union(pairs.select("a", "b"))
        groups = connected_components(links).withColumnRenamed("node", "digest")
        if keep != 1 and pairs.filter("cut").isEmpty():
            break
        part = F.coalesce("component", "digest")
        settled = crowded.join(groups, "digest", "left").groupBy("token").agg(F.min(part).alias("low"), F.max(part).alias("high")).filter("low = high")
        apart = placed.join(ends, "digest", "left_semi").join(groups, "digest", "left").withColumn("part", part).drop("component")
        apart = apart.join(F.broadcast(settled.select("token")), "token", "left_anti")
    grouped = described.select("doc_id", "row_key", "n_shingles", "digest").join(groups, "digest", "left")
    return grouped.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "digest")).alias("group"))


def similar_groups(documents: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id that links reach from it.

    Documents link when their sets of runs of ``shingle`` words have at least ``similarity``
    percent of their union in common. A document without words links with nothing; its
    component is itself. A null doc_id is never a component's name unless no other id is in it.
    """
    grouped = group_rows(documents, shingle, similarity)
    names = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(names, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def surplus_of_groups(documents: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """The row_key of every document that isn't the only one to keep: row_key and whether one of its rows stays.

    Of each group, the document with the least doc_id stays, and so do all without words. A
    document that stays is listed only if it has several equal rows.
    """
    grouped = materialize(group_rows(documents, shingle, similarity), "groups")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    least = grouped.filter("group is not null").groupBy("group").agg(F.min(order).alias("least"), F.count("*").alias("rows")).filter("rows > 1")
    others = grouped.join(least, "group").select("row_key", (F.col("row_key") == F.col("least.row_key")).alias("stays"))
    others = others.union(grouped.filter("group is null").select("row_key", F.lit(True)))
    return others.groupBy("row_key").agg(F.first("stays").alias("stays"), F.count("*").alias("rows")).filter("not stays or rows > 1").drop("rows")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to, by 4-word shingles that are 85 % alike."""
    return similar_groups(read_table(spark, data_dir, "documents"), shingle=4, similarity=85)
