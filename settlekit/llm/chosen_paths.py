"""Near-duplicate documents by a similarity join along chosen paths.

A document is the set of its word shingles. Trees of nodes are grown over all
documents: from each node a document takes a few branches, each named by a
position of its MinHash signature and the value there, so that similar documents
often stay together and others soon part. Small nodes are compared
exhaustively; several independent trees find the pairs that one tree misses.
What signatures link is then compared on full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from settlekit.functions.joins import join_counted
from settlekit.llm.common import shuffle_partitions, texts, with_null_ids
from settlekit.operators.components import connected_components
from settlekit.session import stored

POSITIONS = 128
TREES = 16
# Nodes of more documents branch again, this often at most.
LEAF = 128
DEPTH = 4
# Documents of a large node that all others are compared with, and how far from
# one of them a document may be to be settled by it (1: nothing in common).
PIVOTS = 4
INNER = 0.4
# What one comparison holds at most: signatures, and shingles of full sets.
TILE = 1 << 14
TILE_SHINGLES = 1 << 20
# Shingles hashed at once.
CHUNK = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers, thoroughly mixed."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPOTS = mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64))
FACTORS = mixed(SPOTS) | np.uint64(1)
ROOTS = mixed(np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(32))


def shingles(text: bytes, length: int) -> np.ndarray:
    """Hashes of a text's distinct word shingles, ascending. Fewer words than
    ``length`` are one shingle."""
    words = text.lower().split()
    length = min(length, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1 if words else 0
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = mixed(found + hashes[i:i + n])
    return np.unique(found)


def least_values(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature: the least of all hashes under each of several
    orders."""
    least = np.full(POSITIONS, ~np.uint64(0))
    for i in range(0, len(hashes), CHUNK):
        least = np.minimum(least, (FACTORS[:, None] * hashes[i:i + CHUNK]).min(axis=1))
    return least


def branches(nodes: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The positions that each node branches by: on average as many that a pair
    as similar as ``share`` is expected to stay together in one."""
    cut = np.uint64(int((1 << 64) / (share * POSITIONS)))
    return np.nonzero(mixed(nodes[:, None] ^ SPOTS) < cut)


def children(nodes: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    return mixed(mixed(nodes ^ SPOTS[at]) + values).view(np.int64)


def sketches(docs: DataFrame, length: int, share: float) -> DataFrame:
    """For every document its number of shingles, a digest of its set, its
    signature (the low 16 bits of each value) and its first node in each tree."""
    tree, at = branches(ROOTS, share)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingles(t, length) for t in b["text"]]
            least = [least_values(s) for s in sets]
            b["size"] = [len(s) for s in sets]
            b["digest"] = [xxh3_128_digest(s.tobytes()) for s in sets]
            b["signature"] = [v.astype("<u2").tobytes() for v in least]
            b["nodes"] = [children(ROOTS[tree], at, v[at]).tobytes() for v in least]
            yield b[["doc_id", "size", "digest", "signature", "nodes"]]

    return texts(docs).mapInPandas(run, "doc_id long, size long, digest binary, signature binary, nodes binary")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, cut only between different keys."""
    held: list[pd.DataFrame] = []
    for b in batches:
        if b.empty:
            continue
        held.append(b)
        if b[key].iat[-1] == held[0][key].iat[0]:
            continue
        rows = pd.concat(held)
        last = rows[key].to_numpy() == rows[key].iat[-1]
        held = [rows[last]]
        yield rows[~last]
    if held:
        yield pd.concat(held)


def spanning(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join ``count`` items as all links would. ``linked`` compares
    one item with several. An item is compared with all others of other classes
    while it lies outside the largest class, so close groups take few steps."""
    root, open_ = np.arange(count), np.ones(count, bool)
    while True:
        outside = np.flatnonzero(open_ & (root != np.bincount(root).argmax()))
        if not len(outside):
            return
        one = int(outside[0])
        open_[one] = False
        others = np.flatnonzero(open_ & (root != root[one]))
        met = others[linked(one, others)]
        classes, first = np.unique(root[met], return_index=True)
        yield from ((one, int(i)) for i in met[first])
        root[np.isin(root, classes)] = root[one]


def alike(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Whether sets of these sizes can be as similar as ``share``."""
    return np.minimum(a, b) >= share * np.maximum(a, b) - 1e-9


def signature_links(rows: pd.DataFrame, share: float) -> pd.DataFrame:
    """Links between the documents of each node whose signatures agree about as
    often as those of sets as similar as ``share``, or more."""
    # Four standard deviations below what such sets have on average.
    enough = POSITIONS * share - 4 * np.sqrt(POSITIONS * share * (1 - share))
    doc, size, node = (rows[c].to_numpy() for c in ("doc", "size", "node"))
    signature = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, POSITIONS)
    starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    counts = np.diff(np.append(starts, len(node)))
    first = np.repeat(starts, counts)
    near = lambda i, j: ((signature[i] == signature[j]).sum(axis=-1) >= enough) & alike(size[i], size[j], share)
    # Most nodes are settled by their first document alone.
    close = near(first, np.arange(len(node)))
    links = [(first[close], np.flatnonzero(close))]
    for s, n, hits in zip(starts, counts, np.add.reduceat(close, starts)):
        if hits < n and n > 2:
            found = np.array(list(spanning(n, lambda i, others: near(s + i, s + others))), int).reshape(-1, 2) + s
            links.append((found[:, 0], found[:, 1]))
    a, b = (doc[np.concatenate(side)] for side in zip(*links))
    return pd.DataFrame({"a": a[a != b], "b": b[a != b]})


def set_links(rows: pd.DataFrame, length: int, percent: int) -> pd.DataFrame:
    """Links between the documents of each group whose full sets share at least
    ``percent`` of a hundred of what they have together."""
    found = []
    for _, group in rows.groupby("group", sort=False):
        doc, sets = group["doc"].to_numpy(), [shingles(t, length) for t in group["text"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        ends = np.cumsum(sizes)
        all_, number = np.unique(np.concatenate(sets), return_inverse=True)
        mine = np.zeros(len(all_), bool)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            mine[:] = False
            mine[number[ends[i] - sizes[i]:ends[i]]] = True
            shared = np.add.reduceat(mine[number], ends - sizes, dtype=np.int64)[others]
            return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

        found += [(doc[i], doc[j]) for i, j in spanning(len(doc), linked) if doc[i] != doc[j]]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def compared(rows: DataFrame, group: str, tiles: str, links: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``links`` of every group, whose least document comes first, so that most
    links of a cluster lead there. A group of several ``tiles`` is cut into them,
    and each pair of tiles is compared on its own."""
    own = F.pmod(F.xxhash64("doc"), F.col(tiles))
    dealt = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(tiles) - 1)))
             .withColumn(group, F.when(F.col(tiles) == 1, F.col(group)).otherwise(
                 F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))).drop("own", "other", tiles))
    return (dealt.repartition(shuffle_partitions(rows), group).sortWithinPartitions(group, "doc")
            .mapInPandas(lambda batches: map(links, whole_groups(batches, group)), "a long, b long"))


def candidate_links(sets: DataFrame, share: float) -> DataFrame:
    """Links between documents (doc, size, signature, nodes) that a tree keeps
    together and whose signatures are close."""
    def take_root(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            nodes = [np.frombuffer(n, np.int64) for n in b["nodes"]]
            yield pd.DataFrame({"node": np.concatenate([*nodes, np.zeros(0, np.int64)]),
                                "doc": np.repeat(b["doc"].to_numpy(), list(map(len, nodes)))})

    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            nodes = b["node"].to_numpy().view(np.uint64)
            row, at = branches(nodes, share)
            values = np.frombuffer(b"".join(b["signature"]), "<u2").reshape(-1, POSITIONS)[row, at].astype(np.uint64)
            yield b.iloc[row].assign(node=children(nodes[row], at, values))

    def shared(rows: DataFrame) -> DataFrame:
        """Rows whose node has several documents, with their number."""
        counts = stored(rows.groupBy("node").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1"), "nodes")
        total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
        return join_counted(rows, counts, "node", "docs", total)

    rooted = stored(sets.select("doc", "nodes").mapInPandas(take_root, "node long, doc long"), "roots")
    met = stored(shared(rooted), "root-nodes")
    signed = sets.select("doc", "size", "signature")
    rows = stored(met.join(signed.hint("merge"), "doc"), "tree-nodes")
    links = None
    for depth in range(DEPTH):
        last = depth == DEPTH - 1
        leaves = rows.withColumn("tiles", F.ceil(F.col("docs") / TILE).cast("int")).drop("docs") if last else (
            rows.where(F.col("docs") <= LEAF).withColumn("tiles", F.lit(1)).drop("docs"))
        found = stored(compared(leaves, "node", "tiles", lambda r: signature_links(r, share)), "candidate-links")
        links = found if links is None else links.unionByName(found)
        rows = rows.where(F.col("docs") > LEAF)
        if last or not rows.limit(1).count():
            return links
        near, rows = around_pivots(rows, signed, share)
        links = links.unionByName(near)
        grown = stored(rows.mapInPandas(branch, "node long, doc long, size long, signature binary"), "branches")
        rows = stored(shared(grown), "tree-nodes")
    return links


@F.pandas_udf(ArrayType(IntegerType()))
def agreements(signature: pd.Series, others: pd.Series) -> pd.Series:
    """In how many positions a signature agrees with each of several others."""
    read = lambda parts: np.frombuffer(b"".join(parts), "<u2").reshape(-1, POSITIONS)
    return pd.Series([(read(several) == read([one])).sum(axis=1).tolist() for one, several in zip(signature, others)])


def around_pivots(rows: DataFrame, signed: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Settles the documents of large nodes that lie around a few of them, the
    pivots, so that a large group of near copies does not branch on and on.

    Distances between sets obey the triangle inequality: whatever is linked to
    a document within ``INNER`` of a pivot is within ``INNER`` and one link of it.
    All that lies so near is linked to the pivot, and the inner documents are
    done with. Returns those links, to be confirmed like all others, and the
    remaining rows."""
    lowest = lambda i: F.min(F.struct(F.xxhash64("node", "doc", F.lit(i)), "doc"))["doc"]
    chosen = rows.groupBy("node").agg(F.array_distinct(F.array(*map(lowest, range(PIVOTS)))).alias("pivots"), F.count(F.lit(1)).alias("docs"))
    pivots = stored(chosen.select("node", "docs", F.explode("pivots").alias("pivot"))
                    .join(signed.select(F.col("doc").alias("pivot"), F.col("signature").alias("other")), "pivot")
                    .groupBy("node", "docs").agg(F.collect_list(F.struct("pivot", "other")).alias("pivots")), "pivots")
    total = pivots.agg(F.sum("docs")).first()[0]
    met = stored(join_counted(rows.drop("docs"), pivots, "node", "docs", total).select(
        "node", "doc", "size", "signature", F.col("pivots.pivot").alias("pivot"), agreements("signature", "pivots.other").alias("agree")),
        "around-pivots")
    # Signatures vary around the share of their sets: four standard deviations
    # for what must not be missed, two for what may go.
    spread = lambda part: np.sqrt(POSITIONS * part * (1 - part))
    outer = 1 - INNER - (1 - share)
    enough = float(POSITIONS * outer - 4 * spread(outer))
    close = F.filter("pivot", lambda p, i: F.get("agree", i) >= enough)
    # A document is linked to one of the pivots near it, and these to each other.
    near = met.select("doc", close.alias("close")).where(F.size("close") > 0)
    tied = near.where(F.size("close") > 1).select("close").distinct()
    links = near.select(F.col("doc").alias("a"), F.col("close")[0].alias("b")).unionByName(
        tied.select(F.explode("close").alias("a"), F.col("close")[0].alias("b")))
    rest = met.where(F.array_max("agree") < float(POSITIONS * (1 - INNER) + 2 * spread(1 - INNER)))
    return links.where("a != b"), rest.select("node", "doc", "size", "signature")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (the size of its set), component_id (the least doc_id
    that links reach) and kept (whether that is its own) of every row of
    ``docs`` (doc_id, text). Documents are linked if their sets of ``length``-word
    shingles share at least ``percent`` of a hundred of what they have together.

    Every link is confirmed on full sets. A pair at the limit is found with a
    chance above 0.99, closer ones more surely. Null, empty and blank texts are
    linked with nothing; rows that share a doc_id count as one document; a
    missing doc_id sorts first; other columns are ignored."""
    share = percent / 100
    prints = stored(sketches(docs, length, share), "sketches")
    sets = stored(prints.where("size > 0").groupBy("digest", "size", "signature", "nodes")
                  .agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    clusters = connected_components(candidate_links(sets, share))
    members = stored(clusters.select(F.col("node").alias("doc"), "root").unionByName(
        clusters.select(F.col("root").alias("doc"), "root").distinct()), "cluster-members")
    sized = members.join(sets.groupBy("doc").agg(F.max("size").alias("size")), "doc")
    groups = stored(sized.groupBy("root").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("tiles"),
                                              F.count(F.lit(1)).alias("docs")), "clusters")
    dealt = join_counted(members, groups, "root", "docs", members.count()).select("doc", F.col("root").alias("group"), "tiles")
    rows = texts(docs).withColumnRenamed("doc_id", "doc").join(dealt.hint("merge"), "doc")
    links = compared(rows, "group", "tiles", lambda r: set_links(r, length, percent))
    roots = connected_components(links)
    facts = sets.join(roots.select(F.col("node").alias("doc"), "root"), "doc", "left").select(
        "digest", "copies", F.coalesce("root", "doc").alias("component_id"))
    worded = join_counted(prints.where("size > 0").select("doc_id", "size", "digest"), facts, "digest", "copies", prints.count())
    found = worded.select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(
        prints.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))
    kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    least = F.nullif("component_id", F.lit(-(1 << 63))).alias("component_id")
    return with_null_ids(found.select("doc_id", "n_shingles", least, kept))
