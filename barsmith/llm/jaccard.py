"""Exact Jaccard self-join of word n-gram sets in metric space, with connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.tables import likely_in, stored
from barsmith.llm.words import Runs, hash_words, lower_ascii, mix, slices, split_words, text_bytes
from barsmith.session import ship_package

#: Most sets that one region of the join holds in memory; larger ones are split into pairs of blocks.
REGION = 2000
#: Regions up to this size are compared directly.
LEAF = 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-word shingles of each text as sorted hashes, and where each set starts.

    Words are compared with A-Z in lower case. A text of fewer words is one shingle, an empty one none.
    """
    data = lower_ascii(data)
    starts, ends, first = split_words(data, offsets)
    runs, length = Runs(hash_words(data, starts, ends)), np.diff(first)
    count = np.where(length > 0, np.maximum(length - n + 1, 1), 0)
    doc = np.repeat(np.arange(len(length)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[doc]
    found = runs.hash(at, np.minimum(length[doc], n))
    for a, b in zip(np.cumsum(count) - count, np.cumsum(count)):
        found[a:b].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(length) + 1))


class Similarity:
    """Linked when ``100 * intersection >= percent * union``."""

    def __init__(self, percent: int):
        self.percent = percent
        # Sizes fall into classes; a pair is looked for in the class of its smaller set.
        tops = [percent // (100 - percent) - 1 if percent < 100 else 1 << 32]
        while tops[-1] < 1 << 32:
            tops.append(max(tops[-1] + 1, tops[-1] * 5 // 4))
        self.tops = np.array(tops)
        self._spares: dict[int, int] = {}

    def _difference(self, top):
        """The most shingles that tell linked sets apart, if the smaller one has at most ``top``."""
        return top * (100 - self.percent) // self.percent

    def spare(self, c: int) -> int:
        """How many empty parts a set of class ``c`` hardly ever exceeds (three deviations)."""
        if c not in self._spares:
            most, size = self._difference(int(self.tops[c])), int(self.tops[c - 1]) + 1
            fits = (s for s in range(1, most) if self._empty(size, most + 1 + s) <= s)
            self._spares[c] = next(fits, 1)
        return self._spares[c]

    @staticmethod
    def _empty(size: int, parts: int) -> float:
        mean = parts * (1 - 1 / parts) ** size
        return mean + 3 * mean ** 0.5

    def linked(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (a + b - common)

    def signatures(self, shingles: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of which two different but linked sets share at least one, and the size class of each.

        ``cuts`` says where each set starts in ``shingles``, as does the third array returned in the others.
        The sets' difference is at most ``top * (100 - percent) / percent`` shingles, for the top
        size of the smaller set's class. Shingles are dealt by hash into more parts than that, so
        some part is equal in both. A part without shingles says little; there are as many parts
        more as a set may have empty ones, and only sets with more of them use those too.
        """
        size = np.diff(cuts)
        low, own = np.searchsorted(self.tops, -(-size * self.percent // 100)), np.searchsorted(self.tops, size)
        low = np.maximum(low, 1)  # sets of class 0 are so small that only equal ones are linked
        owners, kinds, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for step in range(int((own - low).max(initial=-1)) + 1):
            sets = np.flatnonzero(low + step <= own)
            classes, n = low[sets] + step, size[sets]
            known, place = np.unique(classes, return_inverse=True)
            spare = np.array([self.spare(int(c)) for c in known])[place]
            parts = self._difference(self.tops[classes]) + 1 + spare
            begin = np.cumsum(parts) - parts
            member = shingles[np.arange(n.sum()) + np.repeat(cuts[sets] - np.cumsum(n) + n, n)]
            part = mix(member + np.repeat(classes, n).astype(np.uint64)) % np.repeat(parts, n).astype(np.uint64)
            part = part.astype(np.int64) + np.repeat(begin, n)
            sums = np.zeros(parts.sum(), np.uint64)
            np.add.at(sums, part, mix(member))
            filled = np.zeros(len(sums), bool)
            filled[part] = True
            sparse = parts - np.add.reduceat(filled, begin, dtype=np.int64) > spare
            use = np.flatnonzero(filled | np.repeat(sparse, parts))
            owner = np.repeat(np.arange(len(sets)), parts)[use]
            owners.append(sets[owner])
            kinds.append(classes[owner])
            hashes.append(mix(sums[use] + mix((use - begin[owner] + (classes[owner] << 32)).astype(np.uint64))))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        first = np.searchsorted(owner[order], np.arange(len(cuts)))
        return np.concatenate(hashes)[order], np.concatenate(kinds)[order], first

    def profiles(self, shingles: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """How many shingles of each set fall into each of many bins, once for every size class of the set.

        Two sets of a class differ in at least as many shingles as their counts differ in all bins
        together. So a pair whose counts differ by more than the class allows is certainly not linked.
        Counts stop at 255, which never adds to a difference. Returns the set, the class, the allowed
        difference and the counts.
        """
        size = np.diff(cuts)
        low = np.maximum(np.searchsorted(self.tops, -(-size * self.percent // 100)), 1)
        own = np.searchsorted(self.tops, size)
        n = np.maximum(own - low + 1, 0)
        sets = np.repeat(np.arange(len(size)), n)
        classes = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[sets]
        bins = self.tops[classes] // 2 + 1
        hashed, counts = mix(shingles + np.uint64(1)), []
        for i, b in zip(sets, bins):
            found = np.bincount((hashed[cuts[i]:cuts[i + 1]] % np.uint64(b)).astype(np.int64), minlength=b)
            counts.append(np.minimum(found, 255).astype(np.uint8).tobytes())
        return sets, classes, self._difference(self.tops[classes]), counts


def apart(counts: list[bytes], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """By how much the counts of each pair differ; both of a pair have equally many bins."""
    flat, size = np.frombuffer(b"".join(counts), np.uint8).astype(np.int16), np.array([len(c) for c in counts])
    first, out = np.cumsum(size) - size, np.zeros(len(one), np.int64)
    ends = np.cumsum(size[one])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 1 << 22)))
    for lo, hi in zip(cuts, np.append(cuts[1:], len(one))):
        n = size[one[lo:hi]]
        begin = np.cumsum(n) - n
        step = np.arange(n.sum()) - np.repeat(begin, n)
        gap = np.abs(flat[step + np.repeat(first[one[lo:hi]], n)] - flat[step + np.repeat(first[other[lo:hi]], n)])
        out[lo:hi] = np.add.reduceat(gap, begin, dtype=np.int64)
    return out


def lead_nodes(batches):
    """The nodes under each signature of a batch, without those that lie very close to the first one.

    Those are linked to the first one here, which stands for them in the rest of the join. A link is a
    row with a lead, under a signature of its own. So a signature that very many near copies share has few rows for each
    batch in the shuffle that follows.
    """
    for batch in batches:
        owners, signatures, known, allowed = (batch.column(i).flatten().to_numpy() for i in range(4))
        counts = batch.column(4).flatten().to_pylist()
        if not len(owners):
            continue
        known, unique = np.unique(known, return_index=True)
        order = np.lexsort((owners, signatures))
        nodes, signatures = owners[order], signatures[order]
        new = np.ones(len(nodes), bool)
        new[1:] = (signatures[1:] != signatures[:-1]) | (nodes[1:] != nodes[:-1])
        nodes, signatures = nodes[new], signatures[new]
        head = np.flatnonzero(np.diff(signatures, prepend=signatures[0] - 1))
        lead = np.repeat(nodes[head], np.diff(np.append(head, len(nodes))))
        rest = np.flatnonzero(lead != nodes)
        pairs, place = np.unique(np.stack([lead[rest], nodes[rest]]), axis=1, return_inverse=True)
        one, other = unique[np.searchsorted(known, pairs)]
        close = apart(counts, one, other) <= allowed[one] // 4
        stay = np.ones(len(nodes), bool)
        stay[rest[close[place.reshape(-1)]]] = False
        links = np.ascontiguousarray(pairs[:, close])
        link = mix(mix(links[0].view(np.uint64)) + links[1].view(np.uint64)).view(np.int64)
        yield pa.record_batch([
            pa.array(np.concatenate([signatures[stay], link])),
            pa.array(np.concatenate([nodes[stay], links[1]])),
            pa.concat_arrays([pa.nulls(int(stay.sum()), pa.int64()), pa.array(links[0])])], names=["signature", "node", "lead"])


def close_nodes(table: pa.Table) -> pa.Table:
    """Links that connect all nodes of each cell whose counts allow that sets they stand for are linked.

    A node stands for others within a quarter of the allowed difference, so one and a half times
    that difference is allowed here. Near copies take one comparison each: whatever is connected
    is not looked for again.
    """
    table = table.sort_by("cell")
    cell, node, allowed = (table.column(c).to_numpy() for c in ("cell", "node", "allowed"))
    counts, edges = table.column("counts").to_pylist(), []
    first = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
    for a, b in zip(first, np.append(first[1:], len(cell))):
        bins = len(counts[a])
        members = [i for i in range(a, b) if len(counts[i]) == bins]  # always all, unless cells' hashes collide
        matrix = np.frombuffer(b"".join(counts[i] for i in members), np.uint8).reshape(-1, bins).astype(np.int16)
        left, limit = np.arange(len(members)), allowed[a] + 2 * (allowed[a] // 4)
        while len(left):
            front, left = [left[0]], left[1:]
            while front and len(left):
                i = front.pop()
                near = np.abs(matrix[left] - matrix[i]).sum(1, dtype=np.int64) <= limit
                edges.extend((node[members[i]], node[members[j]]) for j in left[near])
                front.extend(left[near])
                left = left[~near]
    edges = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": edges[:, 0], "lead": edges[:, 1]})


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets.

    Shingles that few sets of ``b`` hold are matched entry by entry, the others by a product of
    incidence matrices, so both unrelated and nearly equal sets are cheap.
    """
    _, column = np.unique(np.concatenate(a + b), return_inverse=True)
    row_a, row_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b))
    column_a, column_b = column[:len(row_a)], column[len(row_a):]
    order = np.argsort(column_b, kind="stable")
    row_b, column_b = row_b[order], column_b[order]
    count = np.bincount(column_b, minlength=int(column.max(initial=0)) + 1)
    first = np.cumsum(count) - count
    out = np.zeros(len(a) * len(b))
    rare = (count[column_a] > 0) & (count[column_a] <= 64)
    for i in range(0, int(rare.sum()), 1 << 17):
        row, c = row_a[rare][i:i + (1 << 17)], column_a[rare][i:i + (1 << 17)]
        n = count[c]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[c], n)
        out += np.bincount(np.repeat(row, n) * len(b) + row_b[at], minlength=len(out))
    out = out.reshape(len(a), len(b)).astype(np.float32)
    common = np.flatnonzero(count > 64)
    place = np.full(len(count), -1)
    place[common] = np.arange(len(common))
    for lo in range(0, len(common), 2048):
        x, y = np.zeros((len(a), 2048), np.float32), np.zeros((len(b), 2048), np.float32)
        for matrix, row, c in ((x, row_a, place[column_a]), (y, row_b, place[column_b])):
            here = (c >= lo) & (c < lo + 2048)
            matrix[row[here], c[here] - lo] = 1
        out += x @ y.T
    return out


def far_pivots(sets: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` sets, each the farthest from those before it, and all sets' distances to them."""
    shingles, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    first, pivots, columns = np.cumsum(sizes) - sizes, [0], []
    while True:
        pivot = sets[pivots[-1]]
        found = pivot[np.minimum(np.searchsorted(pivot, shingles), len(pivot) - 1)] == shingles
        common = np.add.reduceat(found, first, dtype=np.int64)
        columns.append(1 - common / (sizes + len(pivot) - common))
        nearest = np.min(columns, axis=0)
        if len(pivots) == most or nearest.max() == 0:
            return np.array(pivots), np.stack(columns, 1)
        pivots.append(int(nearest.argmax()))


def join_region(sets: list[np.ndarray], rule: Similarity, members: np.ndarray | None = None,
                splits: list[int] | None = None) -> list[tuple[int, int]]:
    """Edges that connect all linked sets of a region, as positions.

    Pivots far from each other divide a region: each set belongs to its nearest pivot (Voronoi), or
    to a region of the rest if it lies further than twice the allowed distance from all of them. A
    set is copied to every other pivot where by the triangle inequality a linked set may belong: one
    that is at most twice the allowed distance further away than its nearest, and at most once that
    distance further than the outermost set that belongs there. Sets within the allowed distance of their pivot are linked to it at once; of them,
    only those go on that may be linked to sets further out. The regions are joined in the same
    way until they are small, or until no pivot separates them, and then compared directly.
    ``splits`` collects the sizes of regions that pivots divided.
    """
    members = np.arange(len(sets)) if members is None else members
    chosen = [sets[i] for i in members]
    sizes = np.array([len(s) for s in chosen])
    if len(members) > LEAF:
        reach, slack = (100 - rule.percent) / 100, 1e-6
        pivots, distance = far_pivots(chosen, 16)
        nearest = distance.min(1)
        home = np.where(nearest <= 2 * reach, distance.argmin(1), -1)
        radius = np.array([nearest[home == j].max() for j in range(len(pivots))])  # a pivot is at home with itself
        inside = (distance <= nearest[:, None] + 2 * reach + slack) & (distance <= radius + reach + slack)
        parts, edges = [np.flatnonzero(home < 0)], []
        for pivot, d, near in zip(pivots, distance.T, inside.T):
            common = np.rint((1 - d) * (sizes + sizes[pivot]) / (2 - d))
            ball = near & rule.linked(common, sizes, sizes[pivot])
            edges.extend((int(members[pivot]), int(members[i])) for i in np.flatnonzero(ball) if i != pivot)
            outer = d[near & ~ball].min(initial=np.inf)
            parts.append(np.flatnonzero(near & (~ball | (d >= outer - reach - slack))))
        parts = [p for p in parts if len(p) > 1]
        if sum(len(p) ** 2 for p in parts) <= len(members) ** 2 * 3 // 4 and max(map(len, parts), default=0) < len(members):
            if splits is not None:
                splits.append(len(members))
            return edges + [e for part in parts for e in join_region(sets, rule, members[part], splits)]
    edges, left = [], np.ones(len(members), bool)
    linked = np.concatenate([rule.linked(overlaps(chosen[i:i + 512], chosen), sizes[i:i + 512, None], sizes)
                             for i in range(0, len(chosen), 512)])
    for i in range(len(members)):
        if left[i]:
            left[i], front = False, np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & left)
                left[front] = False
                edges.extend((int(members[i]), int(members[j])) for j in front)
    return edges


def in_blocks(members: DataFrame, group: str, member: str) -> DataFrame:
    """``members`` once for each pair of blocks ``a``, ``b`` of its group; any two meet in one pair at least.

    A group of up to ``REGION`` members is one block. ``blocks`` says how many there are.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    sized = members.join(sizes, group).withColumn("blocks", F.when(F.col("size") <= REGION, 1).otherwise(
        F.ceil(F.col("size") / (REGION / 2)).cast("int"))).drop("size")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return sized.withColumn("own", own).withColumn("other", other).withColumn("a", F.least("own", "other")).withColumn(
        "b", F.greatest("own", "other")).drop("own", "other")


def similar_texts(docs: DataFrame, ngram: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``percent`` %.

    Equal sets are merged first. Most texts lie at distance 1 from every other, where pivots can't
    tell them apart, so the space is first divided into clusters that certainly hold all links.
    Linked sets share a signature (see ``Similarity``). Sets that share one by chance are told apart
    by short counts of their shingles, so that they neither chain clusters together nor have their
    texts read again. Each cluster is then joined by ``join_region``; one of more than ``REGION``
    sets is dealt into blocks, each pair of which is a region of its own.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to. Texts without words are linked with nothing. Rows that repeat an id and text are
    linked with each other. A null id is never the smallest unless alone. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rule = Similarity(percent)
    keyed = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = keyed.schema["doc"].dataType.simpleString()
    # Texts without an id are told apart by a hash.
    keyed = keyed.withColumn("hash", F.when(F.col("doc").isNull(), F.xxhash64("text")))

    def fingerprints(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                found, cuts = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ngram)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
                signatures, classes, first = rule.signatures(found, cuts)
                whole = mix(sums[cuts[1:]] - sums[cuts[:-1]])
                nodes = mix(np.repeat(whole, np.diff(first)) + classes.astype(np.uint64))
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x.view(np.int64)))
                         for x in (nodes, signatures)]
                owner, kinds, allowed, counts = rule.profiles(found, cuts)
                known = mix(whole[owner] + kinds.astype(np.uint64)).view(np.int64)
                first = pa.array(np.searchsorted(owner, np.arange(len(cuts))), pa.int32())
                lists += [pa.ListArray.from_arrays(first, x) for x in (
                    pa.array(known), pa.array(allowed, pa.int64()), pa.array(counts, pa.binary()))]
                yield pa.record_batch(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(cuts), pa.int64()), pa.array(whole.view(np.int64)),
                     *lists, batch.column(2).slice(i, j - i)],
                    names=["doc", "n_shingles", "set", "nodes", "signatures", "known", "allowed", "counts", "hash"])

    def join(table):
        ids, sets = table.column("set").to_numpy(), []
        data, offsets = text_bytes(table.column("text").combine_chunks())
        for i, j in slices(offsets):
            found, cuts = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ngram)
            sets.extend(found[a:b].copy() for a, b in zip(cuts[:-1], cuts[1:]))
        # An id may stand on several texts; only the one that the set was made from counts.
        right = np.array([mix(mix(s).sum(keepdims=True))[0] for s in sets]).view(np.int64) == ids
        right = np.flatnonzero(right)
        right = np.sort(right[np.unique(ids[right], return_index=True)[1]])  # rows may repeat an id and text
        edges = np.array(join_region(sets, rule, right), np.int64).reshape(-1, 2)
        return pa.table({"u": ids[edges[:, 0]], "v": ids[edges[:, 1]]})

    rows = stored(keyed.mapInArrow(
        fingerprints, f"doc {kind}, n_shingles long, set long, nodes array<long>, signatures array<long>, "
        "known array<long>, allowed array<long>, counts array<binary>, hash long"), "fingerprints")
    own = rows.where("n_shingles > 0")
    signed = own.select("nodes", "signatures", "known", "allowed", "counts").mapInArrow(
        lead_nodes, "signature long, node long, lead long")
    same = Window.partitionBy("signature")
    # Nodes that share several signatures with the same others are compared once.
    cell = F.when(F.col("lead").isNull(), F.xxhash64("low", "high", F.bit_xor("node").over(same)))
    signed = signed.withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
    signed = stored(signed.withColumn("cell", cell).where("lead is not null or low < high").select(
        "node", "lead", "cell").distinct(), "cells")
    cells = signed.where("lead is null").select("cell", "node")
    profiles = own.select("set", F.explode(F.arrays_zip("known", "allowed", "counts")).alias("x")).select(
        "set", F.col("x.known").alias("node"), "x.allowed", "x.counts")
    counts = likely_in(profiles.drop("set"), ["node"], cells, ["node"]).dropDuplicates(["node"])
    # Small cells share a task's table, large ones have one for each pair of blocks.
    tables = F.pmod("cell", F.lit(cells.count() // 5000 + 1))
    regions = in_blocks(cells, "cell", "node").withColumn("region", F.when(F.col("blocks") == 1, tables).otherwise(F.col("cell")))
    edges = signed.where("lead is not null").select("node", "lead").unionByName(regions.join(counts, "node").select(
        "region", "a", "b", "cell", "node", "allowed", "counts").groupBy("region", "a", "b").applyInArrow(
        close_nodes, "node long, lead long"))
    clusters = components(edges)
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    clusters = stored(profiles.select("set", "node").join(clusters, "node").select("set", "component").distinct(), "clusters")

    regions = in_blocks(clusters, "component", "set").groupBy("set").agg(
        F.collect_set(F.struct("component", "a", "b")).alias("regions"))

    # Only texts of clusters are read into the shuffle.
    chosen = stored(own.groupBy("set").agg(F.min("doc").alias("id"), F.min("hash").alias("id_hash")).join(regions, "set"), "chosen")
    keyed = likely_in(keyed, ["doc", "hash"], chosen, ["id", F.when(F.col("id").isNull(), F.col("id_hash"))])
    named = keyed.where("doc is not null").join(chosen, F.col("doc") == F.col("id"))
    nameless = keyed.where("doc is null").join(chosen.where("id is null"), F.col("hash") == F.col("id_hash"))
    texts = named.unionByName(nameless).select("set", "text", F.explode("regions").alias("region"))
    edges = texts.select("set", "text", "region.*").groupBy("component", "a", "b").applyInArrow(join, "u long, v long")

    groups = components(edges).withColumnRenamed("node", "set")
    placed = stored(rows.select("doc", "n_shingles", "set").join(groups, "set", "left").select(
        "doc", "n_shingles", F.coalesce("component", "set").alias("group")), "groups")
    lowest = placed.where("n_shingles > 0").groupBy("group").agg(F.min("doc").alias("component_id"))
    alone = placed.where("n_shingles = 0").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    return placed.where("n_shingles > 0").join(lowest, "group").select("doc", "n_shingles", "component_id").unionByName(
        alone).withColumnRenamed("doc", id_col)
