"""Hierarchical navigable small-world graphs on numpy arrays, built and searched in batches."""

from __future__ import annotations

import numpy as np

from barsmith.llm.words import mix


class Graph:
    """A search graph over unit vectors.

    Every layer links each of its nodes to near but mutually distant neighbours; a node is in layer
    ``l`` with probability ``degree ** -l``. Searches go down from the smallest layer, which leads
    close to the query in few steps.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], order: np.ndarray):
        self.ids, self.vectors, self.layers, self.order = ids, vectors, layers, order
        self.near = vectors.astype(np.float32)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, degree: int = 16, beam: int = 48, batch: int = 512) -> Graph:
        chance = (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(11)).astype(float) / 2**53
        level = np.floor(-np.log(chance + 1e-18) / np.log(degree)).astype(int)
        order = np.lexsort((ids, -level))  # nodes of higher layers are linked first
        graph = cls(ids, vectors, [], order)
        above = 0
        for layer in range(level.max(), -1, -1):
            nodes = order[:np.count_nonzero(level >= layer)]
            graph.layers.insert(0, np.full((len(ids), 2 * degree), -1, np.int32))
            at = 0
            while at < len(nodes):
                new = nodes[at:at + (batch if at else max(batch, above))]
                graph._insert(new, degree, beam if at else 0)
                at += len(new)
            above = len(nodes)
        return graph

    def _insert(self, new: np.ndarray, degree: int, beam: int) -> None:
        links = self.layers[0]
        alike = self.near[new] @ self.near[new].T
        np.fill_diagonal(alike, -2)
        most = min(2 * degree, len(new) - 1)
        found = new[np.argpartition(-alike, most - 1, 1)[:, :most]] if most > 0 else np.zeros((len(new), 0), int)
        if beam:
            found = np.concatenate([found, self.search(self.near[new], beam)[0]], 1)
        links[new, :degree] = self._spread(new, found, degree)
        source, target = np.repeat(new, degree), links[new, :degree].ravel()
        source, target = source[target >= 0], target[target >= 0]
        fresh = ~(links[target] == source[:, None]).any(1)
        source, target = source[fresh], target[fresh]
        by = np.argsort(target, kind="stable")  # links back: each target gets a row of new neighbours
        nodes, first, count = np.unique(target[by], return_index=True, return_counts=True)
        place = np.arange(len(by)) - np.repeat(first, count)
        held = (links[nodes] >= 0).sum(1)  # links fill a node's first slots
        roomy = held + count <= 2 * degree
        here = np.repeat(roomy, count)
        links[target[by][here], (np.repeat(held, count) + place)[here]] = source[by][here]
        back = np.full((len(nodes), 4 * degree), -1)
        fits = place < 4 * degree
        back[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[by][fits]
        nodes, back = nodes[~roomy], back[~roomy]  # only full nodes choose anew
        for i in range(0, len(nodes), 512):
            part = nodes[i:i + 512]
            links[part] = self._spread(part, np.concatenate([links[part], back[i:i + 512]], 1), 2 * degree)

    def _spread(self, nodes: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best candidates of each node: first those nearer to it than to a better one."""
        alike = (self.near[found] @ self.near[nodes][:, :, None])[:, :, 0]
        alike[(found < 0) | (found == nodes[:, None])] = -2
        order = np.argsort(-alike, 1, kind="stable")
        found, alike = np.take_along_axis(found, order, 1), np.take_along_axis(alike, order, 1)
        between = self.near[found] @ self.near[found].transpose(0, 2, 1)
        rows, width = found.shape
        chosen, again = np.zeros((rows, width), bool), np.zeros((rows, width), bool)
        again[:, 1:] = found[:, 1:] == found[:, :-1]
        valid = (alike > -2) & ~again
        for c in range(width):
            covered = (np.where(chosen, between[:, c], -2).max(1) > alike[:, c])
            chosen[:, c] = valid[:, c] & ~covered
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), 1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(found, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes each query's beam ends with (-1: none), and which nodes it has looked at."""
        start = np.full((len(queries), 1), self.order[0])
        for links in self.layers[:0:-1]:
            start = self._walk(queries, start, links, 4)[0]
        return self._walk(queries, start, self.layers[0], beam)

    def _walk(self, queries, start, links, beam):
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.ids)), bool)
        ids = np.full((len(queries), max(beam, start.shape[1])), -1)
        ids[:, :start.shape[1]] = start
        alike = np.full(ids.shape, -2, np.float32)
        alike[:, :start.shape[1]] = np.einsum("ncd,nd->nc", self.near[start], queries)
        alike[ids < 0] = -2
        for column in start.T:
            seen[rows[column >= 0], column[column >= 0]] = True
        open_ = ids >= 0
        while len(rows):
            best = np.where(open_[rows], alike[rows], -3).argmax(1)
            going = open_[rows, best]
            rows, best = rows[going], best[going]
            open_[rows, best] = False
            more = links[ids[rows, best]]
            fresh = (more >= 0) & ~seen[rows[:, None], more]
            r, c = np.nonzero(fresh)
            seen[rows[r], more[r, c]] = True
            value = np.full(more.shape, -2, np.float32)
            value[r, c] = np.einsum("nd,nd->n", self.near[more[r, c]], queries[rows[r]])
            every = [np.concatenate(x, 1) for x in ((alike[rows], value), (ids[rows], more), (open_[rows], fresh))]
            top = np.argpartition(-every[0], ids.shape[1] - 1, 1)[:, :ids.shape[1]]
            alike[rows], ids[rows], open_[rows] = (np.take_along_axis(x, top, 1) for x in every)
        ids[alike <= -2] = -1
        return ids, seen

    def within(self, queries: np.ndarray, least: float, beam: int, corridor: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
        """``(query, node)`` pairs of cosine >= ``least``, in double precision.

        From the nodes that the beam finds, the search spreads over all neighbours that are at most
        ``corridor`` less similar than asked for, so groups larger than the beam are found whole.
        """
        near = queries.astype(np.float32)
        ids, _ = self.search(near, beam)
        seen = np.zeros((len(queries), len(self.ids)), bool)
        q, c = np.nonzero(ids >= 0)
        q, node = np.divmod(np.unique(q * len(self.ids) + ids[q, c]), len(self.ids))
        pairs = []
        seen[q, node] = True
        while len(q):
            alike = np.einsum("nd,nd->n", self.near[node], near[q])
            close = alike >= least - corridor
            q, node = q[close], node[close]
            exact = np.einsum("nd,nd->n", self.vectors[node], queries[q]) >= least
            pairs.append((q[exact], node[exact]))
            code = []
            for i in range(0, len(q), 1 << 16):
                more = self.layers[0][node[i:i + (1 << 16)]]
                r, c = np.nonzero((more >= 0) & ~seen[q[i:i + (1 << 16), None], more])
                code.append(np.unique(q[i:i + (1 << 16)][r] * len(self.ids) + more[r, c]))
                seen.ravel()[code[-1]] = True
            q, node = np.divmod(np.concatenate(code) if code else np.zeros(0, int), len(self.ids))
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
