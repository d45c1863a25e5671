"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Vectors stand in order of their highest layer, so layer l holds the first
``sizes[l]`` of them. Searches and insertions move many vectors along at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 24
FIRST = 256


def _unlike(near: np.ndarray, x: np.ndarray, centre: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (-1: none), nearest first, those closer to the centre than to any one taken before."""
    to_centre = np.where(near >= 0, np.einsum("ijk,ik->ij", x[near], centre), -2)
    order = np.argsort(-to_centre, axis=1, kind="stable")
    near, to_centre = np.take_along_axis(near, order, 1), np.take_along_axis(to_centre, order, 1)
    again = near[:, 1:] == near[:, :-1]
    to_centre[:, 1:][again] = -2
    own = x[near]
    among = own @ own.transpose(0, 2, 1)
    taken = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        closest = np.where(taken[:, :k], among[:, k, :k], -2).max(1, initial=-2)
        taken[:, k] = (to_centre[:, k] > -2) & (closest < to_centre[:, k]) & (taken.sum(1) < most)
    spare = np.where(to_centre > -2, np.where(taken, 0, 1), 2)  # fill up with the nearest passed over
    order = np.argsort(spare, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(spare, order, 1) < 2, np.take_along_axis(near, order, 1), -1)


@dataclass
class SmallWorld:
    x: np.ndarray
    layers: list

    @classmethod
    def build(cls, x: np.ndarray) -> SmallWorld:
        sizes = [len(x)]
        while sizes[-1] > FIRST:
            sizes.append(sizes[-1] // 16)
        graph = cls(x, [np.full((n, LINKS), -1, np.int32) for n in sizes])
        for layer in range(len(sizes) - 1, -1, -1):
            graph._fill(layer)
        return graph

    def _fill(self, layer: int) -> None:
        links, done = self.layers[layer], min(FIRST, len(self.layers[layer]))
        first = self.x[:done]
        alike = first @ first.T
        np.fill_diagonal(alike, -2)
        near = np.argsort(-alike, axis=1)[:, :2 * LINKS].astype(np.int32)
        links[:done] = self._padded(_unlike(near[:, :max(done - 1, 1)] if done > 1 else np.full((done, 1), -1, np.int32), self.x, first, LINKS))
        while done < len(links):
            new = np.arange(done, min(2 * done, done + 1024, len(links)))
            found, _ = self.search(self.x[new], 2 * LINKS, layer)
            alike = self.x[new] @ self.x[new].T
            np.fill_diagonal(alike, -2)
            beside = new[np.argsort(-alike, axis=1)[:, :8]]
            links[new] = self._padded(_unlike(np.sort(np.concatenate([found, beside], 1), 1)[:, ::-1].astype(np.int32), self.x, self.x[new], LINKS))
            self._link_back(links, new)
            done = int(new[-1]) + 1

    @staticmethod
    def _padded(near: np.ndarray) -> np.ndarray:
        return np.pad(near, ((0, 0), (0, LINKS - near.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Tie the new vectors' neighbours to them, as far as they are near enough to be among their links."""
        to, by = links[new].ravel(), np.repeat(new, LINKS)
        to, by = to[to >= 0], by[links[new].ravel() >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.x[to], self.x[by]), to))
        to, by = to[order], by[order]
        held, at, counts = np.unique(to, return_index=True, return_counts=True)
        rank = np.arange(len(to)) - np.repeat(at, counts)
        more = np.full((len(held), LINKS), -1, np.int32)
        some = rank < LINKS
        more[np.repeat(np.arange(len(held)), counts)[some], rank[some]] = by[some]
        for a in range(0, len(held), 1024):
            own = held[a:a + 1024]
            both = np.sort(np.concatenate([links[own], more[a:a + 1024]], 1), 1)[:, ::-1]
            links[own] = self._padded(_unlike(both, self.x, self.x[own], LINKS))

    def search(self, queries: np.ndarray, beam: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest found for each query, -1 for none, and their cosines."""
        top = len(self.layers) - 1
        if layer == top:
            known = self.x[:min(FIRST, len(self.layers[top]))]
            start = (queries @ known.T).argmax(1)[:, None]
        else:
            start, _ = self.search(queries, 4, layer + 1)
        links, rows = self.layers[layer], np.arange(len(queries))[:, None]
        beam = min(beam, len(links))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        near = np.full((len(queries), beam), -1, np.int64)
        near[:, :start.shape[1]] = start[:, :beam]
        alike = np.where(near >= 0, np.einsum("ijk,ik->ij", self.x[near], queries), -2)
        seen[rows, near] = True
        open_ = near >= 0
        while True:
            # Go on from the four best places not yet left.
            order = np.argsort(np.where(open_, -alike, 3), axis=1, kind="stable")[:, :4]
            live = np.take_along_axis(open_, order, 1)
            if not live.any():
                return near, alike
            from_ = np.where(live, np.take_along_axis(near, order, 1), -1)
            np.put_along_axis(open_, order, False, 1)
            more = np.where((from_ >= 0)[:, :, None], links[from_], -1).reshape(len(queries), -1)
            more = np.sort(more, 1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[rows, more]] = -1
            seen[rows, more] = True
            seen[:, -1] = False
            said = np.where(more >= 0, np.einsum("ijk,ik->ij", self.x[more], queries), -2)
            near, alike = np.concatenate([near, more], 1), np.concatenate([alike, said], 1)
            open_ = np.concatenate([open_, more >= 0], 1)
            order = np.argsort(-alike, axis=1, kind="stable")[:, :beam]
            near, alike, open_ = (np.take_along_axis(v, order, 1) for v in (near, alike, open_))
