"""Growing regression subtrees on coded rows, and walking many trees at once.

Rows are columns of small integers: a number's bin, or a category's place in a dictionary. A split
sends ``code <= cut`` to the left for numbers and ``code == cut`` for categories. Weights and labels are
whole numbers below 2**53 in sum, so sums are exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np

# Cumulative Poisson distribution of rate 1 for 0, 1, 2 ... draws; what lies beyond is rarer than 2**-53.
POISSON = np.exp(-1.0) * np.cumsum(1.0 / np.cumprod(np.r_[1.0, np.arange(1.0, 18.0)]))
# Draws by the first 16 bits of a hash, 255 where the other bits decide.
_STEPS = np.arange(2**16 + 1) / 2**16
FIRST_BITS = np.where(np.searchsorted(POISSON, _STEPS[:-1], side="right") == np.searchsorted(POISSON, _STEPS[1:]),
                      np.searchsorted(POISSON, _STEPS[:-1], side="right"), 255).astype(np.uint8)
# As many rows as fit into a core's cache.
HASHED_AT_ONCE = COUNTED_AT_ONCE = 16_384
# Sums go to a full grid of nodes and codes while it has at most this many cells for each row.
CELLS_PER_ROW = 4
# Nodes with fewer rows are grown together, level by level.
FEW_ROWS = 2_000
# Columns are counted as one while they have at most this many combinations.
COMBINATIONS = 4_096


def draws(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's resample draws each row: Poisson of rate 1, fixed by the row's hash, tree and seed."""
    out, start = np.empty(len(rows), dtype=np.uint8), np.uint64(
        (tree + 1) * 0x9E3779B97F4A7C15 + seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    for first in range(0, len(rows), HASHED_AT_ONCE):
        x = rows[first:first + HASHED_AT_ONCE].view(np.uint64) + start
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        part = FIRST_BITS[(x >> np.uint64(48)).view(np.int64)]
        open_ = np.flatnonzero(part == 255)
        part[open_] = np.searchsorted(POISSON, (x[open_] >> np.uint64(11)) * 2.0**-53, side="right")
        out[first:first + HASHED_AT_ONCE] = part
    return out


class Cells:
    """Sums of weights and labels by column and code, and the best split that they give.

    Columns with few codes are counted as one column of their combinations, whose sums then go to each of them.
    The cells of number columns come first and are equally many for each.
    """

    def __init__(self, codes: np.ndarray, sizes: list[int], numbers: int):
        self.codes, self.sizes, self.numbers = codes, sizes, numbers
        self.bins = max(sizes[:numbers], default=0)
        widths = np.array([self.bins] * numbers + sizes[numbers:], dtype=np.int64)
        first = np.cumsum(widths) - widths
        self.size = int(widths.sum())
        self.column = np.repeat(np.arange(len(sizes)), widths)
        self.code = np.arange(self.size) - first[self.column]
        most, groups = min(COMBINATIONS, codes.shape[1] // 128), []
        for i in sorted(range(len(sizes)), key=sizes.__getitem__):
            fits = next((g for g, (_, size) in enumerate(groups) if size * sizes[i] <= most), None)
            if fits is None:
                groups.append(([i], sizes[i]))
            else:
                groups[fits] = ([*groups[fits][0], i], groups[fits][1] * sizes[i])
        # By column for all rows, and by row to gather some.
        self.combined = np.zeros((len(groups), codes.shape[1]),
                                 dtype=np.uint16 if max((size for _, size in groups), default=0) <= 2**16 else np.int32)
        self.shares = []
        self.block = max(COUNTED_AT_ONCE, CELLS_PER_ROW * max(sizes, default=0))
        for at, (members, size) in zip(self.combined, groups):
            for i in members:
                at *= at.dtype.type(sizes[i] if len(members) > 1 else 1)
                at += codes[i].astype(at.dtype)
            self.shares.append((size, [sizes[i] for i in members], [slice(first[i], first[i] + sizes[i]) for i in members]))
        self.by_row = np.ascontiguousarray(self.combined.T)

    def only(self, rows: np.ndarray) -> Cells:
        """The cells of some rows side by side, for summing them many times."""
        part = copy(self)
        part.codes, part.by_row, part.combined = None, None, np.ascontiguousarray(self.by_row.take(rows, axis=0).T)
        return part

    def sums(self, rows: np.ndarray | None, w: np.ndarray, s: np.ndarray) -> np.ndarray:
        """A line of summed weights and one of summed labels of ``rows`` (or all), with an entry for each cell."""
        found = [np.zeros((2, size)) for size, _, _ in self.shares]
        for first in range(0, len(w), self.block):
            part = slice(first, first + self.block)
            part_w, part_s = w[part], s[part]
            codes = self.combined[:, part] if rows is None else self.by_row.take(rows[part], axis=0).T
            for at, sums in zip(codes, found):
                code = at.astype(np.int64)
                sums[0] += np.bincount(code, part_w, sums.shape[1])
                sums[1] += np.bincount(code, part_s, sums.shape[1])
        out = np.zeros((2, self.size))
        for sums, (_, sizes, cells) in zip(found, self.shares):
            grid = sums.reshape(2, *sizes)
            for i, own in enumerate(cells, 1):
                out[:, own] = grid.sum(axis=tuple(a for a in range(1, grid.ndim) if a != i))
        return out

    def best(self, sums: np.ndarray, total_w: float, total_s: float) -> tuple | None:
        """``(S_l²/W_l + S_r²/W_r, column, code, W_l, S_l)`` of the best split; equals go to the first column and code."""
        left, ordered = sums.copy(), self.numbers * self.bins
        left[:, :ordered] = np.cumsum(sums[:, :ordered].reshape(2, self.numbers, self.bins), axis=2).reshape(2, ordered)
        fits = np.flatnonzero((sums[0] > 0) & (left[0] < total_w))
        if not len(fits):
            return None
        w, s = left[:, fits]
        score = s * s / w + (total_s - s) ** 2 / (total_w - w)
        i = np.argmax(score)
        return score[i], int(self.column[fits[i]]), int(self.code[fits[i]]), w[i], s[i]


def cell_sums(node: np.ndarray, code: np.ndarray, size: int, nodes: int, *values: np.ndarray) -> tuple:
    """``(node, code, *sums)`` of every pair of node and code that occurs, in that order."""
    key = node * size + code
    if nodes * size <= CELLS_PER_ROW * len(code) + 1024:
        sums = [np.bincount(key, v, nodes * size) for v in values]
        cells = np.flatnonzero(sums[0])
        sums = [s[cells] for s in sums]
    else:
        cells, place = np.unique(key, return_inverse=True)
        sums = [np.bincount(place, v) for v in values]
    return cells // size, cells % size, *sums


def _best_cuts(at: np.ndarray, code: np.ndarray, w: np.ndarray, s: np.ndarray, total_w: np.ndarray,
               total_s: np.ndarray, ordered: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the largest ``S_l²/W_l + S_r²/W_r`` of one column (0 without a split) and its code."""
    if ordered:
        w = np.cumsum(w) - (np.cumsum(total_w) - total_w)[at]
        s = np.cumsum(s) - (np.cumsum(total_s) - total_s)[at]
    rest = total_w[at] - w
    score = np.where(rest > 0, s * s / w + (total_s[at] - s) ** 2 / np.maximum(rest, 1), -1.0)
    best = np.maximum.reduceat(score, np.searchsorted(at, np.arange(len(total_w))))
    hits = np.flatnonzero(score == best[at])
    return best, code[hits[np.unique(at[hits], return_index=True)[1]]]


def grow(cells: Cells, weight: np.ndarray, label: np.ndarray, root: int, levels: int) -> dict[str, np.ndarray]:
    """Grow the subtree below node ``root`` until leaves are pure or ``levels`` are used up.

    Equal splits go to the first column, then the smallest code. Returns arrays over nodes: ``node``, whose
    children are ``2 * node`` and ``2 * node + 1``; ``column``, -1 for a leaf; ``cut``; ``weight``; ``total``, the
    sum of labels; and ``gain``, the drop of the squared error.

    Of two large children only the smaller one is counted; the other has what is left of their parent's sums.
    """
    last = 1 << root.bit_length() + levels - 1  # Nodes from this number on are leaves.
    w = weight.astype(float)
    s = w * label
    large = lambda rows: len(rows) >= max(FEW_ROWS, cells.size / CELLS_PER_ROW)
    drawn, made, few = np.flatnonzero(weight), [], []
    todo = [(root, drawn, w.sum(), s.sum(), cells.sums(None, w, s) if large(drawn) and levels else None)]
    while todo:
        node, rows, total_w, total_s, sums = todo.pop()
        if node >= last:
            made.append((node, -1, 0, total_w, total_s, 0.0))
            continue
        if sums is None:
            few.append((node, rows))
            continue
        best, before = cells.best(sums, total_w, total_s), total_s * total_s / total_w
        if best is None or best[0] <= before * (1 + 1e-9) and (label[rows] == label[rows[0]]).all():
            made.append((node, -1, 0, total_w, total_s, 0.0))
            continue
        score, column, cut, left_w, left_s = best
        made.append((node, column, cut, total_w, total_s, max(score - before, 0.0)))
        sides, counted = [None, None], [None, None]
        if 2 * node < last:
            code = cells.codes[column].take(rows)
            left = code <= cut if column < cells.numbers else code == cut
            sides = [rows.take(np.flatnonzero(left)), rows.take(np.flatnonzero(~left))]
            small = int(len(sides[1]) < len(sides[0]))
            if large(sides[1 - small]):
                part = sides[small]
                counted[small] = cells.sums(part, w.take(part), s.take(part))
                counted[1 - small] = sums - counted[small]
                if not large(part):
                    counted[small] = None
        todo.append((2 * node, sides[0], left_w, left_s, counted[0]))
        todo.append((2 * node + 1, sides[1], total_w - left_w, total_s - left_s, counted[1]))
    names = ("node", "column", "cut", "weight", "total", "gain")
    parts = [tuple(np.array(column) for column in zip(*made))] if made else []
    if few:
        rows, node = np.concatenate([r for _, r in few]), np.repeat(np.arange(len(few)), [len(r) for _, r in few])
        parts += _grow_levels(cells.codes[:, rows], cells.sizes, cells.numbers, w[rows], s[rows],
                              label[rows].astype(float), np.array([n for n, _ in few], dtype=np.int64), node, last)
    return {name: np.concatenate(column) for name, column in zip(names, zip(*parts))}


def _grow_levels(codes: np.ndarray, sizes: list[int], numbers: int, w: np.ndarray, s: np.ndarray, y: np.ndarray,
                 ids: np.ndarray, node: np.ndarray, last: int) -> list[tuple]:
    """Grow the subtrees below the nodes ``ids`` side by side; ``node`` has each row's place among them."""
    grown = []
    while len(ids):
        total_w, total_s = np.bincount(node, w, len(ids)), np.bincount(node, s, len(ids))
        best, column, cut = np.full(len(ids), -1.0), np.full(len(ids), -1), np.zeros(len(ids), dtype=np.int64)
        mixed = (np.bincount(node, y != (total_s / total_w)[node], len(ids)) > 0) & (ids < last)
        if mixed.any():
            stay = mixed[node]
            if not stay.all():
                codes, node, w, s, y = codes[:, stay], node[stay], w[stay], s[stay], y[stay]
            open_ids = np.flatnonzero(mixed)
            place = (np.cumsum(mixed) - 1)[node]
            for i, size in enumerate(sizes):
                score, code = _best_cuts(*cell_sums(place, codes[i], size, len(open_ids), w, s),
                                         total_w[open_ids], total_s[open_ids], i < numbers)
                better = score > best[open_ids]
                chosen = open_ids[better]
                best[chosen], column[chosen], cut[chosen] = score[better], i, code[better]
        split = column >= 0
        gain = np.where(split, np.maximum(best - total_s * total_s / total_w, 0.0), 0.0)
        grown.append((ids, column, cut, total_w, total_s, gain))
        if not split.any():
            break
        stay = split[node]
        if not stay.all():
            codes, node, w, s, y = codes[:, stay], node[stay], w[stay], s[stay], y[stay]
        of = column[node]
        code = codes[of, np.arange(len(node))]
        left = np.where(of < numbers, code <= cut[node], code == cut[node])
        node = 2 * (np.cumsum(split) - 1)[node] + ~left
        ids = (2 * ids[split][:, None] + np.arange(2)).ravel()
    return grown


class Walker:
    """Trees laid out for walking: sums of the leaf values that rows reach.

    A row goes left where its value in ``column`` lies between ``low`` and ``high``. Categories that some
    split names get a number for that; all others are alike.
    """

    def __init__(self, tree: np.ndarray, node: np.ndarray, column: np.ndarray, threshold: np.ndarray,
                 category: np.ndarray, value: np.ndarray, numbers: int, categories: int):
        order = np.lexsort((node, tree))
        tree, node, column = tree[order], node[order], column[order]
        self.value, self.column, category = value[order], np.maximum(column, 0), category[order]
        self.high = threshold[order].copy()
        self.low = np.full(len(order), -np.inf)
        self.numbers, self.known = numbers, []
        for i in range(categories):
            here = column == numbers + i
            self.known.append(np.unique(category[here]))
            self.low[here] = self.high[here] = np.searchsorted(self.known[i], category[here])
        self.roots = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]]) if len(tree) else np.array([], dtype=int)
        inner = np.flatnonzero(column >= 0)
        # Nodes of a tree stand in the order of their numbers, so children follow in the order of their parents.
        self.left = np.arange(len(order))
        of_tree = np.searchsorted(self.roots, inner, side="right") - 1
        rank = np.arange(len(inner)) - np.searchsorted(inner, self.roots)[of_tree]
        self.left[inner] = self.roots[of_tree] + 1 + 2 * rank
        leaf = column < 0
        self.leaf, self.high[leaf] = leaf, np.inf  # A leaf sends every row back to itself.

    def _values(self, numbers: list[np.ndarray], categories: list[np.ndarray]) -> np.ndarray:
        """A line for each row, with categories as numbers."""
        x = np.empty((len((numbers + categories)[0]), len(numbers) + len(categories)))
        for i, values in enumerate(numbers):
            x[:, i] = values
        for i, (values, known) in enumerate(zip(categories, self.known)):
            place = np.searchsorted(known, values)
            found = (place < len(known)) & (np.append(known, 0)[place] == values)
            x[:, self.numbers + i] = np.where(found, place, -1)
        return x

    def _steps(self, x: np.ndarray, root: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nodes that the rows leave and reach, step by step, until all have reached a leaf."""
        flat, start, at = x.ravel(), np.arange(len(x)) * x.shape[1], np.full(len(x), root)
        while not self.leaf[at].all():
            v = flat[start + self.column[at]]
            reached = self.left[at] + ~((self.low[at] <= v) & (v <= self.high[at]))
            yield at, reached
            at = reached

    def sums(self, numbers: list[np.ndarray], categories: list[np.ndarray]) -> np.ndarray:
        """For each row, the sum over all trees of its leaf's value."""
        x = self._values(numbers, categories)
        total = np.zeros(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _, at in self._steps(x, root):
                pass
            total += self.value[at]
        return total

    def credits(self, numbers: list[np.ndarray], categories: list[np.ndarray]) -> np.ndarray:
        """For each row, the sums over all trees of the root's value and of the changes that each column's splits make."""
        x = self._values(numbers, categories)
        out = np.zeros((len(x), x.shape[1] + 1))
        out[:, 0] = self.value[self.roots].sum()
        flat, start = out.ravel(), np.arange(len(x)) * out.shape[1] + 1
        for root in self.roots:
            for before, after in self._steps(x, root):
                flat[start + self.column[before]] += self.value[after] - self.value[before]
        return out
