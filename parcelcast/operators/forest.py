"""Random forests of regression trees over numbers and categories.

Training never builds an indicator per category: a row counts towards the one value it has in each
column, so the work follows the rows, not the size of the vocabulary. A split on a category puts one value
against all others, as a split on its indicator would.

Trees grow in two phases. Nodes with more than ``localRows`` drawn rows are split level by level: every
task sums weights and labels by node, column and value, and the sums of a node meet in one task, which picks the
best split. The rows of each smaller node then meet in one task, which grows the rest of that subtree. On many rows
most trees make the same first splits; those that agree on the way to a node share its rows, so that rows
travel once for many trees. All sums are of whole numbers, and a row's draws depend only on its own values, so that
the forest is the same however the rows are partitioned. Copies of a row are drawn together.

A fitted forest is a table of nodes in the shared folder; it is scored, summed up, saved and loaded as such.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.operators import trees
from parcelcast.operators.trees import Cells, Walker, cell_sums, draws, grow
from parcelcast.session import ensure_checkpoint_dir, work_path

# Functions for the executors travel whole, so that training and scoring don't need this package there.
for module in (trees, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

ENGINE_MAX_DEPTH = 60
ROWS_PER_PARTITION = 500_000
LOCAL_ROWS = 1_000_000
# Sums of this many trees leave a task at once.
TREES_AT_ONCE = 50
# Labels that differ are looked for among so many rows before all others.
FIRST_ROWS = 1_000
CUTS = 255
CUT_ACCURACY = 10_000
# Columns with at most this many categories travel as one byte for each row, others as an eight-byte hash.
NARROW = 256
# A scoring pass broadcasts whole trees up to this many nodes (about 40 bytes each), one tree at least.
SCORING_NODES = 2_000_000
LABEL_RANGE = 2.0**52
# Rows are copied for more tasks, up to four a partition, where a task would return more nodes (about 60 bytes each).
FINISHED_NODES = 4_000_000

NODES = ("tree int, node long, column int, threshold double, category long, value double, weight double, "
         "gain double")


class _Columns(HasLabelCol, HasPredictionCol, HasSeed):
    numberCols = Param(Params._dummy(), "numberCols", "number columns without gaps",
                       typeConverter=TypeConverters.toListString)
    categoryCols = Param(Params._dummy(), "categoryCols", "text columns without gaps",
                         typeConverter=TypeConverters.toListString)
    hashSeed = Param(Params._dummy(), "hashSeed", "seed under which no two categories of a column share a hash",
                     typeConverter=TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)

    def _inputs(self, rows: DataFrame) -> list[Column]:
        """Numbers as doubles and categories as hashes; columns that an earlier stage dropped are left out."""
        numbers = [F.col(f"`{c}`").cast("double") for c in self.getOrDefault(self.numberCols) if c in rows.columns]
        return numbers + [category_hash(F.col(f"`{c}`"), self.getOrDefault(self.hashSeed))
                          for c in self.getOrDefault(self.categoryCols)]


def category_hash(value: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), value)


def separating_seed(values: DataFrame) -> int:
    """The first seed under which the distinct ``(feature, value)`` rows have distinct hashes in each feature."""
    for seed in count():
        hashed = values.groupBy("feature", category_hash(F.col("value"), seed).alias("hash")).count()
        if hashed.where("count > 1").isEmpty():
            return seed


class ForestRegressor(Estimator, _Columns):
    """Fits ``numTrees`` trees, each on its own resample, with all columns considered at every split.

    ``maxDepth`` 0 stands for no limit but that of node numbers (60). ``rowKeys`` tell rows apart when they
    are drawn. Without ``resample`` every tree sees each row once. Number columns split at up to 255
    quantiles, which are all midpoints where a column has no more values.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "largest depth, 0 for none", typeConverter=TypeConverters.toInt)
    rowKeys = Param(Params._dummy(), "rowKeys", "columns that identify a row",
                    typeConverter=TypeConverters.toListString)
    resample = Param(Params._dummy(), "resample", "draw rows for each tree", typeConverter=TypeConverters.toBoolean)
    localRows = Param(Params._dummy(), "localRows", "most drawn rows of a node that one task finishes",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numberCols=(), categoryCols=(), labelCol="label", predictionCol="prediction", rowKeys=(),
                 numTrees=100, maxDepth=0, seed=42, hashSeed=0, resample=True, localRows=LOCAL_ROWS):
        super().__init__()
        self._setDefault(numberCols=[], categoryCols=[], labelCol="label", predictionCol="prediction", rowKeys=[],
                         numTrees=100, maxDepth=0, seed=42, hashSeed=0, resample=True, localRows=LOCAL_ROWS)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        spark = dataset.sparkSession
        get = lambda name: self.getOrDefault(getattr(self, name))
        numbers = [c for c in get("numberCols") if c in dataset.columns]
        columns = [*numbers, *get("categoryCols")]
        names = [f"x{i}" for i in range(len(columns))]
        y = F.col(get("labelCol")).cast("double")
        rows = dataset.select(*[c.alias(n) for c, n in zip(self._inputs(dataset), names)], y.alias("y"),
                              F.xxhash64(*get("rowKeys"), y).alias("r"))
        facts = rows.agg(
            F.count("*").alias("n"), F.min("y").alias("low"), F.max("y").alias("high"),
            *[F.percentile_approx(n, [i / CUTS for i in range(CUTS + 1)], CUT_ACCURACY).alias(n)
              for n in names[:len(numbers)]],
            *[F.approx_count_distinct(n).alias(n) for n in names[len(numbers):]]).first()
        if not facts["n"]:
            raise ValueError("no rows to fit a forest on")
        small = [n for n in names[len(numbers):] if facts[n] <= NARROW * 0.9]
        known = rows.agg(*[F.sort_array(F.collect_set(n)).alias(n) for n in small]).first() if small else {}
        coder = _Coder([np.unique(facts[n]) for n in names[:len(numbers)]],
                       [np.array(known[n]) if n in small and len(known[n]) <= NARROW else None
                        for n in names[len(numbers):]],
                       facts["low"], facts["high"], facts["n"])
        cores = spark.sparkContext.defaultParallelism
        partitions = cores * -(-facts["n"] // (ROWS_PER_PARTITION * cores))
        blocks = rows.repartition(partitions, "r").mapInPandas(coder.pack, _Coder.SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK)
        growth = _Growth(coder, get("numTrees"), min(get("maxDepth") or ENGINE_MAX_DEPTH, ENGINE_MAX_DEPTH),
                         get("seed"), get("resample"), get("localRows"))
        path = work_path(spark, "forests", unique=True)
        try:
            growth.nodes(blocks, facts["n"], partitions).write.parquet(path)
        finally:
            blocks.unpersist()
        return ForestModel(spark.read.schema(NODES).parquet(path))._set(
            numberCols=numbers, **{n: get(n) for n in ("categoryCols", "hashSeed", "numTrees", "predictionCol")})


class _Coder:
    """Turns rows into small codes: bins of numbers, places of categories, whole-number labels."""

    SCHEMA = "n int, narrow binary, wide binary, label binary, row binary"

    def __init__(self, values: list[np.ndarray], known: list[np.ndarray | None], low: float, high: float, n: int):
        # Halving first keeps the midpoint of two large values finite.
        self.cuts = [v[:-1] / 2 + v[1:] / 2 for v in values]
        self.known, self.middle = known, low / 2 + high / 2
        # Labels become whole numbers, as fine as the sum over all rows allows.
        self.scale = LABEL_RANGE / (4.0 * n * (high - low)) if high > low else 1.0
        self.numbers, self.columns = len(values), len(values) + len(known)
        self.wide = [len(values) + i for i, k in enumerate(known) if k is None]

    def pack(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            narrow = [np.searchsorted(cuts, rows[f"x{i}"]) for i, cuts in enumerate(self.cuts)]
            narrow += [np.searchsorted(known, rows[f"x{self.numbers + i}"]) for i, known in enumerate(self.known)
                       if known is not None]
            wide = [rows[f"x{i}"].to_numpy(np.int64) for i in self.wide]
            label = np.rint((rows["y"].to_numpy() - self.middle) * self.scale).astype(np.int64)
            yield pd.DataFrame({
                "n": [len(rows)], "narrow": [np.array(narrow, dtype=np.uint8).tobytes()],
                "wide": [np.array(wide, dtype=np.int64).tobytes()], "label": [label.tobytes()],
                "row": [rows["r"].to_numpy(np.int64).tobytes()]})

    def unpack(self, blocks: pd.DataFrame, last: str, kind: type) -> tuple[np.ndarray, ...]:
        """The blocks' rows side by side: narrow and wide codes, labels and the bytes of column ``last``."""
        matrix = lambda name, kind: np.concatenate([
            np.frombuffer(b, dtype=kind).reshape(-1, n) for b, n in zip(blocks[name], blocks["n"])], axis=1)
        return matrix("narrow", np.uint8), matrix("wide", np.int64), matrix("label", np.int64)[0], matrix(last, kind)[0]

    def codes(self, narrow: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, list[int], dict[int, np.ndarray]]:
        """A line of codes for each column, the number of codes, and the hashes behind each category's codes."""
        out = np.empty((self.columns, narrow.shape[1]), dtype=np.int32 if self.wide else np.uint8)
        sizes, hashes = [], {}
        lines = iter(narrow)
        for i in range(self.columns):
            if i in self.wide:
                hashes[i], out[i] = np.unique(wide[self.wide.index(i)], return_inverse=True)
                sizes.append(len(hashes[i]))
            elif i < self.numbers:
                out[i] = next(lines)
                sizes.append(len(self.cuts[i]) + 1)
            else:
                out[i], hashes[i] = next(lines), self.known[i - self.numbers]
                sizes.append(len(hashes[i]))
        return out, sizes, hashes

    def table(self, tree: int | np.ndarray, grown: dict[str, np.ndarray], hashes: dict[int, np.ndarray]) -> pd.DataFrame:
        """Grown nodes with thresholds, category hashes and values in place of codes and whole numbers.

        Where a category column has no ``hashes``, its cuts are hashes already.
        """
        column, cut = grown["column"], grown["cut"]
        threshold, category = np.zeros(len(column)), np.zeros(len(column), dtype=np.int64)
        for i in range(self.columns):
            here = column == i
            if i < self.numbers:
                threshold[here] = self.cuts[i][cut[here]]
            else:
                category[here] = hashes[i][cut[here]] if i in hashes else cut[here]
        return pd.DataFrame({
            "tree": np.int32(tree), "node": grown["node"], "column": column.astype(np.int32), "threshold": threshold,
            "category": category, "value": self.middle + grown["total"] / grown["weight"] / self.scale,
            "weight": grown["weight"], "gain": grown["gain"] / self.scale**2})


# The splits on the way from the root to a node: column, cut and whether it lies to the left.
Path = tuple[tuple[int, int, bool], ...]


def _node(path: Path) -> int:
    return int("1" + "".join("01"[not left] for _, _, left in path), 2)


def shared_rows(roots: dict[Path, list[int]], parts: int,
                rows: dict[Path, int] | None = None) -> list[tuple[Path, list[int]]]:
    """Nodes that one task finishes: a path and some of the trees that have it, in about ``parts`` equal parts.

    The work on a node grows with its trees and its ``rows``, which are alike for all paths if not given. A path's rows
    are copied for each of its parts.
    """
    size = rows or dict.fromkeys(roots, 1)
    work = sum(len(trees) * size[path] for path, trees in roots.items())
    most = {path: -(-work // (parts * size[path])) for path in roots}
    return [(path, trees[i:i + most[path]]) for path, trees in sorted(roots.items())
            for i in range(0, len(trees), most[path])]


def separate_keys(spark: SparkSession, n: int) -> list[int]:
    """``n`` numbers that ``repartition(n, key)`` sends to different partitions, in the order of these."""
    place = F.pmod(F.hash(F.col("id").cast("int")), F.lit(n))
    found = [r["key"] for r in spark.range(32 * n).groupBy(place.alias("place")).agg(F.min("id").alias("key"))
             .orderBy("place").collect()]
    # Should a partition have none, two keys share another one.
    return found + [*islice((i for i in count() if i not in found), n - len(found))]


class _Growth:
    """The two phases over packed rows."""

    def __init__(self, coder: _Coder, trees: int, depth: int, seed: int, resample: bool, local_rows: int):
        self.coder, self.trees, self.depth = coder, trees, depth
        self.seed, self.resample, self.local_rows = seed, resample, local_rows

    def weights(self, rows: np.ndarray, tree: int) -> np.ndarray:
        return draws(rows, tree, self.seed) if self.resample else np.ones(len(rows), dtype=np.uint8)

    def reached(self, paths: list[Path], narrow: np.ndarray, wide: np.ndarray) -> Iterator[np.ndarray]:
        """The rows at the end of each path; what sorted paths have in common is walked once."""
        trail: list[tuple] = [(None, np.arange(narrow.shape[1]))]
        for path in paths:
            same = next((i for i, (step, (before, _)) in enumerate(zip(path, trail[1:])) if step != before),
                        min(len(path), len(trail) - 1))
            del trail[same + 1:]
            for column, cut, left in path[same:]:
                here = trail[-1][1]
                line = column - sum(w < column for w in self.coder.wide)
                code = wide[self.coder.wide.index(column)] if column in self.coder.wide else narrow[line]
                goes = code[here] <= cut if column < self.coder.numbers else code[here] == cut
                trail.append(((column, cut, left), here[goes == left]))
            yield trail[-1][1]

    def nodes(self, blocks: DataFrame, n: int, partitions: int) -> DataFrame:
        """All nodes of all trees."""
        # By path, the trees that have a node there which is still to be split.
        large: dict[Path, list[int]] = {(): [*range(self.trees)]} if n > self.local_rows else {}
        small: dict[Path, list[int]] = {} if large else {(): [*range(self.trees)]}
        made, sizes = [], {(): n}
        while large:
            level, paths = self.best_splits(blocks, large), {(t, _node(p)): p for p, trees in large.items() for t in trees}
            large = {}
            for tree, node, w, s, column, cut, left_w, left_s, gain in level:
                made.append((tree, node, column, cut, w, s, gain))
                if column < 0:
                    continue
                for left, child_w, child_s in ((True, left_w, left_s), (False, w - left_w, s - left_s)):
                    child = (*paths[tree, node], (column, cut, left))
                    if len(child) >= self.depth:
                        made.append((tree, _node(child), -1, 0, child_w, child_s, 0.0))
                    else:
                        (large if child_w > self.local_rows else small).setdefault(child, []).append(tree)
                        sizes[child] = max(sizes.get(child, 0), child_w)
        parts = []
        if small:
            nodes = sum(len(trees) * min(2 << self.depth, 2 * sizes[path]) for path, trees in small.items())
            tasks = min(4 * partitions, max(partitions, -(-nodes // FINISHED_NODES)))
            parts.append(self.subtrees(blocks, shared_rows(small, tasks, sizes), sizes))
        if made:
            tree, *grown = (np.array(column) for column in zip(*made))
            grown = dict(zip(("node", "column", "cut", "weight", "total", "gain"), grown))
            known = {i: k for i, k in enumerate(self.coder.known, self.coder.numbers) if k is not None}
            parts.append(blocks.sparkSession.createDataFrame(self.coder.table(tree, grown | {
                "weight": grown["weight"].astype(float), "total": grown["total"].astype(float)}, known), NODES))
        return reduce(DataFrame.union, parts)

    def best_splits(self, blocks: DataFrame, level: dict[Path, list[int]]) -> list[tuple]:
        """``(tree, node, w, s, column, cut, left_w, left_s, gain)`` of each node; ``column`` is -1 without a split.

        What reaches the driver is one row for each node that has more than ``local_rows`` rows.
        """
        shared = blocks.sparkSession.sparkContext.broadcast(sorted(level.items()))
        growth, coder = self, self.coder
        lines = [i for i in range(coder.columns) if i not in coder.wide]
        sizes = [len(c) + 1 for c in coder.cuts] + [len(k) for k in coder.known if k is not None]

        def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
            """The task's rows, then for each path its trees and rows."""
            parts = list(batches)
            if parts:
                narrow, wide, label, rows = coder.unpack(pd.concat(parts), "row", np.int64)
                yield narrow, wide, label, rows
                paths = [p for p, _ in shared.value]
                for (path, trees), here in zip(shared.value, growth.reached(paths, narrow, wide)):
                    if len(here):
                        yield _node(path), trees, here

        def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            nodes = drawn(batches)
            for narrow, _, label, rows in [*islice(nodes, 1)]:
                cells = Cells(narrow, sizes, coder.numbers)
                for node, trees, here in nodes:
                    y, own, out = label[here], rows[here], []
                    part = cells.only(here) if node > 1 else cells
                    for tree in trees:
                        weight = growth.weights(own, tree)
                        w, known = weight.astype(float), y[:FIRST_ROWS][weight[:FIRST_ROWS] > 0]
                        if not len(known) or known.min() == known.max():
                            known = y[weight > 0]
                        if len(known):
                            s = w * y
                            out.append((tree, node, int(w.sum()), int(s.sum()), known.min(), known.max(),
                                        part.sums(None, w, s).tobytes()))
                        if out and (len(out) == TREES_AT_ONCE or tree == trees[-1]):
                            yield pd.DataFrame(out, columns=["tree", "node", "w", "s", "low", "high", "sums"])
                            out = []

        def pick(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            cells = Cells(np.zeros((len(sizes), 0), dtype=np.uint8), sizes, coder.numbers)
            w, s = int(parts["w"].sum()), int(parts["s"].sum())
            pure = parts["low"].min() == parts["high"].max()
            sums = sum(np.frombuffer(b).reshape(2, -1) for b in parts["sums"])
            score, column, cut, left_w, left_s = not pure and cells.best(sums, w, s) or (-1.0, -1, 0, 0, 0)
            return pd.DataFrame([(*key, w, s, pure, score, lines[column] if column >= 0 else -1, cut, int(left_w), int(left_s))])

        def wide_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            nodes = drawn(batches)
            for _, wide, label, rows in [*islice(nodes, 1)]:
                coded = [np.unique(line, return_inverse=True) for line in wide]
                for node, trees, here in nodes:
                    for tree in trees:
                        weight = growth.weights(rows[here], tree)
                        kept = here[weight > 0]
                        w = weight[weight > 0].astype(float)
                        for i, (hashes, code) in zip(coder.wide, coded):
                            _, at, cw, cs = cell_sums(np.zeros(len(kept), dtype=np.int64), code[kept], len(hashes), 1, w, w * label[kept])
                            yield pd.DataFrame({"tree": np.int32(tree), "node": node, "column": np.int32(i), "cut": hashes[at],
                                                "w": cw.astype(np.int64), "s": cs.astype(np.int64)})

        found = {(r["tree"], r["node"]): r for r in blocks.mapInPandas(
            tally, "tree int, node long, w long, s long, low long, high long, sums binary").groupBy("tree", "node").applyInPandas(
            pick, "tree int, node long, w long, s long, pure boolean, score double, column int, cut long, left_w long, "
                  "left_s long").collect()}
        best = {k: (r["score"], -r["column"], ~r["cut"], r["left_w"], r["left_s"]) for k, r in found.items()}
        if coder.wide:
            whole = blocks.sparkSession.createDataFrame(
                [(*k, r["w"], r["s"]) for k, r in found.items() if not r["pure"]] or [(-1, -1, 0, 0)],
                "tree int, node long, all_w long, all_s long")
            square = lambda s, w: s.cast("double") * s / w
            rest_w, rest_s = F.col("all_w") - F.col("w"), F.col("all_s") - F.col("s")
            summed = blocks.mapInPandas(wide_cells, "tree int, node long, column int, cut long, w long, s long").groupBy(
                "tree", "node", "column", "cut").agg(F.sum("w").alias("w"), F.sum("s").alias("s"))
            score = F.when(rest_w > 0, square(F.col("s"), F.col("w")) + square(rest_s, F.greatest(rest_w, F.lit(1))))
            for r in summed.join(F.broadcast(whole), ["tree", "node"]).where(score.isNotNull()).groupBy("tree", "node").agg(F.max(
                    F.struct(score.alias("score"), (-F.col("column")).alias("column"), F.bitwise_not("cut").alias("cut"),
                             "w", "s")).alias("best")).collect():
                # Equal scores go to the first column, then the smallest cut.
                best[r["tree"], r["node"]] = max(best[r["tree"], r["node"]], tuple(r["best"]))
        shared.unpersist()
        return [(*k, r["w"], r["s"], *((-column, ~cut, left_w, left_s, max(score - r["s"] * float(r["s"]) / r["w"], 0.0))
                                       if score >= 0 else (-1, 0, 0, 0, 0.0)))
                for k, r in found.items() for score, column, cut, left_w, left_s in [best[k]]]

    def subtrees(self, blocks: DataFrame, jobs: list[tuple[Path, list[int]]], sizes: dict[Path, int]) -> DataFrame:
        """Send the rows of every unfinished node to a task that grows its subtree, for several trees that share them.

        Each of the ``jobs`` has a partition of its own, those with the most work first.
        """
        order = sorted(range(len(jobs)), key=lambda i: -len(jobs[i][1]) * sizes[jobs[i][0]])
        job_of = dict(zip(separate_keys(blocks.sparkSession, len(jobs)), order))
        key_of = {job: key for key, job in job_of.items()}
        shared = blocks.sparkSession.sparkContext.broadcast(jobs)
        growth = self

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if not parts:
                return
            narrow, wide, label, rows = growth.coder.unpack(pd.concat(parts), "row", np.int64)
            for job, ((_, trees), here) in enumerate(zip(
                    shared.value, growth.reached([p for p, _ in shared.value], narrow, wide))):
                if len(trees) == 1:
                    here = here[growth.weights(rows[here], trees[0]) > 0]
                if len(here):
                    yield pd.DataFrame({
                        "job": np.int32([key_of[job]]), "n": np.int32([len(here)]), "narrow": [narrow[:, here].tobytes()],
                        "wide": [wide[:, here].tobytes()], "label": [label[here].tobytes()], "row": [rows[here].tobytes()]})

        def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            path, trees = shared.value[job_of[int(key[0])]]
            narrow, wide, label, rows = growth.coder.unpack(parts, "row", np.int64)
            codes, sizes, hashes = growth.coder.codes(narrow, wide)
            cells, out = Cells(codes, sizes, growth.coder.numbers), []
            for tree in trees:
                weight = growth.weights(rows, tree)
                if weight.any():
                    out.append(growth.coder.table(
                        tree, grow(cells, weight, label, _node(path), growth.depth - len(path)), hashes))
            return pd.concat(out) if out else pd.DataFrame(columns=[c.split()[0] for c in NODES.split(", ")])

        return blocks.mapInPandas(deal, "job int, n int, narrow binary, wide binary, label binary, row binary").repartition(
            len(jobs), "job").groupBy("job").applyInPandas(finish, NODES)


def _gathered(nodes: DataFrame) -> list[np.ndarray]:
    """The columns of ``nodes`` as arrays. They reach the driver as packed bytes, not as an object for each value."""
    kinds = {"int": np.int32, "bigint": np.int64, "double": np.float64}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({c: [part[c].to_numpy().tobytes()] for c in part})

    packed = nodes.mapInPandas(pack, ", ".join(f"{c} binary" for c in nodes.columns)).collect()
    return [np.frombuffer(b"".join(r[c] for r in packed), dtype=kinds[kind]) for c, kind in nodes.dtypes]


class ForestModel(Model, _Columns, MLWritable, MLReadable):
    """A fitted forest. ``nodes`` has one row for each node of each tree; leaves have column -1."""

    def __init__(self, nodes: DataFrame | None = None):
        super().__init__()
        self._setDefault(predictionCol="prediction")
        self.nodes = nodes
        self._walkers: list | None = None

    def limited(self, depth: int) -> ForestModel:
        """The forest that the same rows and settings give with trees of at most ``depth``.

        Splits don't depend on what lies below them, and every node keeps its mean.
        """
        last = F.col("node") >= 1 << depth
        leaf = {"column": -1, "threshold": 0.0, "category": 0, "gain": 0.0}
        nodes = self.nodes.where(F.col("node") < 1 << depth + 1).withColumns(
            {name: F.when(last, value).otherwise(F.col(name)) for name, value in leaf.items()})
        return self._copyValues(ForestModel(nodes))

    def _tree_groups(self) -> list[tuple[int, int]]:
        """Ranges of trees with at most ``SCORING_NODES`` nodes each, or a single tree."""
        groups: list[list[int]] = []
        for tree, n in self.nodes.groupBy("tree").count().orderBy("tree").collect():
            if groups and groups[-1][2] + n <= SCORING_NODES:
                groups[-1][1:] = [tree, groups[-1][2] + n]
            else:
                groups.append([tree, tree, n])
        return [(first, last) for first, last, _ in groups]

    def _sum_of(self, first: int, last: int, credits: bool = False):
        """A function of the input columns: the sum of the predictions of some trees, or of their credits.

        The second value is the broadcast that the function reads.
        """
        numbers, categories = len(self.getOrDefault(self.numberCols)), len(self.getOrDefault(self.categoryCols))
        nodes = _gathered(self.nodes.where(F.col("tree").between(first, last)).drop("weight", "gain"))
        shared = self.nodes.sparkSession.sparkContext.broadcast(vars(Walker(*nodes, numbers, categories)))

        @F.pandas_udf("array<double>" if credits else "double")
        def walk(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            walker = Walker.__new__(Walker)
            walker.__dict__.update(shared.value)
            for columns in batches:
                values = [c.to_numpy() for c in columns]
                found = (walker.credits if credits else walker.sums)(values[:numbers], values[numbers:])
                yield pd.Series(list(found) if credits else found)

        return walk, shared

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the mean prediction of all trees.

        A forest of more than ``SCORING_NODES`` nodes is walked part by part at once, and the rows are kept in the
        shared folder in between, so that tasks never hold more than one part. Streams take all parts together.
        """
        columns, out, trees = self._inputs(dataset), self.getOrDefault(self.predictionCol), self.getOrDefault(self.numTrees)
        groups = self._tree_groups() if self._walkers is None else []
        if self._walkers is None and (len(groups) == 1 or dataset.isStreaming):
            self._walkers = [self._sum_of(*group)[0] for group in groups]
        if self._walkers is not None:
            return dataset.withColumn(out, reduce(lambda a, b: a + b, [walk(*columns) for walk in self._walkers]) / trees)
        ensure_checkpoint_dir(dataset.sparkSession)
        summed = dataset.withColumn(out, F.lit(0.0))
        for group in groups:
            walk, shared = self._sum_of(*group)
            summed = summed.withColumn(out, F.col(out) + walk(*columns)).checkpoint()
            shared.destroy()
        return summed.withColumn(out, F.col(out) / trees)

    def explain(self, dataset: DataFrame, out: str = "credits") -> DataFrame:
        """Add the mean value at the roots, then what the splits on each number and category column add to it.

        A row's entries add up to its prediction. Parts of a large forest are added up in the same pass.
        """
        parts = [self._sum_of(*group, credits=True)[0](*self._inputs(dataset)) for group in self._tree_groups()]
        total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), parts)
        return dataset.withColumn(out, F.transform(total, lambda x: x / self.getOrDefault(self.numTrees)))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.nodes.write.parquet(f"{path}/nodes")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(self.sparkSession.read.schema(NODES).parquet(f"{path}/nodes"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def tree_summary(model: ForestModel) -> DataFrame:
    """``(tree, depth, n_leaves)`` of each tree; a single leaf has depth 0."""
    return model.nodes.groupBy("tree").agg(
        F.max(F.length(F.bin("node")) - 1).cast("int").alias("depth"),
        F.count_if(F.col("column") < 0).cast("int").alias("n_leaves"))


def importances(model: ForestModel, slots: DataFrame) -> DataFrame:
    """``(feature_index, feature, importance)`` of every slot.

    ``slots`` has ``feature_index``, ``feature``, ``column_name`` and ``value``, null for numbers. A tree's error
    reductions are scaled to a sum of one, averaged over the trees and scaled again; a forest without splits
    gives zeros.
    """
    numbers, categories = (model.getOrDefault(p) for p in (model.numberCols, model.categoryCols))
    place = F.create_map(*[F.lit(x) for pair in zip([*numbers, *categories], count()) for x in pair])
    gains = model.nodes.where("column >= 0")
    whole = gains.groupBy("tree").agg(F.sum("gain").alias("whole")).where("whole > 0")
    shares = gains.join(whole, "tree").groupBy("column", "category").agg(F.sum(F.col("gain") / F.col("whole")).alias("share"))
    n = whole.count()
    coded = slots.withColumn("column", place[F.col("column_name")]).withColumn("category", F.when(
        F.col("value").isNotNull(), category_hash(F.col("value"), model.getOrDefault(model.hashSeed))).otherwise(0))
    return coded.join(shares, ["column", "category"], "left").select(
        "feature_index", "feature", F.coalesce(F.col("share") / max(n, 1), F.lit(0.0)).alias("importance"))


def top_features(importance: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` largest importances, ties by smaller index, ranked from 1."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    best = importance.orderBy(F.desc("importance"), F.asc("feature_index")).limit(top_n)
    # At most top_n rows remain, so ranking them in one partition is bounded.
    w = Window.orderBy(F.desc("importance"), F.asc("feature_index"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "feature_index", "feature", "importance")
