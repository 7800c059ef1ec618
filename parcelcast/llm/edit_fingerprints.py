"""Fingerprints that stay alike under edits: random walks over characters, sampled at shared places."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm.distributed import components, cut_lineage

SAMPLES = 128
SEGMENT = 1 << 14
PERIOD = 1 << 12
SPACE = 3 * SEGMENT
CHARS_AT_ONCE = 1 << 22
CHANCE = 0.1
BANDS = 24
BAND_SYMBOLS = 8
CROWD = 32
PARTS = 8
MIN_LIKENESS = 0.8
LENGTH_STEP = 1.25
SYMBOLS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
BLANK = ord("-")


@lru_cache(maxsize=1)
def shared_walk() -> tuple[np.ndarray, np.ndarray]:
    """The random choices that all texts share.

    ``stay[c, j]`` says how many places of the embedding a character of kind ``c`` fills when the
    walk reaches it at place ``j``: one more than a run of tails. ``level[j]`` says how rare place
    ``j`` of the first segment is among the sampled places: each level holds half of the one before.
    """
    random = np.random.default_rng(20)
    stay = np.minimum(random.geometric(0.5, (256, PERIOD)), 8).astype(np.int64)
    return stay, (random.geometric(0.5, SPACE) - 1).astype(np.int8)


def sampling_level(chars: int) -> int:
    """The level that leaves between half of ``SAMPLES`` and ``SAMPLES`` places of a text's embedding."""
    return max(0, int(np.ceil(np.log2(max(2 * chars, 1) / SAMPLES))))


@lru_cache(maxsize=64)
def sampled_places(level: int) -> tuple[np.ndarray, np.ndarray]:
    """The places sampled at ``level``, ascending, and the highest level at which each one remains.

    Place ``j`` of segment ``s`` has the number ``s * SPACE + j``. The places cover the longest text of
    that level. Each level doubles that length: it keeps about half of the places of the level before
    and draws as many new ones from the segments added, so every part of a text is sampled alike.
    """
    if level <= sampling_level(SEGMENT):
        levels = shared_walk()[1]
        places = np.flatnonzero(levels >= level)
        return places, levels[places]
    places, levels = sampled_places(level - 1)
    kept = levels >= level
    covered = SPACE << (level - 1 - sampling_level(SEGMENT))
    random = np.random.default_rng([20, level])
    added = np.sort(random.choice(covered, random.binomial(covered, 0.5 ** level), replace=False)) + covered
    return (np.concatenate([places[kept], added]),
            np.concatenate([levels[kept], (random.geometric(0.5, len(added)) - 1 + level).astype(np.int8)]))


def edit_fingerprints(texts: Sequence[str | None]) -> list[str]:
    """A fingerprint for each text: its sampling level and a symbol for each sampled place.

    A walk goes through the characters and repeats each one a random number of times, which depends
    only on the character and the place reached. After an edit two walks soon fall in step again, so
    edit distance turns into the number of places that differ. Texts longer than ``SEGMENT``
    characters start a new walk there. Null counts as empty, with level 0 and no symbols.
    """
    whole = [t or "" for t in texts]
    result: list[str] = []
    start = 0
    while start < len(whole):
        end, chars = start, 0
        while end < len(whole) and (end == start or chars + len(whole[end]) <= CHARS_AT_ONCE):
            chars += len(whole[end])
            end += 1
        result += _fingerprints(whole[start:end])
        start = end
    return result


def _fingerprints(texts: list[str]) -> list[str]:
    stay, _ = shared_walk()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = codes.astype(np.uint8)
    for shift in (8, 16):
        kinds ^= (codes >> shift).astype(np.uint8)
    del codes
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    segments = [(f + i, min(SEGMENT, n - i)) for f, n in zip(firsts.tolist(), lengths.tolist()) for i in range(0, n, SEGMENT)]
    reached = np.empty(len(kinds), dtype=np.int32)
    if segments:
        begin, size = np.array(segments, dtype=np.int64).T
        order = np.argsort(-size, kind="stable")
        at, sizes = begin[order].copy(), size[order]
        place = np.zeros(len(at), dtype=np.int64)
        active = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left").tolist()
        flat = stay.ravel()
        for count in active:
            here, now = at[:count], place[:count]
            reached[here] = now
            now += flat[(kinds[here].astype(np.int64) * PERIOD) + (now & (PERIOD - 1))]
            here += 1
    symbols = SYMBOLS[(kinds * np.uint8(167) >> 4) & 15]
    found = []
    for first, length in zip(firsts.tolist(), lengths.tolist()):
        level = sampling_level(length)
        places, _ = sampled_places(level)
        bounds = np.searchsorted(places, np.arange(-(-length // SEGMENT) + 1) * SPACE).tolist()
        parts = []
        for segment, i in enumerate(range(first, first + length, SEGMENT)):
            end = min(i + SEGMENT, first + length)
            steps = reached[i:end]
            own = (places[bounds[segment]:bounds[segment + 1]] - segment * SPACE).astype(np.int32)
            used = own[:np.searchsorted(own, steps[-1] + 1)]
            part = symbols[i + np.searchsorted(steps, used, side="right") - 1].tobytes()
            parts.append(part if end == first + length else part.ljust(len(own), b"-"))
        found.append(f"{level:02x}" + b"".join(parts).decode())
    return found


def coarser(fingerprint: str, level: int) -> np.ndarray:
    """The symbols of a fingerprint that remain at a higher sampling level."""
    own = int(fingerprint[:2], 16)
    symbols = np.frombuffer(fingerprint[2:].encode(), dtype=np.uint8)
    if own == level:
        return symbols
    return symbols[sampled_places(own)[1][:len(symbols)] >= level]


def likeness(a: str, b: str) -> float:
    """How alike two texts are by their fingerprints: 1 for equal texts, about 0 for unrelated ones."""
    if a == b:
        return 1.0
    level = max(int(a[:2], 16), int(b[:2], 16))
    left, right = coarser(a, level), coarser(b, level)
    both = min(len(left), len(right))
    filled = max(len(left), len(right)) - np.count_nonzero((left[:both] == BLANK) & (right[:both] == BLANK))
    equal = np.count_nonzero((left[:both] == right[:both]) & (left[:both] != BLANK))
    return max(0.0, (equal / filled - CHANCE) / (1 - CHANCE)) if filled else 0.0


@F.pandas_udf(T.StringType())
def fingerprint_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(edit_fingerprints(texts.tolist()), dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness_of(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right)], dtype="float64")


def compare_with(fingerprints: DataFrame, key: str, other_key: str, fingerprint: str, out: str) -> DataFrame:
    """Add ``out``, the likeness of each row's fingerprint to that of the row whose ``key`` is ``other_key``.

    ``key`` must be unique; where no row has that key, ``out`` is null.
    """
    others = fingerprints.select(F.col(key).alias("_other"), F.col(fingerprint).alias("_fingerprint"))
    return (fingerprints.join(others, F.col(other_key) == F.col("_other"), "left")
            .withColumn(out, likeness_of(fingerprint, "_fingerprint")).drop("_other", "_fingerprint"))


def band_keys(fingerprint: str, step: int, seed: int, bands: int, whole: bool = False) -> list[int]:
    """Hashes of sampled groups of symbols; texts of about one length and few edits share some of them.

    Lengths fall into steps of a factor ``LENGTH_STEP``, and a text is compared within its own step
    and the one below. The groups come from the places, in all segments, that every text of ``step``
    fills, or with ``whole`` from those that any of them may fill.
    """
    least = LENGTH_STEP ** step
    most = least * LENGTH_STEP ** 2
    level = max(int(fingerprint[:2], 16), sampling_level(int(np.ceil(most))))
    segment, place = np.divmod(sampled_places(level)[0], SPACE)
    reach = 2.2 * most if whole else 1.8 * least
    full = (2.2 if whole else 1.8) * SEGMENT
    usable = np.flatnonzero(place < np.clip(reach - segment * full, 0, full))
    if len(usable) == 0:
        usable = np.zeros(1, dtype=np.int64)
    symbols = np.full(len(place) + 1, BLANK, dtype=np.uint8)
    own = coarser(fingerprint, level)
    symbols[:len(own)] = own
    picks = usable[np.random.default_rng(seed).integers(0, len(usable), (bands, BAND_SYMBOLS))]
    return [xxhash.xxh64_intdigest(part.tobytes() + seed.to_bytes(8, "little"), band) >> 1
            for band, part in enumerate(symbols[picks])]


@F.pandas_udf(T.ArrayType(T.LongType()))
def bands_of(fingerprints: pd.Series, steps: pd.Series) -> pd.Series:
    return pd.Series([band_keys(f, int(s), int(s), BANDS) for f, s in zip(fingerprints, steps)], dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def parts_of(fingerprints: pd.Series, steps: pd.Series, bands: pd.Series, parts: pd.Series) -> pd.Series:
    return pd.Series([band_keys(f, int(s), int(b), int(n), whole=True)
                      for f, s, b, n in zip(fingerprints, steps, bands, parts)], dtype=object)


def alike_classes(classes: DataFrame, min_likeness: float) -> DataFrame:
    """Links ``a``, ``b`` between the ``_class`` of different fingerprints that are alike.

    In a band of up to ``CROWD`` members every pair is compared. In a larger one all members are
    compared with one of them, a different one in each band. Those unlike it are split by further
    symbols and treated as new bands: first in ``PARTS`` ways, so that few pairs part in all of them,
    then in one, so that the rows only become fewer.
    """
    step = F.floor(F.log(F.col("_chars")) / float(np.log(LENGTH_STEP))).cast("int")
    members = (
        classes.where(F.col("_chars") > 0)
        .select("_class", "fingerprint", F.explode(F.array_distinct(F.array(step, F.greatest(step - 1, F.lit(0))))).alias("_step"))
        .select("_class", "fingerprint", "_step", F.explode(bands_of("fingerprint", "_step")).alias("_band")))
    links, pairs = [], []
    while True:
        members = cut_lineage(members)
        sizes = cut_lineage(
            members.groupBy(F.col("_band").alias("_of"))
            .agg(F.count("*").alias("_n"), F.min(F.struct(F.xxhash64("_class", "_band"), "_class")).alias("_leader"))
            .where(F.col("_n") > 1).select("_of", "_n", F.col("_leader._class").alias("_leader")))
        shared = members.join(sizes, F.col("_band") == F.col("_of"))
        few = cut_lineage(shared.where(F.col("_n") <= CROWD).select("_band", F.col("_class").alias("a")))
        pairs.append(few.join(few.select(F.col("_band").alias("_of"), F.col("a").alias("b")), F.col("_band") == F.col("_of"))
                     .where(F.col("a") < F.col("b")).select("a", "b"))
        leaders = classes.select(F.col("_class").alias("_led"), F.col("fingerprint").alias("_other"))
        crowded = cut_lineage(
            shared.where(F.col("_n") > CROWD).join(leaders, F.col("_leader") == F.col("_led"))
            .select("_class", "fingerprint", "_step", "_band", "_leader",
                    (likeness_of("fingerprint", "_other") >= min_likeness).alias("_alike")))
        links.append(crowded.where("_alike").select(F.col("_class").alias("a"), F.col("_leader").alias("b")))
        unlike = crowded.where(~F.col("_alike"))
        if unlike.isEmpty():
            break
        parts = F.lit(PARTS if len(links) == 1 else 1)
        members = unlike.select("_class", "fingerprint", "_step",
                                F.explode(parts_of("fingerprint", "_step", "_band", parts)).alias("_band"))
    left = classes.select(F.col("_class").alias("_left"), "fingerprint")
    right = classes.select(F.col("_class").alias("_right"), F.col("fingerprint").alias("_other"))
    compared = (
        reduce(DataFrame.union, pairs).distinct()
        .join(left, F.col("a") == F.col("_left")).join(right, F.col("b") == F.col("_right"))
        .where(likeness_of("fingerprint", "_other") >= min_likeness).select("a", "b"))
    return reduce(DataFrame.union, links, compared)


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``key``, ``fingerprint`` and ``group_id`` for every row: documents that few edits turn into each other.

    Different fingerprints that share a band are linked if their likeness is at least
    ``min_likeness``; ``group_id`` is the smallest key that links reach. Like the walks, the search is
    a random one: a pair is missed if no band, or no part of a crowded one, holds both. Null and empty
    texts form one group. Repeated rows stay, with equal results.
    """
    rows = cut_lineage(docs.select(
        F.col(key), F.coalesce(F.length(text), F.lit(0)).alias("_chars"), fingerprint_of(text).alias("fingerprint")))
    classes = cut_lineage(rows.groupBy("fingerprint").agg(F.min("_chars").alias("_chars"), F.min(key).alias("_first"))
                          .withColumn("_class", F.xxhash64("fingerprint")))
    rooted = cut_lineage(classes.join(components(alike_classes(classes, min_likeness)), F.col("_class") == F.col("node"), "left")
                         .select(F.col("fingerprint").alias("_of"), "_first", F.coalesce("root", "_class").alias("_root")))
    firsts = cut_lineage(rooted.groupBy(F.col("_root").alias("_joined")).agg(F.min("_first").alias("group_id")))
    named = cut_lineage(rooted.join(firsts, F.col("_root") == F.col("_joined")).select("_of", "group_id"))
    return rows.join(named, F.col("fingerprint") == F.col("_of")).select(key, "fingerprint", "group_id")
