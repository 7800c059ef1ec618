"""SimHash near-duplicates: fingerprints that differ in few bits meet in a shared variant."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.distributed import components, cut_lineage
from parcelcast.sources.tables import read_parquet_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SLICE_BITS = 6
FINGERPRINTS_PER_TASK = 1 << 24
VARIANTS_AT_ONCE = 1 << 22


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A bit is set
    if it is set in more than half of the hashes of all runs of ``words`` words.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` as a signed long column."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def ball_masks(radius: int) -> np.ndarray:
    """Every 64-bit mask with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)],
                    dtype=np.uint64)


def syndrome(values: np.ndarray, bits: int) -> np.ndarray:
    """A linear hash: of a value with some bits flipped it is the value's hash XOR that of the flips.

    Bit ``i`` adds its own pattern. The low six bits of the patterns are ``i`` itself, so that single
    flips spread evenly; further bits come from a multiplicative hash.
    """
    result = np.zeros(len(values), dtype=np.int64)
    for i in range(64):
        pattern = (i | ((i * 2 + 1) * 0x9E3779B97F4A7C15 >> 40 & 0xFFFFFF) << 6) & ((1 << bits) - 1)
        result ^= (values >> np.uint64(i) & np.uint64(1)).astype(np.int64) * pattern
    return result


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a``-``b`` that are not the smallest of their component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def links_in_slice(fingerprints: np.ndarray, part: int, bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that share a variant whose ``bits``-bit syndrome is ``part``.

    The variants are made and sorted in passes of bounded size. Colliding neighbours are checked
    for their distance, and the links of all passes are reduced to one for each node.
    """
    masks = ball_masks(max_bits // 2 + max_bits % 2)
    variants = len(fingerprints) * len(masks) / (1 << bits)
    more = max(0, int(np.ceil(np.log2(max(variants / VARIANTS_AT_ONCE, 1)))))
    total = bits + more
    of = syndrome(fingerprints, total)
    order = np.argsort(of, kind="stable")
    fingerprints = fingerprints[order]
    starts = np.searchsorted(of[order], np.arange((1 << total) + 1))
    mask_of = syndrome(masks, total)
    left, right = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
    for extra in range(1 << more):
        wanted = mask_of ^ (extra << bits | part)
        spans = [(int(starts[w]), int(starts[w + 1]), m) for w, m in zip(wanted, masks) if starts[w] < starts[w + 1]]
        if not spans:
            continue
        made = np.concatenate([fingerprints[a:b] ^ m for a, b, m in spans])
        source = np.concatenate([np.arange(a, b) for a, b, _ in spans])
        rank = np.argsort(made)
        made = made[rank]
        met = np.flatnonzero(made[1:] == made[:-1])
        a, b = fingerprints[source[rank[met]]], fingerprints[source[rank[met + 1]]]
        near = np.bitwise_count(a ^ b) <= max_bits
        left, right = local_roots(np.concatenate([left, a[near]]), np.concatenate([right, b[near]]))
    return left, right


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Two values within ``max_bits`` bits share a variant at half that distance from each. The
    variants are dealt out by a linear hash. Since a task can make the variants of its slice from
    the fingerprints alone, each fingerprint is sent once to a slice, not once for each variant.
    """
    count = fingerprints.count()
    masks = ball_masks(max_bits // 2 + max_bits % 2)
    bits = SLICE_BITS
    if count > FINGERPRINTS_PER_TASK:
        bits = max(bits, int(np.ceil(np.log2(count * len(masks) / FINGERPRINTS_PER_TASK))))
    reached = np.unique(syndrome(masks, bits))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            of = syndrome(values.view(np.uint64), bits)
            for flips in reached:
                yield pd.DataFrame({"part": (of ^ flips).astype(np.int32), "fingerprint": values})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy().view(np.uint64))
        a, b = links_in_slice(values, int(key[0]), bits, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = fingerprints.select("fingerprint").mapInPandas(deal, "part int, fingerprint long")
    return dealt.groupBy("part").applyInPandas(meet, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (signed long) and ``component_id`` for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest key that links reach. Null and empty texts have fingerprint 0
    and are linked like others. Repeated rows stay, with equal results. A group whose keys are all
    null has a null ``component_id``.
    """
    rows = cut_lineage(docs.select(F.col(key), simhash_column(F.col(text), words).alias("fingerprint")))
    classes = cut_lineage(rows.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    roots = components(near_fingerprints(classes, max_bits))
    rooted = cut_lineage(
        classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("_of"), F.coalesce("root", "fingerprint").alias("_root"), "_first"))
    firsts = cut_lineage(rooted.groupBy(F.col("_root").alias("_joined")).agg(F.min("_first").alias("component_id")))
    named = cut_lineage(rooted.join(firsts, F.col("_root") == F.col("_joined")).select("_of", "component_id"))
    return rows.join(named, F.col("fingerprint") == F.col("_of")).select(key, "fingerprint", "component_id")


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_parquet_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
