"""Spelling variants of words: which words are one edit apart, and which is the usual form.

Two words that differ by one edit share their first or their second half. Words therefore meet by halves, and each
such group is searched with sets of words held as bits: one set for each place and letter. Walking along a word,
one set follows the words that agree so far, three more those with one letter replaced, missing or added.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.distributed import cut_lineage
from parcelcast.sources.tables import read_parquet_table

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST_COUNT = 2
USUAL_FACTOR = 10
MISSPELT = 31
# Words of a group that one task holds as sets at a time, and that it looks up in them.
SLICE = 50_000
ASKS, HAS, BOTH = 1, 2, 3


def bits(places: list[int], size: int) -> int:
    out = bytearray(size // 8 + 1)
    for p in places:
        out[p >> 3] |= 1 << (p & 7)
    return int.from_bytes(out, "little")


class WordSets:
    """Words as sets of bits, by place and letter and by length. The first words have the lowest bits."""

    def __init__(self, words: list[str]):
        letters, lengths = defaultdict(list), defaultdict(list)
        for i, word in enumerate(words):
            lengths[len(word)].append(i)
            for place, letter in enumerate(word):
                letters[place, letter].append(i)
        self.letters = defaultdict(int, {k: bits(v, len(words)) for k, v in letters.items()})
        self.lengths = defaultdict(int, {k: bits(v, len(words)) for k, v in lengths.items()})

    def near(self, word: str, shorter: bool = True, same: bool = True, longer: bool = True, unlike: int = 0) -> int:
        """The set of words one edit away, of the lengths asked for, without those that share the first ``unlike`` letters."""
        at, n = self.letters, len(word)
        equal = -1
        replaced = missing = added = shared = 0
        for i, letter in enumerate(word):
            here = at[i, letter]
            if longer:
                added = (added | equal) & at[i + 1, letter]
            if shorter:
                missing = (missing & at[i - 1, letter]) | equal
            if same:
                replaced = (replaced & here) | (equal & ~here)
            equal &= here
            if i + 1 == unlike:
                shared = equal
        found = (replaced & self.lengths[n] if same else 0) | (missing & self.lengths[n - 1] if shorter else 0)
        return (found | ((added | equal) & self.lengths[n + 1] if longer else found)) & ~shared


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` with count ``n``: ``n_near``, and ``best``, the near word of largest ``n``.

    Equal counts go to the smaller word in code point order. Words without near words are left out. Groups of
    more than ``SLICE`` words are searched slice against slice, so that memory stays bounded.
    """
    size = F.length("word")
    front = lambda m: F.floor(m / 2).cast("int")
    half = lambda m, rear, text: F.struct(m.alias("m"), F.lit(rear).alias("rear"), text.alias("half"))
    halves = lambda m: F.array(half(m, False, F.substring("word", F.lit(1), front(m))),
                               half(m, True, F.substring("word", front(m) - m, m)))
    # A word meets those of its own length and longer ones under its length, and shorter ones under theirs.
    met = words.select("word", "n", F.inline(F.concat(halves(size), halves(size - 1))))
    key = ["m", "rear", "half"]
    large = met.groupBy(*key).count().where(F.col("count") > SLICE).select(
        *key, F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    cell = lambda asks, has, role: F.struct(asks.alias("asks"), has.alias("has"), F.lit(role).alias("role"))
    own = F.col("own")
    cells = F.flatten(F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.when(
        other == own, F.array(cell(own, own, BOTH))).otherwise(F.array(cell(own, other, ASKS), cell(other, own, HAS)))))
    tasks = words.count() * 4 // SLICE + 1
    dealt = (
        met.join(large, key, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
        .select("word", "n", *key, F.inline(cells))
        .withColumn("task", F.pmod(F.xxhash64(*key, "asks", "has"), F.lit(tasks))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        group = itemgetter(0, 1, 2, 3, 4)
        # Within a group the most frequent words come first, so that they get the lowest bits.
        sorted_rows = sorted(zip(rows["m"], rows["rear"], rows["half"], rows["asks"], rows["has"], -rows["n"],
                                 rows["word"], rows["role"]))
        for (m, rear, *_), members in groupby(sorted_rows, group):
            members = list(members)
            if len(members) == 1 or rear and m < 2:
                continue  # Single letters have no first half, so that all of them meet as such.
            known = [(-n, word) for *_, n, word, role in members if role != ASKS]
            sets = WordSets([word for _, word in known])
            for *_, word, role in members:
                if role == HAS:
                    continue
                # Pairs that share both halves count where the first halves meet.
                near = sets.near(word, len(word) > m, len(word) == m, len(word) == m, m // 2 if rear else 0)
                if near:
                    found.append((word, near.bit_count(), *known[(near & -near).bit_length() - 1]))
        return pd.DataFrame(found, columns=["word", "n_near", "best_n", "best"])

    found = dealt.groupBy("task").applyInPandas(search, "word string, n_near long, best_n long, best string")
    best = F.min_by("best", F.struct(-F.col("best_n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("best_n").alias("best_n"), best.alias("best"))


def variant_forms(words: DataFrame, factor: int = USUAL_FACTOR) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of distinct words with their counts ``n``.

    ``form`` is the near word of largest ``n`` if that is at least ``factor`` times the word's own, else null, and
    ``root`` is where a chain of forms ends. Counts grow by the factor with each step, so that chains are short.
    No words give no rows.
    """
    near = near_words(words).withColumnRenamed("word", "of")
    usual = F.col("best_n") >= factor * F.col("n")
    forms = cut_lineage(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form"),
        F.when(usual, F.col("best_n")).alias("form_n")))
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while not steps.isEmpty():
        onward = steps.select(F.col("word").alias("via"), F.col("root").alias("next"))
        joined = cut_lineage(steps.join(onward, F.col("root") == F.col("via"), "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            break
    ends = steps.withColumnRenamed("word", "start")
    return forms.join(ends, F.col("word") == F.col("start"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def misspelt_words(docs: DataFrame) -> DataFrame:
    """Distinct words and their counts ``n``, with a letter missing where ``MISSPELT`` divides a hash of document and word.

    Words have at least ``SHORTEST`` letters after that and occur ``LEAST_COUNT`` times. Null texts have no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    h = F.crc32(F.encode(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")), "utf-8"))
    cut = (h % F.length("run")).cast("int")
    word = F.when(h % MISSPELT != 0, F.col("run")).otherwise(F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, F.length("run"))))
    return runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(
        (F.col("n") >= LEAST_COUNT) & (F.length("word") >= SHORTEST))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some misspelt on purpose, with their usual forms."""
    return variant_forms(cut_lineage(misspelt_words(read_parquet_table(spark, folder, "documents"))))
