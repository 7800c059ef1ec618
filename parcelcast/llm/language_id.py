"""Predict a text's language by compression: the dictionary that shrinks it most names it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.sources.tables import read_parquet_table

SAMPLE_CHARS = 1024
SAMPLES = 200
BLOCK_BYTES = 4096
MIN_MARGIN = 0.001
# Shorter texts often compress to the same size under all dictionaries, whatever their language.
TELLING_CHARS = 40
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """Lower-case letters with every run of other characters turned into one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def sample_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", samples: int = SAMPLES,
                        sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A raw-content dictionary for each language, that with the most text first.

    Each holds the distinct words of about ``samples`` slices of ``sample_chars`` characters, in
    hash order, so that a passage quoted in another language's texts gives no long match. Every slice
    of every labelled text is equally likely to be taken, by a hash of the text and the slice's
    place, so reruns agree, and the driver receives no more than those slices. A language with
    little text gives all of it. Rows with null or empty text or null language are left out.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)) \
        .select(F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    slices = F.ceil(F.length("_text") / sample_chars)
    counts = {r["_lang"]: r["n"] for r in known.groupBy("_lang").agg(F.sum(slices).alias("n")).collect()}
    if not counts:
        return {}
    shares = [F.lit(x) for name, n in counts.items() for x in (name, min(1.0, samples / n))]
    place = F.explode(F.filter(
        F.sequence(F.lit(0), (slices - 1).cast("int")),
        lambda i: F.pmod(F.xxhash64("_hash", i), F.lit(1 << 30)) < F.col("_share") * (1 << 30)))
    taken = (
        known.withColumns({"_share": F.create_map(*shares)[F.col("_lang")], "_hash": F.xxhash64("_text")})
        .select("_lang", "_hash", "_text", place.alias("_place"))
        .select("_lang", "_hash", "_place", letters_only(
            F.col("_text").substr(F.col("_place") * sample_chars + 1, F.lit(sample_chars))).alias("_slice"))
        .distinct().orderBy("_lang", "_hash", "_place").collect()
    )
    words: dict[str, set[str]] = {name: set() for name in sorted(counts, key=lambda name: (-counts[name], name))}
    for row in taken:
        words[row["_lang"]].update(row["_slice"].split())
    return {name: " ".join(sorted(found, key=lambda w: (zlib.crc32(w.encode()), w))).encode()
            for name, found in words.items()}


def language_coder(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor whose history is the dictionary, with small tables for many short inputs."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=15, hash_log=15, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    words = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=words)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """All rows and columns plus ``lang_pred``, ``score`` and ``lang_rejected``.

    The letters of the whole text are coded in blocks under every dictionary, and the smallest sum
    names the language. ``score`` is the share by which it beats the second (1 if only one language
    is known). A document is rejected if its score is under ``min_margin``, unless it has fewer than
    ``TELLING_CHARS`` letters and spaces, where a single byte would have to decide.

    A text that is null or has no letter is ``und`` with score 0 and is rejected; so is every text
    if there are no dictionaries. Ties go to the dictionary that comes first.
    Input columns named like the new ones are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = list(known.value)
        coders = [language_coder(known.value[name]) for name in names]
        for texts in batches:
            found = []
            for value in texts:
                if not names or value is None or not value.strip():
                    found.append((UNKNOWN, 0.0))
                    continue
                data = value.encode()
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(coder.compress(b)) for b in blocks) for coder in coders])
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                found.append((names[best], 1.0 - sizes[best] / others.min() if len(others) else 1.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.drop("lang_pred", "score", "lang_rejected")
        .withColumn("_judged", judge(F.when(has_letter, letters_only(F.col(text)))))
        .withColumns({"lang_pred": F.col("_judged.lang"), "score": F.col("_judged.score")})
        .withColumn("lang_rejected", (F.col("lang_pred") == UNKNOWN) | (
            (F.col("score") < min_margin) & (F.length(letters_only(F.col(text))) >= TELLING_CHARS)))
        .drop("_judged")
    )


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that no dictionary may learn from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_parquet_table(spark, folder, "documents")
    dictionaries = sample_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    judged = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_rejected")
