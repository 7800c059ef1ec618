"""Write documents as files of range-coded token ids, and read them back."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.llm.distributed import broadcast_if_small, cut_lineage
from parcelcast.llm.range_coder import decode_block, encode_block
from parcelcast.session import work_path
from parcelcast.sources.tables import read_parquet_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
KNOWN_WORDS = 1 << 20
# Texts are encoded together up to about so many characters.
CHARS_AT_ONCE = 1 << 24
BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<int>, n_ids long, code binary"

# Latin letters, then ASCII marks that may follow them.
LATIN_WORD = r"^(?P<letters>[A-Za-zªµºÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"
# Byte-level models spell each byte as a character: itself where that is visible, else the next free one from 256.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLED = {b: chr(b if b in VISIBLE else 256 + sum(n not in VISIBLE for n in range(b))) for b in range(256)}


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that drop white space, ignore case, and part letters from punctuation, so that the
    ids of a text are those of its words, and marks after the letters of a word stand alone. Each distinct word of
    the texts is looked at once, and the letters of Latin words are remembered for later texts.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def _letters(self, word: str) -> bytes:
        """The ids of small Latin letters: one piece of text for the model, which then needs no preparation."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLED)
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _any(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _found(self, words: pa.Array, encode: Callable[[str], bytes]) -> list[bytes]:
        """The ids of each of the ``words``, which ``encode`` finds for those not yet known; null has none."""
        if len(self.known) >= KNOWN_WORDS:
            self.known = {"": b""}
        coded, known, ids = words.fill_null("").dictionary_encode(), self.known, []
        for word in coded.dictionary.to_numpy(zero_copy_only=False).tolist():
            found = known.get(word)
            if found is None:
                found = known[word] = encode(word)
            ids.append(found)
        return [ids[i] for i in coded.indices.to_numpy().tolist()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens of the tokenizer's own; none for null."""
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()).fill_null(""), "\n", " "), " ")
        coded = parts.values.dictionary_encode()
        latin = pc.extract_regex(coded.dictionary, LATIN_WORD)
        letters, marks = latin.field("letters"), latin.field("marks")
        other = pc.if_else(latin.is_valid(), "", coded.dictionary)
        words = [a + b + c for a, b, c in zip(
            self._found(pc.if_else(latin.is_valid(), pc.utf8_lower(letters), ""), self._letters),
            self._found(pc.if_else(latin.is_valid(), marks, ""), self._any), self._found(other, self._any))]
        # The ids of all words in the order of the texts.
        sizes = np.array([len(w) // 4 for w in words], dtype=np.int64)
        ids, at = np.frombuffer(b"".join(words), dtype="<u4"), coded.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        start = (np.cumsum(sizes) - sizes)[at] - ends + sizes[at]
        flat = ids.take(np.repeat(start, sizes[at]) + np.arange(ends[-1] if len(ends) else 0))
        cuts = np.append(0, ends)[parts.offsets.to_numpy()].tolist()
        return [flat[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def in_portions(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in lists of about ``CHARS_AT_ONCE`` characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield held
            held, chars = [], 0
    if held:
        yield held


def write_token_files(docs: DataFrame, path: str, definition: bytes, text: str = "text", key: str = "doc_id",
                      end_id: int = END_ID, vocabulary: int | None = None) -> None:
    """Write the token ids of all documents under ``path``, in ascending order of ``key``.

    Each row of the files is a coded block of about ``BLOCK_IDS`` ids with the keys and lengths of
    its documents; documents are never cut. Rows follow each other by ``part`` and ``block``. Every
    document ends with ``end_id``, also an empty or null one. Null keys come first.
    """
    size = vocabulary or WordEncoder(definition).tokenizer.get_vocab_size()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list = []
        held: list[bytes] = []
        count = block = 0
        end = np.array([end_id], dtype="<u4").tobytes()

        def finish() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            return pd.DataFrame({"part": part, "block": block, "doc_ids": [keys.copy()], "lengths": [[len(h) // 4 for h in held]],
                                 "n_ids": len(ids), "code": [encode_block(ids, max(size, end_id + 1))]})

        encoder = WordEncoder(definition)
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else 0
            encoded = chain.from_iterable(map(encoder.encode, in_portions(batch["text"])))
            for name, ids in zip(batch["key"].astype(object), encoded):
                keys.append(None if pd.isna(name) else int(name))
                held.append(ids + end)
                count += len(ids) // 4 + 1
                if count >= BLOCK_IDS:
                    yield finish()
                    keys.clear(), held.clear()
                    count, block = 0, block + 1
        if held:
            yield finish()

    # Texts are dealt before they are encoded, since Spark reads the keys once more to find the ranges.
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange(F.col("key")).sortWithinPartitions("key")
     .withColumn("part", F.spark_partition_id()).mapInPandas(pack, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids`` (binary, 32 bits each) of every document in the files.

    ``start`` counts the ids of all documents before it. Damaged blocks raise an error.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier(Window.orderBy("_part"))), F.lit(0)))
    inside = F.coalesce(F.sum("n_ids").over(earlier(Window.partitionBy("part").orderBy("block"))), F.lit(0))
    starts = (blocks.select("part", "block", inside.alias("_inside"))
              .join(parts, F.col("part") == F.col("_part"))
              .select(F.col("part").alias("_part"), F.col("block").alias("_block"), (F.col("_before") + F.col("_inside")).alias("_start")))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_block(row.code)
                ends = np.cumsum(np.array(row.lengths, dtype=np.int64))
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "key": pd.array(list(row.doc_ids), dtype="Int64"), "start": row.start + begins, "n_tokens": row.lengths,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]})

    placed = blocks.join(broadcast_if_small(cut_lineage(starts)),
                         (F.col("part") == F.col("_part")) & (F.col("block") == F.col("_block")))
    return placed.select("doc_ids", "lengths", "code", F.col("_start").alias("start")).mapInPandas(
        unpack, "key long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files written for all."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        definition = file.read()
    path = work_path(spark, "token-files", unique=True)
    write_token_files(read_parquet_table(spark, folder, "documents"), path, definition)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
