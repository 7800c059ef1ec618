"""Prepare documents for training: language, near-duplicates, source mix, piece ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` with the rows that the step
before kept and returns a DataFrame. ``run`` writes every step's result as Parquet in the shared
checkpoint folder and reads it again, so that a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.language_id import identify_languages, sample_dictionaries
from parcelcast.llm.mixing import mix_sources, repeat_copies, word_count
from parcelcast.llm.sentence_pieces import Pieces, encode_pieces, model_path
from parcelcast.llm.simhash import near_duplicate_groups
from parcelcast.session import work_path
from parcelcast.sources.tables import read_parquet_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the compression classifier rejects; columns stay as they are.

    Texts without letters go, and all but very short texts that two languages' dictionaries shrink alike. If no document
    has a language to learn from, only texts without letters go.
    """
    dictionaries = sample_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    judged = identify_languages(docs.select(F.struct("*").alias("_row"), F.col("text")), dictionaries)
    return judged.where(~F.col("lang_rejected")).select("_row.*")


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with near-equal SimHash fingerprints, that with the smallest id.

    Rows that repeat an id count as one document. Documents without an id all stay.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("_dropped")).distinct()
    named = docs.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti") \
        .unionByName(docs.where(F.col("doc_id").isNull()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target share of all words, repeating documents where it is too small."""
    return repeat_copies(mix_sources(docs, word_count(F.col("text"))))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return encode_pieces(docs, Pieces.load(model_path()))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_first_of_near_duplicates),
    ("mix", mix_to_weights),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_parquet_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name, unique=True)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
