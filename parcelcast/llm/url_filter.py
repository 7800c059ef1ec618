"""Judge URLs by host and path rules, and the rest by boosted trees on how the URL is written."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.distributed import cut_lineage
from parcelcast.sources.tables import read_parquet_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_BUCKETS = 1 << 14
FOLDS = 5
TRAINING_ROWS = 500_000
SMOOTHING = 10.0


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and for paths with this beginning."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digit share, character entropy and parameter count of a URL."""
    whole = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(whole), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(whole, "")),
                         lambda c: (F.length(whole) - F.length(F.replace(whole, c, F.lit("")))) / length)
    return {
        "url_length": F.length(whole).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(whole, F.lit("[0-9]")) / length,
        "entropy": -F.aggregate(shares, F.lit(0.0), lambda s, p: s + F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.regexp_count(whole, F.lit("[?&][^=&#]+=")).cast("double"),
    }


def suffix_bucket(host: Column, labels: int) -> Column:
    """A small number for the last ``labels`` labels of a host."""
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -labels), F.lit(labels)), F.lit(SUFFIX_BUCKETS)).cast("int")


def other_folds(counts: str) -> Column:
    """Sum of a row's array of counts by fold, without the row's own fold; 0 for a null array."""
    others = F.transform(counts, lambda n, i: F.when(i == F.coalesce(F.col("_fold"), F.lit(-1)), 0).otherwise(n))
    return F.coalesce(F.aggregate(others, F.lit(0).cast("long"), lambda s, n: s + n), F.lit(0))


def with_suffix_rates(rows: DataFrame, stats: DataFrame, prior: float) -> DataFrame:
    """Add the smoothed share of blocked URLs among the labelled ones with the same host suffix.

    ``stats`` has at most ``SUFFIX_BUCKETS`` rows for each suffix length, so it is broadcast. A
    labelled row (``_fold`` not null) leaves out its own fold, and so never sees its own label.
    """
    for labels in (1, 2):
        side = stats.where(F.col("_labels") == labels).select(
            F.col("_bucket").alias("_joined"), F.col("_rows"), F.col("_blocked"))
        rate = (other_folds("_blocked") + SMOOTHING * prior) / (other_folds("_rows") + SMOOTHING)
        rows = (rows.join(F.broadcast(side), F.col(f"_suffix{labels}") == F.col("_joined"), "left")
                .withColumn(f"suffix_rate{labels}", rate).drop("_joined", "_rows", "_blocked"))
    return rows


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url", key: str = "page_id",
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for the URL of every row.

    URLs that a rule fits are labelled by it. Boosted trees learn from a hash sample of about
    ``training_rows`` of them, and judge all URLs that no rule fits; host suffix statistics cover
    every labelled URL. ``block_score`` is the trees' probability, null where a rule decides.

    Without labelled URLs everything else is allowed, and with one kind of label everything else
    gets that verdict. A URL that is null or has no ``://`` has an empty host and path. Repeated
    rows stay repeated, and columns other than ``key`` and ``url`` are not returned.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rows = (
        pages.select(F.col(key), F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
        .withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumns({"_suffix1": suffix_bucket(F.col("host"), 1), "_suffix2": suffix_bucket(F.col("host"), 2),
                      "_label": (F.col("_found.verdict") == "block").cast("int"),
                      "_fold": F.when(F.col("_found").isNotNull(),
                                      F.pmod(F.xxhash64("_url", F.lit(7)), F.lit(FOLDS)).cast("int"))})
    )
    labelled = rows.where(F.col("_found").isNotNull())
    total, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    if blocked in (0, total):
        verdict, score = F.lit("block" if blocked else "allow"), F.lit(None).cast("double")
        undecided = rows.where(F.col("_found").isNull())
    else:
        folds = range(FOLDS)
        stats = cut_lineage(
            labelled.select("_label", "_fold", F.explode(F.array(*[
                F.struct(F.lit(n).alias("_labels"), F.col(f"_suffix{n}").alias("_bucket")) for n in (1, 2)])).alias("_of"))
            .groupBy("_of._labels", "_of._bucket")
            .agg(F.array(*[F.count_if(F.col("_fold") == i) for i in folds]).alias("_rows"),
                 F.array(*[F.count_if((F.col("_fold") == i) & (F.col("_label") == 1)) for i in folds]).alias("_blocked"))
        )
        features = lexical_features(F.col("_url"), F.col("host"), F.col("path"))
        names = [*features, "suffix_rate1", "suffix_rate2"]
        encoded = with_suffix_rates(rows.withColumns(features), stats, blocked / total)
        taken = F.pmod(F.xxhash64("_url", F.lit(11)), F.lit(1 << 30)) < min(1.0, training_rows / total) * (1 << 30)
        assembler = VectorAssembler(inputCols=names, outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=20, maxDepth=4, seed=42)
        model = PipelineModel([assembler, trees.fit(
            assembler.transform(encoded.where(F.col("_found").isNotNull() & taken)).select("_features", "_label"))])
        undecided = model.transform(encoded.where(F.col("_found").isNull()))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        score = vector_to_array("probability")[1]
    result = [F.col(key), F.col("host"), F.col("path")]
    return labelled.select(
        *result, "_found.rule", "_found.verdict", F.lit(None).cast("double").alias("block_score")
    ).unionByName(undecided.select(
        *result, F.lit(None).cast("string").alias("rule"), verdict.alias("verdict"), score.alias("block_score")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_parquet_table(spark, folder, "pages"))
