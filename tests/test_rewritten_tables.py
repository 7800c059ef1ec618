"""Jobs over a table that is written again under the same path."""

from pyspark.sql import functions as F

from parcelcast.plans import regression
from parcelcast.spec import JobSpec

SPEC = JobSpec("two_columns", "SalePrice", num_features=("LotArea",), cat_features=())


def test_a_rewritten_table_gets_a_new_split(spark, tmp_path):
    path = str(tmp_path / "sales.parquet")
    sizes = []
    for rows in (100, 333):
        spark.range(rows).select(
            F.col("id").alias("Id"), (F.col("id") % 7).cast("double").alias("LotArea"),
            (F.col("id") + 1000).cast("double").alias("SalePrice")).write.mode("overwrite").parquet(path)
        prepared = regression.prepare_cached(spark.read.parquet(path), SPEC)
        sizes.append((prepared.test.count(), prepared.train.count()))
    assert sizes == [(20, 80), (67, 266)]
