"""parcelcast: a Spark-native sale-price regression workflow.

The package turns raw sale records (Parquet tables, catalog tables or landed
comma-separated files) into a held-out evaluation of a random-forest price
model.  Every step is a DataFrame transformation or a ``pyspark.ml`` stage, so
the same code runs on a laptop and on a cluster:

* ``sources``    -- catalog/Parquet tables, CSV files rebuilt from landed lines,
                    CSV writing and reading.
* ``functions``  -- column expressions: CSV field splitting, null tokens,
                    missing-value handling.
* ``operators``  -- projections, the exact seeded split, fitted statistics,
                    encoding stages, the forest, metrics.
* ``plans``      -- end-to-end jobs driven by a job spec.
* ``streaming``  -- Structured Streaming ingest and scoring.
"""

from parcelcast.spec import JobSpec, load_spec, load_specs

__all__ = ["JobSpec", "load_spec", "load_specs"]
