"""Job specs: which columns play which role and how the forest is configured.

A spec is a small configuration record.  Specs are stored one per row in a
``model_specs`` table; reading a handful of configuration rows to the driver is
how a job learns what to compute, so this is the one place where rows are
collected on purpose.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobSpec:
    """Settings for one regression run.

    ``num_features`` / ``cat_features`` set to ``None`` mean "choose by column
    type"; an empty tuple means "no features of that kind".  ``max_depth``
    ``None`` means no depth limit beyond the engine's own ceiling.
    """

    spec_id: str
    target: str
    key_columns: tuple[str, ...] = ("Id",)
    num_features: tuple[str, ...] | None = None
    cat_features: tuple[str, ...] | None = None
    n_estimators: int = 100
    max_depth: int | None = None
    test_size: float = 0.2
    seed: int = 42
    top_n: int = 10
    extra: dict = field(default_factory=dict, compare=False)


def _tuple_or_none(value):
    if value is None:
        return None
    return tuple(value)


def _row_to_spec(row) -> JobSpec:
    d = row.asDict()
    max_depth = d.get("max_depth")
    if max_depth is not None and isinstance(max_depth, float) and math.isnan(max_depth):
        max_depth = None
    return JobSpec(
        spec_id=d["spec_id"],
        target=d["target"],
        key_columns=tuple(d["key_columns"]),
        num_features=_tuple_or_none(d.get("num_features")),
        cat_features=_tuple_or_none(d.get("cat_features")),
        n_estimators=int(d["n_estimators"]),
        max_depth=None if max_depth is None else int(max_depth),
        test_size=float(d["test_size"]),
        seed=int(d["seed"]),
        top_n=int(d["top_n"]),
    )


def load_specs(model_specs: DataFrame) -> list[JobSpec]:
    """All specs of a ``model_specs`` table, ordered by ``spec_id``."""
    return [_row_to_spec(r) for r in model_specs.orderBy("spec_id").collect()]


def load_spec(model_specs: DataFrame, spec_id: str) -> JobSpec:
    """The spec named ``spec_id``; an unknown name is an error."""
    rows = model_specs.where(model_specs["spec_id"] == spec_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one spec named {spec_id!r}, found {len(rows)}")
    return _row_to_spec(rows[0])
