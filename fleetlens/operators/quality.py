"""Rule-based validation: each rule is a (problem, condition) pair, evaluated in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_problems(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]], problem_as: str = "problem") -> DataFrame:
    """One row per (key, problem) whose condition holds; rows breaking no rule are not listed."""
    labels = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(F.col(key), F.explode(F.filter(labels, lambda x: x.isNotNull())).alias(problem_as))
