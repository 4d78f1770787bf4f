"""Dimension keys: the unknown member, key lookup and uniqueness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def require_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` with a check that fails the job when ``key`` repeats.

    Duplicate dimension ids would multiply fact rows, so whatever reads the
    result stops instead. The check is part of the plan (a count per key),
    not a separate job, and it runs wherever the rows are computed.
    """
    count = F.count(F.lit(1)).over(Window.partitionBy(key))
    message = F.concat(F.lit(f"{what}: id "), F.col(key).cast("string"), F.lit(" has conflicting rows"))
    checked = F.when(count > 1, F.raise_error(message).cast(df.schema[key].dataType)).otherwise(F.col(key))
    return df.withColumn(key, checked)


def add_unknown_member(dim: DataFrame, key: str, labels: dict[str, str]) -> DataFrame:
    """Append the row with key -1: the given label columns set, the rest NULL."""
    row = [F.lit(UNKNOWN_KEY).cast(dim.schema[key].dataType).alias(key)]
    for field in dim.schema.fields:
        if field.name == key:
            continue
        value = labels.get(field.name)
        row.append(F.lit(value).cast(field.dataType).alias(field.name))
    unknown = dim.sparkSession.range(1).select(*row)
    return dim.unionByName(unknown)


def lookup_key(fact: DataFrame, id_col: str, dim: DataFrame, dim_key: str, out: str,
               attributes: dict[str, str] | None = None) -> DataFrame:
    """Resolve ``fact[id_col]`` against the dimension's keys, keeping every row.

    The output key is the id when the dimension has it, else -1 (NULL or
    orphan id). ``attributes`` maps dimension columns to fact column names to
    carry along. The dimension is unique on its key, so no row multiplies.
    """
    attributes = attributes or {}
    side = dim.select(F.col(dim_key).alias("__k"), *[F.col(c).alias(a) for c, a in attributes.items()])
    joined = fact.join(side, fact[id_col] == side["__k"], "left")
    resolved = F.coalesce(F.col("__k"), F.lit(UNKNOWN_KEY).cast("bigint")).alias(out)
    kept = [F.col(c) for c in fact.columns if c != out]
    return joined.select(*kept, resolved, *[F.col(a) for a in attributes.values()])


def guard_unique(df: DataFrame, source: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, except that evaluating it fails when ``key`` repeats
    in ``source``.

    The conflicting keys of ``source`` are unioned to ``df`` as rows whose
    every column raises an error, so there are no such rows when the keys
    are unique, and the plan fails wherever ``df``'s columns are used
    otherwise. No join is involved.
    """
    conflicts = source.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    message = F.concat(F.lit(f"{what}: id "), F.col(key).cast("string"), F.lit(" has conflicting rows"))
    # The condition sits inside each column too: the optimizer may evaluate
    # pushed-down filters on these columns before the conflict filter.
    raising = F.when(F.col("__n") > 1, F.raise_error(message))
    failing = conflicts.select(*[raising.cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(failing)
