"""Feature selection, null dropping and split labelling over a declared feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.baselines import split_label

# Group aliases accepted in selections.
GROUP_ALIASES = {"lags": ("lag", "rolling"), "derivatives": ("derivative",)}


class SelectionError(ValueError):
    """A feature selection names an unknown group or column, or selects nothing."""


def feature_groups(df: DataFrame) -> dict[str, str]:
    """Feature column -> group, in table order, from the columns' metadata."""
    return {
        f.name: f.metadata.get("group")
        for f in df.schema.fields
        if f.metadata.get("role") == "feature"
    }


def resolve_selection(
    groups_of: Mapping[str, str],
    groups: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> list[str]:
    """The selected feature columns in table order; no selection means every feature.

    ``groups`` may use the aliases ``lags`` (lag and rolling) and
    ``derivatives``.  Unknown group or column names are errors.
    """
    if not groups and not columns:
        return list(groups_of)
    known_groups = set(groups_of.values())
    wanted_groups: set[str] = set()
    for g in groups or ():
        expanded = GROUP_ALIASES.get(g, (g,))
        for e in expanded:
            if e not in known_groups:
                raise SelectionError(f"unknown feature group {g!r}")
        wanted_groups.update(expanded)
    for c in columns or ():
        if c not in groups_of:
            raise SelectionError(f"unknown feature column {c!r}")
    wanted_cols = set(columns or ())
    return [c for c, g in groups_of.items() if g in wanted_groups or c in wanted_cols]


def drop_selected_nulls(
    df: DataFrame, features: Sequence[str], target: str, optional: Sequence[str] = (), keys: Sequence[str] = ("area_code",), ts: str = "ts"
) -> DataFrame:
    """Rows whose target and every selected feature are known; other nulls do not matter.

    An ``optional`` feature that a series never has drops none of its rows and stays null there.
    """
    if not features:
        raise SelectionError("empty feature selection")
    series = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = [c for c in features if c in optional]
    if not wanted:
        return df.dropna(subset=[target, *features])
    known = F.col(target).isNotNull()
    for c in features:
        known &= (F.col(c).isNotNull() | ~F.col(f"__has_{c}")) if c in wanted else F.col(c).isNotNull()
    return df.select("*", *[(F.count(c).over(series) > 0).alias(f"__has_{c}") for c in wanted]).where(known).select(*df.columns)


def label_splits(df: DataFrame, train_end: str, val_end: str, ts: str = "ts") -> DataFrame:
    return df.withColumn("split", split_label(ts, train_end, val_end))


def split_summary(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Row count and time range per key and split."""
    return df.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
