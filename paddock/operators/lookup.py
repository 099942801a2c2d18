"""Mapping event names to circuits and attaching circuit dimensions.

Names and aliases are compared in key form (stripped, lower-cased).  The
exact mapping is an equi-join against the exploded alias list.  The
containment mapping ("the name contains an alias, or the alias contains the
name") is also run as equi-joins: every substring of one side is exploded
and joined to the other side's whole value.  That is exact, costs
O(length^2) rows per distinct name or alias, and avoids a nested-loop join
between the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import text as T

_SUBSTRINGS = (
    "CASE WHEN length({s}) > 0 THEN array_distinct(flatten(transform("
    "sequence(1, length({s})), i -> transform(sequence(i, length({s})), "
    "j -> substring({s}, i, j - i + 1))))) ELSE array() END"
)


def substrings(col: str) -> F.Column:
    """All non-empty substrings of a string column, without repeats."""
    return F.expr(_SUBSTRINGS.format(s=f"`{col}`"))


def alias_keys(circuits: DataFrame, use_name: bool = False) -> DataFrame:
    """One row per (circuit, non-empty alias key), with the list position."""
    names = F.coalesce(F.col("aliases"), F.array().cast("array<string>"))
    if use_name:
        names = F.concat(names, F.array(F.col("name")))
    return (circuits
            .select("circuit_id", "list_position", F.explode(names).alias("alias"))
            .select("circuit_id", "list_position", T.norm_key("alias").alias("alias_key"))
            .where(F.col("alias_key") != "")
            .distinct())


def alias_map_last(circuits: DataFrame) -> DataFrame:
    """Alias key to circuit, the circuit latest in the list winning."""
    return (alias_keys(circuits)
            .groupBy("alias_key")
            .agg(F.max_by("circuit_id", "list_position").alias("circuit_id")))


def resolve_alias(names: DataFrame, name_col: str, circuits: DataFrame) -> DataFrame:
    """Distinct non-null names with their circuit by exact alias match.

    Returns ``(name_col, circuit_id)``; the circuit is null when no alias
    matches.
    """
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    keyed = distinct.withColumn("_key", T.norm_key(name_col))
    amap = alias_map_last(circuits).withColumnRenamed("alias_key", "_key")
    return keyed.join(amap, "_key", "left").select(name_col, "circuit_id")


def attach_circuit(df: DataFrame, name_col: str, circuits: DataFrame) -> DataFrame:
    """Add ``circuit_id`` to every row by exact alias match on ``name_col``.

    The name-to-circuit table has one row per distinct name.  It is marked as
    the side to broadcast, since Spark would else judge ``df`` by the size of
    its compressed files and may send all its rows through the driver.
    """
    mapping = F.broadcast(resolve_alias(df, name_col, circuits))
    return df.join(mapping, df[name_col].eqNullSafe(mapping[name_col]), "left").drop(mapping[name_col])


def resolve_alias_contains(names: DataFrame, name_col: str, circuits: DataFrame,
                           use_name: bool = False) -> DataFrame:
    """Distinct trimmed names with the first circuit whose alias the name
    contains, or which contains the name (both lower-cased).

    ``use_name`` also matches the circuit's own name.  Returns
    ``(name_col, circuit_id)`` with null where nothing matches.
    """
    distinct = (names.select(T.strip(name_col).alias(name_col))
                .where(F.col(name_col).isNotNull()).distinct()
                .withColumn("_key", F.lower(F.col(name_col))))
    aliases = alias_keys(circuits, use_name)
    keys = distinct.select("_key").distinct()
    # Substrings are hundreds of times the names, so the whole values are broadcast.
    # The name contains the alias: substrings of the name equal the alias.
    name_parts = keys.select("_key", F.explode(substrings("_key")).alias("_part"))
    contains_alias = name_parts.join(
        F.broadcast(aliases.withColumnRenamed("alias_key", "_part")), "_part").select(
        "_key", "circuit_id", "list_position")
    # The alias contains the name: substrings of the alias equal the name.
    alias_parts = aliases.select("circuit_id", "list_position",
                                 F.explode(substrings("alias_key")).alias("_key"))
    within_alias = alias_parts.join(F.broadcast(keys), "_key").select("_key", "circuit_id", "list_position")
    best = (contains_alias.unionByName(within_alias)
            .groupBy("_key")
            .agg(F.min_by("circuit_id", "list_position").alias("circuit_id")))
    return distinct.join(best, "_key", "left").select(name_col, "circuit_id")


def attach_circuit_contains(df: DataFrame, name_col: str, circuits: DataFrame,
                            use_name: bool = False) -> DataFrame:
    """Add ``circuit_id`` by the containment rule on the trimmed name.

    As in ``attach_circuit``, the table of distinct names is broadcast.
    """
    mapping = resolve_alias_contains(df, name_col, circuits, use_name).withColumnRenamed(
        name_col, "_mapped_name")
    return (df.join(F.broadcast(mapping), T.strip(df[name_col]).eqNullSafe(mapping["_mapped_name"]), "left")
            .drop("_mapped_name"))


def enrich_features(joined: DataFrame, features: DataFrame,
                    feature_cols: list[str]) -> DataFrame:
    """Left join circuit-year features on year and circuit key.

    Repeated feature rows for one key multiply the lap, as in a plain left
    join.
    """
    f = features.select(
        F.col("year").alias("_f_year"),
        T.norm_key("circuit_id").alias("_f_circuit"),
        *[F.col(c) for c in feature_cols])
    cond = ((joined["year"] == f["_f_year"])
            & (T.norm_key(joined["circuit_id"]) == f["_f_circuit"]))
    return joined.join(f, cond, "left").drop("_f_year", "_f_circuit")
