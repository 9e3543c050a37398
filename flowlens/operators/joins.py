"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import get_shuffle_partitions

MEMBERS_PER_SALT = 16
MAX_BROADCAST_KEYS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, letting adaptive query execution split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle. An input that was just
    aggregated or joined on the same key needs no shuffle, so the hot key would stay in one task. Null-safe
    equality hashes differently, which forces that shuffle. Null keys still never match. Spark decides whether
    to broadcast a side based on its size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot keep the left side's keys")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    aliased_df = right.dropna(subset=join_keys).withColumnsRenamed(key_aliases)
    joined_df = left.join(
        aliased_df,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
        how,
    )
    return joined_df.drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if `count` is small, else a sort-merge join. `keys` is narrow, with at most `count` rows.

    Without a hint, Spark uses a table's unfiltered size and shuffles the other side before it knows the actual size.
    """
    return keys.hint("broadcast" if count <= MAX_BROADCAST_KEYS else "merge")


def flag_matches(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose join key exists in `right`. Keys in `right` must be unique."""
    flags_df = right.select(on).withColumn(flag_column, F.lit(True))
    return skew_join(left, flags_df, on, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def fan_out(
    df: DataFrame,
    members: DataFrame,
    group: str,
    size: str = "members",
    only_if: Column | None = None,
) -> DataFrame:
    """Replicate each row for every member of its group, e.g. a pool's desired releases for each of its servers.

    The column named by `size` holds the group's member count. The `only_if` filter may reference that column
    and is applied before rows are replicated.

    The output can be far larger than either input, which Spark cannot infer from their sizes. Each group's rows
    are therefore salted, with more salts for larger groups, and its members are replicated for every salt.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sizes_df = members.groupBy(group).agg(F.count("*").alias(size))
    num_salts = F.least(F.ceil(F.col(size) / MEMBERS_PER_SALT), F.lit(num_partitions))
    filtered_df = skew_join(df, sizes_df, group).filter(
        F.lit(True) if only_if is None else only_if
    )
    salted_df = filtered_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated_df = skew_join(members, sizes_df, group).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_key = F.struct(group, "_salt")
    partitioned_df = salted_df.withColumn("_cell", salted_key).repartition(
        num_partitions, "_cell"
    )
    return partitioned_df.join(
        replicated_df.withColumn("_cell", salted_key).drop(group, size), "_cell"
    ).drop("_cell", "_salt")
