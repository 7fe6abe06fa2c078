"""Joins between a large, possibly skewed table and one with few rows per key.

None of them forces an input table to be broadcast. Spark broadcasts a side whose size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from promolens.functions.times import explode_range, truncate_to_month
from promolens.operators.reshape import union_by_name
from promolens.session import fits_broadcast, write_through

# Maximum number of 64-bit words in a key bitmap. Ten million keys set 4% of the bits.
_BITMAP_WORDS = 2**22
# Number of salt buckets per join key, one per bit of a long.
_NUM_SALT_BUCKETS = 64


def _normalise_join_keys(on: str | Sequence[str]) -> Sequence[str]:
    return [on] if isinstance(on, str) else on


def _opaque_key_sql(field: StructField) -> str:
    """Return a SQL expression equal to ``field`` that the optimizer does not simplify to the column itself.

    The ``IF`` form still allows filter pushdown and scan reuse, but requires a nullable key.
    """
    name = f"`{field.name}`"
    return (
        f"IF({name} IS NULL, NULL, {name})"
        if field.nullable
        else f"greatest({name}, {name})"
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come directly
    from a shuffle. A side that was just deduplicated or aggregated by the key would reuse that
    partitioning and silently prevent the split, so ``lookup_df`` is joined on a computed copy of its
    keys. ``how`` is inner, left, left_semi or left_anti; ``where`` is an additional join condition.
    """
    key_aliases = {key: f"_other_{key}" for key in _normalise_join_keys(on)}
    rekeyed = lookup_df.selectExpr(
        *[
            f"{_opaque_key_sql(lookup_df.schema[key])} AS `{alias}`"
            for key, alias in key_aliases.items()
        ],
        *[f"`{name}`" for name in lookup_df.columns if name not in key_aliases],
    )
    keys_match = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(
        rekeyed, keys_match if where is None else keys_match & where, how
    ).drop(*key_aliases.values())


def _lane(spread_by: str) -> str:
    return f"int(pmod(xxhash64(`{spread_by}`), {_NUM_SALT_BUCKETS}))"


def collect_salt_buckets(spread_by: str) -> Column:
    """Aggregate a group's occupied salt buckets into the ``_lanes`` bitmask required by :func:`spread_lookup`."""
    return F.expr(f"bit_or(shiftleft(1L, {_lane(spread_by)})) AS _lanes")


def spread_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a salted :func:`lookup`, which splits a hot key regardless of its size in bytes.

    ``df`` is salted by a hash of ``spread_by``. ``lookup_df`` must include :func:`collect_salt_buckets`
    per key. Its rows are replicated only to those buckets, so rare keys add no overhead.
    """
    occupied_buckets = F.expr(
        f"explode(filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), lane -> bit_get(_lanes, lane) = 1))"
    )
    salted = df.withColumn("_lane", F.expr(_lane(spread_by)))
    replicated = lookup_df.withColumn("_lane", occupied_buckets).drop("_lanes")
    return lookup(
        salted, replicated, [*_normalise_join_keys(on), "_lane"], how, where
    ).drop("_lane")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    where: Column | None = None,
) -> DataFrame:
    """Run an inner :func:`spread_lookup`, computing the salt buckets with one extra aggregation over ``df``."""
    salt_buckets = df.groupBy(*_normalise_join_keys(on)).agg(
        collect_salt_buckets(spread_by)
    )
    return spread_lookup(
        df, lookup(lookup_df, salt_buckets, on), on, spread_by, where=where
    )


def _hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``build_side`` is too large to broadcast, to avoid sorting the other side.

    It must be narrow and unique on the join key, which keeps its partitions small and balanced.
    """
    return build_side if fits_broadcast(build_side) else build_side.hint("shuffle_hash")


def flag_exists(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``parents``, which must be unique on the join key."""
    joined = lookup(
        df,
        _hint_shuffle_hash(
            parents.select(*_normalise_join_keys(on), F.lit(True).alias(flag_col))
        ),
        on,
        "left",
    )
    return joined.withColumn(flag_col, F.expr(f"`{flag_col}` IS NOT NULL"))


def flag_orphans(
    df: DataFrame, parents: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose non-null key is missing from ``parents``.

    ``parents`` must be unique on the join key. Keys that are small enough on disk to broadcast take
    many times that in memory, so a shuffle hash join is used and each task hashes only its own partition
    of ``parents``. Only the keys of ``df`` are shuffled, at the cost of a second scan. The orphan keys
    are materialized eagerly so that the join back to ``df`` is planned with their actual size.
    """
    keys = df.select(on).filter(f"`{on}` IS NOT NULL")
    orphan_keys = lookup(
        keys, parents.select(on).hint("shuffle_hash"), on, "left_anti"
    ).distinct()
    return flag_exists(df, write_through(orphan_keys, "orphans"), on, flag_col)


def flag_foreign_keys(
    df: DataFrame, row_key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply :func:`flag_exists` for each of ``parents``, which maps a flag name to a single column of unique keys.

    Parents small enough to broadcast are joined directly. For the rest, only ``row_key`` and the foreign
    keys are shuffled and only the violations are joined back, which avoids shuffling wide rows once per
    parent. Rows that were deduplicated on ``row_key`` are already partitioned for that final join.
    """
    shuffle_fks = {}
    for flag_col, keys in parents.items():
        if fits_broadcast(keys):
            df = flag_exists(df, keys, keys.columns, flag_col)
        else:
            shuffle_fks[flag_col] = keys.columns[0]
    if not shuffle_fks:
        return df
    fk_values = df.select(
        row_key, F.posexplode(F.array(*shuffle_fks.values())).alias("_link", "_id")
    )
    parent_keys = union_by_name(
        parents[flag_col].select(F.lit(i), "*").toDF("_link", "_id")
        for i, flag_col in enumerate(shuffle_fks)
    )
    violations = lookup(
        fk_values.filter("_id IS NOT NULL"),
        _hint_shuffle_hash(parent_keys),
        ["_link", "_id"],
        "left_anti",
    )
    violation_masks = violations.groupBy(row_key).agg(
        F.expr("bit_or(shiftleft(1, _link)) AS _broken")
    )
    flags = {
        flag_col: F.expr(
            f"`{column}` IS NOT NULL AND bit_get(zeroifnull(_broken), {i}) = 0"
        )
        for i, (flag_col, column) in enumerate(shuffle_fks.items())
    }
    return (
        df.join(_hint_shuffle_hash(violation_masks), row_key, "left")
        .withColumns(flags)
        .drop("_broken")
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], words: int = _BITMAP_WORDS
) -> DataFrame:
    """Return all rows matching ``keys``, plus a few false positives. Key types must match on both sides.

    The keys are hashed into a bitmap of at most ``words`` rows, which can always be broadcast, so
    most non-matching rows are dropped during the scan.
    """
    return df.join(*_build_key_bitmap(keys, on, words), "left_semi")


def _build_key_bitmap(
    keys: DataFrame, on: str | Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return the bitmap of ``keys`` and a join condition that tests whether a row's bit is set."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in _normalise_join_keys(on))})"
    word_sql = f"pmod({hash_sql} >> 6, {words:d})"
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = keys.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({bit_sql}) AS _bits")
    )
    return F.broadcast(bitmap), F.expr(
        f"{word_sql} = _word AND (_bits & {bit_sql}) <> 0"
    )


def bitmap_anti_join(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], words: int = _BITMAP_WORDS
) -> DataFrame:
    """Drop a small subset of a large table with an anti join. Key types must match on both sides.

    Only rows that pass :func:`prefilter_by_keys` are shuffled, at the cost of a second scan for the rest.
    """
    key_cols = [*_normalise_join_keys(on)]
    keys = keys.select(*key_cols)
    if fits_broadcast(keys) or fits_broadcast(df):
        return df.join(keys, key_cols, "left_anti")
    bitmap, is_bit_set = _build_key_bitmap(keys, on, words)
    false_positives = df.join(bitmap, is_bit_set, "left_semi").join(
        keys, key_cols, "left_anti"
    )
    return false_positives.unionByName(df.join(bitmap, is_bit_set, "left_anti"))


def bitmap_semi_join(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], words: int = _BITMAP_WORDS
) -> DataFrame:
    """Select a small subset of a large table with a semi join. Key types must match on both sides.

    When ``keys`` is too large to broadcast, a plain semi join shuffles the whole table. In that case
    only rows that pass :func:`prefilter_by_keys` are shuffled for the exact comparison.
    """
    distinct_keys = keys.select(*_normalise_join_keys(on)).distinct()
    if not fits_broadcast(distinct_keys) and not fits_broadcast(df):
        df = prefilter_by_keys(df, distinct_keys, on, words)
    return lookup(df, distinct_keys, on, "left_semi")


def prune_for_join(df: DataFrame, small_df: DataFrame, on: str) -> DataFrame:
    """Filter ``df`` to the join keys in ``small_df``, unless it is already small enough to broadcast."""
    return df if fits_broadcast(df) else bitmap_semi_join(df, small_df, on)


def join_periods(
    df: DataFrame,
    date_col: str,
    periods: DataFrame,
    start: Column,
    end: Column,
    spread_by: str,
) -> DataFrame:
    """Range-join each row to every period where ``date_col`` is between ``start`` and ``end``, inclusive.

    There is no equi-join key, so each period is exploded into the months it overlaps, and a row is
    compared only with the periods of its own month. Months have low cardinality, so the join is
    also salted by a hash of ``spread_by``.
    """
    months = explode_range(
        truncate_to_month(start), truncate_to_month(end), F.expr("INTERVAL 1 MONTH")
    )
    periods_in_all_buckets = periods.withColumn("_month", months).withColumn(
        "_lanes", F.lit(-1).cast("long")
    )
    in_period = F.col(date_col).between(start, end)
    joined = spread_lookup(
        df.withColumn("_month", truncate_to_month(date_col)),
        periods_in_all_buckets,
        "_month",
        spread_by,
        where=in_period,
    )
    return joined.drop("_month")
