"""Helpers for one-row results, lookups and global orderings inside one plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

_KEY = "__one_row_key"


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row) to every row of ``df``.

    The one-row side is broadcast through an equi-join on a constant key, so
    it stays in the same plan as ``df``: when both come from the same input,
    Spark reuses the shared shuffle instead of recomputing it, which a
    separately planned scalar subquery would not.
    """
    return (df.withColumn(_KEY, F.lit(0))
            .join(F.broadcast(one_row.withColumn(_KEY, F.lit(0))), _KEY)
            .drop(_KEY))


def distinct_names(df: DataFrame, column: str) -> list[str]:
    """The distinct values of ``column``, sorted, for use as column names of a wide table."""
    return [row[0] for row in df.select(column).distinct().orderBy(column).collect()]


# Largest lookup side, in rows, that joins are allowed to broadcast. The
# lookups here (run ranges, the ticker universe) carry a few small columns,
# so this stays well under executor memory.
BROADCAST_MAX_ROWS = 2_000_000
SALT_BUCKETS = 64
_SALT = "__salt"


def lookup_join(big: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner",
                salt_of: list[str] | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a lookup table without hot-key skew.

    The lookup's rows are counted first (one cheap job on a small table);
    within ``max_rows`` it is broadcast and the large side never moves.
    Beyond that, the large side is spread over ``SALT_BUCKETS`` salts by a
    deterministic hash of ``salt_of`` and every lookup row is repeated once
    per salt, so one hot key (a huge run, the benchmark ticker) is split
    over many tasks instead of landing in one.
    """
    keys = [on] if isinstance(on, str) else list(on)
    extra = [] if how in ("left_semi", "left_anti") else [c for c in lookup.columns if c not in keys]
    if lookup.count() <= max_rows:
        joined = big.join(F.broadcast(lookup), keys, how)
    else:
        salt_cols = salt_of or big.columns
        salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(SALT_BUCKETS)).cast("int"))
        salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        joined = salted_big.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)
    # keep the large side's column order, lookup columns after it
    return joined.select(*big.columns, *extra)


# Most rows a global ordering may number inside one task; beyond it the
# numbering runs over range partitions.
SINGLE_TASK_ROWS = 1_000_000
_ROW_ID = "__row_id"
_PART = "__part"
_OFFSET = "__offset"
# monotonically_increasing_id keeps the partition index above bit 33
_PART_SHIFT = 33


def ordered_row_number(df: DataFrame, order: list[Column], name: str,
                       rows_bound: int | None = None,
                       single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Append ``name``: the 1-based position of each row in the global ``order``.

    ``order`` must identify rows uniquely (end it with a key column) so the
    positions are deterministic. ``rows_bound`` is a proven upper bound on
    the row count (counted when omitted). Within ``single_task_rows`` one
    ordered window numbers the rows in a single task. Beyond it the rows are
    range-partitioned and sorted by ``order``; each row's place inside its
    range is fixed by a reliable checkpoint (so a lost executor cannot
    reshuffle it), and a per-range offset table, one row per range and
    broadcast, turns it into the global position.
    """
    bound = df.count() if rows_bound is None else rows_bound
    if bound <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    ensure_checkpoint_dir(df.sparkSession)
    marked = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(_ROW_ID, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_ROW_ID), _PART_SHIFT))
              .checkpoint(eager=True))
    sizes = marked.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    # one row per range partition: the window is bounded by the partition count
    offsets = sizes.select(_PART, (F.sum("n").over(Window.orderBy(_PART)) - F.col("n")).alias(_OFFSET))
    local = F.col(_ROW_ID) - F.shiftleft(F.col(_PART), _PART_SHIFT)
    return marked.join(F.broadcast(offsets), _PART).select(
        *df.columns, (F.col(_OFFSET) + local + 1).cast("long").alias(name))


def number_in_group(df: DataFrame, group: str, order: list[Column], name: str, rows_bound: int | None = None,
                    single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Append ``name``: the 1-based position of each row in its group; ``order`` must be unique within a group.

    Groups that fit in one task are numbered by a window. With more rows, all
    rows are numbered over ranges that cut through groups, and each group's
    first number is subtracted.
    """
    if (df.count() if rows_bound is None else rows_bound) <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long"))
    numbered = ordered_row_number(df, [F.col(group), *order], name, single_task_rows=0)
    starts = numbered.groupBy(group).agg((F.min(name) - 1).alias(_OFFSET))
    return lookup_join(numbered, starts, group, salt_of=[name]).withColumn(name, F.col(name) - F.col(_OFFSET)).select(*df.columns, name)


def rank_in_group(df: DataFrame, group: str, value: str, tie_break: str, name: str, rows_bound: int | None = None,
                  single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Append ``name``: the rank of ``value`` in its group, greatest first and nulls last; equal values share a rank."""
    order = F.col(value).desc_nulls_last()
    if (df.count() if rows_bound is None else rows_bound) <= single_task_rows:
        return df.withColumn(name, F.rank().over(Window.partitionBy(group).orderBy(order)).cast("long"))
    numbered = number_in_group(df, group, [order, F.col(tie_break)], _ROW_ID, single_task_rows=0).withColumn(
        _PART, F.coalesce(F.col(value).cast("string"), F.lit("")))  # joins by value must match nulls
    firsts = numbered.groupBy(group, _PART).agg(F.min(_ROW_ID).alias(name))
    return lookup_join(numbered, firsts, [group, _PART], salt_of=[tie_break]).select(*df.columns, name)
