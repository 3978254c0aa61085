"""Joins of a large table against a side that is usually small.

The upload feed is small next to the stored capture table, so looking feed ids up among stored
ids is best done by broadcasting the feed's keys and streaming the stored ids past them, which
never shuffles the large table. The key set is stored once and counted first; only when it is
within ``max_broadcast_rows`` is it broadcast, otherwise the join falls back to a shuffle.
:func:`join_checked` does the same for any small side (a dimension table, a set of broken
references), so a large fact table is only shuffled when the other side really is large.

When it must shuffle, one key of the large side may carry a large share of all rows (a
stationary device, a coordinate read over and over). :func:`hot_keys` finds such keys with one
partially aggregated pass and :func:`salted_join` spreads each one's rows over several tasks,
copying the matching rows of the other side once per piece, so no task receives a whole hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# A key of the shuffled side with more rows than this is split into pieces of at most this many
# rows (about 100 MB of capture rows), each joined in its own task.
DEFAULT_PIECE_ROWS = 1_000_000
# Hot keys are broadcast in tables of about this many. A key is hot from a million rows on, so even
# a trillion rows need no more than ten such tables.
HOT_KEYS_PER_BROADCAST = 100_000
# Rows whose key has a null part never match; they are spread over this many salts instead of
# all hashing to one shuffle partition.
NULL_KEY_PIECES = 1024
_PIECES = "__pieces"
_SALT = "__salt"


def checked_key_set(keys: DataFrame, column: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
                    ) -> tuple[DataFrame, bool, tuple | None]:
    """Distinct non-null values of ``column`` as ``__key``, stored once; whether to broadcast
    them; and their ``(min, max)`` (None when there are none), all from one pass."""
    distinct = keys.select(F.col(column).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    stored = distinct.checkpoint(eager=True)
    stats = stored.agg(F.count(F.lit(1)).alias("n"), F.min("__key").alias("lo"), F.max("__key").alias("hi")).first()
    bounds = None if stats["n"] == 0 else (stats["lo"], stats["hi"])
    return stored, stats["n"] <= max_broadcast_rows, bounds


def rows_with_key_in(big: DataFrame, big_column: str, keys: DataFrame, key_column: str,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``big_column`` occurs in ``keys[key_column]`` (a semi join).

    The scan of ``big`` is first bounded to the keys' value range; the range reaches the
    Parquet reader, whose statistics skip row groups outside it when ``big`` is clustered by
    the key (as ascending capture ids are).
    """
    key_set, small, bounds = checked_key_set(keys, key_column, max_broadcast_rows)
    if bounds is None:
        return big.where(F.lit(False))
    right = F.broadcast(key_set) if small else key_set
    bounded = big.where(F.col(big_column).between(F.lit(bounds[0]), F.lit(bounds[1])))
    return bounded.join(right, bounded[big_column] == right["__key"], "left_semi")


def join_checked(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Join ``big`` with ``small`` on the shared columns ``on``, broadcasting ``small`` only
    after storing and counting it; beyond ``max_broadcast_rows`` it is a shuffle join with the
    hot keys of ``big`` split by :func:`salted_join`."""
    stored = small.checkpoint(eager=True)
    if stored.count() <= max_broadcast_rows:
        return big.join(F.broadcast(stored), on, how)
    return salted_join(big, stored, on, how, hot_keys(big, on, piece_rows))


def _null_part(on: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on])


def hot_keys(big: DataFrame, on: list[str], piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Keys of ``big`` (no null part) with more than ``piece_rows`` rows, as ``on`` plus
    ``__pieces``, the number of pieces of at most ``piece_rows`` rows their rows split into.

    One pass over the key columns; partial aggregation collapses each key per task before the
    shuffle, so a hot key costs one row per task there. The result is stored, and holds at most
    ``rows / piece_rows`` keys.
    """
    if piece_rows < 1:
        raise ValueError("piece_rows must be at least 1")
    counts = (big.where(~_null_part(on)).groupBy(*on).agg(F.count(F.lit(1)).alias("__rows"))
              .where(F.col("__rows") > piece_rows)).checkpoint(eager=True)
    return counts.select(*on, F.ceil(F.col("__rows") / F.lit(piece_rows)).cast("int").alias(_PIECES))


def _with_pieces(df: DataFrame, on: list[str], hot: DataFrame, per_broadcast: int) -> DataFrame:
    """Adds ``__pieces``, null for keys that aren't hot, from one bounded broadcast after another."""
    tables = max(1, -(-hot.count() // per_broadcast))
    names = [f"{_PIECES}{k}" for k in range(tables)]
    for k, name in enumerate(names):
        part = hot.where(F.pmod(F.xxhash64(*on), F.lit(tables)) == k).select(*on, F.col(_PIECES).alias(name))
        df = df.join(F.broadcast(part), on, "left")
    return df.withColumn(_PIECES, F.coalesce(*names)).drop(*names)


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str, hot: DataFrame,
                per_broadcast: int = HOT_KEYS_PER_BROADCAST) -> DataFrame:
    """``big.join(small, on, how)`` for ``how`` in inner, left, left_semi and left_anti, with each
    hot key of ``big`` spread over its pieces.

    ``hot`` is the output of :func:`hot_keys`, broadcast ``per_broadcast`` keys at a time. A row of a hot key takes a
    salt in ``[0, pieces)`` from a hash of the whole row (the same on a retried task); the rows of
    ``small`` with that key are copied once per salt. Other keys keep salt 0. Rows of ``big`` with
    a null key part match nothing and are spread over ``NULL_KEY_PIECES`` salts.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support {how!r}")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    spread = F.when(_null_part(on), F.lit(NULL_KEY_PIECES)).otherwise(F.coalesce(F.col(_PIECES), F.lit(1)))
    left = (_with_pieces(big, on, hot, per_broadcast)
            .withColumn(_SALT, F.pmod(row_hash, spread).cast("int"))
            .drop(_PIECES))
    right = (_with_pieces(small, on, hot, per_broadcast)
             .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PIECES), F.lit(1)) - 1)))
             .drop(_PIECES))
    return left.join(right, [*on, _SALT], how).drop(_SALT)
