"""Ordered numbering within a key, without putting a whole key in one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends
every row of a key to one task.  Web data always has such keys (a crawler
cookie can hold a large share of all rows), so the running sums here are
computed in chunks:

1. Every row belongs to the chunk ``floor(x / chunk_span)`` of its leading
   order value ``x``: one minute of a timestamp, unless told otherwise.
   That needs no statistics, so every key takes the same path, a wild clock
   only adds a chunk, and a recomputation after a lost executor assigns the
   same chunks.
2. A window over (key, chunk) computes the running sum inside a chunk.
3. The chunks' totals are summed over the preceding chunks of their key and
   joined back as an offset.  These rows are narrow, and a key has at most
   one for each ``chunk_span`` in which it occurs, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Width of a chunk in units of the leading order column (microseconds for a timestamp).
DEFAULT_CHUNK_SPAN = 60_000_000

_CHUNK = "_chunk"
_LOCAL = "_local_sum"
_OFFSET = "_chunk_offset"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name))
    return F.col(name).cast("long")


_KEY = "_seq_key"


def assign_chunks(df: DataFrame, keys: Sequence[str], bucket_on: str, descending: bool = False,
                  chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Add ``_seq_key`` (the key as one struct, NULL fields included) and ``_chunk``.

    Chunks follow the order of ``bucket_on``; rows without a value form a chunk of their own.
    """
    chunk = F.floor(_numeric(df, bucket_on) / F.lit(chunk_span)).cast("long")
    before_all = F.lit(-(2 ** 63 - 1))
    ordered = F.coalesce(-chunk, -before_all) if descending else F.coalesce(chunk, before_all)
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(_CHUNK, ordered)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: Column | str | dict, out: str | None, bucket_on: str | None = None,
                descending: bool = False, chunk_span: int = DEFAULT_CHUNK_SPAN,
                next_of: str | None = None, next_out: str | None = None,
                first_of: Column | None = None, first_out: str | None = None,
                later: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``value`` within ``keys`` in ``order`` (inclusive).

    ``order`` must be a total order within a key for the result to be
    deterministic; ``bucket_on`` names its leading column (numeric or
    timestamp; ``descending`` when the order runs high to low).  NULL keys
    form one group, as in a window.  ``value`` may be a mapping of output
    name to column to compute several running sums in the same pass
    (``out`` is then ignored); whole numbers sum to a long, others to a double.  With ``next_of``, also add
    ``next_out`` = that column on the following row of the key (NULL for
    the last row), found inside the chunk or, at a chunk's end, from the
    first row of the key's next chunk.  With ``first_of``, also add
    ``first_out`` = the first value of that expression that is not NULL, up to
    and including each row; chunks hand it on as they do their sums.  ``later``
    maps output names to expressions: each gives the least value that is not
    NULL on the rows after each row, which is the next one if values rise with
    ``order``.  ``order`` must consist of column names then.
    """
    bucket_on = bucket_on or (order[0] if isinstance(order[0], str) else None)
    if bucket_on is None:
        raise ValueError("bucket_on is required when the leading order item is an expression")
    sums = dict(value) if isinstance(value, dict) else {out: value}
    staged = df
    for i, (name, col) in enumerate(sums.items()):
        staged = staged.withColumn(f"_value{i}", F.col(col) if isinstance(col, str) else col)
    chunked = assign_chunks(staged, keys, bucket_on, descending, chunk_span)
    in_chunk = Window.partitionBy(_KEY, _CHUNK).orderBy(*_cols(order))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked
    for i in range(len(sums)):
        local = local.withColumn(f"{_LOCAL}{i}", F.sum(f"_value{i}").over(upto))
    aggs = [F.sum(f"_value{i}").alias(f"_chunk_total{i}") for i in range(len(sums))]
    if next_of:
        local = (local.withColumn("_next_in_chunk", F.lead(F.struct(F.col(next_of).alias("v"))).over(in_chunk))
                 .withColumn("_chunk_first", F.first(F.col(next_of)).over(
                     in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
        aggs.append(F.first("_chunk_first").alias("_chunk_first"))
    if first_of is not None:
        whole = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        local = (local.withColumn("_candidate", first_of)
                 .withColumn("_first_so_far", F.first("_candidate", ignorenulls=True).over(upto))
                 .withColumn("_first_of_chunk", F.first("_candidate", ignorenulls=True).over(whole)).drop("_candidate"))
        aggs.append(F.first("_first_of_chunk").alias("_first_of_chunk"))
    later = dict(later or {})
    if later:
        # Read from the end, a frame up to the current row covers the rows after it.
        backwards = Window.partitionBy(_KEY, _CHUNK).orderBy(*[F.col(c).desc() for c in order])
        for i, value_of in enumerate(later.values()):
            local = local.withColumn(f"_rising{i}", value_of)
            aggs.append(F.min(f"_rising{i}").alias(f"_least_of_chunk{i}"))
        for i in range(len(later)):
            local = local.withColumn(f"_later_in_chunk{i}", F.min(f"_rising{i}").over(
                backwards.rowsBetween(Window.unboundedPreceding, -1)))
    # Grouping on the window's own partition keys: no further shuffle of the rows.
    totals = local.groupBy(_KEY, _CHUNK).agg(*aggs)
    over_chunks = Window.partitionBy(_KEY).orderBy(_CHUNK)
    preceding = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(_KEY), F.col(_CHUNK)] + [
        F.coalesce(F.sum(f"_chunk_total{i}").over(preceding), F.lit(0)).alias(f"{_OFFSET}{i}")
        for i in range(len(sums))]
    if next_of:
        carried.append(F.lead("_chunk_first").over(over_chunks).alias("_next_chunk_first"))
    if first_of is not None:
        carried.append(F.first("_first_of_chunk", ignorenulls=True).over(preceding).alias("_first_before"))
    following = Window.partitionBy(_KEY).orderBy(F.col(_CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried += [F.min(f"_least_of_chunk{i}").over(following).alias(f"_later_chunk{i}") for i in range(len(later))]
    offsets = totals.select(*carried)
    joined = local.join(offsets, [_KEY, _CHUNK], "inner")
    result = joined
    for i, name in enumerate(sums):
        result = result.withColumn(name, F.col(f"{_LOCAL}{i}") + F.col(f"{_OFFSET}{i}"))
    if next_of:
        result = result.withColumn(next_out, F.when(F.col("_next_in_chunk").isNotNull(),
                                                    F.col("_next_in_chunk.v"))
                                   .otherwise(F.col("_next_chunk_first")))
        result = result.drop("_next_in_chunk", "_chunk_first", "_next_chunk_first")
    if first_of is not None:
        result = (result.withColumn(first_out, F.coalesce("_first_before", "_first_so_far"))
                  .drop("_first_before", "_first_so_far", "_first_of_chunk"))
    for i, name in enumerate(later):
        result = (result.withColumn(name, F.coalesce(f"_later_in_chunk{i}", f"_later_chunk{i}"))
                  .drop(f"_rising{i}", f"_later_in_chunk{i}", f"_later_chunk{i}"))
    internal = [c for i in range(len(sums)) for c in (f"{_LOCAL}{i}", f"{_OFFSET}{i}", f"_value{i}")]
    return result.drop(_CHUNK, _KEY, *internal)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                out: str = "seq", chunk_span: int = DEFAULT_CHUNK_SPAN,
                next_of: str | None = None, next_out: str | None = None) -> DataFrame:
    """1-based row number within ``keys`` by ``order`` (a total order), optionally with the next value."""
    return running_sum(df, keys, order, F.lit(1), out, chunk_span=chunk_span,
                       next_of=next_of, next_out=next_out)
