"""Running totals and row numbers that survive hot groups.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task, and an unpartitioned window sends the whole table there.
Both helpers here use the two-pass parallel scan instead:

1. cut the rows into ordered chunks, so a hot group is spread over several
   tasks;
2. take the running value inside each ``(chunk, group)``;
3. total each ``(chunk, group)`` (a small table: at most chunks x groups
   rows) and turn those totals into offsets with a window per group;
4. add each row's offset.

Chunks must be the same in steps 2 and 3 and after any recomputation.
When the caller names a numeric column that leads the order
(``chunk_by``), chunks are equal-width ranges of it between its minimum and
maximum: a pure function of the row, so nothing has to be stored.
Otherwise rows are range-partitioned on ``(group, order)`` and the
assignment is checkpointed once, because range boundaries come from a
sample that could differ between two evaluations.

The order columns must make the order total within a group, so the result
is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import checkpoint_root


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _chunk_count(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _equal_width_chunks(df: DataFrame, key: Column, ascending: bool, n: int,
                        bounds: tuple[int, int] | None = None) -> DataFrame | None:
    """Add ``_chunk`` from equal-width ranges of ``key``; None when ``df`` is empty.

    ``bounds`` (lowest, highest key) may be given to save the scan that finds them;
    keys outside them still get valid, ordered chunk ids.
    """
    if bounds is None:
        row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if row["lo"] is None:
            return None
        bounds = (int(row["lo"]), int(row["hi"]))
    lo, hi = int(bounds[0]), int(bounds[1])
    width = max(1, -(-(hi - lo + 1) // n))
    offset = (key - F.lit(lo)) if ascending else (F.lit(hi) - key)
    chunk = F.floor(offset / F.lit(width)).cast("int")
    return df.withColumn("_chunk", F.least(F.greatest(chunk, F.lit(0)), F.lit(n - 1)))


def _chunked(df: DataFrame, group_cols: list, order_cols: Sequence, n: int,
             chunk_by: tuple | None) -> DataFrame | None:
    if chunk_by is not None:
        bounds = tuple(chunk_by[2:4]) if len(chunk_by) == 4 else None
        return _equal_width_chunks(df, chunk_by[0], chunk_by[1], n, bounds)
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(n, *_cols(group_cols), *_cols(order_cols))
            .withColumn("_chunk", F.spark_partition_id())
            .checkpoint())


_COMBINE = {"sum": F.sum, "max": F.max}


def running_aggregates(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                       specs: dict[str, tuple], chunks: int | None = None,
                       chunk_by: tuple | None = None) -> DataFrame:
    """Add running aggregates per group, in order, with the parallel scan.

    ``chunks=1`` evaluates plain windows instead; callers use it only when
    they have counted the input and it is small enough for one task per
    group.

    ``specs`` maps an output column to ``(expression, how, inclusive)``:
    ``how`` is ``"sum"`` or ``"max"`` (any orderable type, structs
    included) and ``inclusive`` says whether the current row counts.  NULL
    inputs are skipped; a running max over no rows is NULL, a sum is 0.
    """
    group_cols = list(group_cols)
    n = _chunk_count(df, chunks)
    if n == 1:
        return _single_pass(df, group_cols, order_cols, specs)
    inputs = {f"_in{i}": spec[0] for i, spec in enumerate(specs.values())}
    valued = df.withColumns(inputs)
    chunked = _chunked(valued, group_cols, order_cols, n, chunk_by)
    if chunked is None:
        return df.withColumns({out: F.lit(None) for out in specs})
    ordered = Window.partitionBy("_chunk", *group_cols).orderBy(*_cols(order_cols))
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumns({
        f"_loc{i}": _COMBINE[how](F.col(f"_in{i}")).over(upto if inclusive else before)
        for i, (_, how, inclusive) in enumerate(specs.values())})
    totals = chunked.groupBy("_chunk", *group_cols).agg(*[
        _COMBINE[how](F.col(f"_in{i}")).alias(f"_tot{i}")
        for i, (_, how, _) in enumerate(specs.values())])
    earlier = (Window.partitionBy(*group_cols).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    offsets = totals.select(
        F.col("_chunk").alias("_ochunk"),
        *[F.col(c).alias(a) for c, a in renamed.items()],
        *[_COMBINE[how](F.col(f"_tot{i}")).over(earlier).alias(f"_off{i}")
          for i, (_, how, _) in enumerate(specs.values())])
    cond = [F.col("_chunk") == F.col("_ochunk")] + [
        F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    joined = local.join(offsets, cond, "inner").drop("_ochunk", *renamed.values())
    outputs = {}
    for i, (out, (_, how, _)) in enumerate(specs.items()):
        loc, off = F.col(f"_loc{i}"), F.col(f"_off{i}")
        if how == "sum":
            outputs[out] = F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
        else:
            outputs[out] = F.when(loc.isNull(), off).when(off.isNull(), loc).otherwise(
                F.greatest(loc, off))
    helper = [c for c in joined.columns if c.startswith(("_in", "_loc", "_off"))] + ["_chunk"]
    return joined.withColumns(outputs).drop(*helper)


def _single_pass(df: DataFrame, group_cols: list, order_cols: Sequence, specs: dict) -> DataFrame:
    """The same aggregates as plain windows; for inputs known to be small."""
    ordered = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    outputs = {}
    for out, (expr, how, inclusive) in specs.items():
        agg = _COMBINE[how](expr).over(upto if inclusive else before)
        outputs[out] = F.coalesce(agg, F.lit(0)) if how == "sum" else agg
    return df.withColumns(outputs)


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                  value: Column | str, out: str, chunks: int | None = None,
                  chunk_by: tuple | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per group, in order, this row included.

    ``chunk_by = (column, ascending)`` or ``(column, ascending, lowest,
    highest)`` names an integral column (or expression) by which
    ``order_cols`` sort first, in that direction, and optionally its range.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    return running_aggregates(df, group_cols, order_cols, {out: (value_col, "sum", True)},
                              chunks, chunk_by)


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                out: str = "rank", chunks: int | None = None,
                chunk_by: tuple | None = None) -> DataFrame:
    """Add ``out``: the 1-based row number per group in the given order."""
    ranked = running_total(df, group_cols, order_cols, F.lit(1).cast("bigint"), out, chunks,
                           chunk_by)
    return ranked.withColumn(out, F.col(out).cast("int"))


def number_rows(df: DataFrame, order_cols: Sequence, out: str, start: int = 1,
                chunks: int | None = None,
                chunk_by: tuple | None = None) -> DataFrame:
    """Add ``out``: consecutive numbers ``start, start + 1, ...`` over the whole table in order."""
    numbered = running_total(df, [], order_cols, F.lit(1).cast("bigint"), out, chunks, chunk_by)
    return numbered.withColumn(out, (F.col(out) + F.lit(int(start) - 1)).cast("bigint"))
