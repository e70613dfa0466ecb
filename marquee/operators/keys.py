"""Global orderings without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task, and
a window partitioned by a key sends every row of a hot key to one task.  Here
Spark range-partitions and sorts the rows instead; a hidden tie-breaker makes
the sort total, so even a group of equal rows that holds a large share of the
data is split across range partitions.  Each row is tagged with its range
partition (``__part``) and its position in it (``__pos``), and the tagged rows
are written once as Parquet to the session's shared checkpoint folder: range
bounds come from a sample, so the tags must be fixed before they are used
twice.

On top of that fixed order, all in Spark SQL:

* dense numbering adds each partition's offset, a running sum over one row
  per partition, to the position;
* the previous or next row's values and running maxima come from window functions
  partitioned by ``__part`` (each partition is one bounded range of the
  order), and the values that cross a partition boundary come from a summary
  table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path

# monotonically_increasing_id() keeps the partition index in its upper 31 bits
# and the row position within the partition in its lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1

PART = "__part"
POS = "__pos"

#: Rows that a range partition holds, about, when the number of rows is known.
PART_ROWS = 50_000


def _by_part() -> Window:
    return Window.orderBy(PART)


class GlobalOrder:
    """Rows in a fixed global order, tagged with range partition and position.

    Spark sizes the ranges by their compressed bytes, and copies of wide rows compress to
    almost nothing.  With the number of ``rows`` every range gets about as many of them.
    """

    def __init__(self, df: DataFrame, order: Sequence[Column], rows: int | None = None):
        spark = df.sparkSession
        tie, slot = "__tie", "__slot"
        tied, by = df.withColumn(tie, F.monotonically_increasing_id()), [*order, F.col(tie).asc()]
        ranges = tied.orderBy(*by) if rows is None else (
            tied.repartitionByRange(rows // PART_ROWS + 1, *by).sortWithinPartitions(*by))
        ordered = ranges.withColumn(slot, F.monotonically_increasing_id())
        tagged = ordered.select(
            *[c for c in df.columns],
            F.shiftright(F.col(slot), _POSITION_BITS).alias(PART),
            F.col(slot).bitwiseAND(F.lit(_POSITION_MASK)).alias(POS),
        )
        self.path = scratch_path(spark, "ordered")
        tagged.write.mode("overwrite").parquet(self.path)
        self.rows = spark.read.parquet(self.path)

    def _offsets(self) -> DataFrame:
        sizes = self.rows.groupBy(PART).agg(F.count(F.lit(1)).alias("__rows"))
        # One row per non-empty range partition: bounded by the partition count.
        return sizes.select(PART, F.coalesce(
            F.sum("__rows").over(_by_part().rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__offset"))

    def numbered(self, key: str, start: int = 0, df: DataFrame | None = None) -> DataFrame:
        """Rows with ``key`` = ``start + 1 .. start + N`` in the global order."""
        base = self.rows if df is None else df
        joined = base.join(F.broadcast(self._offsets()), PART)
        return joined.withColumn(
            key, (F.lit(start) + F.col("__offset") + F.col(POS) + F.lit(1)).cast("long")).drop("__offset")

    def with_previous(self, df: DataFrame, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
        """Add the given columns of the row before each row in the global order (NULL for the first).

        ``df`` keeps the ``__part`` and ``__pos`` tags of :attr:`rows`.
        """
        cols = list(cols)
        inside = Window.partitionBy(PART).orderBy(POS)
        lasts = df.groupBy(PART).agg(F.max_by(F.struct(*cols), F.col(POS)).alias("__last"))
        # The last row of the previous non-empty partition, for each partition's first row.
        boundary = lasts.select(PART, F.lag("__last").over(_by_part()).alias("__carry"))
        joined = df.join(F.broadcast(boundary), PART)
        for c in cols:
            joined = joined.withColumn(
                f"{prefix}{c}",
                F.when(F.col(POS) == 0, F.col("__carry").getField(c)).otherwise(F.lag(c).over(inside)))
        return joined.drop("__carry")

    def with_next(self, df: DataFrame, cols: Sequence[str], prefix: str = "next_") -> DataFrame:
        """Add the given columns of the row after each row in the global order (NULL for the last).

        ``df`` keeps the ``__part`` and ``__pos`` tags of :attr:`rows`.
        """
        cols = list(cols)
        inside = Window.partitionBy(PART).orderBy(POS)
        ends = df.groupBy(PART).agg(F.min_by(F.struct(*cols), F.col(POS)).alias("__first"),
                                    F.max(POS).alias("__last_pos"))
        # The first row of the next non-empty partition, for each partition's last row.
        boundary = ends.select(PART, "__last_pos", F.lead("__first").over(_by_part()).alias("__carry"))
        joined = df.join(F.broadcast(boundary), PART)
        for c in cols:
            joined = joined.withColumn(
                f"{prefix}{c}",
                F.when(F.col(POS) == F.col("__last_pos"), F.col("__carry").getField(c))
                .otherwise(F.lead(c).over(inside)))
        return joined.drop("__carry", "__last_pos")

    def with_running_max(self, df: DataFrame, group: str | None, value: str, out: str,
                         inclusive: bool = True) -> DataFrame:
        """Add the running maximum of ``value`` within ``group`` along the global order.

        The order must sort by ``group`` first (``group=None`` means one running
        maximum over everything).  With ``inclusive=False`` a row sees only the
        rows before it, and the first row of a group gets NULL.
        """
        return self.with_running(df, group, {out: value}, F.max, F.greatest, inclusive)

    def with_running(self, df: DataFrame, group: str | None, values: Mapping[str, str],
                     total: Callable[[Column], Column], merge: Callable[[Column, Column], Column],
                     inclusive: bool = True) -> DataFrame:
        """Add running totals of several columns within ``group`` along the global order.

        ``values`` maps each new column to the column it totals, ``total`` is the
        aggregate, and ``merge`` joins a total with the one carried over from earlier range
        partitions; either may be NULL.  ``group`` holds no NULLs, and the order sorts by it first.
        """
        key = group or "__all"
        data = df if group else df.withColumn(key, F.lit(0))
        frame_end = Window.currentRow if inclusive else -1
        inside = Window.partitionBy(PART, key).orderBy(POS).rowsBetween(Window.unboundedPreceding, frame_end)
        ends = data.groupBy(PART).agg(F.min_by(F.col(key), F.col(POS)).alias("__first"),
                                      F.max_by(F.col(key), F.col(POS)).alias("__last"))
        tails = (data.join(F.broadcast(ends.select(PART, F.col("__last").alias(key))), [PART, key])
                 .groupBy(PART).agg(*[total(F.col(v)).alias(f"__tail_{out}") for out, v in values.items()]))
        summary = ends.join(tails, PART, "left")
        # Rows are sorted by group, so the partitions that end in one group follow
        # each other, and the group goes on in a partition only if the one before ends in it.
        run = Window.partitionBy("__last").orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        runs = summary.withColumns({f"__run_{out}": total(F.col(f"__tail_{out}")).over(run) for out in values})
        goes_on = F.lag("__last").over(_by_part()) == F.col("__first")
        carries = runs.select(PART, "__first", *[
            F.when(goes_on, F.lag(f"__run_{out}").over(_by_part())).alias(f"__carry_{out}") for out in values])
        joined = data.join(F.broadcast(carries), PART, "left")
        result = joined.withColumns({
            out: merge(total(F.col(v)).over(inside), F.when(F.col(key) == F.col("__first"), F.col(f"__carry_{out}")))
            for out, v in values.items()}).drop("__first", *[f"__carry_{out}" for out in values])
        return result if group else result.drop(key)


def dense_keys(df: DataFrame, order: list[Column], key: str = "surrogateKEY", start: int = 0,
               rows: int | None = None) -> DataFrame:
    """Number the rows ``start+1 .. start+N`` without gaps in the given order.

    Rows equal under ``order`` take consecutive numbers in an unspecified order.
    Wide rows should come with their number, ``rows``, which bounds what a task sorts.
    """
    return GlobalOrder(df, order, rows).numbered(key, start).drop(PART, POS)


def max_key(df: DataFrame, key: str = "surrogateKEY") -> int:
    """Highest existing key, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
