"""Dense surrogate ids in key order, computed in parallel.

``number_rows`` gives rows the ids ``start, start+1, ...`` in a total order of
their keys without funnelling them through one task:

1. range-partition and sort by the key (``orderBy``), and write the result with
   each row's partition and position in it, so that both are fixed even if a
   stage is recomputed after an executor loss;
2. count the rows of each of these partitions (a table with one row per
   partition) and turn the counts into offsets with a prefix sum;
3. broadcast the offsets (their size is the partition count, not the data size)
   and add each row's position within its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifeed.session import written

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: list[str], id_col: str, start: int | F.Column = 1) -> DataFrame:
    """Add ``id_col`` numbering rows densely from ``start`` in ascending ``order``.

    ``order`` must be unique per row. ``start`` may be a literal or a Column
    constant (for example a stored maximum plus one).
    """
    tagged = written(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "in-order")
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first = start if isinstance(start, F.Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (first + F.col("_offset") + F.col("_pos")).cast("long")
    )
    return numbered.drop("_mid", "_part", "_pos", "_offset")
