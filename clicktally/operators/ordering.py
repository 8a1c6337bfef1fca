"""The previous row within an ordered group, without sorting a whole group in one task.

A topic partition or a consumer group's commit log can hold billions of rows;
a plain ``lag`` window would sort each of them in a single task.  Rows are
first cut into buckets of the ordering key (an offset range, a time span).  A
window runs per bucket, whose size is bounded by the bucket width, and the
first row of each bucket takes the last row of the nearest earlier non-empty
bucket, found from a small table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                  carry_cols: Sequence[str], bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><c>`` for each carried column: its value in the row just before.

    Rows are ordered by ``order_cols`` within ``partition_cols``; ``bucket``
    must be non-decreasing in that order (for example ``offset div 1000000``).
    The first row of a partition gets NULLs.
    """
    partition_cols = list(partition_cols)
    order_cols = list(order_cols)
    carried = list(dict.fromkeys([*order_cols, *carry_cols]))

    in_bucket = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    staged = df.withColumn("_bucket", bucket).select(
        "*",
        F.lag(F.lit(True)).over(in_bucket).alias("_has_previous"),
        F.lead(F.lit(True)).over(in_bucket).isNull().alias("_is_last"),
        *[F.lag(c).over(in_bucket).alias(f"_own_{c}") for c in carried],
    )
    by_bucket = Window.partitionBy(*partition_cols).orderBy("_bucket")
    carry_in = staged.where("_is_last").select(
        *partition_cols, "_bucket", *[F.lag(c).over(by_bucket).alias(f"_earlier_{c}") for c in carried]
    )
    joined = staged.join(carry_in, [*partition_cols, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_has_previous"), F.col(f"_own_{c}")).otherwise(F.col(f"_earlier_{c}")).alias(prefix + c)
          for c in carried],
    )
