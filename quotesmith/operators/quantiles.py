"""Exact order statistics that never gather a whole group into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_of_integers(df: DataFrame, keys, value: str, name: str = "median") -> DataFrame:
    """Exact median per group of an integer column (the mean of the two middle values for even counts).

    The values are first counted per (group, value), which map-side combining
    shrinks to the number of distinct values; a running total over those
    counts then locates the middle ranks.  Memory and task size depend on the
    number of distinct values in a group, not on its number of rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    freq = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(*keys).orderBy(value)
    freq = freq.withColumn("_cum", F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    freq = freq.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    lower_rank = F.floor((F.col("_n") + 1) / 2)
    upper_rank = F.floor(F.col("_n") / 2) + 1
    lo = F.min(F.when(F.col("_cum") >= lower_rank, F.col(value)))
    hi = F.min(F.when(F.col("_cum") >= upper_rank, F.col(value)))
    return freq.groupBy(*keys).agg(((lo + hi) / F.lit(2.0)).alias(name))


def exact_median(df: DataFrame, keys, value: str, name: str = "median") -> DataFrame:
    """Exact median per group of any orderable numeric column, without gathering a group in one task.

    Each value belongs to a slice, a fixed rising function of the value itself
    (4,096 slices for each doubling), so a large group is spread over tasks.  Within a
    slice a row's rank is a ``row_number`` per (slice, group); the rows of a
    group in earlier slices come from a small table of counts per (group,
    slice).  Only the rows at the middle ranks survive, and their mean is the
    median (one value for odd counts, the mean of the two middle values for
    even counts).  Null values are ignored; groups without values are absent.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    size = F.floor((F.log2(F.abs(F.col("_v").cast("double"))) + 1100) * 4096)
    sliced = vals.withColumn("_slice", F.when(F.col("_v") == 0, F.lit(0)).otherwise(F.signum("_v").cast("long") * size))
    ranked = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy("_v")))
    counts = ranked.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_c"))
    before = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        *keys, "_slice", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_c").over(Window.partitionBy(*keys)).alias("_n")
    )
    placed = ranked.join(counts, [*keys, "_slice"])
    rank = F.col("_before") + F.col("_local")
    middle = (rank == F.floor((F.col("_n") + 1) / 2)) | (rank == F.floor(F.col("_n") / 2) + 1)
    return placed.where(middle).groupBy(*keys).agg(F.avg("_v").alias(name))
