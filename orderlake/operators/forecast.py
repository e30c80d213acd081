"""Expected daily units of each product, from its recent sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_if(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("double")


def expected_daily_units(products: DataFrame, lines: DataFrame, recent: Column, days: int) -> DataFrame:
    """``product_id`` and ``units``, the units expected on a coming day.

    ``recent`` marks the lines of the last ``days`` days; ``lines`` may hold any
    earlier ones too.  A week's sales of one product are mostly chance, so each
    product is drawn towards the mean of those that sold about as much before.
    How far depends on how much products of that group really differ, beyond
    the spread that chance orders alone give.
    """
    quantity = F.col("quantity").cast("double")
    sold = lines.groupBy("product_id").agg(
        _sum_if(recent, quantity).alias("sold"), _sum_if(recent, quantity * quantity).alias("squares"), _sum_if(~recent, quantity).alias("before"))
    known = products.select("product_id").join(sold, "product_id", "left").na.fill(0.0, ["sold", "squares", "before"])
    known = known.withColumn("size_class", F.floor(F.log2(F.greatest("before", F.lit(0.0)) + 1)))
    # Orders arrive at random, so the variance by chance is the mean sum of squared quantities.
    groups = known.groupBy("size_class").agg(
        F.avg("sold").alias("mean"), F.coalesce(F.var_samp("sold"), F.lit(0.0)).alias("variance"), F.avg("squares").alias("chance"),
        F.count(F.lit(1)).alias("members"))
    real = F.coalesce(F.try_divide(F.col("variance") - F.col("chance"), F.col("variance")), F.lit(0.0))
    own = F.when(F.col("members") == 1, 1.0).otherwise(F.greatest(real, F.lit(0.0)))
    level = F.col("mean") + F.col("own") * (F.col("sold") - F.col("mean"))
    return (known.join(groups.withColumn("own", own), "size_class")
            .select("product_id", F.greatest(level / days, F.lit(0.0)).alias("units")))
