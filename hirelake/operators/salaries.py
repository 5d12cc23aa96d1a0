"""Estimated pay for jobs that name none, learned from those that do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import plain_text
from hirelake.sources.catalog import catalog

# From the widest group of jobs to the narrowest; each corrects the one before as far as it has jobs to show for it.
LEVELS = [["currency"], ["title"], ["currency", "title"]]
STEPS = 200  # of pay, for each time that it grows e-fold


def estimate(jobs: DataFrame, prior: float = 5.0) -> DataFrame:
    """job_id, estimate and held_out for every job without pay and about a fifth of the others.

    A group's median counts like ``prior`` jobs of the group around it.  Medians are taken over pay
    rounded to steps of half a percent, so they merge in little memory, however large a group, and
    come out the same in every run."""
    rows = jobs.select(
        F.col("id").alias("job_id"), F.col("salary_min").cast("double").alias("pay"), plain_text(F.col("title")).alias("title"),
        F.col("salary_currency").alias("currency"), (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("chosen"))
    learned = rows.filter("pay is not null and not chosen").withColumn("step", F.round(F.asinh("pay") * STEPS))
    median = F.sinh(F.percentile("step", F.lit(0.5)) / STEPS)
    whole = learned.agg(median.alias("median"), F.min("pay").alias("least"), F.max("pay").alias("most")).first()
    asked = rows.filter("pay is null or chosen")
    if whole.median is None:
        asked, whole = asked.limit(0), {"median": 0.0, "least": 0.0, "most": 0.0}
    guess = F.lit(whole["median"])
    for level, keys in enumerate(LEVELS):
        groups = learned.groupBy(*[F.col(k).alias(f"_{level}_{k}") for k in keys]).agg(
            F.count(F.lit(1)).alias(f"_n{level}"), median.alias(f"_m{level}"))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{level}_{k}"))
        asked = asked.join(groups, same, "left")
        n = F.coalesce(f"_n{level}", F.lit(0))
        guess = (n * F.coalesce(f"_m{level}", F.lit(0.0)) + prior * guess) / (n + prior)
    bounded = F.least(F.greatest(guess, F.lit(whole["least"])), F.lit(whole["most"]))
    return asked.select("job_id", bounded.alias("estimate"), F.col("pay").isNotNull().alias("held_out"))


def estimate_salaries(spark: SparkSession, source) -> DataFrame:
    """Estimate the least pay of jobs that name none, and of held-out jobs to judge the estimates by."""
    return estimate(catalog(spark, source).table("jobs"))
