"""One complete numeric row per survey respondent, for models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import as_double
from sparkprep.functions.quantiles import column_quantiles
from sparkprep.operators.checks import plain_spelling
from sparkprep.session import ensure_checkpoint_dir

ANSWERS = ["age", "income", "spend_month", "satisfaction", "credit_score", "is_member"]
FEATURES = [*ANSWERS, "comment_words", "median_rent", "urban"]


def latest_answers(respondents: DataFrame) -> DataFrame:
    """The distinct rows with the latest ``surveyed_at`` of each respondent."""
    latest = respondents.groupBy(F.col("resp_id").alias("__id")).agg(F.max("surveyed_at").alias("__last"))
    match = F.col("resp_id").eqNullSafe(F.col("__id")) & F.col("surveyed_at").eqNullSafe(F.col("__last"))
    return respondents.join(latest, match, "left_semi").distinct()


def model_table(respondents: DataFrame, accounts: DataFrame, regions: DataFrame) -> DataFrame:
    """Means over each respondent's latest answers, what their region is like, and their accounts.

    ``n_accounts`` and ``balance_total`` count each account once and are 0 without
    any; every other feature without a value takes the median of the respondents that
    have one, and stays null if none has.
    """
    region = regions.groupBy(plain_spelling(F.col("region_code")).alias("__region")).agg(
        F.avg(as_double(regions, "median_rent")).alias("median_rent"), F.avg(F.col("urban").cast("double")).alias("urban"))
    answers = latest_answers(respondents)
    answers = answers.select("resp_id", plain_spelling(F.col("region_code")).alias("__region"),
                             *[as_double(answers, c).alias(c) for c in ANSWERS],
                             F.coalesce(F.regexp_count("comment", F.lit("[A-Za-z]+")), F.lit(0)).alias("comment_words"))
    people = answers.join(region, "__region", "left").groupBy("resp_id").agg(*[F.avg(c).alias(c) for c in FEATURES])
    held = (accounts.where(F.col("account_id").isNotNull()).groupBy(F.col("resp_id").alias("__id"), "account_id")
            .agg(F.max(as_double(accounts, "balance")).alias("balance"))
            .groupBy("__id").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("balance").alias("balance_total")))
    people = people.join(held, F.col("resp_id") == F.col("__id"), "left").select(
        "resp_id", *FEATURES, F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
        F.coalesce("balance_total", F.lit(0.0)).alias("balance_total"))
    ensure_checkpoint_dir(people.sparkSession)
    people = people.checkpoint()  # read again by every pass over the medians
    medians = column_quantiles(people, {c: F.col(c) for c in FEATURES}, [0.5])
    return people.withColumns({c: F.coalesce(F.col(c), F.lit(q[0])) for c, q in medians.items() if q})
