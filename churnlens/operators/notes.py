"""Words of support notes that go with churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.cleaning import missing_tokens, normalize_flag
from churnlens.sources.staging import stage

#: A word: letters with their combining marks.
WORD = r"[\p{L}\p{M}]+"


def note_churn_terms(raw: DataFrame) -> DataFrame:
    """Customers with each word in any of their notes, and how many of them churned by their last record.

    Only customers with an id and at least one word are counted. ``lift``
    compares the word's churn rate with that of all of them; ``chi_squared`` is
    null if all have the word, or all or none have churned.

    A customer counts once per word, so very many records of one customer are
    combined before the shuffle. The empty word stands for having any word at
    all, which gives the totals in the same pass.
    """
    known = missing_tokens(raw, ["customer_id"]).where(F.col("customer_id").isNotNull())
    last = normalize_flag(known).groupBy("customer_id").agg(F.max(F.struct("record_id", "churn_flag"))["churn_flag"].alias("left"))
    words = F.regexp_extract_all(F.lower("agent_notes"), F.lit(WORD), F.lit(0))
    having = known.select("customer_id", words.alias("words")).where(F.size("words") > 0)
    having = having.select("customer_id", F.explode(F.array_distinct(F.concat("words", F.array(F.lit(""))))).alias("word")).distinct()
    counts = stage(
        having.join(last, "customer_id").groupBy("word").agg(F.count("*").alias("customers"), F.sum("left").alias("churned")),
        "note_words",
    )
    total = counts.where("word = ''").select(F.col("customers").alias("everyone"), F.col("churned").alias("gone"))
    n, c, everyone, gone = (F.col(name).cast("double") for name in ("customers", "churned", "everyone", "gone"))
    rate = n * gone / everyone
    # with two levels and two outcomes, all four cells differ equally from what is expected
    chi_squared = F.try_divide((c - rate) * (c - rate) * everyone * everyone * everyone, n * (everyone - n) * gone * (everyone - gone))
    return (
        counts.where("word <> ''")
        .crossJoin(F.broadcast(total))  # one row
        .select("word", "customers", "churned", (c / n).alias("churn_rate"), F.try_divide(c / n, gone / everyone).alias("lift"), chi_squared.alias("chi_squared"))
    )
