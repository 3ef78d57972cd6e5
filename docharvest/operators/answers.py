"""Referrals and the opinions that answer them, although their projects are written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docharvest.functions.dates import days_between
from docharvest.functions.names import name_words
from docharvest.session import cut_lineage


def similar_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """``authority, words, other, similarity``: word sets of one authority that share at least 80 percent of their words.

    Such sets have one of their rarest fifth of words (and one more) in common, so only these are joined: words
    that stand in most names, such as "projet", bring no pairs together unless a name has nothing rarer.
    """
    sets = cut_lineage(left.select("authority", "words").unionByName(right.select("authority", "words")).distinct())
    each = sets.select("authority", "words", F.explode("words").alias("word"))
    counts = each.groupBy("authority", "word").agg(F.count("*").alias("n"))
    # Ordering words by their count, then by themselves, is the same for all sets of an authority.
    ranked = each.join(counts, ["authority", "word"]).groupBy("authority", "words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")
    )
    size = F.size("words")
    rarest = F.slice("ranked", F.lit(1), size - F.ceil(size * 4 / F.lit(5)).cast("int") + 1)
    keyed = cut_lineage(ranked.select("authority", "words", F.explode(rarest["word"]).alias("word")))
    ours = keyed.join(left.select("authority", "words").distinct(), ["authority", "words"], "left_semi")
    theirs = keyed.join(right.select("authority", "words").distinct(), ["authority", "words"], "left_semi")
    pairs = ours.join(theirs.withColumnRenamed("words", "other"), ["authority", "word"])
    near = (5 * F.size("words") >= 4 * F.size("other")) & (5 * F.size("other") >= 4 * F.size("words"))
    shared, either = F.size(F.array_intersect("words", "other")), F.size(F.array_union("words", "other"))
    found = pairs.where(near & (5 * shared >= 4 * either))
    return found.select("authority", "words", "other", (shared / either).alias("similarity")).distinct()


def next_answer(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """For each row of ``asked`` (authority, other, at, ...) the first answer to ``other`` at that time or later.

    Both sides come with one row for each moment, and one ordered pass over a name's moments serves all of them.
    """
    answer = F.struct(F.col("at").alias("answered"), F.col("url_key").alias("opinion_url_key"))
    offered = answers.select("authority", F.col("words").alias("other"), "at", answer.alias("answer"))
    both = asked.unionByName(offered, allowMissingColumns=True)
    backwards = Window.partitionBy("authority", "other").orderBy(F.desc("at"), F.col("answer").isNull())
    following: Column = F.last("answer", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    met = both.withColumn("following", following).where("answer is null and following is not null")
    return met.drop("answer")


def answered_referrals(records: DataFrame, referrals: str, opinions: str) -> DataFrame:
    """Each referral with the opinion that answers it, if any.

    ``records`` are dated candidates. An opinion of the same authority answers if it is not earlier and its project
    shares at least 80 percent of the words; the most similar one counts, then the earliest, then the smallest key.
    """
    named = records.select(
        "url_key", "authority", "project", "category_local", F.col("publication_timestamp").alias("at"),
        name_words(F.col("project")).alias("words"),
    )
    named = cut_lineage(named.where(F.col("category_local").isin(referrals, opinions)))
    asked = named.where(F.col("category_local") == referrals)
    answers = named.where((F.col("category_local") == opinions) & (F.size("words") > 0))
    answers = answers.groupBy("authority", "words", "at").agg(F.min("url_key").alias("url_key"))
    moments = asked.select("authority", "words", "at").distinct()
    options = next_answer(moments.join(similar_sets(moments, answers), ["authority", "words"]), answers)
    order = F.struct((-F.col("similarity")).alias("distance"), "following")
    best = options.groupBy("authority", "words", "at").agg(F.min_by(F.struct("similarity", "following"), order).alias("best"))
    return asked.join(best, ["authority", "words", "at"], "left").select(
        "url_key", "authority", "project", F.col("best.following.opinion_url_key").alias("opinion_url_key"),
        F.col("best.similarity").alias("similarity"),
        days_between(F.col("at"), F.col("best.following.answered")).alias("days_to_answer"),
    )
