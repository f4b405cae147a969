"""Fan post texts scored with supplied translations and word weights, and the drivers they tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.lexicons import MIN_TEXT_CHARS, NO_TEXT
from paddock.functions.text import clean_text
from paddock.functions.times import MICROS_PER_DAY, parse_utc_timestamp

WORD_PATTERN = r"\p{L}+"
TAG_PATTERN = r"#([\p{L}\p{N}_]+)"
BLANK_PATTERN = r"(?U)^\s*$"
# Days from a Monday to 1970-01-01, a Thursday.
EPOCH_WEEKDAY = 3


def usable_translations(translations: DataFrame) -> DataFrame:
    """``(text, english_text)``: the latest translation of each text that says anything.

    Null and blank translations don't count. Of equally late ones the first in code-point
    order is taken.
    """
    usable = translations.filter(F.col("english_text").isNotNull() & ~F.col("english_text").rlike(BLANK_PATTERN))
    latest = F.struct(-F.unix_micros("translated_at"), F.col("english_text"))
    return usable.groupBy("text").agg(F.min_by("english_text", latest).alias("english_text"))


def word_weights(lexicon: DataFrame) -> DataFrame:
    """``(word, weight)``: the weights of terms that differ only in letter case, added up."""
    return (lexicon.filter(F.col("weight").isNotNull()).groupBy(F.lower("term").alias("word"))
            .agg(F.sum("weight").alias("weight")))


def weighted_sentiment(texts: DataFrame, translations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(text, english_text, score, sentiment)`` of each distinct text.

    A text without a usable translation stands for itself. Every word of the cleaned text
    counts each time it occurs. Fewer than three characters give 'no text' and no score.
    Texts are dealt by their content once; adding up their words needs no further shuffle
    while the word list is small enough to be sent to every task.
    """
    english = (texts.select("text").distinct().join(usable_translations(translations), "text", "left")
               .select("text", F.coalesce("english_text", "text").alias("english_text"))
               .withColumn("_clean", clean_text("english_text")))
    has_text = F.length("_clean") >= MIN_TEXT_CHARS
    words = english.select("text", "english_text", has_text.alias("_has_text"), F.explode_outer(
        F.transform(F.regexp_extract_all("_clean", F.lit(WORD_PATTERN), 0), F.lower)).alias("word"))
    scored = (words.join(word_weights(lexicon), "word", "left").groupBy("text", "english_text", "_has_text")
              .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("_score")))
    score = F.when(F.col("_has_text"), F.col("_score"))
    return scored.select("text", "english_text", score.alias("score"),
                         F.when(~F.col("_has_text"), NO_TEXT).when(score > 0, "positive")
                         .when(score < 0, "negative").otherwise("neutral").alias("sentiment"))


def driver_mood(posts: DataFrame, drivers: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Posts that tag each driver per week, by sentiment, and their mood between -1 and 1.

    Weeks start on Monday, UTC. Posts without a readable date are left out. Equal texts of
    a week are counted before they meet their tags and sentiment, so a text that very many
    posts repeat is one row.
    """
    days = F.floor(F.unix_micros(parse_utc_timestamp("date")) / MICROS_PER_DAY)
    monday = (days - F.pmod(days + EPOCH_WEEKDAY, F.lit(7))).cast("int")
    weekly = (posts.select("text", F.date_from_unix_date(monday).alias("week")).filter(F.col("week").isNotNull())
              .groupBy("text", "week").agg(F.count(F.lit(1)).alias("n")))
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TAG_PATTERN), 1), F.lower))
    acronyms = drivers.select(F.col("name_acronym").alias("driver"), F.lower("name_acronym").alias("tag")).distinct()
    tagged = (weekly.join(sentiment.select("text", "sentiment"), "text")
              .select("week", "n", "sentiment", F.explode(tags).alias("tag")).join(acronyms, "tag"))
    of = lambda label: F.sum(F.when(F.col("sentiment") == label, F.col("n")).otherwise(0)).alias(label)
    return (tagged.groupBy("driver", "week")
            .agg(F.sum("n").alias("posts"), of("positive"), of("neutral"), of("negative"))
            .withColumn("mood", (F.col("positive") - F.col("negative")) / F.col("posts")))
