import datetime as dt
import math

from pyspark.sql import functions as F

from paddock.functions.lexicons import guard_sentiment
from paddock.functions.text import clean_text, parse_flag, split_hashtags, to_int_safe


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_to_int_safe(spark):
    got = one_col(spark, ["12.9", "-12.9", "1e3", "", None, "nan", "inf", "n/a", " 7 ", "1e400",
                          "1.5d", "99999999999999999999"], to_int_safe)
    assert got == [12, -12, 1000, 0, 0, 0, 0, 0, 7, 0, 0, 0]


def test_parse_flag(spark):
    assert one_col(spark, ["TRUE", "true", "1", "yes", None, " true"], parse_flag) == \
        [True, True, False, False, False, False]


def test_split_hashtags(spark):
    got = one_col(spark, ["F1, Monza", "", None, "['F1', 'GP']", "a,,b "], split_hashtags)
    assert got == [["F1", "Monza"], [], [], ["['F1'", "'GP']"], ["a", "", "b"]]


def test_clean_text_examples(spark):
    # Made-up post texts for the test.
    texts = ["Go @max33! https://t.co/x #P1", "awwww nice", "bob@site.com", "Pérez's lap", None,
             "Keycap 1️⃣ info ℹ flag \U0001F1EB\U0001F1F7 car \U0001F3CE️ done",
             "tab\tand\nnew   line", "http", "www.x.org/y ok"]
    got = one_col(spark, texts, clean_text)
    assert got[0] == "Go ! P1"
    assert got[2] == "bob.com"
    assert got[3] == "Pérezs lap"
    assert got[4] == ""
    assert got[5] == "Keycap info flag car done"
    assert got[6] == "tab and new line"
    assert got[7] == "http"
    assert got[8] == "ok"
    again = one_col(spark, got, clean_text)
    assert again == got


def test_guard_sentiment(spark):
    df = spark.createDataFrame(
        [("ok", "positive", False), ("long text", "Positive", False),
         ("long text", "positive.", False), ("long text", " negative\n", False),
         ("long text", "positive", True), (None, "neutral", False)],
        "t string, a string, f boolean")
    got = [r.s for r in df.select(guard_sentiment(F.col("t"), F.col("a"), F.col("f")).alias("s")).collect()]
    assert got == ["no text", "positive", "no model response", "negative", "error", "no text"]


def test_weighted_words_and_late_translations(spark):
    import datetime as dt
    from paddock.operators.mood import weighted_sentiment
    # Made-up texts, translations and word weights for the test.
    day = lambda n: dt.datetime(2024, 5, n)
    texts = spark.createDataFrame([("le fromage",), ("le fromage",), ("Gooey-gooey toast",), ("a!",), ("",), ("blank",)], "text string")
    known = spark.createDataFrame([("le fromage", "soggy", day(1)), ("le fromage", "gooey soggy", day(2)), ("le fromage", None, day(3)),
                                   ("blank", " \t", day(4)), ("le fromage", "zest", day(2))],
                                  "text string, english_text string, translated_at timestamp")
    lexicon = spark.createDataFrame([("GOOEY", 2), ("gooey", 1), ("soggy", -5), ("toast", None), ("gooey toast", 9)], "term string, weight int")
    rows = {r.text: (r.english_text, r.score, r.sentiment) for r in weighted_sentiment(texts, known, lexicon).collect()}
    assert rows == {"le fromage": ("gooey soggy", -2, "negative"), "Gooey-gooey toast": ("Gooey-gooey toast", 0, "neutral"),
                    "a!": ("a!", None, "no text"), "": ("", None, "no text"), "blank": ("blank", 0, "neutral")}
