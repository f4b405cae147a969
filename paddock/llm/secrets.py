"""Secrets in texts: known forms, and random-looking strings found by statistical tests.

Three patterns find assignments, access keys and long hexadecimal strings. Other
long tokens are judged by a battery of randomness tests for the encoding they
seem to use: a chi-squared test of uniform use of the alphabet, a runs test, and
a test of correlation between neighbouring characters. A token for which
randomness is rejected is ordinary text. All tokens of a document are judged
together by a false-discovery control weighted by length, because long tokens
carry more evidence; it bounds the expected share of real secrets among the
rejected ones. Everything is a column expression on the row itself: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.columns import let, running_totals, total
from paddock.sources.tables import load

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
LEAST_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"

# At least 24 characters with the padding. An equals sign before more characters ends a name, as in KEY=value.
CANDIDATE = (r"[A-Za-z0-9+/_-]{24,}+(?:=++(?![A-Za-z0-9+/_-]))?"
             r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_=-]{24})[A-Za-z0-9+/_-]{18,23}+=++(?![A-Za-z0-9+/_-])")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings tried in this order: a token has the first whose pattern it matches whole.
ENCODINGS = (
    ("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef"),
    ("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", UPPER + "234567"),
    ("^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", UPPER + DIGITS),
    ("^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", LOWER + DIGITS),
    ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+=*$", UPPER + LOWER + DIGITS + "+/"),
    ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+=*$", UPPER + LOWER + DIGITS + "-_"),
    # Whatever else a token holds, it is tested.
    ("^", UPPER + LOWER + DIGITS + "+/-_"),
)
# Expected share of real secrets among the tokens taken for ordinary text.
FALSE_DISCOVERIES = 0.01
MASK = "<secret>"

# Spans are searched in blocks of this many.
_BLOCK = 128
_NO_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _spans(text: Column, pattern: str, kind: str, value_group: int | None = None) -> Column:
    """Spans of all leftmost matches; with a value group, only those with a long enough value."""
    number = F.lit(KINDS.index(kind))

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = running_totals(F.zip_with(gaps, found, lambda g, m: F.length(g) + F.length(m)))
        spans = F.zip_with(ends, found, lambda e, m: F.struct(
            (e - F.length(m)).alias("start"), number.alias("kind"), e.alias("end")))
        if value_group is None:
            return spans
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        both = F.zip_with(spans, values, lambda s, v: F.struct(s.alias("span"), F.length(v).alias("size")))
        return F.transform(F.filter(both, lambda x: x["size"] >= LEAST_VALUE), lambda x: x["span"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(_NO_SPANS)).otherwise(located(found)))


def _normal_tail(z: Column) -> Column:
    """Two-sided tail of the normal distribution (rational approximation, error under 2e-7)."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(series * F.exp(-x * x), F.lit(1e-12))


def randomness(token: Column, alphabet: str) -> Column:
    """Combined p-value of the test battery: small when the token does not look random."""
    size, letters = len(alphabet), F.rtrim(token, F.lit("="))
    n = F.length(letters).cast("double")
    characters = F.split(letters, "")

    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda a, c: a + F.pow(
        F.length(letters) - F.length(F.replace(letters, c, F.lit(""))), F.lit(2.0)))
    freedom = size - 1
    chi = squares * size / n - n
    # The cube root of chi-squared over its freedom is close to normal.
    uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5
    # Only uneven use of the alphabet counts against a token, never too even use.
    uniform_p = F.when(uniform > 0, _normal_tail(uniform) / 2).otherwise(F.lit(0.5)) * 2

    halves = F.translate(letters, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
    ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    runs = F.length(F.regexp_replace(F.regexp_replace(halves, "0+", "0"), "1+", "1"))
    middle = 2 * ones * (n - ones) / n + 1
    spread = (middle - 1) * (middle - 2) / (n - 1)
    runs_p = F.when(spread > 0, _normal_tail((runs - middle) / F.sqrt(spread))).otherwise(F.lit(1e-12))

    def correlated(codes: Column) -> Column:
        mean = total(codes) / n
        around = let(mean, lambda m: F.transform(codes, lambda c: c - m))
        return let(around, lambda d: F.aggregate(
            F.zip_with(d, F.slice(d, F.lit(2), F.size(d)), lambda a, b: F.coalesce(a * b, F.lit(0.0))),
            F.lit(0.0), lambda a, x: a + x) / F.greatest(F.aggregate(
                d, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9)))

    serial = let(F.transform(characters, lambda c: F.instr(F.lit(alphabet), c)), correlated)
    serial_p = _normal_tail((serial + 1 / n) * F.sqrt(n))

    # Fisher's combination of three independent tests, in closed form.
    evidence = -(F.log(uniform_p) + F.log(runs_p) + F.log(serial_p))
    return let(evidence, lambda e: F.exp(-e) * (1 + e + e * e / 2))


def _touched(spans: Column, span: Column) -> Column:
    """Whether a span overlaps one of ``spans``, which are in text order and never overlap.

    Only the block that holds the last span starting before the end of ``span`` is searched.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / _BLOCK).cast("int"))
    before = F.size(F.filter(blocks, lambda b: spans[b * _BLOCK]["start"] < span["end"]))
    block = F.slice(spans, F.greatest(before - 1, F.lit(0)) * _BLOCK + 1, F.lit(_BLOCK))
    return (F.size(spans) > 0) & F.exists(block, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _random_spans(text: Column) -> Column:
    """Spans of tokens that pass for random in an encoding, among all candidates of a text."""
    def judged(candidates: Column) -> Column:
        def tested(c: Column) -> Column:
            def p_value(t: Column) -> Column:
                choice = F.lit(None).cast("double")
                for pattern, alphabet in reversed(ENCODINGS):
                    choice = F.when(t.rlike(pattern), randomness(t, alphabet)).otherwise(choice)
                return choice

            return F.struct(c["span"].alias("span"), let(c["token"], p_value).alias("p"))

        return F.filter(F.transform(candidates, tested), lambda x: x["p"].isNotNull())

    def controlled(tests: Column) -> Column:
        count = F.size(tests)
        lengths = total(F.transform(tests, lambda x: x["span"]["end"] - x["span"]["start"]))

        def weighted(mean_length: Column) -> Column:
            return F.transform(tests, lambda x: F.struct(
                (x["p"] * mean_length / (x["span"]["end"] - x["span"]["start"])).alias("p"), x["span"].alias("span")))

        def accepted(tests_by_p: Column) -> Column:
            rejected = F.transform(tests_by_p, lambda x, i: F.when(
                x["p"] <= FALSE_DISCOVERIES * (i + 1) / count, i + 1).otherwise(0))
            return let(F.array_max(rejected), lambda r: F.transform(
                F.slice(tests_by_p, r + 1, F.size(tests_by_p)), lambda x: x["span"]))

        return let(F.array_sort(let(lengths / count, weighted)), accepted)

    candidates = F.zip_with(_spans(text, CANDIDATE, "random"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
                            lambda s, t: F.struct(s.alias("span"), t.alias("token")))
    return let(let(candidates, judged),
               lambda tests: F.when(F.size(tests) == 0, F.array().cast(_NO_SPANS)).otherwise(controlled(tests)))


def with_secrets(documents: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Adds an array of the secrets of each text: ``start``, ``kind`` (place in ``KINDS``), ``end``.

    Positions count characters from 0, ends excluded; spans are in text order.
    Matches of one kind never overlap; random-looking tokens are listed only where no
    pattern matched. A null or empty text has an empty array. Every row is kept as it is.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    known = F.array(_spans(body, ASSIGNMENT, "assign", 1), _spans(body, ACCESS_KEY, "access"),
                    _spans(body, HEXADECIMAL, "hex"))

    def joined(base: Column) -> Column:
        fresh = F.filter(_random_spans(body), lambda r: ~F.exists(base, lambda spans: _touched(spans, r)))
        return F.array_sort(F.concat(F.flatten(base), fresh))

    return documents.withColumn(out, let(known, joined))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by ``MASK``; overlapping secrets become one mask."""
    body = F.coalesce(text, F.lit(""))
    start = F.struct(F.lit(0).cast("long").alias("done"), F.array().cast("array<string>").alias("parts"))

    def add(a: Column, s: Column) -> Column:
        gap = F.substring(body, (a["done"] + 1).cast("int"), F.greatest(s["start"] - a["done"], F.lit(0)).cast("int"))
        new = F.when(s["start"] >= a["done"], F.array(gap, F.lit(MASK))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(a["done"], s["end"]).alias("done"), F.concat(a["parts"], new).alias("parts"))

    masked = F.aggregate(secrets, start, add, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(body, (a["done"] + 1).cast("int"), F.length(body))))
    return F.when(F.size(secrets) == 0, text).otherwise(masked)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    found = with_secrets(load(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
