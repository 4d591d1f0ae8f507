"""Document fingerprints by consistent weighted sampling.

A text is the set of its lower-cased words, each weighted by how often it
occurs. Every sample draws, for each word, two gamma variates and a uniform one
from hashes of the word and the sample's number, so all texts draw the same
ones. They turn the word's weight into a level and an arrival time; the word
that arrives first, with its level, is the sample. Two texts agree in a sample
with a probability equal to their generalised Jaccard similarity: the summed
smaller weights over the summed larger ones.

Everything is a column expression. A text's words are counted within its row
and the samples are minima, so tasks send on one short row per text.

Null and empty texts, and texts of white space only, have no words; their
fingerprint is the empty string, like each other's and unlike all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
DIGITS = 4  # hexadecimal digits of a fingerprint for each sample


def _uniforms(word: Column, number: int) -> tuple[Column, Column, Column]:
    """Three numbers strictly between 0 and 1, from 21 bits of a hash each."""
    bits = F.xxhash64(word.bitwiseXOR(number))
    return tuple((F.shiftrightunsigned(bits, shift).bitwiseAND(0x1FFFFF) + F.lit(0.5)) * F.lit(2.0 ** -21) for shift in (0, 21, 42))


def _arrival(word: Column, log_weight: Column, number: int) -> Column:
    """When the word arrives in a sample. Arrivals are equal only for the same word on the same level.

    With c and r gamma variates of shape 2 and b uniform, a weight w has the
    level t = floor(ln w / r + b) and the arrival time c * exp(-r * (t - b + 1)).
    Here r is the sum of the exponential variates -ln u and -ln v, and b the
    first one's share of it, which leaves c * v * exp(-r * t): words that occur
    once have level 0 and need a single logarithm.
    """
    (p, q, v), (u, _, _) = _uniforms(word, 2 * number), _uniforms(word, 2 * number + 1)
    r = -F.ln(u * v)
    return -F.ln(p * q) * v * F.when(log_weight == 0, F.lit(1.0)).otherwise(F.exp(-r * F.floor((log_weight - F.ln(u)) / r)))


def count_words(texts: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """Rows (keys, word, times): a hash of each distinct word of a text; a null word for texts without any."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"\s+"), lambda word: word != "")
    hashed = texts.select(*keys, F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("h"))
    h = F.col("h")
    places = F.when(F.size(h) > 0, F.sequence(F.lit(0), F.size(h) - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(places, lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1)))
    counted = hashed.select(*keys, "h", starts.alias("starts")).select(*keys, F.explode_outer(F.transform("starts", lambda start, k: F.struct(
        F.get(h, start).alias("word"), (F.coalesce(F.get("starts", k + 1), F.size(h)) - start).alias("times")))).alias("w"))
    return counted.select(*keys, "w.word", "w.times")


def fingerprint_texts(texts: DataFrame, keys: list[str], text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row (keys, fingerprint) per text; the keys identify texts.

    Rows that repeat both keys and text become one. A fingerprint has ``DIGITS``
    hexadecimal digits for each sample.
    """
    counted = count_words(texts, keys, text_column).select(*keys, "word", F.ln("times").alias("log_weight"))
    first = counted.groupBy(*keys).agg(*(F.min(_arrival(F.col("word"), F.col("log_weight"), i)).alias(f"s{i}") for i in range(samples)))
    named = (F.when(F.col(f"s{i}").isNotNull(), F.right(F.hex(F.xxhash64(f"s{i}")), F.lit(DIGITS))) for i in range(samples))
    return first.select(*keys, F.lower(F.concat_ws("", *named)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree, an estimate of the texts' similarity."""
    agree = [F.when(F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS), 1).otherwise(0) for i in range(samples)]
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(reduce(Column.__add__, agree) / samples)
