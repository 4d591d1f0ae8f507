"""Fingerprints estimate the generalised Jaccard similarity of word counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.llm.weighted_samples import SAMPLES, fingerprint_texts, likeness


def test_nulls_empties_repeats_and_long_texts(spark):
    long = "many words " * 300_000
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "One  word", 0), (5, "word\none", 0), (5, "word\none", 0), (6, long, 0), (None, "one", 0)]
    texts = spark.createDataFrame(rows, "id long, text string, fingerprint int")  # a column named like the result's
    found = {row.id: row.fingerprint for row in fingerprint_texts(texts, ["id"]).collect()}
    assert len(found) == 7
    assert found[1] == found[2] == found[3] == ""
    assert found[4] == found[5] and len(found[4]) == len(found[6]) == 4 * SAMPLES
    assert fingerprint_texts(texts.where("false"), ["id"]).count() == 0
    near = spark.createDataFrame([("", ""), ("", found[4]), (found[4], found[4])], "a string, b string").select(likeness(F.col("a"), F.col("b")))
    assert [row[0] for row in near.collect()] == [1.0, 0.0, 1.0]
