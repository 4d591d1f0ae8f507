"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words by its weight, and each of its
documents the same expected number of copies. The whole copies are certain;
the fractions are rounded together: two documents with fractions meet, and
chance moves mass between them until one has none or a whole copy. What is
left goes on to the next document. So a source's number of copies is exact,
not a sum of independent draws. Documents meet in order of size, which keeps
the words near the target too.

Documents of a source are dealt into chunks, which work in parallel, whatever
the source's share. Each chunk leaves at most one fraction. These meet in the
next round, with up to ``CHUNK`` chunks in one, until a source has one left.
Everything is DataFrame code on rows without text.

Null and empty texts have size 0 and are never taken. A null source is a
source of its own, ordered last. Repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.frames import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CHUNK = 4096
# Sources up to this number are broadcast with their targets, a few dozen bytes each.
BROADCAST_SOURCES = 100_000
NEARLY = 1e-9  # what sums of fractions lose to rounding


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its documents, ``source_size`` and ``target`` in words.

    Weights repeat over the sources in code-point order. No target exceeds
    ``most`` times the source's size; what it would get beyond is shared again
    among the others by weight. Sources are sorted by the level at which they
    reach that limit, so one pass over them settles every round of sharing.
    """
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    choice = F.array(*map(F.lit, weights))
    sources = sources.withColumn("weight", choice[(F.row_number().over(by_name) - 1) % len(weights)])
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    sources = sources.withColumn("full", limit * others <= left * F.col("weight"))
    share = ((F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everything))
             / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("full"), limit.cast("double")).otherwise(share * F.col("weight"))
    return sources.select("source", "n_docs", "source_size", target.alias("target"))


def _chance(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that depends on the row alone, so reruns agree."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) + 0.5) / float(1 << 40)


def _meet(units: DataFrame, seed: int) -> DataFrame:
    """One round: in each chunk, documents meet the one that holds the rest so far.

    Sets ``extra`` to 0 or 1 where that is settled. One document of each chunk
    keeps the remaining fraction and a null ``extra``.
    """
    chunk = Window.partitionBy("source", "chunk")
    ordered = chunk.orderBy(F.desc("size"), "doc_id")
    units = units.withColumn("total", F.sum("fraction").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.coalesce(F.lag("total").over(ordered), F.lit(0.0))
    units = units.withColumn("held", F.greatest(F.lit(0.0), before - F.floor(before + NEARLY))).withColumn(
        "whole", F.floor(F.col("total") + NEARLY) > F.floor(before + NEARLY))
    held, own = F.col("held"), F.col("fraction")
    # the chance that the newcomer, not the holder, carries the rest on
    carries = F.when(held <= NEARLY, 1.0).when(F.col("whole"), (1 - own) / (2 - held - own)).otherwise(own / (held + own))
    units = units.withColumn("carries", _chance(seed, "doc_id", "size") < carries)
    later = chunk.orderBy("size", F.desc("doc_id"), F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    # a holder gets a copy if the meeting that relieves it makes a whole one
    relieved = F.last(F.when(F.col("carries"), F.col("whole")), ignorenulls=True).over(later)
    all_mass = F.max("total").over(chunk)
    return (units.withColumn("extra", F.when(F.col("carries"), relieved).otherwise(F.col("whole")).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), all_mass - F.floor(all_mass + NEARLY))))


def round_copies(units: DataFrame, most_docs: int, seed: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Settle ``extra`` (0 or 1) for documents with a ``fraction`` of a copy.

    ``units`` has the columns source, doc_id, size, n_docs and fraction;
    ``most_docs`` is the largest number of documents of one source, which sets the number of rounds.
    """
    columns = units.columns
    chunks = F.ceil(F.col("n_docs") / chunk)
    units = units.withColumn("chunk", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), chunks))
    settled, level, groups = None, 0, -(-most_docs // chunk)
    while True:
        met = _meet(units, seed + level + 1)
        done = met.where("extra IS NOT NULL").select(*columns, "extra")
        settled = done if settled is None else settled.unionByName(done)
        units = met.where("extra IS NULL").withColumn("fraction", F.col("rest")).select(*columns, "chunk")
        if groups <= 1:
            break
        level, groups = level + 1, -(-groups // chunk)
        units = units.withColumn("chunk", F.floor(F.col("chunk") / chunk))
    last = F.when(_chance(seed, "doc_id", "source") < F.col("fraction"), 1).otherwise(0)
    return settled.unionByName(units.select(*columns, last.alias("extra")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: how many ``copies`` the mix takes, and the sizes behind it.

    Columns: the id, source, size, source_size, target (of the source), copies
    and taken (words, repeats counted).
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    # the texts are read once; from here on there are only their sizes
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        size.alias("size")).checkpoint()
    targets = source_targets(sized, weights, most).checkpoint()
    most_docs, n_sources = targets.agg(F.max("n_docs"), F.count(F.lit(1))).first()
    known = targets.withColumnRenamed("source", "of_source")
    known = F.broadcast(known) if n_sources <= BROADCAST_SOURCES else known
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sized.join(known, sized["source"].eqNullSafe(known["of_source"])).drop("of_source")
             .withColumn("certain", F.floor(rate + NEARLY))
             .withColumn("fraction", F.greatest(F.lit(0.0), rate - F.col("certain"))))
    meeting = (F.col("size") > 0) & (F.col("fraction") > NEARLY)
    rounded = round_copies(units.where(meeting), most_docs or 0, seed)
    mixed = rounded.unionByName(units.where(~meeting).withColumn("extra", F.lit(0)))
    copies = (F.col("certain") + F.col("extra")).cast("long")
    return mixed.select(F.col("doc_id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                        "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with its own columns only.

    Rows that share an id are taken equally often.
    """
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))  # rows without an id count too
    copies = mix_sources(docs, id_column=id_column, **settings).groupBy(key.alias("__mix_key")).agg(
        F.max("copies").cast("int").alias("__mix_copies")).where("__mix_copies > 0").checkpoint()
    taken = lookup_join(docs.withColumn("__mix_key", key), copies, "__mix_key", salt_of=[id_column])
    return taken.withColumn("__mix_copy", F.explode(F.sequence(F.lit(1), "__mix_copies"))).select(*docs.columns)
