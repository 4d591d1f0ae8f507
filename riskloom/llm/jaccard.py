"""Exact Jaccard join of documents on their word shingles, by partitioning the universe.

If two sets of sizes a and b have a Jaccard similarity of 0.8 or more, they
differ in at most (a + b) / 9 shingles. The join cuts the universe of shingle
hashes into segments; with more segments than differences, some segment holds
the same shingles in both sets. So each set is indexed by its segments'
contents, and only sets that meet under one content are compared, exactly.

The number of segments follows the size. Sizes form bands, each 1.25 times the one before,
so similar sets lie in one band or in neighbouring ones, and a set is indexed
for its own band and for the next. Two allocations keep the index small and selective:

* Larger sets match whole segments. There are more segments than the
  differences need, so those with fewer than two shingles, which unrelated
  texts may share, are left out, as long as enough others remain.
* Small sets would have segments of one or two shingles. They get half as
  many, and each is also indexed with every one of its shingles left out: then
  a segment with a single difference still meets.

Equal sets form one node and are compared once, however many copies there are.
Nodes that meet are first compared to one of them, the hub. Where that does not
connect them all, every pair around the hub is compared, in blocks.

A text with fewer than five words is one shingle. Null texts and texts without
words have no shingles and link with nothing. Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import lookup_join
from riskloom.llm.components import connected_components
from riskloom.llm.words import worker_memory

WORDS = 5
SIMILAR_PERCENT = 80
# Sets up to this size are indexed with one shingle left out.
SMALL = 40
SPARE = 0.45  # segments for each shingle of the largest set in a band
FEWEST = 2  # shingles in a segment worth meeting under
CROWD = 32  # sets that meet under one content before it counts as common
BLOCK = 512  # sets that are compared with each other at once
BUCKET_KEYS = 1_000_000  # shingles whose index entries one task sorts
ROWS = 500  # documents that are unpacked at a time

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))


# One set in one band, and how many of its contents a bucket holds.
_UNIT = np.dtype([("node", "<i8"), ("band", "<i4"), ("slack", "<i4"), ("keys", "<i4")])


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64, kept by the worker."""
    memory = worker_memory("powers")
    if len(memory.get("up", ())) < length:
        size = max(length, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            memory[name] = np.cumprod(steps, dtype=np.uint64)
    return memory["up"], memory["down"]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)  # bytes: A-Z only
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[:len(raw)], out=sums[1:])
    # the same word has the same hash wherever it stands
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    sets = []
    for text in texts:
        hashes = word_hashes(text or "")
        width = min(WORDS, len(hashes))
        count = len(hashes) - width + 1 if width else 0
        shingles = np.full(count, width, np.uint64)
        for i in range(width):
            shingles = shingles * _MIX + hashes[i:i + count]
        shingles = np.sort(_mixed(shingles))
        sets.append(shingles[np.diff(shingles, prepend=~shingles[:1]) != 0])
    return sets


def node_of(shingles: np.ndarray) -> int | None:
    """A number for the set: equal sets have equal nodes."""
    import xxhash
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def band_limits(size: int) -> tuple[int, int]:
    """The smallest and largest size in the band of a size."""
    low = 1
    while (after := -(-low * 100 // SIMILAR_PERCENT)) <= size or after == low:
        low = max(after, low + 1)
        if low > size:
            return size, size
    return low, max(low, after - 1)


def _most_differences(a: int, b: int) -> int:
    """Shingles in which two similar sets of these sizes can differ."""
    return (a + b) * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT)


def index_keys(shingles: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """The contents under which a set is indexed: (contents, band, slack) for its own band and the next.

    A similar set shares at least ``slack`` of these contents.
    """
    size = len(shingles)
    largest_partner = size * 100 // SIMILAR_PERCENT
    low, high = band_limits(size)
    units = [_band_keys(shingles, high, _most_differences(size, min(high, largest_partner)))]
    while high < largest_partner:
        low, high = band_limits(high + 1)
        units.append(_band_keys(shingles, high, _most_differences(size, min(high, largest_partner))))
    return units


def _band_keys(shingles: np.ndarray, high: int, differences: int) -> tuple[np.ndarray, int, int]:
    most = _most_differences(high, high)
    small = high <= SMALL
    segments = most // 2 + 1 + (most > 1) if small else max(most + 1, int(SPARE * high))
    # hashes are sorted, so a segment of the universe is a slice
    place = ((shingles >> _SHIFT) * np.uint64(segments)) >> _SHIFT
    mixed = _mixed(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    ends = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
    counts, contents = np.diff(ends), sums[ends[1:]] - sums[ends[:-1]]
    chosen = counts >= FEWEST + small
    # a whole segment that meets rules out one difference, one that meets with a shingle left out rules out two
    slack = int(chosen.sum()) * (1 + small) - differences
    if slack <= 0:
        chosen[:] = True
    salt = np.arange(segments, dtype=np.uint64) * np.uint64(2) + np.uint64(high << 32)
    keys = [_mixed(_mixed(contents + salt) ^ salt)[chosen]]
    if small:
        own = place.astype(np.int64)
        without = contents[own] - mixed
        keys.append(_mixed(_mixed(without + salt[own]) ^ salt[own])[chosen[own]])
    return np.unique(np.concatenate(keys)), high, 0 if small else max(0, slack)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, ``ROWS`` at a time."""
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))


def document_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``node`` (null without shingles)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(node_of, sets), pa.int64())],
                ["doc_id", "n_shingles", "node"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(count, "doc_id long, n_shingles long, node long")


def meetings(docs: DataFrame, buckets: int, text_column: str = "text") -> DataFrame:
    """Nodes that meet under some content: rows (meeting, members, node, band, slack, times).

    The index travels as one array per bucket and batch of documents. Contents
    under which the same nodes meet are one meeting, held ``times`` times.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                keys, units = [], []
                for shingles in shingle_sets(batch.column(0).slice(start, 2000).to_pylist()):
                    if len(shingles):
                        node = node_of(shingles)
                        for contents, band, slack in index_keys(shingles):
                            keys.append(contents)
                            units.append((node, band, slack, 0))
                if not keys:
                    continue
                all_keys, owners = np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                known = np.array(units, _UNIT)
                bucket = (all_keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                rows = []
                for number, (end, size) in enumerate(zip(ends, np.diff(ends, prepend=0), strict=True)):
                    if size:
                        part = order[end - size:end]
                        own, times = np.unique(owners[part], return_counts=True)  # in the order of the documents
                        sent = known[own]
                        sent["keys"] = times
                        rows.append((number, all_keys[part].tobytes(), sent.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "keys", "units"])

    def meet(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
        units = np.frombuffer(b"".join(rows["units"].to_pylist()), _UNIT)
        owners = np.repeat(np.arange(len(units), dtype=np.int32), units["keys"])
        order = np.lexsort((units["node"][owners], keys))
        keys, owners = keys[order], owners[order]
        del order
        nodes = units["node"][owners]
        once = np.ones(len(keys), bool)
        once[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])  # copies index the same contents
        keys, nodes, owners = keys[once], nodes[once], owners[once]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        # a meeting's name depends on its members and their band
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(nodes.astype(np.uint64)), dtype=np.uint64)])
        names = _mixed(sums[starts + sizes] - sums[starts] + units["band"][owners[starts]].astype(np.uint64))
        names, first, times = np.unique(names, return_index=True, return_counts=True)
        starts, sizes = starts[first], sizes[first]
        rows_of = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        who = units[owners[rows_of]]
        return pa.table({
            "meeting": np.repeat(names.view(np.int64), sizes), "members": np.repeat(sizes, sizes).astype(np.int64),
            "node": np.ascontiguousarray(who["node"]), "band": np.ascontiguousarray(who["band"]),
            "slack": np.ascontiguousarray(who["slack"]), "times": np.repeat(times, sizes).astype(np.int64)})

    indexed = docs.select(text_column).mapInArrow(index, "bucket int, keys binary, units binary")
    met = indexed.groupBy("bucket").applyInArrow(
        meet, "meeting long, members long, node long, band int, slack int, times long")
    return met.groupBy("meeting", "members", "node", "band", "slack").agg(F.sum("times").alias("times"))


def without_crowds(met: DataFrame) -> DataFrame:
    """Rows (meeting, hub, node) of the meetings that may hold similar sets; the hub is the smallest node.

    A passage that many documents quote brings all of them together. A set that
    has fewer such common contents than its slack shares another content with every
    similar set, so it need not come to the crowded meetings.
    """
    crowded = met.where(F.col("members") > CROWD)
    elsewhere = crowded.groupBy("node", "band").agg(F.sum("times").alias("common"), F.max("slack").alias("slack")).where(
        "common < slack").select("node", "band")
    kept = met.where(F.col("members") <= CROWD).unionByName(crowded.join(elsewhere, ["node", "band"], "left_anti"))
    hubs = kept.groupBy("meeting").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    return kept.join(hubs, "meeting").select("meeting", "hub", "node")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets (columns node, shingles) are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            similar = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                place = np.minimum(np.searchsorted(right, left), len(right) - 1)
                shared = int((right[place] == left).sum())
                similar.append(100 * shared >= SIMILAR_PERCENT * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    sized = F.least(F.length("left"), F.length("right")) * 100 >= SIMILAR_PERCENT * F.greatest(F.length("left"), F.length("right"))
    return pairs.join(left, "a").join(right, "b").where(sized).select("a", "b", "left", "right").mapInArrow(
        compare, "a long, b long")


def linked_nodes(rows: pa.Table) -> pa.Table:
    """Compare all sets of a block with each other; rows (a, b) join each node to the first one it is linked with."""
    nodes = rows["node"].to_numpy()
    sets = [np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), times[column] > 1  # a shingle of one set is in no intersection
    number = np.cumsum(times > 1) - 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, 1024):
        low, high = np.searchsorted(column, [start, start + 1024])
        held = np.zeros((len(sets), 1024), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    similar = 100 * shared.astype(np.int64) >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared.astype(np.int64))
    first = np.arange(len(sets))
    while True:
        lower = np.minimum(first, np.where(similar, first, len(sets)).min(axis=1))
        if (lower == first).all():
            break
        first = lower
    moved = first != np.arange(len(sets))
    return pa.table({"a": nodes[moved], "b": nodes[first[moved]]})


def links_apart(tried: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the nodes that met the same hub and are not all connected with each other yet.

    Large groups are compared in pairs of blocks. What comes back is at most
    one link for each node and pair of blocks, not one for each similar pair.
    """
    stars = tried.unionByName(tried.select("a", F.col("a").alias("b")).distinct()).withColumnRenamed("b", "node")
    named = stars.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = named.groupBy("a").agg(F.count_distinct("component").alias("parts"), F.count(F.lit(1)).alias("members")).where(
        "parts > 1 AND members > 2").select("a", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = named.join(apart, "a").select("a", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (dealt.select("a", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .join(sets, "node").groupBy("a", "low", "high").applyInArrow(linked_nodes, "a long, b long"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets are similar; the component is the
    smallest id that links lead to, the document's own included.
    """
    known = document_sets(docs, id_column, text_column).checkpoint()
    total = known.agg(F.sum("n_shingles")).first()[0] or 0
    groups = without_crowds(meetings(docs, max(1, total // BUCKET_KEYS), text_column).checkpoint()).checkpoint()

    # only texts that meet another are needed again, one for each node
    met = groups.select("node").distinct()
    one_each = known.join(met, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("id")).select("id").distinct()

    def keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(node_of, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    texts = lookup_join(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body")), one_each, "id", "left_semi")
    sets = texts.select("body").mapInArrow(keep_sets, "node long, shingles binary").where("node IS NOT NULL").dropDuplicates(["node"]).checkpoint()

    tried = groups.where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = similar_pairs(tried, sets).checkpoint()
    components = connected_components(links).checkpoint()
    more = links_apart(tried, components, sets).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.unionByName(more)).checkpoint()

    placed = lookup_join(known.where("node IS NOT NULL"), components, "node", "left", salt_of=["doc_id"]).withColumn(
        "component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = lookup_join(placed, first, "component", salt_of=["doc_id"]).select("doc_id", "n_shingles", "component_id")
    alone = known.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("doc_id", id_column)


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents whose id is the smallest of their group; every other document of a group goes.

    Repeated rows become one. Rows without an id stay as they are.
    """
    groups = similar_documents(docs, id_column, text_column)
    kept = (groups.groupBy(id_column).agg(F.bool_or(F.col(id_column) == F.col("component_id")).alias("first"),
                                          F.count(F.lit(1)).alias("times")).where("first").select(id_column, "times").checkpoint())
    single = lookup_join(docs, kept.where("times = 1").select(id_column), id_column, "left_semi")
    repeated = lookup_join(docs, kept.where("times > 1").select(id_column), id_column, "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_column, text_column])).unionByName(docs.where(F.col(id_column).isNull()))
