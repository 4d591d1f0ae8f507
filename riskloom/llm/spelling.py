"""Groups of spelling variants: rare words that are one edit away from a much more frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by at
most two in total. Words of each length are therefore points in a k-d tree over
their letter counts, and the words near a given one lie in a small ball around
it: in the tree of its own length within a distance of two, in those of the
neighbouring lengths within one. Boxes out of reach are pruned. What remains is
compared letter by letter, so the result is exact.

The upper part of each length's tree is fitted on a bounded sample of words and
cuts the length into cells; a cell is one task's tree. Each word goes to its own
cell and to all cells within reach. A task sends on one row per word, with the
number of near words it found and the most frequent of them.

Words are any strings. Nulls and words under ``MIN_LENGTH`` code points are not
counted. Repeated words add up. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 7
MIN_TIMES = 2
TIMES_MORE = 10  # by which a word's form is more frequent than the word
LETTERS = 32  # counted apart; code points that are equal modulo 32 share a count
LEAF_WORDS = 128
CELL_WORDS = 30_000
SAMPLE_WORDS = 200_000  # on which the cells are fitted
_STEPS = np.arange(4, dtype=np.uint8)


@dataclass
class Box:
    """A node of a k-d tree: the least and greatest letter counts below it, and two halves or a leaf's content."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None = None
    split: tuple[int, int] | None = None  # letter, and the greatest count in the first half
    leaf: object = None


def _letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, up to 99."""
    cells = (letters % LETTERS + np.arange(len(letters), dtype=np.uint32)[:, None] * LETTERS).ravel()
    return np.minimum(np.bincount(cells, minlength=len(letters) * LETTERS).reshape(-1, LETTERS), 99).astype(np.int8)


def _halve(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part the points most evenly; None if they are all equal."""
    best = None
    for at_most in range(int(counts.max(initial=0))):
        first = (counts <= at_most).sum(0)
        letter = int(np.abs(2 * first - len(counts)).argmin())
        if 0 < first[letter] < len(counts) and (best is None or abs(2 * int(first[letter]) - len(counts)) < best[0]):
            best = abs(2 * int(first[letter]) - len(counts)), (letter, at_most)
    return best[1] if best else None


def _build(counts: np.ndarray, rows: np.ndarray, most: int) -> Box:
    """A tree over some rows of ``counts``, with at most ``most`` different points in a leaf."""
    own = counts[rows]
    box = Box(own.min(0), own.max(0))
    split = _halve(own) if len(rows) > most else None
    if split is None:
        box.leaf = rows
    else:
        first = own[:, split[0]] <= split[1]
        box.split, box.halves = split, (_build(counts, rows[first], most), _build(counts, rows[~first], most))
    return box


def _reached(box: Box, counts: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray]]:
    """The leaves within ``reach`` of some points, each with those points."""
    own = counts[rows]
    outside = np.maximum(np.maximum(box.low - own, own - box.high), 0).sum(1)
    rows = rows[outside <= reach]
    if len(rows):
        if box.halves is None:
            yield box, rows
        else:
            for half in box.halves:
                yield from _reached(half, counts, rows, reach)


def _unary(counts: np.ndarray) -> np.ndarray:
    """Each word's counts as bits, so that words differ in at most as many bits as their counts differ."""
    return np.packbits((counts[:, :, None] > _STEPS).reshape(len(counts), -1), axis=1).view(np.uint64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one edit; ``b`` is as long or one letter shorter."""
    short = b.shape[1]
    if a.shape[1] == short:
        return (a != b).sum(1) == 1
    same_start = np.logical_and.accumulate(a[:, :short] == b, axis=1).sum(1)
    same_end = np.logical_and.accumulate(a[:, :0:-1] == b[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= short


def _near_pairs(tree: Box, letters: np.ndarray, bits: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and of ``letters``, the words in the tree, that are one edit apart."""
    counts = _counts(asked)
    asked_bits = _unary(counts)
    reach = 2 if asked.shape[1] == letters.shape[1] else 1
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, rows in _reached(tree, counts, np.arange(len(asked)), reach):
        for part in np.array_split(rows, len(rows) * len(leaf.leaf) // 2_000_000 + 1):
            apart = sum(np.bitwise_count(asked_bits[part, None, i] ^ bits[None, leaf.leaf, i]) for i in range(bits.shape[1]))
            i, j = np.nonzero(apart <= reach)
            i, j = part[i], leaf.leaf[j]
            longer, shorter = (letters[j], asked[i]) if letters.shape[1] > asked.shape[1] else (asked[i], letters[j])
            right = _one_edit(longer, shorter)
            found.append((i[right], j[right]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _search_cell(cell: pa.Table) -> pa.Table:
    """For each word sent to a cell that has near words in it: their number and the most frequent one."""
    own = cell.filter(cell["own"])
    words, times = own["word"].to_pylist(), own["n"].to_numpy()
    result = {"word": [], "n_near": [], "form_n": [], "form": []}
    if words:
        letters = _letters(words, len(words[0]))
        counts = _counts(letters)
        tree, bits = _build(counts, np.arange(len(words)), LEAF_WORDS), _unary(counts)
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        everyone = cell["word"].to_pylist()
        for length in sorted(set(map(len, everyone))):
            asked = [word for word in everyone if len(word) == length]
            i, j = _near_pairs(tree, letters, bits, _letters(asked, length))
            order = np.lexsort((rank[j], -times[j], i))
            i, j = i[order], j[order]
            at, first, n_near = np.unique(i, return_index=True, return_counts=True)
            result["word"] += [asked[k] for k in at]
            result["n_near"] += n_near.tolist()
            result["form_n"] += times[j[first]].tolist()
            result["form"] += [words[k] for k in j[first]]
    return pa.table(result, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())]))


def _fit_cells(sample: list[str], share: float) -> dict[int, Box]:
    """For each length a tree whose leaves are numbered cells of about ``CELL_WORDS`` words; the sample holds ``share`` of all."""
    trees = {}
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    for length, words in by_length.items():
        counts = _counts(_letters(words, length))
        tree = _build(counts, np.arange(len(words)), max(1, int(CELL_WORDS * share)))
        waiting, number = [(tree, np.zeros(LETTERS, np.int8), np.full(LETTERS, 99, np.int8))], 0
        while waiting:  # the sample's boxes are widened to hold all words
            box, box.low, box.high = waiting.pop()
            if box.halves is None:
                box.leaf, number = number, number + 1
                continue
            letter, at_most = box.split
            below, above = box.high.copy(), box.low.copy()
            below[letter], above[letter] = at_most, at_most + 1
            waiting += [(box.halves[0], box.low, below), (box.halves[1], above, box.high)]
        trees[length] = tree
    return trees


def _send_to_cells(batch: pa.RecordBatch, trees: dict[int, Box]) -> Iterator[pa.RecordBatch]:
    everyone, times = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
    lengths = np.fromiter(map(len, everyone), np.int64, len(everyone))
    one_cell = Box(np.zeros(LETTERS, np.int8), np.full(LETTERS, 99, np.int8), leaf=0)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        counts = _counts(_letters(everyone[at].tolist(), length))
        for other in (length - 1, length, length + 1):
            tree = trees.get(other, one_cell)
            home = {leaf.leaf: rows for leaf, rows in _reached(tree, counts, np.arange(len(at)), 0)} if other == length else {}
            for leaf, rows in _reached(tree, counts, np.arange(len(at)), 2 if other == length else 1):
                own = np.isin(rows, home.get(leaf.leaf, rows[:0]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), other)), pa.array(np.full(len(rows), leaf.leaf)), pa.array(own),
                    pa.array(everyone[at[rows]].tolist(), pa.string()), pa.array(times[at[rows]])], ["length", "cell", "own", "word", "n"])


def count_words(words: DataFrame, column: str = "word") -> DataFrame:
    """Rows (word, n) of the words long and frequent enough to be grouped."""
    return words.where(F.char_length(column) >= MIN_LENGTH).groupBy(F.col(column).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_TIMES)


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, form_n, form) of words with near ones: their number and the most frequent, ties to the first in order."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(1, total))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    trees = _fit_cells([row.word for row in words.where(chosen).select("word").collect()], share) if total > CELL_WORDS else {}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _send_to_cells(batch, trees)

    sent = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(send, "length long, cell long, own boolean, word string, n long")
    found = sent.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("form_n"), "best.form")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last; each round doubles the steps taken. Forms are ten times more frequent, so chains are short."""
    reached = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """Each word (unique, with its number ``n``), its near words' number, its form with that one's number, and the root of its group."""
    words = words.select("word", "n").checkpoint()
    near = words.join(near_words(words), "word", "left").checkpoint()
    formed = F.col("form_n") >= TIMES_MORE * F.col("n")
    linked = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(formed, F.col("form")).alias("form"), F.when(formed, F.col("form_n")).alias("form_n"))
    return linked.join(_last_forms(linked.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
