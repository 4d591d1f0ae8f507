"""Repeated passages and similar documents against brute force. All texts are made up."""

import hashlib
import random

import pyarrow as pa
import pytest

from riskloom.llm import jaccard, repeats


def made_up_documents():
    """Copies, near copies, chains, quoted passages and odd rows."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 9))) for _ in range(3000)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 4, 5, 6, 9, 12, 30, 80, 300, 700]))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=60))
    for text in texts[:40]:
        changed = text.split()
        for _ in range(pick.randint(0, 4)):  # each copy changes the one before
            changed[pick.randrange(len(changed))] = pick.choice(words)
            texts.append(" ".join(changed))
    texts += [text + " " + passage for text in texts[:30]] + texts[:10] + [texts[3].upper(), None, "", " \n", "ab" * 500, "ab" * 700]
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    return [(i, text, "x") for i, text in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words)} - {()} if len(words) < 5 else set(zip(*(words[i:] for i in range(5)), strict=False))


def test_components_equal_brute_force(spark, rows):
    sets = {i: shingles(text) for i, text, _ in rows}
    first = {i: i for i in sets}

    def top(i):
        while first[i] != i:
            i = first[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                first[high] = low
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), top(i)) for i in sets}
    kept = jaccard.keep_one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({top(i) for i in sets})


def test_blocks_and_crowds_lose_no_link(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    expected = sorted(jaccard.similar_documents(docs).collect())
    monkeypatch.setattr(jaccard, "CROWD", 2)
    monkeypatch.setattr(jaccard, "BLOCK", 3)
    monkeypatch.setattr(jaccard, "BUCKET_KEYS", 2000)
    assert sorted(jaccard.similar_documents(docs).collect()) == expected


@pytest.mark.parametrize("bucket_bytes, batch_bytes", [(repeats.BUCKET_BYTES, repeats.BATCH_BYTES), (20_000, 9_000)])
def test_repeated_passages_equal_brute_force(spark, rows, monkeypatch, bucket_bytes, batch_bytes):
    monkeypatch.setattr(repeats, "SLICE_BYTES", batch_bytes // 4)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeats, "STRINGS_AT_ONCE", bucket_bytes // 100)
    seen, expected = set(), {}
    for i, text, _ in sorted(rows, key=lambda row: row[0]):
        raw = (text or "").encode()
        strings = [raw[at:at + 50] for at in range(len(raw) - 49)]
        gone = {at + k for at, string in enumerate(strings) if string in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(byte for at, byte in enumerate(raw) if at not in gone)
        expected[i] = (len(raw), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest(), kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    assert {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    odd = spark.createDataFrame([(None, "one two"), (1, None), (1, None)], "doc_id long, text string")
    assert jaccard.similar_documents(odd).count() == repeats.remove_repeats(odd).count() == 3


def test_many_documents_with_repeats_are_joined_without_copies(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    expected = sorted(repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "BROADCAST_DOCS", 0)
    shuffled = repeats.remove_repeats(docs)
    plan = shuffled._jdf.queryExecution().toString()
    assert "Generate explode" not in plan and "ShuffledHashJoin" in plan
    assert sorted(shuffled.collect()) == expected


def test_texts_are_unpacked_in_groups_of_bounded_size():
    texts = ["x" * 400_000, None, "é" * 300_000, ""] * 10
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "row": range(40), "text": texts})
    groups = list(repeats.text_groups(batch))
    assert [text for part in groups for text in part.column(2).to_pylist()] == texts
    assert max(sum(len((text or "").encode()) for text in part.column(2).to_pylist()) for part in groups) < repeats.BATCH_BYTES + 600_000
    assert len(groups) == 4
    assert not list(repeats.text_groups(batch.slice(0, 0)))


def test_the_runs_of_a_text_come_in_one_row(spark):
    # made-up texts that repeat each other's passages, so that many buckets find runs in each
    line = " ".join(f"passage {number * number} of the made-up text" for number in range(60))
    docs = spark.createDataFrame([(i, i, f"{i} {line} {i}") for i in range(20)], "doc_id long, row long, text string").repartition(4)
    found = [row.row for row in repeats.repeated_strings(docs, 20).collect()]
    assert sorted(found) == list(range(1, 20))


def test_documents_are_unpacked_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200), "text": [str(i) for i in range(1200)]})
    slices = list(jaccard.in_slices(iter([batch, batch.slice(0, 0), batch.slice(0, 3)])))
    assert max(part.num_rows for part in slices) <= jaccard.ROWS
    assert [i for part in slices for i in part.column(0).to_pylist()] == [*range(1200), 0, 1, 2]
