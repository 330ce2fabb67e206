"""Passage, byte-string, exact-copy, near-copy and benchmark operators against brute force."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, rows_with_repeats
from tests.support import check_against_sql
from tripmart.llm import benchmark_leaks, byte_repeats, exact_copies, exchange, near_copies, passages

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_that_stand_earlier_are_removed(spark, seed):
    rows, window = rows_with_repeats(seed), 6
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents(spark, rows), window, prefix=2).collect()}
    seen = set()
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc]["n_words"], found[doc]["n_removed"], found[doc]["text"]) == (len(words), len(gone), kept)


@pytest.mark.parametrize("group_limit", [1, 10**6])  # window by window, or with suffix arrays
def test_byte_strings_that_occur_again_are_removed(spark, group_limit):
    rows, window = rows_with_repeats(3), 24
    found = {r["doc_id"]: r for r in byte_repeats.remove_repeated_bytes(documents(spark, rows), window, 5, group_limit).collect()}
    texts = {doc: (text or "").encode() for doc, text in rows}
    count = Counter(t[i : i + window] for t in texts.values() for i in range(len(t) - window + 1))
    for doc, text in texts.items():
        gone = set()
        for i in range(len(text) - window + 1):
            if count[text[i : i + window]] > 1:
                gone |= set(range(i, i + window))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert tuple(found[doc])[1:] == (len(text), len(gone), spans, kept)


@pytest.mark.parametrize("seed, block", [(1, near_copies.BLOCK), (4, near_copies.BLOCK), (1, 40), (4, 90)])  # together, or in parts
def test_near_copies_are_grouped(spark, seed, block):
    rows = rows_with_repeats(seed)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.group_near_copies(documents(spark, rows), shingle=2, block=block).collect()}
    sets = {}
    for doc, text in rows:
        words = (text or "").translate(LOWER).split()
        sets[doc] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    assert found == {doc: (len(sets[doc]), label[doc]) for doc in sets}


def test_large_meeting_points_are_dealt_into_bounded_cells(spark):
    # Made-up texts that all meet: 300 near copies of one, and 30 that are like no other.
    base = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(300)] + [(i, " ".join(f"v{i}.{k}" for k in range(40))) for i in range(300, 330)]
    met = spark.createDataFrame([(i, 40, 0) for i, _ in rows], "doc_id long, size long, point long")
    cells, links = near_copies.deal_meetings(documents(spark, rows).select("doc_id", "text"), met, 2, 75, 600)
    assert {r["a"] for r in links.collect()} >= set(range(300))
    inside = {}
    for r in cells.collect():
        inside.setdefault(r["cell"], set()).add(r["doc_id"])
    assert max(map(len, inside.values())) < 80  # of 330
    for one in range(300, 330):
        assert set().union(*(docs for docs in inside.values() if one in docs)) == set(range(330))


def test_a_common_passage_does_not_make_texts_meet(spark):
    # Made-up texts: half of each is the same passage.
    texts = [(i, " ".join([f"p{k}" for k in range(40)] + [f"own{i}.{k}" for k in range(40)])) for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    common = near_copies._common_shingles(docs, 50, 2)
    assert len(common) == 39
    first = near_copies._first_shingles(2, 75, common)
    batch = docs.toArrow().combine_chunks().to_batches()[0]
    assert max(Counter(first(batch)[0].tolist()).values()) == 1


def test_search_by_inverted_lists_counts_shared_elements():
    import numpy as np

    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 30))).astype(np.uint64) for _ in range(40)]
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    lists = near_copies.InvertedLists(np.concatenate(sets), begins)
    for i, one in enumerate(sets):
        for least in {1, 2, max(1, len(one) // 2), len(one)}:
            shared = {j: len(np.intersect1d(one, other)) for j, other in enumerate(sets) if j != i}
            assert lists.search(i, least) == {j: n for j, n in shared.items() if n >= least}


def test_search_counts_widely_held_elements():
    import numpy as np

    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([rng.choice(20, 15), rng.integers(20, 200, 8)])).astype(np.uint64) for _ in range(60)]
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    lists = near_copies.InvertedLists(np.concatenate(sets), begins, wide=5)
    assert 0 < lists.wide.sum() < len(lists.wide)
    for i, one in enumerate(sets):
        for least in {1, 2, len(one) // 2, len(one)}:
            shared = {j: len(np.intersect1d(one, other)) for j, other in enumerate(sets) if j != i}
            assert lists.search(i, least) == {j: n for j, n in shared.items() if n >= least}


def test_a_large_group_of_near_copies_merges_short_lists_only(monkeypatch):
    import numpy as np

    # Made-up sets: 400 variants of one, a tenth to a third of each its own.
    rng = np.random.default_rng(4)
    sets = []
    for i in range(400):
        own = int(rng.integers(10, 34))
        sets.append(np.concatenate([np.sort(rng.choice(100, 100 - own, replace=False)), 1000 * (i + 1) + np.arange(own)]).astype(np.uint64))
    merge, merged = near_copies.heapq.merge, []
    monkeypatch.setattr(near_copies.heapq, "merge", lambda *lists: merged.append(sum(map(len, lists))) or merge(*lists))
    root = near_copies.group_links(np.concatenate(sets), np.arange(0, 40_001, 100))
    assert merged and max(merged) <= 100
    holds = np.zeros((400, 100))
    for i, one in enumerate(sets):
        holds[i, one[one < 100].astype(int)] = 1
    shared = holds @ holds.T
    near = 100 * shared >= 75 * (200 - shared)
    label = np.arange(400)
    for _ in range(400):
        label = np.minimum(label, np.where(near, label, 400).min(axis=1))
    assert root == label.tolist()


def test_one_of_equal_texts_stays(spark):
    rows = rows_with_repeats(5)
    docs = documents(spark, rows)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    plain = lambda text: re.sub(r"[\t-\r ]", "", text or "")
    texts = [plain(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({plain(text) for _, text in rows})
    for r in exact_copies.group_exact_copies(docs).collect():
        same = {(-len(t or ""), d) for d, t in rows if plain(t) == plain(dict(rows)[r["doc_id"]])}
        assert r["keep_id"] == min(same)[1]


def test_equal_texts_match_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    check_against_sql(exact_copies.exact_copies_job(spark, root), exact_copies.EXACT_COPIES_SQL, root)


def test_benchmark_windows_are_found_and_removed(spark):
    rows = rows_with_repeats(6)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = [(1, " ".join(words(rows[30][1])[:9])), (2, "two, words"), (3, None), (4, ""), (None, rows[40][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    found = {r["doc_id"]: r for r in benchmark_leaks.leak_report(docs, benchmark, window=4).collect()}
    leaking = set()
    for doc, text in rows:
        own, hit, whose = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            size = min(4, len(theirs))
            runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit |= set(range(i, i + size))
                    whose.add(str(item) if item is not None else "")
        assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["items"]) == (len(own), len(hit), sorted(whose))
        if hit:
            leaking.add(doc)
    assert leaking
    assert {r["doc_id"] for r in benchmark_leaks.drop_leaking_documents(docs, benchmark, window=4).collect()} == set(dict(rows)) - leaking
    cut = benchmark_leaks.remove_leaked_spans(docs, benchmark, window=4)
    assert cut.columns == docs.columns
    assert dict(cut.select("doc_id", "text").collect())[5] == ""


def _most_memory(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shingles_of_many_texts_take_little_memory_at_once():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(1000)) for i in range(1, 201)])
    assert texts.nbytes > 1_000_000

    def code_all():
        for _ in near_copies._shingle_sets(texts, 5):
            pass

    assert _most_memory(code_all) < 20 * texts.nbytes


def test_entries_are_joined_one_column_at_a_time():
    many, parts = 50_000, 10

    def join():
        found = [(np.full(many, i, np.uint64), np.arange(many), np.arange(many)) for i in range(parts)]
        key, doc, place = exchange.joined(found)
        assert len(key) == len(doc) == len(place) == many * parts and key[-1] == parts - 1

    assert _most_memory(join) < 5 * 8 * many * parts  # three columns, and less than two more
