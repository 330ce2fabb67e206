"""Groups of near copies: an exact similarity join on word shingles.

Two texts that share three quarters of their shingles also share some among
the first shingles in any fixed order, so only those are compared across the
corpus. Shingles that many texts hold come last in the order, so that a common
passage does not make texts meet. Documents that meet are searched together.
For each document in question, those that share enough shingles with it are
found from inverted lists: short lists are merged with a heap, the longest are
only probed for the documents that could still reach the count (DivideSkip).
In a large group of near copies most lists name a large part of the group. These
are probed for many documents at once, as a product of matrices.

Where more documents meet than one task should hold, each is first compared
with a few of them, the hubs. That connects most of a large group of near
copies. The others are then searched for in blocks, each pair of blocks by itself.
"""

from __future__ import annotations

import heapq
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import codes, exchange
from tripmart.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 75
"""Per cent of the shingles of either text that both have."""

SPARE = 15
"""Per cent of a text's shingles compared beyond those needed; texts that match in less than that are no candidates."""

SAMPLE = 10_000
"""So many texts are looked at to find the shingles that many texts hold."""

COMMON = 10
"""A shingle held by as many texts of the sample is common."""

MOST_COMMON = 1_000_000
"""No more common shingles than these are told apart; every task holds them."""

BLOCK = 1_000_000
"""Shingles of the documents in one block."""

HUBS = 8
"""Documents that all others at a large meeting point are compared with."""

HUB_SHINGLES = 4_000_000
"""Shingles of all hubs together; every task holds them."""

WIDE = 64
"""Shorter inverted lists are never probed as a matrix."""

WIDE_SHARE = 8
"""A list is probed as a matrix if it names more than one in so many sets."""

SEARCHED = 64
"""Sets searched for at once."""

CHUNK = 1 << 18
"""Bytes of text whose shingles are coded together. Each takes some forty bytes of memory."""

SENT = 1 << 22
"""Bytes of shingle sets sent on together."""

GROUP_LIMIT = 200_000
"""Shingles held by more documents are dealt out by their first document without meeting in one task."""


NONE = np.zeros(0, np.uint64)


def _held(codes_sorted: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Which of ``gram`` are among the sorted codes."""
    if not len(codes_sorted):
        return np.zeros(len(gram), bool)
    return codes_sorted[np.minimum(np.searchsorted(codes_sorted, gram), len(codes_sorted) - 1)] == gram


def _shingle_sets(column: pa.Array, shingle: int, common: np.ndarray = NONE):
    """(first row, codes of all distinct shingles by text, where each text's begin) of each chunk.

    A text's codes ascend, first those that are not in ``common``, then those that are.
    """
    for first, data, offsets in codes.chunks(column, CHUNK):
        word, bounds = codes.words(codes.LOWER[data], offsets)
        gram = codes.grams(word, shingle)
        start = np.flatnonzero(codes.windows(bounds, shingle, len(gram)))
        row = np.searchsorted(bounds, start, "right") - 1
        gram = gram[start]
        sizes = np.diff(bounds)
        for i in np.flatnonzero((sizes > 0) & (sizes < shingle)):  # too short: the whole text is one shingle
            gram = np.append(gram, codes.grams(word[bounds[i] : bounds[i + 1]], int(sizes[i])) ^ np.uint64(sizes[i]))
            row = np.append(row, i)
        order = np.lexsort((gram, _held(common, gram), row) if len(common) else (gram, row))
        gram, row = gram[order], row[order]
        fresh = exchange.changed(gram, row)
        gram, row = gram[fresh], row[fresh]
        yield first, gram, np.searchsorted(row, np.arange(len(bounds)))


def _sets_summed(texts: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, sum, mix) of every text; equal sets have equal sums."""

    def summed(batches):
        for batch in batches:
            out = []
            for _, gram, begins in _shingle_sets(batch.column("text"), shingle):
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (gram, codes.mix(gram))]
                out.append([np.diff(begins), *(np.diff(s[begins]).view(np.int64) for s in sums)])
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "sum", "mix"])

    return texts.mapInArrow(summed, "doc_id long, n_shingles long, sum long, mix long")


def _common_shingles(texts: DataFrame, rows: int, shingle: int) -> np.ndarray:
    """Sorted codes of shingles that many texts hold, judged by a sample."""

    def sampled(batches):
        for batch in batches:
            for _, gram, _ in _shingle_sets(batch.column("text"), shingle):
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64))], ["gram"])

    sample = texts.sample(min(1.0, SAMPLE / max(rows, 1)), seed=1).mapInArrow(sampled, "gram long")
    held = sample.groupBy("gram").count().where(F.col("count") >= COMMON).orderBy(F.desc("count")).limit(MOST_COMMON)
    return np.sort(held.select("gram").toArrow()["gram"].to_numpy().astype(np.int64).view(np.uint64))


def _first_shingles(shingle: int, similarity: int, common: np.ndarray):
    """A text's first shingles: as many as a similar text may lack, and some to spare."""

    def occurrences(batch: pa.RecordBatch):
        ids, found = batch.column("doc_id").to_numpy(), []
        for first, gram, begins in _shingle_sets(batch.column("text"), shingle, common):
            size = np.diff(begins)
            count = np.minimum(size * (100 - similarity) // 100 + _spare(size), size)
            rank = np.arange(len(gram)) - np.repeat(begins[:-1], size)
            taken = rank < np.repeat(count, size)
            found.append((gram[taken], np.repeat(ids[first : first + len(size)], size)[taken], rank[taken]))
        return exchange.joined(found)

    return occurrences


def _spare(size: np.ndarray) -> np.ndarray:
    return size * SPARE // 100 + 1


def linked(shared: int, one: int, other: int, similarity: int) -> bool:
    return 100 * shared >= similarity * (one + other - shared)


class InvertedLists:
    """Finds the sets that share at least a given number of elements with one of them."""

    def __init__(self, elements: np.ndarray, begins: np.ndarray, wide: int = WIDE):
        self.begins, self.size = begins, np.diff(begins)
        owner = np.repeat(np.arange(len(self.size)), self.size)
        self.element = np.unique(elements, return_inverse=True)[1]
        order = np.argsort(self.element, kind="stable")
        self.owners = owner[order]
        self.heads = np.searchsorted(self.element[order], np.arange(int(self.element.max(initial=-1)) + 2))
        self.places = self.element[order].astype(np.int64) * len(self.size) + self.owners
        self.wide = np.diff(self.heads) > max(wide, len(self.size) // WIDE_SHARE)
        # Few elements are held so widely: the matrix has at most WIDE_SHARE cells for each element of each set.
        self.holds = np.zeros((len(self.size), int(self.wide.sum())), np.float32)
        inside = self.wide[self.element]
        self.holds[owner[inside], (np.cumsum(self.wide) - 1)[self.element[inside]]] = 1

    def shared_widely(self, queries: list[int]) -> np.ndarray:
        """For each query, how many widely held elements every set shares with it."""
        return (self.holds[queries] @ self.holds.T).astype(np.int64)

    def search(self, query: int, least: int, widely: np.ndarray | None = None) -> dict[int, int]:
        """Sets that share ``least`` elements or more with set ``query``, and how many.

        ``widely`` is the query's row of :meth:`shared_widely`.
        """
        total = self.shared_widely([query])[0] if widely is None else widely.copy()
        element = self.element[self.begins[query] : self.begins[query + 1]]
        needed = least - int(self.wide[element].sum())
        element = element[~self.wide[element]]
        length = self.heads[element + 1] - self.heads[element]
        element = element[np.argsort(length, kind="stable")]
        long = max(0, min(needed - 1, int(needed / (0.01 * log(int(length.max(initial=0)) + 1) + 1))))
        short, long_ones = element[: len(element) - long], element[len(element) - long :]
        lists = [self.owners[self.heads[e] : self.heads[e + 1]].tolist() for e in short]
        for owner, same in groupby(heapq.merge(*lists)):
            total[owner] += sum(1 for _ in same)
        total[query] = 0
        able = np.flatnonzero(total >= least - long)
        if long and len(able):
            probes = long_ones.astype(np.int64)[:, None] * len(self.size) + able
            at = np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)
            total[able] += (self.places[at] == probes).sum(axis=0)
            able = able[total[able] >= least]
        return dict(zip(able.tolist(), total[able].tolist()))


def group_links(elements: np.ndarray, begins: np.ndarray, similarity: int = SIMILARITY) -> list[int]:
    """For each of several sets the first one it is connected with by links between them.

    The set most others resemble is compared with all at once. Then every set
    outside the largest class is searched for; what lies in it is connected
    already, and links out of it are found from their other end.
    """
    lists = InvertedLists(elements, begins)
    size = lists.size.tolist()
    root = list(range(len(size)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    members = {i: [i] for i in root}

    def unite(i: int, j: int) -> None:
        i, j = sorted((find(i), find(j)))
        if i != j:
            root[j] = i
            members[i] += members.pop(j)

    asked = np.zeros(len(size), bool)

    def compare_with_all(i: int) -> None:
        asked[i] = True
        own = np.zeros(len(lists.heads), bool)
        own[lists.element[begins[i] : begins[i + 1]]] = True
        shared = np.add.reduceat(own[lists.element], begins[:-1], dtype=np.int64)
        for j in np.flatnonzero(100 * shared >= similarity * (size[i] + lists.size - shared)).tolist():
            unite(i, j)

    for i in range(min(8, len(size))):  # large classes mostly form around any of their members
        if len(members[find(0)]) < len(size):
            compare_with_all(i * len(size) // min(8, len(size)))
    largest = max(members, key=lambda r: len(members[r]))
    for first in range(0, len(size), SEARCHED):
        outside = [i for i in range(first, min(first + SEARCHED, len(size))) if not asked[i] and find(i) != find(largest)]
        for i, widely in zip(outside, lists.shared_widely(outside) if outside else ()):
            if find(i) == find(largest):
                continue
            for j, shared in lists.search(i, ceil(similarity * size[i] / 100), widely).items():
                if linked(shared, size[i], size[j], similarity):
                    unite(i, j)
                    if find(i) == find(largest):
                        break
    return [find(i) for i in range(len(size))]


def _meeting_points(marked: DataFrame, shingle: int, similarity: int, hot: dict[int, int], common: np.ndarray) -> DataFrame:
    """For every candidate the first document of each shingle it shares, packed as places."""
    buckets = exchange.bucket_count(marked.sparkSession)
    hot_keys = np.array(sorted(hot), np.uint64)
    hot_first = np.array([hot[k] for k in sorted(hot)], np.int64)

    def send(batches):
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            ranks, edges = exchange.places_in(batch)
            for first, gram, begins in _shingle_sets(batch.column("text"), shingle, common):
                rows = len(begins) - 1
                count = np.diff(edges[first : first + rows + 1])
                mine = ranks[edges[first] : edges[first + rows]]
                # A similar text may be smaller, and have fewer to spare.
                enough = np.repeat(count >= _spare(np.diff(begins) * similarity // 100), count)
                at = np.minimum(mine + np.repeat(begins[:-1], count), len(gram) - 1)[enough]
                found.append((gram[at], np.repeat(ids[first : first + rows], count)[enough], at[:0]))  # places are not needed
            key, doc, _ = exchange.joined(found)
            known, first_doc = np.zeros(len(key), bool), np.zeros(len(key), np.int64)
            home = (key % np.uint64(buckets)).astype(np.int32)
            if len(hot_keys):
                at = np.minimum(np.searchsorted(hot_keys, key), len(hot_keys) - 1)
                known = hot_keys[at] == key
                first_doc[known] = hot_first[at[known]]
                home[known] = exchange.spread(doc[known]) % np.uint64(buckets)
            if len(key):
                yield exchange.pack(home, buckets, key=key, doc=doc, known=known, first=first_doc)

    def answer(batches):
        x = exchange.unpack(batches, key="u8", doc="i8", known="?", first="i8")
        order = np.lexsort((x["doc"], x["key"], x["known"]))
        order = order[exchange.changed(x["doc"][order], x["key"][order])]  # repeated rows count once
        key, doc, known, first = (x[n][order] for n in ("key", "doc", "known", "first"))
        if len(key):
            heads = np.flatnonzero(exchange.changed(key, known))
            sizes = np.diff(np.append(heads, len(key)))
            first = np.where(known, first, np.repeat(doc[heads], sizes))
            met = known | np.repeat(sizes > 1, sizes)
            if met.any():
                yield exchange.for_documents(doc[met], first[met], buckets)

    fields = "bucket int, key binary, doc binary, known binary, first binary"
    return marked.mapInArrow(send, fields).repartitionById(buckets, "bucket").mapInArrow(answer, exchange.PLACES)


def _needed(points: np.ndarray, spare: int) -> list[int]:
    """The meeting points a document must go to.

    Similar documents share at least ``spare`` of these shingles. If each of
    two leaves out points that stand for less than half as many, one they
    share is left.
    """
    point, count = np.unique(points, return_counts=True)
    order = np.argsort(count, kind="stable")
    return point[order[2 * np.cumsum(count[order]) >= spare]].tolist()


def _meetings(points: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """(doc_id, size, point): the meeting points each document must go to, and how many shingles it has."""

    def needed(batches):
        for batch in batches:
            ids, size = batch.column("doc_id").to_numpy(), batch.column("size").to_numpy()
            places, edges = exchange.places_in(batch)
            found = [_needed(places[edges[i] : edges[i + 1]], int(spare)) for i, spare in enumerate(_spare(size * similarity // 100))]
            row = np.repeat(np.arange(len(ids)), [len(f) for f in found])
            point = np.array([p for f in found for p in f], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(size[row]), pa.array(point)], ["doc_id", "size", "point"])

    return exchange.per_document(points).join(sizes, "doc_id").mapInArrow(needed, "doc_id long, size long, point long")


def _hubs(heavy: DataFrame) -> dict[int, list[int]]:
    """Some documents of each large meeting point, of the largest first while tasks can hold them."""
    chosen = heavy.where(F.expr(f"pmod(xxhash64(doc_id), greatest(docs div {HUBS}, 1)) = 0")).select("total", "point", "doc_id", "size").collect()
    hubs: dict[int, list[int]] = {}
    held = 0
    for _, point, doc, size in sorted(chosen, key=lambda r: (-r["total"], r["point"], r["doc_id"])):
        if len(hubs.get(point, ())) < HUBS and held + size <= HUB_SHINGLES:
            hubs.setdefault(point, []).append(doc)
            held += size
    return hubs


def _compared_with_hubs(single: DataFrame, heavy: DataFrame, hubs: dict[int, list[int]], shingle: int, similarity: int) -> DataFrame:
    """(doc_id, point, size, near): bit i of ``near`` is set if the document is linked with the point's hub i."""

    def contents(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, gram, begins in _shingle_sets(batch.column("text"), shingle):
                content = [gram[a:b].tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(ids[first : first + len(content)]), pa.array(content, pa.binary())], ["doc_id", "content"])

    ids = sorted({doc for docs in hubs.values() for doc in docs})
    held = single.where(F.col("doc_id").isin(ids)).mapInArrow(contents, "doc_id long, content binary").collect()
    sets = {r["doc_id"]: np.frombuffer(bytes(r["content"]), np.uint64) for r in held}

    def compare(batches):
        for batch in batches:
            ids, out = batch.column("doc_id").to_numpy(), []
            points, edges = exchange.places_in(batch)
            for first, gram, begins in _shingle_sets(batch.column("text"), shingle):
                for i in range(len(begins) - 1):
                    own = gram[begins[i] : begins[i + 1]]
                    for point in points[edges[first + i] : edges[first + i + 1]].tolist():
                        near = 0
                        for bit, hub in enumerate(hubs.get(point, ())):
                            if linked(int(_held(sets[hub], own).sum()), len(own), len(sets[hub]), similarity):
                                near |= 1 << bit
                        out.append((int(ids[first + i]), point, len(own), near))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "point", "size", "near"])

    marked = single.join(heavy.groupBy("doc_id").agg(F.collect_list("point").alias("places")), "doc_id")
    return marked.mapInArrow(compare, "doc_id long, point long, size long, near long")


def _classes(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(hubs, size) of what is connected over common hubs, from (hubs, size) of documents; the largest first."""
    classes: list[tuple[int, int]] = []
    for near, size in found:
        touched = [c for c in classes if c[0] & near]
        classes = [c for c in classes if not c[0] & near]
        for other, more in touched:
            near, size = near | other, size + more
        classes.append((near, size))
    return sorted(classes, key=lambda c: -c[1])


def deal_meetings(single: DataFrame, met: DataFrame, shingle: int, similarity: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Cells of bounded size in which documents are searched, (doc_id, size, cell), and links found on the way, (a, b).

    A meeting point of up to ``block`` shingles is one cell. At a larger one,
    documents connected with most others over the hubs need not be compared
    with each other. Each of the rest meets every document of the point in
    some cell: a cell is one block of the rest and one of all.
    """
    spark = met.sparkSession
    gathered = met.groupBy("point").agg(F.sum("size").alias("total"), F.count("*").alias("docs"))
    large = exchange.stored(gathered.where(F.col("total") > block))
    cells = met.join(F.broadcast(large), "point", "left_anti").select("doc_id", "size", F.col("point").alias("cell"))
    if large.isEmpty():
        return cells, spark.createDataFrame([], "a long, b long")
    heavy = met.join(F.broadcast(large), "point")
    hubs = _hubs(heavy)
    compared = exchange.stored(_compared_with_hubs(single, heavy, hubs, shingle, similarity))
    by_point: dict[int, list[tuple[int, int]]] = {}
    for point, near, size in compared.groupBy("point", "near").agg(F.sum("size")).collect():
        by_point.setdefault(point, []).append((near, size))
    connected, layout = [], []
    for point, found in by_point.items():
        classes = _classes([f for f in found if f[0]])
        for near, _ in found:
            for i, (members, _) in enumerate(classes):
                if near & members:
                    connected.append((point, near, hubs[point][(members & -members).bit_length() - 1], i == 0))
        total = sum(size for _, size in found)
        rest = total - (classes[0][1] if classes else 0)
        if rest:
            layout.append((point, -(-rest // block), -(-total // block)))
    known = F.broadcast(spark.createDataFrame(connected, "point long, near long, hub long, settled boolean"))
    links = compared.join(known, ["point", "near"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    blocks = F.broadcast(spark.createDataFrame(layout, "point long, down long, across long"))
    own = "pmod(xxhash64(doc_id, 1), down)", "pmod(xxhash64(doc_id, 2), across)"
    as_any = f"transform(sequence(0L, down - 1), i -> i * across + {own[1]})"
    as_rest = f"transform(sequence(0L, across - 1), j -> {own[0]} * across + j)"
    dealt = compared.join(blocks, "point").join(known, ["point", "near"], "left").select(
        "doc_id", "size", "point", F.explode(F.expr(f"if(coalesce(settled, false), {as_any}, array_union({as_any}, {as_rest}))")).alias("part")
    )
    return cells.unionByName(dealt.select("doc_id", "size", F.xxhash64("point", "part").alias("cell"))), links


def _links(single: DataFrame, cells: DataFrame, shingle: int, similarity: int, block: int) -> DataFrame:
    """(a, b): enough links to connect whatever similar documents meet in a cell."""
    volume = cells.agg(F.sum("size")).first()[0] or 0
    buckets = max(exchange.bucket_count(single.sparkSession), -(-volume // (4 * block)))

    def send(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            places, edges = exchange.places_in(batch)
            home = (exchange.spread(places) % np.uint64(buckets)).astype(np.int32)
            out: list[tuple[int, int, int, bytes]] = []
            held = 0
            for first, gram, begins in _shingle_sets(batch.column("text"), shingle):
                for i in range(len(begins) - 1):
                    content = gram[begins[i] : begins[i + 1]].tobytes()
                    for k in range(edges[first + i], edges[first + i + 1]):
                        out.append((home[k], places[k], ids[first + i], content))
                        held += len(content)
                        if held > SENT:
                            yield packed(out)
                            out, held = [], 0
            if out:
                yield packed(out)

    def packed(out):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema.names)

    def search(batches):
        found = pa.Table.from_batches(list(batches), schema).sort_by([("cell", "ascending"), ("doc", "ascending")])
        cell, doc = found["cell"].to_numpy(), found["doc"].to_numpy()
        heads = np.flatnonzero(exchange.changed(cell, doc))  # repeated rows count once
        edges = np.append(np.flatnonzero(exchange.changed(cell[heads])), len(heads))
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                rows = heads[a:b]
                content = found["content"].take(pa.array(rows)).to_pylist()
                begins = np.concatenate([[0], np.cumsum([len(c) // 8 for c in content])])
                root = group_links(np.frombuffer(b"".join(content), np.uint64), begins, similarity)
                mine = doc[rows]
                joined = [(i, r) for i, r in enumerate(root) if i != r]
                if joined:
                    i, r = np.array(joined).T
                    yield pa.RecordBatch.from_arrays([pa.array(mine[i]), pa.array(mine[r])], ["a", "b"])

    schema = pa.schema([("bucket", pa.int32()), ("cell", pa.int64()), ("doc", pa.int64()), ("content", pa.binary())])
    marked = single.join(cells.groupBy("doc_id").agg(F.collect_list("cell").alias("places")), "doc_id")
    sent = marked.mapInArrow(send, "bucket int, cell long, doc long, content binary")
    return sent.repartitionById(buckets, "bucket").mapInArrow(search, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Per row: (doc_id, n_shingles, component_id).

    A text's shingles are its runs of ``shingle`` words (separated by ASCII
    white space, A-Z in lower case); a shorter text is one shingle. Texts are
    linked if they share ``similarity`` per cent of the shingles that either
    has. ``component_id`` is the smallest id a document reaches over links,
    its own included. Texts that are null or have no word are linked with
    none. Rows that share an id share its component; a null id counts as the
    smallest. Columns other than ``doc_id`` and ``text`` are ignored. Where
    documents of more than ``block`` shingles meet, they are searched in parts.
    """
    texts = exchange.text_column(docs)
    sets = exchange.stored(_sets_summed(texts, shingle))
    alike = ["n_shingles", "sum", "mix"]
    first = sets.where("n_shingles > 0").groupBy(alike).agg(F.min("doc_id").alias("first"))
    single = texts.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    common = _common_shingles(texts, sets.count(), shingle)
    shared = exchange.stored(exchange.repeated_places(single, _first_shingles(shingle, similarity, common), hot=GROUP_LIMIT))
    # Each stands for more than GROUP_LIMIT documents, so there are few.
    hot = {r["hot_key"] % 2**64: r["hot_doc"] for r in shared.where("hot_key is not null").collect()}
    points = _meeting_points(single.join(exchange.per_document(shared), "doc_id"), shingle, similarity, hot, common)
    sizes = sets.where("n_shingles > 0").groupBy("doc_id").agg(F.min("n_shingles").alias("size"))
    cells, links = deal_meetings(single, exchange.stored(_meetings(points, sizes, similarity)), shingle, similarity, block)
    links = links.unionByName(_links(single, cells, shingle, similarity, block))
    component = connected_components(links)
    own = sets.join(first, alike, "left").withColumn("first", F.coalesce("first", "doc_id"))
    out = own.join(component.withColumnRenamed("doc_id", "first"), "first", "left")
    return exchange.with_missing_ids(out.select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))).withColumn(
        "component_id", F.nullif("component_id", F.lit(exchange.NO_ID))
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of smallest id; columns unchanged."""
    groups = group_near_copies(docs).where("not (doc_id <=> component_id)").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(groups, docs.doc_id == groups._id, "left_anti")


def near_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return group_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
