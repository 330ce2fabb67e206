"""Language, token, packing, shard and page operators."""

import io
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, rows_with_repeats
from tripmart.llm import benchmark_leaks, byte_repeats, exact_copies, languages, main_text, near_copies, packing, passages, shards, token_files
from tripmart.llm.tokens import PieceEncoder, tokenizer_file


def test_held_out_languages_are_recognised(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held_out = languages.languages_job(spark, root).where("held_out").join(truth, "doc_id")
    right, total = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = languages.train(spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "de"), (4, "x", None)], "doc_id long, text string, lang string"))
    docs = documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the cat"), (None, "le chat")])
    found = {r["doc_id"]: (r["lang_pred"], r["score"] > 0.5) for r in languages.identify(docs, model).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True), None: ("fr", True)}
    assert languages.keep_identified(docs, model).columns == docs.columns


def test_scoring_many_texts_takes_little_memory():
    texts = pa.array(["a few words that stand in every text " * 100] * 1000)
    columns = [np.zeros(languages.FEATURES, np.float32), np.ones(languages.FEATURES, np.float32)]
    tracemalloc.start()
    try:
        assert set(languages._score(texts, ["en", "fr"], columns)[0]) == {"fr"}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25e6


def test_known_languages_keep_rows_of_large_batches(spark):
    # Made-up texts: every third has no letter.
    model = languages.train(spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr")], "doc_id long, text string, lang string"))
    rows = [(i, (None, "the cat", "le chat")[i % 3]) for i in range(2500)]
    kept = languages.keep_identified(documents(spark, rows).coalesce(1), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(2500) if i % 3]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    rng = random.Random(1)
    parts = ["a", "The", "é", " ", "  ", "\n", " \n", "\t", "'s", "'", "'re", ".", "!!", "23", "«", "\xa0", "<|endoftext|>", "　", "é", "漢", "\x1c", "\r\n", "\x00", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    # Made-up words whose letters are chosen so that simple polynomial codes of both are equal.
    swapped = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]
    texts += [" ".join(swapped), *swapped, "a<|ENDOFTEXT|>b"]
    whole = Tokenizer.from_file(tokenizer_file(name))
    found = [ids.tolist() for ids in PieceEncoder(tokenizer_file(name)).encode(pa.array(texts))]
    assert found == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_token_file_gives_single_documents():
    rng = np.random.default_rng(3)
    wrote = [(i, rng.integers(0, 50_000, rng.integers(0, 40_000)).astype(np.uint32)) for i in range(20)]
    stream = io.BytesIO()
    assert token_files.write_file(stream, wrote) == (20, sum(len(ids) for _, ids in wrote))
    file = token_files.TokenFile(stream)
    assert len(file.frames) > 3
    assert [(d, ids.tolist()) for d, _, ids in file.read()] == [(d, ids.tolist()) for d, ids in wrote]
    assert [(d, ids.tolist()) for d, _, ids in file.read({7, 19})] == [(d, wrote[d][1].tolist()) for d in (7, 19)]
    damaged = bytearray(stream.getvalue())
    damaged[100] ^= 1
    with pytest.raises(Exception):
        list(token_files.TokenFile(io.BytesIO(bytes(damaged))).read({0}))


def test_token_files_keep_corpus_order(spark, tmp_path):
    rows = rows_with_repeats(7)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    files = token_files.write_token_files(documents(spark, rows), str(tmp_path), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = token_files.read_token_files(spark, files).orderBy("start").collect()
    start = 0
    for (doc, text), r in zip(sorted(rows, key=lambda r: (r[0], r[1] or "")), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc, start, len(ids))
        assert bytes(r["ids"]) == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_packed_sequences_hold_every_id_once(spark):
    rows, capacity = rows_with_repeats(8), 64
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = packing.pack_documents(documents(spark, rows), tokenizer_file("word_bpe_49k.json"), 0, capacity).toPandas()
    expected = []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(doc, i, i * capacity, len(p := ids[i * capacity : (i + 1) * capacity]), zlib.crc32(p.tobytes())) for i in range(-(-len(ids) // capacity))]
    assert sorted(map(tuple, found.iloc[:, :5].values.tolist())) == sorted(expected)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= capacity
    assert found.sequence_id.nunique() <= 1.05 * found.length.sum() / capacity + 1


def test_sequences_that_do_not_combine_stay_spread(spark):
    lengths = [33 + i % 20 for i in range(4000)] + [1] * 40
    pieces = spark.createDataFrame([(n, bytearray(b"x")) for n in lengths], "length int, members binary")
    packed = packing.pack(pieces, 64, room=2, task_items=600).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in packed.groupBy("part").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000
    assert packed.agg(F.sum("length"), F.sum(F.length("members"))).first()[:] == (sum(lengths), len(lengths))


def test_shards_have_equal_counts_and_all_rows(spark, tmp_path):
    rows = rows_with_repeats(9) + [(None, None)]
    for name in ("one", "two"):
        shards.write_shuffled_shards(documents(spark, rows), str(tmp_path / name), shards=7, seed=4, bucket_bytes=1000)
    one, two = (sorted((r["shard"], r["slot"], r["doc_id"], r["text"]) for r in spark.read.parquet(str(tmp_path / n)).collect()) for n in ("one", "two"))
    assert one == two
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(((d, t) for _, _, d, t in one), key=key) == sorted(rows, key=key)
    sizes = [sum(s == shard for s, *_ in one) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert [slot for _, slot, *_ in one] == [i for size in sizes for i in range(size)]


def test_main_text_of_pages(spark):
    # Made-up pages: two of one site without an article element, and one with.
    page = "<head><title>t</title></head><nav>menu</nav><p>Site of all things</p><p>{}</p><div class='cookie-notice'>ok?</div><p>All rights reserved</p>"
    rows = [
        (1, "http://a.org/x/1", page.format("First &amp; only<br>story")),
        (2, "http://a.org/x/2", page.format("Second <b>st</b>ory")),
        (3, "http://a.org/y", "<div>Site of all things</div><article><h1>Head</h1>\n Site of  all things<script>1<2</script></article><footer>f"),
        (4, None, "plain"), (5, "http://[", None), (6, "http://b.org/", ""),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        1: "First & only story", 2: "Second story", 3: "Head Site of all things", 4: "plain", 5: "", 6: "",
    }


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_copies_of_a_page_and_partitions_do_not_change_its_text(spark, partitions):
    # Made-up pages of one site without an article element, each under three URLs.
    rows = [(3 * i + k, f"http://a.org/{i:02}{tail}", f"<p>Menu</p><p>Story {i}</p><p>Rights</p>") for i in range(12) for k, tail in enumerate(["", "?utm_source=feed", "?x=1"])]
    before = {n: spark.conf.get(n) for n in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r["page_id"], r["text"]) for r in found) == [(i, f"Story {i // 3}") for i in range(36)]


# Made-up pages whose markup leaves out tags or names parts by class.
@pytest.mark.parametrize("html, text", [
    ("<title>t</title><p>No end of head", "No end of head"),
    ("<html><head><title>t</title><body><article>Story</article>", "Story"),
    ("<head><title>t</title>Bare text", "Bare text"),
    ('<body class="home header-fixed"><article class="post has-sidebar"><p>Story</article>', "Story"),
    ('<div class="page with-sidebar"><p>Story</div><div class="site-sidebar">Links</div>', "Story"),
    ('<p class="ad">Buy<p>Real text.', "Real text."),
    ('<ul><li class="ad">Buy<li>Real<ul><li class="promo">Buy</ul> item</ul>', "Real item"),
    ("<nav><a>Menu</nav></a><p>One</b> two</i></p>", "One two"),
    ("<table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table>", "Cell Next"),
    ("<p/>One<br/>two<article/>", "One two"),
])
def test_markup_that_browsers_accept_keeps_its_text(html, text):
    assert " ".join(line for line, _ in main_text.page_lines(html)) == text


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for size in [12] * 300 + [700]:
        ours, theirs = (rng.choices("abcdefg"[: rng.randrange(1, 8)], k=rng.randrange(size)) for _ in "ab")
        best = [0] * (len(theirs) + 1)
        for line in ours:
            best = _next_row(best, line, theirs)
        found = [ours[i] for i in sorted(main_text.common_lines(ours, theirs))]
        rest = iter(theirs)
        assert all(line in rest for line in found) and len(found) == best[-1]
    repeated = ["the same line"] * 20_000
    assert len(main_text.common_lines(repeated, repeated[1:])) == 19_999


def _next_row(row, line, theirs):
    out = [0]
    for j, other in enumerate(theirs):
        out.append(row[j] + 1 if line == other else max(row[j + 1], out[-1]))
    return out


def test_a_page_whose_copies_fill_partitions_is_compared_with_its_neighbours(spark):
    # Made-up pages: one story stands under many URLs between two others.
    story = "<p>Menu</p><p>Story {}</p><p>Rights</p>"
    rows = [(0, "http://a.org/a", story.format(0))] + [(i, f"http://a.org/b{i:04}", story.format(1)) for i in range(1, 300)] + [(300, "http://a.org/c", story.format(2))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("of the table")).withColumn("key", F.lit(1))
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: f"Story {0 if not i else 2 if i == 300 else 1}" for i in range(301)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = languages.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    shards.write_shuffled_shards(docs, str(tmp_path / "shards"))
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json"), 2)
    for result in (
        passages.remove_repeated_passages(docs), byte_repeats.remove_repeated_bytes(docs), near_copies.group_near_copies(docs),
        exact_copies.group_exact_copies(docs), benchmark_leaks.leak_report(docs, benchmark), languages.identify(docs, model),
        token_files.read_token_files(spark, files), packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
