"""Fill-in-the-middle, SentencePiece ids and token alignment against plain versions of the same rules."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import documents, rows_with_repeats
from tripmart.llm import alignment, infilling, sentence_pieces
from tripmart.llm.tokens import PieceEncoder, tokenizer_file

# Made-up fragments that meet in odd ways: marks, added tokens, spaces of several kinds, wide characters.
FRAGMENTS = [
    "a", "The", "é", " ", "  ", "\n", " \n", "\t", "'s", "'re", ".", "!!", "23", "\xa0", "<s>", "<P>", "<|endoftext|>",
    "<0x0A>", "漢", "\x00", "İ", "▁", "😀", "http", "://", "    ", "　", "​", "ﬁ", "\x1c", "\x85", "<", "S>", "M",
]


def odd_texts(seed: int, many: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(many)]


def corpus(seed: int) -> list[tuple[int | None, str | None]]:
    return rows_with_repeats(seed) + [(1000 + i, text) for i, text in enumerate(odd_texts(seed, 400))] + [(None, "no id"), (2000, "x" * 50_000)]


def plain_infilling(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc, len(units), "plain", None, None, text, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if h4 % 100 < 20:
        return doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def by_text(rows):
    return sorted(rows, key=repr)


def test_middles_move_to_the_end_and_back(spark):
    rows = corpus(11)
    found = infilling.restore_documents(infilling.infill_documents(documents(spark, rows))).collect()
    assert by_text(map(tuple, found)) == by_text(plain_infilling(*row) for row in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("suffix_first", [False, True])
def test_every_cut_can_be_undone(suffix_first):
    text = "<S<aé>M>".encode()
    for second in range(len(text) + 1):
        for first in range(second + 1):
            output = infilling.infill(text, first, second, suffix_first)
            parts = (b"<P>" + text[:first], b"<S>" + text[second:])
            assert output == b"".join(parts[::-1] if suffix_first else parts) + b"<M>" + text[first:second]
            assert infilling.restore(bytes(output), "spm" if suffix_first else "psm") == text


def test_sentence_piece_ids_equal_those_of_the_library(spark):
    rows, path = corpus(12), tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = sentence_pieces.decode_documents(sentence_pieces.encode_documents(documents(spark, rows), path), path).collect()
    expected = []
    for doc, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    assert by_text((r["doc_id"], bytes(r["ids"]), r["text"]) for r in found) == by_text(expected)


def test_shared_ends_equal_the_common_offsets():
    rng = random.Random(5)
    for _ in range(2000):
        length = rng.randrange(1, 60)
        a, b = (sorted({*rng.choices(range(1, length + 1), k=rng.randrange(length)), length}) for _ in "ab")
        common = sorted(set(a) & set(b))
        assert alignment.shared_ends(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in common]
    long = list(range(1, 50_001))
    assert len(alignment.shared_ends(long, long[::7] + [50_000])) == len(long[::7]) + 1


def aligned_plainly(texts):
    """(ids of a, ids of b, groups, links) of each text, from the common offsets of whole texts."""
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
    for text in texts:
        encoded = a.encode(f" {text}", add_special_tokens=False)
        ids_b = b.encode(text or "")
        bytes_a = [bytes(map(letters.get, token)) for token in encoded.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            yield [], [], "", []
            continue
        ends_a, ends_b = (dict(zip(accumulate(map(len, x)), ids)) for x, ids in ((bytes_a, encoded.ids), (bytes_b, ids_b)))
        groups, links, before = [], [], 0
        for cut in sorted(ends_a.keys() & ends_b.keys()):
            groups.append("|".join(",".join(str(i) for end, i in ends.items() if before < end <= cut) for ends in (ends_a, ends_b)))
            links.append((ends_a[cut], ends_b[cut]))
            before = cut
        yield encoded.ids, ids_b, ";".join(groups), links


def test_alignment_equals_common_offsets_of_whole_texts(spark, tmp_path):
    rows = [row for row in corpus(13) if row[0] != 2000]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = alignment.alignment_job(spark, str(tmp_path)).collect()
    plain = list(aligned_plainly(text for _, text in rows))
    counts = Counter(link for *_, links in plain for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [
        (doc, len(a), len(b), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for (doc, _), (a, b, groups, links) in zip(rows, plain)
    ]
    assert by_text(map(tuple, found)) == by_text(expected)


def test_empty_tables_have_no_tokens(spark, tmp_path):
    docs, path = documents(spark, []), tokenizer_file("piece_bpe_32k.model")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert infilling.restore_documents(infilling.infill_documents(docs)).count() == 0
    assert sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, path), path).count() == 0
    assert alignment.alignment_job(spark, str(tmp_path)).count() == 0


def test_jobs_cover_every_document(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    ids = sorted(r["doc_id"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect())
    for job in (infilling.infilling_job, sentence_pieces.sentence_pieces_job, alignment.alignment_job):
        assert sorted(r["doc_id"] for r in job(spark, root).collect()) == ids
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    restored = infilling.infilling_job(spark, root).select("doc_id", "restored_sha256")
    assert restored.exceptAll(texts).count() == 0


def test_encoding_many_texts_takes_little_memory():
    texts = pa.array(["a few words that stand in every text " * 100] * 2000)
    encoder = PieceEncoder(tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        assert len({ids.tobytes() for ids in encoder.encode(texts)}) == 1
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100e6
