"""Vector codes, web archives and token alignment against brute force on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lodgepanel.llm import byte_bpe, token_alignment, vector_codes, warc

VECTORS = "vec_id long, embedding array<float>, label string, code string"


def coded_by_all_pairs(vectors):
    """Codes, errors and codebooks by comparing every part with every entry in each round."""
    whole = np.floor(np.array([v for _, v in sorted(vectors)], "f8") * 1024).astype("i8")
    parts = whole.reshape(len(whole), 4, -1)
    books = parts[:256].swapaxes(0, 1).copy()
    for rounds_left in range(4, -1, -1):
        distances = ((parts.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if rounds_left:
            for part, entry in {(p, e) for p in range(4) for e in codes[p]}:
                own = parts[codes[part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return codes.T, distances.min(2).T, books


def test_vector_codes_equal_a_full_search(spark):
    random = np.random.default_rng(5)
    centres = random.normal(0, 0.3, (30, 8))
    made = [(k, (centres[k % 30] + random.normal(0, 0.05, 8)).astype("f4").tolist()) for k in range(900)]
    made += [(900 + k, made[3][1]) for k in range(300)] + [(-1 - k, made[3][1]) for k in range(5)]
    # Made up: vectors that can't be used.
    unusable = [(5000, None), (5001, [None] + [0.0] * 7), (5002, [float("nan")] * 8), (5003, [float("-inf")] * 8)]
    table = spark.createDataFrame([(i, v, None if i % 3 else "x", "clash") for i, v in made + unusable], VECTORS).repartition(5)
    codes, books = vector_codes.compress_vectors(table)
    found = {r.vec_id: (r.code, r.errors, r.embedding) for r in vector_codes.restored_vectors(codes, books).collect()}
    expected, errors, expected_books = coded_by_all_pairs(made)
    assert np.array_equal(books, expected_books) and len(found) == len(made)
    for (vec_id, vector), code, error in zip(sorted(made), expected, errors, strict=True):
        assert found[vec_id][:2] == (code.tolist(), error.tolist())
        assert np.abs(np.array(found[vec_id][2]) - vector).max() <= np.sqrt(error.sum()) / 1024 + 1e-3


def test_few_no_and_uneven_vectors(spark):
    few = spark.createDataFrame([(k, [float(k)] * 4, "a", None) for k in range(3)] + [(None, [1.0] * 4, None, None)], VECTORS)
    codes, books = vector_codes.compress_vectors(few)
    assert books.shape == (4, 4, 1) and {r.vec_id: r.code for r in codes.collect()} == {0: [0] * 4, 1: [1] * 4, 2: [2] * 4, None: [1] * 4}
    assert vector_codes.compress_vectors(few.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(few.union(spark.createDataFrame([(9, [1.0] * 8, "a", None)], VECTORS)))


def test_searches_agree_at_any_size():
    random = np.random.default_rng(1)
    for scale in (3, 1000, 2**27):
        parts, book = random.integers(-scale, scale, (200, 4)), random.integers(-scale, scale, (40, 4))
        exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, c, strict=True)) for c in book] for x in parts]
        assert vector_codes.squared_distances(parts, book).tolist() == exact
        code, near, bound = vector_codes.search_all(parts, book, 6)
        moved_book = book + random.integers(-scale // 50 - 1, scale // 50 + 2, book.shape)
        moved = np.sqrt(((moved_book - book) ** 2).sum(1)) * 1.000001
        again, near, bound, _ = vector_codes.search_near(parts, moved_book, moved, code, near, bound)
        now = vector_codes.squared_distances(parts, moved_book)
        assert np.array_equal(again, now.argmin(1))
        kept = np.take_along_axis(now, near, 1)
        assert (bound[:, :-1] <= np.sqrt(kept) + 1e-9).all()


def test_archives_give_pages_back(spark, tmp_path):
    # Made up: repeated and empty payloads, a url with a line break, an id that repeats.
    made = [(k, f"http://site.example/{k}", f"<p>page {k} é</p>" * 50, "clash") for k in range(40)]
    made += [(50, None, None, "x"), (51, "http://a.example/\r\nWARC-Type: x", "", None), (60, "u", made[7][2], None), (3, "v", "other", None), (3, "w", "other", None), (None, "n", made[7][2], None), (-9, "long", "x" * 3_000_000, None)]
    table = spark.createDataFrame(made, "page_id long, url string, html string, payload string").repartition(4)
    manifests = []
    for name, rows in (("one", table), ("two", table.repartition(7))):
        manifest = warc.write_archives(rows, f"file://{tmp_path}/{name}", file_bytes=1500, shard_bytes=20_000)
        manifests.append(sorted(map(tuple, manifest.collect())))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 5
    for name, records, size, digest in manifests[0]:
        content = (tmp_path / "one" / name).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (size, digest)
        assert gzip.decompress(content).count(b"WARC-Record-ID") == records
    assert not list((tmp_path / "one").glob("*.part"))

    found = Counter((r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload).decode(), r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, f"{tmp_path}/one").collect())
    expected = Counter()
    for page_id, _, html, _ in made:
        payload = (html or "").encode()
        first = min(i for i, _, other, _ in made if i is not None and (other or "") == (html or ""))
        refers = first if page_id is not None and first < page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, "response" if refers is None else "revisit", refers, None if refers is not None else html or "", len(payload), digest] += 1
    assert found == expected


def test_no_pages_and_small_payloads(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], "page_id long, url string, html string")
    assert warc.write_archives(table.limit(0), f"{tmp_path}/none").count() == 0 and warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    warc.write_archives(table, f"{tmp_path}/small", least_bytes=5)
    assert {r.record_type for r in warc.read_archives(spark, f"{tmp_path}/small").collect()} == {"response"}
    assert all(warc.page_of(warc.record_id(k)) == k for k in (None, 0, 1, -1, 2**62, 2**63 - 1, -(2**63)))


def token_ranges(pieces):
    ends = list(accumulate(map(len, pieces)))
    return [(end - len(piece), end) for piece, end in zip(pieces, ends, strict=True)]


def aligned_by_all_pairs(texts, folder):
    """The expected rows, from tokens compared one by one."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_of = {k: token for token, k in byte_bpe.ByteBpe.read(os.path.join(folder, "byte_bpe_50k.tiktoken"), False).tokens.items()}
    rows, counts = {}, Counter()
    for doc_id, text in enumerate(texts):
        rows[doc_id] = None
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        names = [second.id_to_piece(k) for k in b]
        pieces = [bytes([int(name[3:5], 16)]) if second.is_byte(k) else name.replace("▁", " ").encode() for k, name in zip(b, names, strict=True)]
        if b"".join(pieces) != (" " + text).encode():
            continue
        one, two = token_ranges([bytes_of[k] for k in a]), token_ranges(pieces)
        links = [(x, y) for x, (s, e) in zip(a, one, strict=True) for y, (t, f) in zip(b, two, strict=True) if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for _, e in one} & {e for _, e in two}):
            sides = [",".join(str(k) for k, (s, e) in zip(ids, ranges, strict=True) if start <= s and e <= cut) for ids, ranges in ((a, one), (b, two))]
            groups.append("|".join(sides))
            start = cut
        counts.update(links)
        rows[doc_id] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    none = (0, 0, 0, 0, "", 0, 0)
    return {k: none if r is None else (*r[:3], len(r[3]), r[4], sum(counts[x] == highest[x[1]] for x in r[3]), sum(counts[x] for x in r[3])) for k, r in rows.items()}


def test_alignment_matches_all_token_pairs(spark):
    folder = os.environ["TOKENIZER_DIR"]
    # Made up: control strings, byte fallback, a piece's own space mark and odd white space.
    texts = [
        None, "", "a", " ", "<|endoftext|> </s> x", "a ▁ b", "nul\0byte", "日本語のテキスト 🎉", "  two  \n\n\t x\r\n", "<0x0A>", "é" * 30,
        *(f"unaligned tokenizations of sentence number {k * k}, again" for k in range(30)), "same", "same", " " * 1500, "word " * 400,
    ]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = token_alignment.PieceModel(file.read())
    bytes_bpe = byte_bpe.ByteBpe.read(os.path.join(folder, "byte_bpe_50k.tiktoken"), find_added=False)
    table = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    found = {row[0]: tuple(row[1:]) for row in token_alignment.align_tokens(table, bytes_bpe, pieces).collect()}
    assert found == aligned_by_all_pairs(texts, folder)
    assert token_alignment.align_tokens(table.limit(0), bytes_bpe, pieces).count() == 0


def test_a_million_blanks_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    encoder = byte_bpe.ByteBpe.read(os.path.join(folder, "byte_bpe_50k.tiktoken"), find_added=True)
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode("x" + " " * 3_000_000 + "<|endoftext|>y", add_special_tokens=False).ids
    assert encoder.encode("x" + " " * 3_000_000 + "<|endoftext|>y").tolist() == expected
