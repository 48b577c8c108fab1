"""Encoding, token files, wavelet matrices and packing against direct encoding."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fletera.llm import byte_bpe, packing, token_files
from fletera.llm.wavelet import WaveletMatrix


def direct(path: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_document_in_order(spark, docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs, path, 2, folder)
    got = sorted(tuple(r) for r in token_files.token_digests(spark, folder).collect())
    want, start, first = [], 0, {}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = direct(path, row["text"]) + [2]
        first.setdefault(row["doc_id"], ids)
        want.append((row["doc_id"], start, len(ids), digest(ids)))
        start += len(ids)
    assert got == want
    token = want and first[40][0]
    places = {(r["doc_id"], r["place"]) for r in token_files.occurrences(spark, folder, token).collect()}
    assert places == {(d, i) for d, ids in first.items() for i, t in enumerate(ids) if t == token}


def test_token_files_of_an_empty_table(spark, empty, vocabularies):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(empty, f"{vocabularies}/byte_bpe_50k.json", 2, folder)
    assert token_files.token_digests(spark, folder).collect() == []


@pytest.mark.parametrize("n", [0, 1, 5, 513, 3000])
def test_wavelet_matrix_answers_like_the_plain_sequence(n):
    ids = np.random.default_rng(n).integers(0, 300, n)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.all() == ids).all()
    assert [matrix.access(i) for i in range(0, n, 7)] == ids[::7].tolist()
    for value in [0, 299, 70_000, *ids[:20].tolist()]:
        assert matrix.places(value) == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value, n // 3, n // 2) == (ids[n // 3 : n // 2] == value).sum()


def test_byte_bpe_equals_one_call_and_decodes_to_the_text(docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    encoding = byte_bpe.load(path)
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = byte_bpe.round_trip(docs, path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = encoding.encode_ordinary(text[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(text[r["doc_id"]].encode()).hexdigest()
    back = byte_bpe.decoded(byte_bpe.encoded(docs, path), path).collect()
    assert all(r["bytes"] == text[r["doc_id"]].encode() for r in back)


def test_long_texts_are_cut_where_encoding_stays_the_same(vocabularies):
    encoding: tiktoken.Encoding = byte_bpe.load(f"{vocabularies}/byte_bpe_50k.tiktoken")
    text = "one   two\n\n three's 4 \t x " * 60
    for length in range(1, 60):
        parts = list(byte_bpe.spans(text, length))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("size", [64, 2048])
def test_packing_places_every_piece_without_gaps(docs, vocabularies, size):
    path = f"{vocabularies}/word_bpe_49k.json"
    rows = packing.packed(docs, path, size).collect()
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    want = []
    for doc in docs.collect():
        ids = direct(path, text[doc["doc_id"]]) + [0]
        for piece, at in enumerate(range(0, len(ids), size)):
            want.append((doc["doc_id"], piece, at, len(ids[at : at + size]), digest(ids[at : at + size])))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    fills = sorted(sum(length for _, length in places) for places in sequences.values())
    assert fills[0] + fills[1] > size  # else one sequence would have held both
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size


def test_fullest_combination_is_the_best_there_is():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 30, 6).tolist()
        room = int(rng.integers(0, 60))
        sums = {sum(x for i, x in enumerate(lengths) if chosen >> i & 1) for chosen in range(64)}
        counts = {x: lengths.count(x) for x in lengths}
        chosen = packing.fullest(counts, room)
        assert all(counts[x] >= n for x, n in chosen.items())
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packing_an_empty_table(empty, vocabularies):
    assert packing.packed(empty, f"{vocabularies}/word_bpe_49k.json").collect() == []
