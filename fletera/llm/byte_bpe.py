"""Byte-level BPE by a local rank file: whole texts to ids and back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from fletera.llm.tables import blocks, id_and_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded in one call.  Longer texts are cut first, so that memory
# follows this length and not the text's.
SPAN = 100_000

# White space after something else: the pattern always begins a new match there.
_SAFE = regex.compile(r"(?<=\S)(?=[ \n\t])")


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def spans(text: str, length: int = SPAN) -> Iterator[str]:
    """Cut a text at safe places, each the first one at least ``length`` characters on."""
    start = 0
    while len(text) - start > length:
        found = _SAFE.search(text, start + length)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text, as if encoded in one call and without special tokens."""
    if len(text) <= SPAN:
        return encoding.encode_ordinary(text)
    return [i for part in spans(text) for i in encoding.encode_ordinary(part)]


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids of every document; a null text counts as empty and has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(path)
        for block in blocks(batches):
            ids = [encode(encoding, x) for x in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """doc_id and the raw bytes of each row's ids; null ids give no bytes.

    Bytes rather than text, since ids cut from the middle of a document may
    begin or end inside a character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(path)
        for batch in batches:
            found = [encoding.decode_bytes(x or []) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per document: n_tokens, and digests of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so ids needn't be kept anywhere.
    ids_sha256 is that of the decimal ids joined by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(path)
        for block in blocks(batches):
            n, of_ids, of_bytes = [], [], []
            for text in block.column("text").to_pylist():
                ids = encode(encoding, text)
                n.append(len(ids))
                of_ids.append(sha256(" ".join(map(str, ids)).encode()).hexdigest())
                of_bytes.append(sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
