"""Token ids of whole texts by a local tokenizer file.

Tokenizers spend most of their time merging the bytes of a word, and words
repeat.  A text is therefore cut where the tokenizer itself always cuts, each
distinct piece is encoded once, and the ids are put together again.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from fletera.llm.words import ragged

# Pieces kept from one block to the next, at most; then the store starts anew.
MAX_KNOWN = 800_000

# Text encoded at once: the more there is, the more often its words repeat.
ENCODED_BYTES = 16 << 20

# Pieces handed to the tokenizer in one call.
PIECES_A_CALL = 4096

# How byte-level vocabularies cut a text before merging.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# How the lower-case vocabulary cuts a normalised text.
LOWER_CASE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_characters() -> str:
    """The character by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``pieces`` cuts a text into parts that the tokenizer encodes independently
    of each other.  ``single`` takes words that follow a space and gives the
    one part of each word that it knows to have just one, else null; it spares
    most words the cutting.  Special tokens' strings count as ordinary text.
    """

    def __init__(self, path: str, pieces: Callable[[str], list[str]], single: Callable[[pa.Array], pa.Array]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The bare model: pieces come cut and normalised.  No UTF-8 text holds byte 255, so it keeps them apart.
        self.bytes = byte_characters()
        self.tokenizer = Tokenizer(Tokenizer.from_file(path).model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Split(self.bytes[255], "isolated")
        (self.between,) = self.tokenizer.encode(self.bytes[255]).ids
        self.pieces = pieces
        self.single = single
        self.known: dict[str, bytes] = {}

    def direct(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, many pieces to a call."""
        found = []
        for i in range(0, len(pieces), PIECES_A_CALL):
            line = b"\xff".join([*map(str.encode, pieces[i : i + PIECES_A_CALL]), b""])
            written = codecs.charmap_decode(line, "strict", self.bytes)[0]
            ids = np.array(self.tokenizer.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * np.flatnonzero(ids == self.between)
            flat = ids.tobytes()
            found += [flat[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text.

        A space after a character that is no white space always begins a new
        piece.  Texts with longer white space before a word are cut by
        ``pieces`` as a whole.
        """
        plain = pc.invert(pc.match_substring_regex(texts, r"[\s\v\x{85}\x1c-\x1f\p{Z}] ")).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        counts = pc.list_value_length(split).to_numpy().astype(np.int64)
        codes = coded.indices.to_numpy().astype(np.int64)
        first = np.cumsum(counts) - counts
        # A text's first word has no space before it; other texts are cut as a whole.
        alone = np.where(plain, _strings(coded.dictionary.take(pa.array(codes[first]))), None)
        odd = np.flatnonzero(~plain)
        alone[odd] = _strings(texts.take(pa.array(odd)))
        used = np.repeat(plain, counts)
        single = self.single(coded.dictionary)
        to_cut = single.is_null()
        words = pc.binary_join_element_wise("", coded.dictionary.filter(to_cut), " ")
        ids, lengths = self.pieces_of(_strings(single.drop_null()), [*_strings(words), *alone])
        # Words of one piece come first, then those that are cut, then the texts' first words.
        last = to_cut.to_numpy(zero_copy_only=False)
        place = np.where(last, len(last) - last.sum() + np.cumsum(last), np.cumsum(~last)) - 1
        codes = place[codes]
        used[first] = True
        codes[first] = len(place) + np.arange(len(texts))
        starts = np.cumsum(lengths) - lengths
        codes = codes[used]
        of_word = lengths[codes]
        flat = ids[ragged(starts[codes], of_word)].tobytes()
        counts[~plain] = 1
        ends = 4 * np.cumsum(of_word)[np.cumsum(counts) - 1]
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def pieces_of(self, single: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all single pieces and then of all words in a row, and how many each has."""
        known = self.known
        if len(known) > MAX_KNOWN:
            known.clear()
        cut = list(map(self.pieces, words))
        new = list({*single, *chain.from_iterable(cut)}.difference(known))
        known.update(zip(new, self.direct(new)))
        found = [known[p] for p in single]
        found += [b"".join([known[p] for p in parts]) for parts in cut]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), lengths


def _strings(texts: pa.Array) -> np.ndarray:
    return texts.to_numpy(zero_copy_only=False)


def _spaced_word(words: pa.Array) -> pa.Array:
    spaced = pc.binary_join_element_wise("", words, " ")
    return pc.if_else(pc.match_substring_regex(words, r"^([A-Za-z]+|[0-9]+)$"), spaced, None)


def _lower_word(words: pa.Array) -> pa.Array:
    return pc.if_else(pc.match_substring_regex(words, r"^[A-Za-z]+$"), pc.ascii_lower(words), None)


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> PieceEncoder:
    """For a byte-level vocabulary that tells upper from lower case and keeps white space."""
    return PieceEncoder(path, regex.compile(BYTE_LEVEL).findall, _spaced_word)


@lru_cache(maxsize=2)
def lower_case_encoder(path: str) -> PieceEncoder:
    """For a vocabulary of lower-case words that drops white space."""
    find = regex.compile(LOWER_CASE).findall
    normalize = Tokenizer.from_file(path).normalizer.normalize_str
    return PieceEncoder(path, lambda text: find(text.lower() if text.isascii() else normalize(text)), _lower_word)
