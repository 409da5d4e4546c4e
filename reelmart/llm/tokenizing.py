"""Encode text as token ids using a `tokenizers` file, caching the encodings of frequent words."""

import os
import re
import struct
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from reelmart.llm.words import from_bytes, to_python_strings, raw_bytes

PIECE_CACHE_SIZE = 700_000
ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = "It's 12 o'clock,  isn't it?\n\n  Oui: été   ñ\tx = (1 + 2); 日本 語 . THE Große end!!! \r\n"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_TRAILING_PUNCTUATION = b".,!?;:#$%&*"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file, which is only a few megabytes regardless of corpus size."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """A caching encoder that yields the same ids as tokenizing whole texts, without special tokens.

    Most tokenizers never merge across word boundaries, so texts are split there and each piece is
    looked up in a cache. On a miss, plain words are passed directly to the tokenizer's model. Falls
    back to encoding whole texts if splitting changes the ids of a probe text or could break up an
    added token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._spelling = self._learn_spelling()
        letters = re.escape("".join(map(chr, self._spelling.keys() - {ord(" ")})))
        self._is_plain = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch

        probe = pa.array([_PROBE_TEXT])
        probe_matches = np.array_equal(self._by_pieces(probe)[0], self._whole(probe)[0])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._encode = (
            self._by_pieces
            if probe_matches and all(map(_is_split_safe, added_tokens))
            else self._whole
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_ids(pa.array(self._tokenize(texts.to_pylist()), pa.binary()))

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = raw_bytes(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_bytes(data, boundaries).dictionary_encode()
        packed_ids = self._look_up(to_python_strings(pieces.dictionary).tolist())
        ids, offsets = _unpack_ids(
            pa.array(packed_ids, pa.binary()).take(pieces.indices)
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > PIECE_CACHE_SIZE:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            self._known = dict(islice(self._known.items(), PIECE_CACHE_SIZE * 3 // 4))
        packed_ids = list(map(self._known.get, pieces))
        tokenize = self._tokenizer.model.tokenize
        fallback_pieces = {}
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            piece = pieces[index].decode()
            if self._is_plain(piece):
                ids = [token.id for token in tokenize(piece.translate(self._spelling))]
                packed_ids[index] = self._known[pieces[index]] = _pack_ids(ids)
            else:
                fallback_pieces[index] = piece
        for index, ids in zip(
            fallback_pieces, self._tokenize(list(fallback_pieces.values()))
        ):
            packed_ids[index] = self._known[pieces[index]] = ids
        return packed_ids

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table that reproduces normalization and pre-tokenization.

        Covers the leading space and each Latin letter that does not cause a word to be split.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        if len(preprocess(" aa")) != 1:
            return {}
        prefix = preprocess(" aa")[0].removesuffix("aa")
        parts_by_letter = {
            letter: preprocess(f" a{letter}a") for letter in _LATIN_LETTERS
        }
        unsplit_words = {
            ord(letter): parts[0]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }
        return {ord(" "): prefix} | {
            code: word[len(prefix) + 1 : -1] for code, word in unsplit_words.items()
        }

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries in UTF-8 bytes.

    A boundary is trailing punctuation after an ASCII letter, or a space or line feed after a known
    non-whitespace character (printable ASCII, or a two-byte character from U+00C0 onwards).
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[1:-1] = is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    candidates = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    prev_lower = data[candidates - 1] | 0x20
    is_boundary[candidates] = (
        np.isin(data[candidates], list(_TRAILING_PUNCTUATION))
        & (prev_lower >= 0x61)
        & (prev_lower <= 0x7A)
    )
    return is_boundary


def _is_split_safe(token: AddedToken) -> bool:
    """Return True if an added token can be neither split apart nor missed inside a plain word."""
    text = token.content
    has_boundary = _find_word_ends(np.frombuffer(f"a{text}.".encode(), np.uint8))[
        :-2
    ].any()
    return not (
        token.lstrip
        or token.rstrip
        or has_boundary
        or text.isalpha()
        or len(text.split()) != 1
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
