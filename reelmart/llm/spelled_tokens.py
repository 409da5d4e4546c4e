"""A common interface to byte-level BPE and SentencePiece: encode texts and look up token bytes."""

import json
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelmart.llm.tokenizing import ID_TYPE, Encoder
from reelmart.llm.words import (
    from_bytes,
    lengths_to_offsets,
    to_python_strings,
    raw_bytes,
)

SPACE_MARK = "▁"
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_BYTES = 32

_PROBE_TEXT = "  It's 12 o'clock,  isn't it?\n\n  Oui: été   ñ\tx = (1 + 2); 日本 語 . Große end!!! \r\n "
# Flags the second tokenizer's ids when both tokenizers' ids are stored together.
_SECOND_TOKENIZER_BIT = np.uint32(1 << 31)

# The concatenated token ids of a batch of texts, and the offsets of the text boundaries.
Encoded = tuple[np.ndarray, np.ndarray]


def prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts.cast(pa.string()), 0, 0, " ")


class ByteLevelTokenizer:
    """Byte-level BPE that treats special tokens as plain text. `spellings` maps ids to bytes."""

    def __init__(self, serialized_model: bytes):
        config = json.loads(serialized_model) | {"added_tokens": []}
        self._encoder = _UncachedEncoder(json.dumps(config))
        # Printable bytes map to themselves, and the rest map to code points starting at U+0100.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 0x100))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded_tokens = (
            id_to_token.get(token_id, "").translate(byte_decoder)
            for token_id in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(
            [text.encode("latin-1", "replace") for text in decoded_tokens]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Prepend a space to each text and encode it."""
        ids, offsets = self._encoder.encode(prepend_space(texts), end_id=0)
        return np.delete(ids, offsets[1:] - 1), offsets - np.arange(len(offsets))


class SentencePieceTokenizer:
    """SentencePiece wrapper. `spellings` maps ids to bytes, with SPACE_MARK decoded as a space."""

    def __init__(self, serialized_model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized_model)
        pieces = map(model.id_to_piece, range(model.vocab_size()))
        self.spellings = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-empty texts. The model prepends a space to each."""
        id_lists = self._model.encode(to_python_strings(texts).tolist(), num_threads=1)
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            lengths
        )


class TokenizerPair:
    """Two `tokenizers`, each loaded from a byte-level BPE JSON file or a SentencePiece model.

    If neither has a token that crosses a word boundary, texts are split before the spaces between
    words, and frequent words are encoded once and cached. Otherwise both encode whole texts.
    """

    def __init__(self, *serialized_models: bytes):
        self.tokenizers = [
            (
                ByteLevelTokenizer(data)
                if re.match(rb'\s*\{\s*"', data)
                else SentencePieceTokenizer(data)
            )
            for data in serialized_models
        ]
        self._known: dict[bytes, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self._cuts_words = all(
            np.array_equal(ids, tokenizer.encode(probe)[0])
            and not pc.any(
                pc.match_substring_regex(tokenizer.spellings, r"[!-~] ")
            ).as_py()
            for tokenizer, (ids, _) in zip(self.tokenizers, self._by_words(probe))
        )

    def encode(self, texts: pa.Array) -> list[Encoded]:
        """Encode non-empty texts, returning one result per tokenizer."""
        if self._cuts_words:
            return self._by_words(texts)
        return [tokenizer.encode(texts) for tokenizer in self.tokenizers]

    def _by_words(self, texts: pa.Array) -> list[Encoded]:
        data, text_offsets = raw_bytes(prepend_space(texts))
        word_offsets = _find_word_starts(data, text_offsets)
        words = from_bytes(data, word_offsets).dictionary_encode()
        combined_ids, combined_offsets = _unpack_ids(self._look_up(words.dictionary))
        encoded = []
        for tokenizer_mask in (
            combined_ids < _SECOND_TOKENIZER_BIT,
            combined_ids >= _SECOND_TOKENIZER_BIT,
        ):
            packed = _pack_ids(
                combined_ids[tokenizer_mask] & ~_SECOND_TOKENIZER_BIT,
                lengths_to_offsets(tokenizer_mask)[combined_offsets],
            )
            ids, offsets = _unpack_ids(packed.take(words.indices))
            encoded.append((ids, offsets[np.searchsorted(word_offsets, text_offsets)]))
        return encoded

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return both tokenizers' ids for each space-prefixed word, encoding any cache misses."""
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), WORD_CACHE_SIZE * 3 // 4))
        keys = to_python_strings(words)
        encodings = np.fromiter(map(self._known.get, keys), object, len(keys))
        cache_misses = np.flatnonzero(~encodings.astype(bool))

        stripped_words = pc.binary_replace_slice(
            words.take(cache_misses), 0, 1, b""
        ).view(pa.string())
        first_encoded, (ids, offsets) = (
            tokenizer.encode(stripped_words) for tokenizer in self.tokenizers
        )
        combined_ids = pc.binary_join_element_wise(
            _pack_ids(*first_encoded),
            _pack_ids(ids | _SECOND_TOKENIZER_BIT, offsets),
            b"",
        )
        encodings[cache_misses] = to_python_strings(combined_ids)
        cacheable = cache_misses[
            pc.binary_length(stripped_words).to_numpy() <= MAX_CACHED_WORD_BYTES
        ]
        self._known.update(zip(keys[cacheable], encodings[cacheable]))
        return pa.array(encodings, pa.binary())


class _UncachedEncoder(Encoder):
    """An encoder that clears its piece cache on each call, since `TokenizerPair` caches words."""

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        self._known = {}
        return super()._look_up(pieces)


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and spaces after printable ASCII or a two-byte letter."""
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = can_end_word[:-1] & (data[1:] == 0x20)
    # A trailing space has no following word, so keep it with the preceding one.
    is_start[text_offsets[1:] - 1] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(ids, offsets * ID_TYPE.itemsize)


def _unpack_ids(packed: pa.Array) -> Encoded:
    data, offsets = raw_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
