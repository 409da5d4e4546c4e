"""Count greedy WordPiece tokens in linear time, without materializing them.

See Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no edge for the
next byte, matching resumes at the node's failure link, and the node's pop count gives the number of
pieces completed under the longest-match rule. Each byte is read only once.
"""

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.documents import (
    select_corpus_columns,
    apply_text_udf,
    repartition_if_small,
)
from reelmart.llm.words import Words, segment_sums

WORD_CACHE_SIZE = 1 << 18
UNKNOWN = 0

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, as UTF-8 bytes."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """Build a vocabulary from WordPiece notation, where `prefix` marks continuation pieces."""
        pieces = set(pieces)
        continuing = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(piece.encode() for piece in pieces - continuing),
            frozenset(piece[len(prefix) :].encode() for piece in continuing),
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a `tokenizers` file with a WordPiece or byte-level model.

        Byte-level tokens are word-initial if they begin with a space. Single-byte tokens are too,
        so no word is out of vocabulary.
        """
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        if model["type"] == "WordPiece":
            return cls.from_pieces(model["vocab"], model["continuing_subword_prefix"])
        if (definition["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                f"{path} holds neither a WordPiece nor a byte-level vocabulary"
            )
        char_to_byte = _byte_alphabet()
        tokens = {bytes(map(char_to_byte.get, token)) for token in model["vocab"]}
        space_prefixed = {token for token in tokens if token.startswith(b" ")}
        single_bytes = {token for token in tokens if len(token) == 1}
        return cls(
            frozenset({token[1:] for token in space_prefixed} | single_bytes),
            frozenset(tokens - space_prefixed),
        )


class PieceCounter:
    """A trie automaton that counts word pieces. Edges are keyed by node * 256 + byte."""

    def __init__(self, vocabulary: Vocabulary):
        self._edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[], []]
        terminal_nodes = set()
        roots = {_WORD_START: vocabulary.starting, _INSIDE_WORD: vocabulary.continuing}
        for root, pieces in roots.items():
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    child = self._edges.setdefault(node << 8 | byte, len(children))
                    if child == len(children):
                        children[node].append((byte, child))
                        children.append([])
                    node = child
                terminal_nodes.add(node)

        self._links = [_NO_LINK] * len(children)
        self._pops = [0] * len(children)
        queue = deque(roots)
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _INSIDE_WORD, 1
                    continue
                link = self._links[parent]
                pops = self._pops[parent]
                while link != _NO_LINK and link << 8 | byte not in self._edges:
                    link, pops = self._links[link], pops + self._pops[link]
                if link != _NO_LINK:
                    self._links[node], self._pops[node] = (
                        self._edges[link << 8 | byte],
                        pops,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or UNKNOWN if greedy matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _NO_LINK:
                    return UNKNOWN
            node = child
        while node != _INSIDE_WORD:
            node, n_pieces = links[node], n_pieces + pops[node]
            if node == _NO_LINK:
                return UNKNOWN
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each document.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as a single token and is also counted in `n_unknown`. All counts are 0 for an empty text.
    The vocabulary has a fixed size, so it is broadcast.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> dict:
        words = Words.of(texts)
        piece_counts = words.apply(
            _get_cached_counter(broadcast_vocabulary.value), np.int64
        )
        n_unknown = segment_sums(piece_counts == UNKNOWN, words.offsets)
        n_tokens = segment_sums(piece_counts, words.offsets) + n_unknown
        return {"n_words": words.counts, "n_tokens": n_tokens, "n_unknown": n_unknown}

    counts = apply_text_udf(
        docs.sparkSession, count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    doc_counts = repartition_if_small(select_corpus_columns(docs)).select(
        "doc_id", counts.alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


@lru_cache(maxsize=1)
def _get_cached_counter(vocabulary: Vocabulary):
    return lru_cache(WORD_CACHE_SIZE)(PieceCounter(vocabulary).count)


def _byte_alphabet() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary to byte values.

    Printable bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
