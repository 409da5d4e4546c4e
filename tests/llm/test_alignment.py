import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmart.llm import queries
from reelmart.llm.alignment import align_tokens, link_counts, score_links, unpack_links
from reelmart.llm.tokenizing import tokenizer_path
from tests.llm.corpora import to_multiset, make_edge_case_rows, table

FRAGMENTS = [
    *" \n\r\t.,;'\"{}09aZé語😀\x00\xa0 ﻿�",
    *[
        "  ",
        "   ",
        " the",
        "ing",
        "'ll",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "ﬁ",
    ],
]


def files():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=files()[1])


def groups_of(text):
    """Compute reference alignment groups by running both tokenizer libraries on the full text."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = tokenizers()
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = [(b_tokenizer.id_to_piece(i), b_tokenizer.is_byte(i)) for i in b_ids]
    piece_bytes = [
        bytes([int(p[1:5], 16)]) if is_byte else p.replace("▁", " ").encode()
        for p, is_byte in pieces
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return []
    # A byte-level BPE token has one character per byte.
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (encoded.tokens, piece_bytes)
    )
    a_ids = encoded.ids
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[i] : a_ends[j]], b_ids[b_ends[i] : b_ends[j]]) for i, j in spans
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def get_alignment_links(groups):
    return [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups]


@pytest.mark.parametrize("more", [[], ["▁", "▁ "]], ids=["plain", "with space marks"])
def test_groups_and_links_match_brute_force(spark, more):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS + more, k=rng.randrange(14))) for _ in range(4000)
    ]
    expected = list(map(groups_of, texts))
    aligned_df = align_tokens(table(spark, list(enumerate(texts))), *files())
    actual = sorted(aligned_df.collect())
    assert [row.groups for row in actual] == list(map(written, expected))
    for row, groups in zip(actual, expected):
        assert list(
            map(tuple, unpack_links(row.links, row.n_links))
        ) == get_alignment_links(groups)
    counts = Counter(
        link for groups in expected for link in get_alignment_links(groups)
    )
    assert to_multiset(link_counts(aligned_df)) == to_multiset(
        (*pair, count) for pair, count in counts.items()
    )


def test_query_matches_brute_force_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rows = [
        *zip(*sample.to_pydict().values()),
        *make_edge_case_rows(),
        (11, "not ▁ spelt"),
        (12, " "),
    ]
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )

    alignments = list(map(groups_of, texts))
    counts = Counter(
        link for groups in alignments for link in get_alignment_links(groups)
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = [
        (
            *(doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups)),
            *(len(groups), len(groups)),
            sum(
                counts[link] == max_counts[link[1]]
                for link in get_alignment_links(groups)
            ),
            sum(counts[link] for link in get_alignment_links(groups)),
            hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in zip(ids, alignments)
    ]
    assert expected[-2] == (11, 0, 0, 0, 0, 0, 0, "")
    assert to_multiset(
        queries.compute_token_alignments(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_tokenizers_can_be_swapped(spark):
    text = "Unaligned tokenizers, étonnamment."
    (row,) = align_tokens(table(spark, [(1, text)]), *reversed(files())).collect()
    assert row.groups == written(group[::-1] for group in groups_of(text))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_corpus_without_links(spark, rows):
    scored_df = score_links(align_tokens(table(spark, rows), *files()))
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    )
