from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm import simple8b
from reelmart.llm.token_files import read_token_store, write_token_store
from reelmart.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpora import to_multiset, make_edge_case_rows, generate_text, table

runs_strategy = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8)


@settings(max_examples=100, deadline=None)
@given(runs_strategy, st.integers(0, 3000), st.integers(0, 3000))
def test_round_trip_of_any_range(runs, start, length):
    rng = np.random.default_rng(start)
    parts = [rng.integers(0, 1 << bits, count) for bits, count in runs]
    ids = np.concatenate([*parts, [2**32 - 1] * (start % 2)]).astype(np.uint32)
    segment = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(segment), ids)
    assert np.array_equal(
        simple8b.decode(segment, start, start + length), ids[start : start + length]
    )


def test_encode_packs_max_ids_per_word():
    segment = simple8b.encode(np.array([6] * 20 + [20_000] * 4, np.uint32))
    words = np.frombuffer(segment, "<u8", offset=24)
    assert (words >> np.uint64(60)).tolist() == [4, 12]


def test_rare_large_ids_are_escaped():
    ids = np.full(30_000, 2, np.uint32)
    ids[::100] = 2**31
    assert len(simple8b.encode(ids)) < 30_000 / 30 * 8 + 300 * 4 + 600


def test_decode_rejects_unknown_format():
    with pytest.raises(ValueError):
        simple8b.decode(b"PAR1" + bytes(20))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    parts = [*" \n\t\r\x0b\x1c\x85\xa0 　́×.,'aZ1éΣİ語😀", "'s", "  ", "<|endoftext|>"]
    parts += [" the", " Été", "ß", "ŉ", "ª", "!", "$"]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.lists(st.sampled_from(parts), max_size=20).map("".join), min_size=1)
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()
    assert encoder._known, "the tokenizer was given whole texts"


def test_encodes_full_text_when_tokens_can_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(",")
    assert Encoder(tokenizer.to_str()).encode(pa.array(["a b,c"]), 9)[0].tolist() == [
        1,
        0,
        9,
    ]


def test_store_is_contiguous_and_ordered_by_doc_id(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, 3_000)) for i in range(40)
    ]
    path = str(tmp_path / "store")
    tokenizer = tokenizer_path("word_bpe_49k.json")
    write_token_store(table(spark, rows), path, tokenizer, end_id=2)
    stored = read_token_store(spark, path).orderBy("start").collect()

    encode = Tokenizer.from_file(tokenizer).encode
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == to_multiset(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(r.n_tokens for r in stored)]
    )[:-1].tolist()


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(
        table(spark, []), path, tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    assert read_token_store(spark, path).collect() == []


def test_path_is_not_treated_as_glob(spark, tmp_path):
    path = str(tmp_path / "store[1]")
    write_token_store(
        table(spark, [(7, "")]), path, tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    assert to_multiset(read_token_store(spark, path).drop("ids")) == to_multiset(
        [(7, 0, 1)]
    )
