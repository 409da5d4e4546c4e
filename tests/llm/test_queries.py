"""Check query digests and holdout splits on the sample corpus against SQL or brute force."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmart.llm import queries
from reelmart.llm.expected_sql import WORDS_LEFT_BY_EARLIER_DOCUMENTS
from reelmart.llm.token_counts import UNKNOWN, Vocabulary
from reelmart.llm.tokenizing import tokenizer_path
from tests.llm.corpora import to_multiset, make_edge_case_rows, split_words
from tests.llm.test_quality import brute_force as quality_rules
from tests.llm.test_secret_scan import find_secrets_by_regex
from tests.llm.test_simhash import fingerprint
from tests.llm.test_token_counts import count_greedy_tokens


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return read_texts_by_id(folder)


def read_texts_by_id(folder):
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def encoded(texts, tokenizer_name, end_id):
    encode = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode
    return {
        doc_id: np.array([*encode(text, add_special_tokens=False).ids, end_id], "<u4")
        for doc_id, text in texts.items()
    }


def test_repeated_passages_match_sql(spark, texts, tmp_path):
    rows = [*texts.items(), *make_edge_case_rows()]
    documents = pa.table(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = duckdb.sql(WORDS_LEFT_BY_EARLIER_DOCUMENTS).fetchall()
    assert any(removed for _, _, removed, _ in expected)
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_word_piece_counts(spark, folder, texts):
    vocabulary = Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in texts.items():
        piece_counts = [
            count_greedy_tokens(word.encode(), vocabulary) for word in split_words(text)
        ]
        n_tokens = sum(1 if count == UNKNOWN else count for count in piece_counts)
        expected.append(
            (doc_id, len(piece_counts), n_tokens, piece_counts.count(UNKNOWN))
        )
    assert to_multiset(queries.word_piece_counts(spark, folder)) == to_multiset(
        expected
    )


def test_document_quality_matches_brute_force(spark, folder, texts):
    actual = queries.evaluate_document_quality(spark, folder).collect()
    expected = ((doc_id, *quality_rules(text)) for doc_id, text in texts.items())
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    assert any(row.kept for row in actual) and not any(
        row.kept and row.base_failed for row in actual
    )


def test_stored_tokens(spark, folder, texts):
    expected, start = [], 0
    for doc_id, ids in encoded(texts, "word_bpe_49k.json", 2).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.stored_tokens(spark, folder)) == to_multiset(expected)


def test_packed_sequences(spark, folder, texts):
    ids, sequences = encoded(
        texts, "byte_bpe_50k.json", 1
    ), queries.build_packed_sequences(spark, folder)
    sequences = sequences.collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, ids.values()))
    for seq in sequences:
        assert seq.ids_crc32 == zlib.crc32(ids[seq.doc_id][seq.start :][: seq.length])
        assert seq.length.bit_count() == 1 and seq.length <= 2048


def test_secret_spans(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = find_secrets_by_regex(texts[row.doc_id], whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These keys and passwords are fake test data.
    cases = {
        "😀 PassWd: hunter22": ("assign:2:18", 1, 0, 0),
        f"token = '{'ab12' * 6}'": ("assign:0:33,hex:9:33", 1, 0, 1),
        f"secret=short api_key=AKIA{'A' * 16}": ("assign:13:41,access:21:41", 1, 1, 0),
        "password = short": ("", 0, 0, 0),
        None: ("", 0, 0, 0),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path))
    assert to_multiset(
        actual.select("doc_id", "base_sha256", "n_assign", "n_access", "n_hex")
    ) == to_multiset(
        (doc_id, hashlib.sha256(serialized.encode()).hexdigest(), *counts)
        for doc_id, (serialized, *counts) in enumerate(cases.values())
    )


def test_fingerprints_are_sixteen_hex_digits(spark, folder, texts):
    actual = queries.find_near_duplicate_groups(spark, folder).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fingerprint(text):016x}") for doc_id, text in texts.items()
    )


def test_language_model_training_excludes_held_out_fold(spark, folder, texts):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if doc_id not in held_out
    )
    actual = queries.language_model_scores(spark, folder).select(
        "doc_id", "held_out", "train_tokens"
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, doc_id in held_out, train_tokens) for doc_id in texts
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(i.lower() in text.lower() for i in items)
    }
    flagged = (
        queries.flag_contaminated_documents(spark, folder)
        .where("contaminated")
        .collect()
    )
    assert contaminated_ids and {row.doc_id for row in flagged} == contaminated_ids
