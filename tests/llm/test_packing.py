import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm import documents
from reelmart.llm.packing import decompose, read_buckets, write_buckets
from reelmart.llm.tokenizing import tokenizer_path
from tests.llm.corpora import to_multiset, make_edge_case_rows, generate_text, table
from tests.plans import get_executed_plan


def pack_and_collect(spark, rows, path, max_length=256, by_id=True):
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    write_buckets(table(spark, rows), str(path), tokenizer, 1, max_length, by_id)
    return (
        read_buckets(spark, str(path), batch_tokens=512)
        .orderBy("sequence_id")
        .collect()
    )


def test_decompose_splits_lengths_into_powers_of_two():
    doc_indices, lengths = decompose(np.array([1, 8, 13, 27]), 8)
    assert list(zip(doc_indices, lengths)) == [
        *[(0, 1), (1, 8), (2, 8), (2, 4), (2, 1)],
        *[(3, 8), (3, 8), (3, 8), (3, 2), (3, 1)],
    ]


@pytest.mark.parametrize("by_id", [True, False])
def test_each_token_is_in_exactly_one_sequence(spark, tmp_path, by_id):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), *ids[start : start + length])
            )
            start += length
    assert to_multiset(expected) == to_multiset(
        (
            r.doc_id,
            r.start,
            r.length,
            r.doc_tokens,
            *np.frombuffer(r.ids, "<u4").tolist(),
        )
        for r in pack_and_collect(spark, rows, tmp_path, by_id=by_id)
    )


def test_sequence_ids_and_batches_follow_bucket_order(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sequences = pack_and_collect(
        spark, [(i, generate_text(i, i)) for i in range(200)], tmp_path
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    sort_keys = [(-row.length, row.doc_id, row.start) for row in sequences]
    assert sort_keys == sorted(sort_keys)
    for length in {row.length for row in sequences}:
        batches = [row.batch for row in sequences if row.length == length]
        assert batches == [i * length // 512 for i in range(len(batches))]


def test_sequence_ids_are_contiguous_when_sharded_by_input_partition(spark, tmp_path):
    sequences = pack_and_collect(
        spark,
        [(i % 150, generate_text(i, i)) for i in range(200)],
        tmp_path,
        by_id=False,
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    lengths = [row.length for row in sequences]
    assert lengths == sorted(lengths, reverse=True)
    for length in set(lengths):
        batches = [row.batch for row in sequences if row.length == length]
        assert batches == [i * length // 512 for i in range(len(batches))]


def test_large_input_skips_shuffle_or_is_range_partitioned_by_size(
    spark, monkeypatch, tmp_path
):
    table(spark, [(i, generate_text(i, 20)) for i in range(400)]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(documents, "SMALLEST_SPLIT_BYTES", 1)
    monkeypatch.setattr(documents, "RANGE_BYTES", documents.input_bytes(docs) // 20 + 1)
    assert "Exchange" not in get_executed_plan(documents.shard_by_input_partition(docs))
    assert {row.shard for row in documents.shard_by_id_range(docs).collect()} == set(
        range(20)
    )


@pytest.mark.parametrize("by_id", [True, False])
def test_empty_table(spark, tmp_path, by_id):
    assert pack_and_collect(spark, [], tmp_path, by_id=by_id) == []


def test_max_length_must_be_a_power_of_two(spark, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        pack_and_collect(spark, [], tmp_path, max_length=1000)


def test_path_is_not_treated_as_glob(spark, tmp_path):
    sequences = pack_and_collect(spark, [(7, "")], tmp_path / "buckets[1]")
    assert [(row.doc_id, row.length) for row in sequences] == [(7, 1)]
