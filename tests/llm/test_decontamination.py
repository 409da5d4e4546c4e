import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from reelmart.llm import decontamination
from reelmart.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from reelmart.llm.queries import read_table
from reelmart.operators import joins
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    uses_python_worker,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def max_window_similarity(text, item):
    """Return the highest shingle overlap ratio between `item` and any equal-length text window."""
    words, item_terms = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    width = min(5, len(item_terms))
    item_terms, text_shingles = Counter(shingles(item_terms, width)), shingles(
        words, width
    )
    windows = (
        Counter(text_shingles[i : i + item_terms.total()])
        for i in range(len(text_shingles))
    )
    return max(
        ((w & item_terms).total() / item_terms.total() for w in windows), default=0
    )


@pytest.fixture(scope="module")
def planted():
    """Return documents, benchmark items and their expected matches.

    Each document embeds a copied, truncated, edited or uppercased item in clean text.
    """
    rng = random.Random(0)
    items = [(i, generate_text(500 + i, rng.randint(20, 90))) for i in range(12)]
    items += [(12, "Tiny item here"), (13, "la la la la la la la la la la la la")]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        words = words[: len(words) - rng.choice([0, 0, 1, 3, 8, 30])]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "edited"
        passage = " ".join(words).upper() + "!!" if doc_id % 7 == 0 else " ".join(words)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 30)} {passage}\n{generate_text(doc_id + 200, doc_id % 3)}",
            )
        )
    expected_matches = {
        (doc_id, item_id): similarity
        for doc_id, text in rows
        for item_id, item in items
        if (similarity := max_window_similarity(text, item)) >= 0.8
    }
    return rows, items, expected_matches


def matches(spark, dataset, **options):
    rows, items, _ = dataset
    return find_benchmark_items(
        table(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA), **options
    )


def test_similarities_match_brute_force(spark, planted):
    actual = {
        (r.doc_id, r.item_id): r.similarity for r in matches(spark, planted).collect()
    }
    assert len(set(actual.values())) > 10
    assert actual == pytest.approx(planted[2])


def test_same_matches_without_broadcast_joins(spark, settings, monkeypatch, planted):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", -1)
    assert {
        (r.doc_id, r.item_id) for r in matches(spark, planted).collect()
    } == planted[2].keys()


def test_saturated_bloom_filter_does_not_change_results(
    spark, settings, monkeypatch, planted
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    rows, items, expected_matches = planted
    docs = table(spark, rows + make_edge_case_rows())
    contaminated_texts = {rows[doc_id][1] for doc_id, _ in expected_matches}
    clean_df = drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert to_multiset(clean_df) == to_multiset(
        row for row in docs.collect() if row.text not in contaminated_texts
    )


@pytest.mark.parametrize("radius", [0, 5, 6, 7, 17, 20])
def test_probes_cover_every_fingerprint_within_hamming_radius(radius):
    rng = random.Random(radius)
    probes = decontamination._build_block_probes(radius // decontamination.NUM_BLOCKS)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == flips % 2**64 for _, mask, flips in probes)


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = generate_text(4, 50)
    items = spark.createDataFrame(
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, " ?! "),
        ],
        ITEM_SCHEMA,
    )
    docs = table(spark, make_edge_case_rows())
    flagged_df = flag_contaminated(docs, items)
    assert not uses_python_worker(flagged_df)
    assert to_multiset(
        flagged_df.select("doc_id", "contaminated", "n_items")
    ) == to_multiset(
        (doc_id, is_contaminated, 2 * is_contaminated)
        for doc_id, text in make_edge_case_rows()
        for is_contaminated in [leaked_text in (text or "")]
    )
    clean_rows = [row for row in docs.collect() if leaked_text not in (row.text or "")]
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(clean_rows)


def test_repeated_shingle_counts_are_clipped_to_item_counts(spark):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices("ab", k=n))) for i, n in enumerate([7, 30, 300])]
    rows = [(i, " ".join(rng.choices("ab", [1, 1 + i], k=150 * i))) for i in range(6)]
    actual = matches(
        spark, (rows, items, None), min_similarity=0.3, radius=63
    ).collect()
    similarities = {
        (d, i): max_window_similarity(text, item)
        for d, text in rows
        for i, item in items
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.3
    }
    assert {(r.doc_id, r.item_id): r.similarity for r in actual} == pytest.approx(
        expected
    )


def test_pipeline_stage_handles_very_long_and_repetitive_texts(spark, tmp_path):
    short_item = generate_text(1, 45)
    long_item = generate_text(2, 2000)
    items = [
        (1, short_item),
        (2, long_item),
        (3, f"{generate_text(3, 20)} 0 0 0 0 0 {generate_text(4, 20)}"),
    ]
    spark.createDataFrame(items, ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    texts = [
        f"{short_item} " * 4500,
        f"{long_item} " * 10,
        "0 " * 200_000,
        f"{'0 ' * 20_000}{long_item}",
    ]
    docs = table(spark, list(enumerate(texts)))
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert to_multiset(clean_df.select("doc_id")) == {(2,): 1}


@pytest.mark.parametrize(("shingle", "share"), [(3, 0.9), (5, 0.8)])
def test_items_with_one_changed_word_are_flagged(
    spark, large_sample_dir, shingle, share
):
    """A mid-item edit alters `shingle` shingles, putting the shortest items below the threshold."""
    benchmark = read_table(spark, large_sample_dir, "benchmark")
    rng = random.Random(3)
    rows = []
    for i, item in enumerate(benchmark.collect()):
        words = item.text.split()
        rows.append((-1 - i, " ".join(words[: len(words) // 2] + words[::-1])))
        words[rng.randrange(len(words))] = "changed"
        rows.append(
            (i, f"{generate_text(i, 300)} {' '.join(words)} {generate_text(i + 1, 9)}")
        )
    flagged_df = flag_contaminated(table(spark, rows), benchmark, shingle=shingle)
    contaminated_rows = flagged_df.where("contaminated").collect()
    assert min(row.doc_id for row in contaminated_rows) >= 0
    assert len(contaminated_rows) >= share * len(rows) / 2


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, generate_text(0, 20))], ITEM_SCHEMA)
    assert flag_contaminated(table(spark, []), items).collect() == []
    assert (
        drop_contaminated(table(spark, [(1, "a b c d e f")]), items.limit(0)).count()
        == 1
    )
