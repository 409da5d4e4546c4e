import pytest

import corpus_pipeline
from reelmart.llm.queries import read_table
from reelmart.scratch import materialize
from tests.llm.corpora import to_multiset, make_edge_case_rows, generate_text, table
from tests.tables import make_df

DOCUMENT_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_removes_its_injected_bad_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels").where("quality = 1")
    good_docs = (
        docs.join(labels, "doc_id")
        .where("n_chars BETWEEN 3000 AND 6000")
        .orderBy("doc_id")
    )
    clean_texts = [row.text for row in good_docs.select("text").limit(8).collect()]
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    words = clean_texts[0].split()
    injected_texts = {
        5001: " ".join(f"{word}$$$" for word in words),
        5002: clean_texts[1],
        5003: " ".join([*words[::2], benchmark_text]),
        # This password is fake test data.
        5004: " ".join([*words[1::2], "password = hunter2hunter2"]),
    }
    rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))

    remaining_by_stage = []
    for _, stage in DOCUMENT_STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_df.dtypes
        remaining_by_stage.append(
            {row.doc_id: row for row in docs.where("doc_id > 5000").collect()}
        )
    assert [sorted(rows) for rows in remaining_by_stage] == [
        [5002, 5003, 5004],
        [5003, 5004],
        [5004],
        [5004],
    ]
    redacted = remaining_by_stage[-1][5004]
    assert redacted.text.endswith("password = [SECRET]")
    assert redacted.n_chars == len(redacted.text)
    assert docs.count() > 650


def test_run_packs_whole_documents(spark, sample_dir):
    sequences = corpus_pipeline.run(spark, sample_dir).drop("ids").toPandas()
    by_document = sequences.groupby("doc_id")
    assert by_document.length.sum().equals(
        by_document.doc_tokens.max().rename("length")
    )
    assert sorted(sequences.sequence_id) == list(range(len(sequences)))


# Indices of the `make_edge_case_rows` rows that each stage must remove, given no labels and one
# benchmark item.
REMOVED_IDS_BY_STAGE = {
    "quality": {0, 1, 2, 3, 11, 14, 15},
    "near_dedup": {1, 2, 8, 10, 11},
    "decontamination": {7, 8, 13},
}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_input(spark, tmp_path, name, rows):
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(
        spark, [(1, generate_text(4, 50))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    if name in dict(DOCUMENT_STAGES):
        assert result.dtypes == docs.dtypes
        expected = (
            row
            for i, row in enumerate(rows)
            if i not in REMOVED_IDS_BY_STAGE.get(name, ())
        )
        assert to_multiset(result.select("doc_id", "text")) == to_multiset(expected)
    else:
        assert to_multiset(result.where("start = 0").select("doc_id")) == to_multiset(
            row[:1] for row in rows
        )
