import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import language_model
from reelmart.llm.language_model import (
    NUM_CLASSES,
    GROUP_UNITS,
    MAX_SHARD_TOKENS,
    score_documents,
    train_language_model,
    training_plan,
)
from reelmart.llm.log_bilinear import CONTEXT_SIZE, LogBilinear, OutputVocabulary
from reelmart.llm.queries import language_model_scores
from tests.llm.corpora import lower_ascii, make_edge_case_rows, table, split_words


def tokens(text):
    return [*split_words(lower_ascii(text)), None]


def random_network(scale=0.3):
    """Build a randomly initialized network with seven output units in three groups."""
    vocabulary = OutputVocabulary(
        np.array([5, 1, 2, 9, 3, 3, 7]), np.array([0, 1, 0, 2, 1, 1, 0])
    )
    network = LogBilinear.initial(vocabulary)
    network.table[:] = np.random.default_rng(0).normal(0, scale, network.table.shape)
    return network


def dot_products(network, weights, context):
    """Return dot products of the unit and group embeddings with the prediction for `context`."""
    n_units = network.outcomes.n_units
    offset = len(network.outcomes)
    groups = network.outcomes.groups
    context_vectors = [weights[offset + n_units + groups[unit]] for unit in context]
    context_vectors[0] = context_vectors[0] + weights[offset + context[0]]
    predicted = np.append(
        (np.concatenate(context_vectors) @ weights[2 * offset :])[:-1], 1
    )
    return np.split(weights[:offset] @ predicted, [n_units])


def generate_skewed_texts(n_texts, vocab_size):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(vocab_size)]
    weights = range(vocab_size, 0, -1)
    return [" ".join(rng.choices(vocabulary, weights, k=100)) for _ in range(n_texts)]


@pytest.mark.parametrize("scale", [0.3, 2], ids=["usual", "overflowing"])
def test_probabilities_sum_to_one(scale):
    network = random_network(scale)
    for context in ([0] * CONTEXT_SIZE, range(CONTEXT_SIZE)):
        log_probs = network.log_probabilities(
            np.array([list(context)] * 7), np.arange(7)
        )
        assert np.exp(log_probs).sum() == pytest.approx(
            1, abs=1e-5 if scale < 1 else 1e-3
        )


def test_nce_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 7, (20, CONTEXT_SIZE))
    targets = rng.integers(0, 7, 20)
    noise_groups = network.outcomes.draw_groups(rng, (5,))
    # Unit 3 is the only unit in its group.
    noise_units = network.outcomes.draw_rivals(rng, targets[targets != 3])

    def compute_loss(weights):
        positive_logits = []
        negative_logits = []
        noise_iter = iter(noise_units)
        for context, target in zip(contexts, targets):
            unit_logits, group_logits = dot_products(network, weights, context)
            positive_logits.append(
                group_logits[network.outcomes.groups[target]]
                - math.log(len(noise_groups))
            )
            negative_logits.extend(
                group_logits[noise_groups] - math.log(len(noise_groups))
            )
            if target != 3:
                positive_logits.append(unit_logits[target])
                negative_logits.append(unit_logits[next(noise_iter)])
        return (
            np.logaddexp(0, -np.array(positive_logits)).sum()
            + np.logaddexp(0, negative_logits).sum()
        )

    base_weights = network.table.astype(float)
    perturbations = np.eye(base_weights.size).reshape(-1, *base_weights.shape) * 1e-5
    numerical_gradient = [
        (compute_loss(base_weights + delta) - compute_loss(base_weights - delta)) / 2e-5
        for delta in perturbations
    ]
    gradient = np.zeros_like(base_weights)
    np.add.at(
        gradient, *network.nce_gradient(contexts, targets, noise_groups, noise_units)
    )
    assert np.allclose(gradient.ravel(), numerical_gradient, atol=1e-3)


def test_noise_samples_follow_unigram_distribution():
    vocabulary = random_network().outcomes
    rng = np.random.default_rng(0)
    noise_groups = vocabulary.draw_groups(rng, (50_000,))
    assert np.bincount(noise_groups) / noise_groups.size == pytest.approx(
        [14 / 30, 7 / 30, 9 / 30], abs=0.01
    )
    noise_units = vocabulary.draw_rivals(rng, np.full(50_000, 4))
    frequencies = np.bincount(noise_units, minlength=7) / noise_units.size
    assert frequencies == pytest.approx([0, 1 / 7, 0, 0, 3 / 7, 3 / 7, 0], abs=0.01)


@pytest.mark.parametrize("head_words", [0, 600, 300_000])
def test_counts_are_exact_regardless_of_head_vocabulary_size(
    spark, settings, head_words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    training_rows = make_edge_case_rows()[:9]
    rows = [*make_edge_case_rows(), (20, "ONE One unseen")]
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    model = train_language_model(table(spark, training_rows), head_words)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            str(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts),
        )
        for doc_id, text in rows
        for token_counts in [[counts[token] for token in tokens(text)]]
    ]
    scored_rows = score_documents(table(spark, rows), model).collect()
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    for row, expected_row in zip(
        sorted((str(r[0]), *r[1:4]) for r in scored_rows), sorted(expected), strict=True
    ):
        assert row == pytest.approx(expected_row)


def test_token_distribution_is_normalized(spark):
    """Probabilities sum to 1 over the end token, known words and out-of-vocabulary classes."""
    texts = generate_skewed_texts(200, 700)
    model = train_language_model(
        table(spark, list(enumerate(texts))), 550, own_units=400
    )
    byte_pairs = product(
        [*range(33, 65), *range(91, 127)], [*range(58, 65), *range(91, 127)]
    )
    suffixes = {(a * 256 + b) % NUM_CLASSES: chr(a) + chr(b) for a, b in byte_pairs}
    assert len(suffixes) == NUM_CLASSES
    words = [*{word for text in texts for word in text.split()}, *suffixes.values()]
    scored_df = score_documents(
        table(spark, list(enumerate(["", *words]))), model
    ).orderBy("doc_id")
    empty_doc_prob, *single_word_probs = (10**row.score for row in scored_df.collect())

    encoded = model.head.read(pa.array(words))
    end_probs = np.exp(
        model.network.log_probabilities(encoded.contexts, encoded.units)
    )[1::2]
    assert empty_doc_prob + np.sum(single_word_probs / end_probs) == pytest.approx(
        1, abs=1e-4
    )


def test_scores_match_reference_implementation(spark):
    """Cover words with dedicated or shared units, outside the head vocabulary, or unseen."""
    training_rows = [*enumerate(generate_skewed_texts(200, 700)), (None, None)]
    model = train_language_model(table(spark, training_rows), 550, own_units=400)
    network = model.network
    groups = model.network.outcomes.groups
    word_to_unit = {
        word: NUM_CLASSES + 1 + i
        for i, word in enumerate(model.head.words[:400].to_pylist())
    }

    def get_unit(token):
        if token is None:
            return NUM_CLASSES
        return word_to_unit.get(
            token, int.from_bytes(token.encode()[-2:]) % NUM_CLASSES
        )

    counts = Counter(token for _, text in training_rows for token in tokens(text))
    smoothed_counts = np.array([1.0] * NUM_CLASSES + [0.0] * 401)
    for token, count in counts.items():
        smoothed_counts[get_unit(token)] += count + 1

    def score_text(text):
        log_prob = 0
        context = [NUM_CLASSES] * CONTEXT_SIZE
        for token in tokens(text):
            unit = get_unit(token)
            unit_scores, group_scores = map(
                np.exp, dot_products(network, network.table, context)
            )
            unit_scores = unit_scores * smoothed_counts
            group_scores = group_scores * np.bincount(groups, smoothed_counts)
            prob = group_scores[groups[unit]] / group_scores.sum()
            prob *= unit_scores[unit] / unit_scores[groups == groups[unit]].sum()
            log_prob += math.log10(prob * (counts[token] + 1) / smoothed_counts[unit])
            context = [unit, *context[:-1]]
        return log_prob

    texts = [
        *generate_skewed_texts(5, 900),
        *(text for _, text in make_edge_case_rows()),
    ]
    scored_df = score_documents(table(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [*map(score_text, texts)], rel=1e-5
    )


def test_model_is_independent_of_row_order_and_partitioning(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(language_model, "training_plan", lambda n_tokens: [1, 2, 5])
    rows = [*enumerate(generate_skewed_texts(300, 700)), *make_edge_case_rows()]
    baseline_model = train_language_model(table(spark, rows).repartition(4))
    settings({"spark.sql.shuffle.partitions": "3"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    repartitioned_model = train_language_model(table(spark, rows[::-1]).repartition(64))
    assert np.array_equal(
        baseline_model.network.table, repartitioned_model.network.table
    )

    monkeypatch.setattr(language_model, "FAN_IN", 2)
    deep_tree_model = train_language_model(table(spark, rows))
    assert np.allclose(
        baseline_model.network.table, deep_tree_model.network.table, atol=1e-5
    )


def test_training_uses_each_token_once(spark, monkeypatch):
    step_totals = []
    original_updated = LogBilinear.updated
    monkeypatch.setattr(language_model, "training_plan", lambda n_tokens: [1, 2, 5])
    monkeypatch.setattr(
        LogBilinear,
        "updated",
        lambda *args: step_totals.append(args[1]) or original_updated(*args),
    )
    model = train_language_model(
        table(
            spark, [*enumerate(generate_skewed_texts(300, 700)), *make_edge_case_rows()]
        )
    )
    vocabulary = model.network.outcomes
    usage_counts = sum(step_totals).reshape(len(model.network.table), -1)[:, -1]
    unit_counts, group_counts = np.split(
        usage_counts[len(vocabulary) : 2 * len(vocabulary)], [vocabulary.n_units]
    )
    assert (unit_counts.sum(), group_counts.sum()) == (
        model.n_tokens,
        CONTEXT_SIZE * model.n_tokens,
    )


def test_training_steps_grow_with_corpus_while_shard_size_stays_bounded():
    def get_shard_sizes(n_tokens):
        plan = training_plan(n_tokens)
        fractions = [
            2 ** max(i - 1, 0) / 2 ** (len(plan) - 1) for i in range(len(plan))
        ]
        return [
            n_tokens * fraction / n_shards
            for fraction, n_shards in zip(fractions, plan)
        ]

    sizes = [get_shard_sizes(10**power) for power in range(14)]
    assert max(map(max, sizes)) <= MAX_SHARD_TOKENS + 1
    assert all(sum(smaller) < sum(larger) for smaller, larger in pairwise(sizes))


def test_learns_word_order(spark):
    rng = random.Random(0)

    def generate_cyclic_sequence():
        start = rng.randrange(50)
        return [f"n{(start + i) % 50}" for i in range(500)]

    model = train_language_model(
        table(spark, [(i, " ".join(generate_cyclic_sequence())) for i in range(1500)])
    )
    words = generate_cyclic_sequence()
    rows = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = (
        score_documents(table(spark, rows), model).orderBy("doc_id").collect()
    )
    assert ordered.perplexity < 5 < 50 < shuffled.perplexity


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_most_tokens_have_embeddings_and_context_improves_likelihood(
    spark, large_sample_dir
):
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 7 != 0"))
    assert model.coverage > 0.8
    assert np.diff(model.network.outcomes.starts).max() <= GROUP_UNITS
    held_out = score_documents(docs.where("doc_id % 7 = 0"), model).toPandas()
    assert (
        held_out.score - held_out.unigram_score
    ).sum() / held_out.n_tokens.sum() > 0.4


def test_empty_table(spark):
    model = train_language_model(table(spark, []))
    assert score_documents(table(spark, []), model).collect() == []
    row = score_documents(table(spark, [(1, "word")]), model).first()
    assert (row.n_known, row.unigram_score) == (0, 0)
    assert row.score == pytest.approx(-2 * math.log10(NUM_CLASSES + 1))
