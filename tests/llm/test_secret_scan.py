"""Secret scanning tests. All keys and passwords are fake test data."""

import random
import re
import string

import pytest

from reelmart.llm.queries import read_table
from reelmart.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
    build_weakly_labelled_tokens,
)
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    uses_python_worker,
    table,
)

SAMPLE_SCHEMA = "token string, is_random boolean"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
IDENTIFIERS = """
    getCustomerAccountBalance MAX_RETRY_ATTEMPTS_PER_HOST internationalization 4845168114407329
    src/main/resources/application read_table_from_database quarterly-report-2024-final
    AbstractSingletonProxyFactoryBean Donaudampfschifffahrtsgesellschaft
""".split()


def find_secrets_by_regex(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(spans))


def random_key(rng, length=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        build_weakly_labelled_tokens(read_table(spark, sample_dir, "documents"))
    )


def test_rules_match_regex_reference(spark, model):
    rng = random.Random(0)
    parts = [
        *[
            "token",
            "PassWd",
            "api_key",
            "APIKEY",
            "ſecret",
            "=",
            ": ",
            '"',
            "'",
            " ",
            "\n",
            "😀",
            "é",
        ],
        *["abc", "hunter22", "AKIA", "EXAMPLE1", "0123456789ab", "deadbeefcafe"],
    ]
    rows = [
        (100 + i, "".join(rng.choices(parts, k=rng.randrange(60)))) for i in range(1500)
    ]
    rows += [
        *make_edge_case_rows(),
        (30, "token:token:abcdef"),
        (31, f"😀 secret = '{'ab12' * 6}' " * 5_000),
    ]
    actual = find_secrets(table(spark, rows), model)
    assert not uses_python_worker(actual)
    assert to_multiset(
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "random"))
        for row in actual.collect()
    ) == to_multiset((doc_id, find_secrets_by_regex(text)) for doc_id, text in rows)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    tokens = [*IDENTIFIERS, *(random_key(rng) for _ in range(200))]
    rows = [(i, f"é {token}, and so on") for i, token in enumerate(tokens)]
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_secrets(table(spark, rows), model).collect()
    }
    assert [token for i, token in enumerate(IDENTIFIERS) if spans_by_id[i]] == []
    assert (
        sum(
            [tuple(s) for s in spans] == [(2, 34, "random")]
            for spans in spans_by_id.values()
        )
        >= 196
    )


def test_classification_matches_reference_for_any_token_length(spark, model):
    def is_secret(token):
        log_ratio = sum(
            model.log_ratios[ord(a) * 128 + ord(b)] for a, b in zip(token, token[1:])
        )
        return log_ratio > max(10, 0.4 * len(token))

    rng = random.Random(3)
    tokens = [*IDENTIFIERS, *(random_key(rng, 1 + i % 20) for i in range(1000))]
    actual = (
        find_secrets(table(spark, list(enumerate(tokens))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [bool(row.spans) for row in actual] == list(map(is_secret, tokens))
    assert min(len(token) for token in tokens if is_secret(token)) < 12


def test_model_fits_training_labels(spark):
    samples = [
        ("ab" * 50, True),
        ("aa" * 50, False),
        (None, True),
        ("é", False),
        ("abab", None),
    ]
    model = train_randomness_model(spark.createDataFrame(samples, SAMPLE_SCHEMA))
    actual = find_secrets(table(spark, [(1, "ab" * 10), (2, "a" * 20)]), model).orderBy(
        "doc_id"
    )
    assert [len(row.spans) for row in actual.collect()] == [1, 0]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    digest = "0123456789abcdef" * 2
    key = random_key(random.Random(2))
    cases = {
        f'😀 token = "{digest}" end': '😀 token = "[SECRET]" end',
        f"{digest} é passwd:x{digest}.y{digest}": "[SECRET] é passwd:[SECRET]",
        f"use {key}\n": "use [SECRET]\n",
    }
    docs = table(spark, [*make_edge_case_rows(), *((40, text) for text in cases)])
    redacted = redact_secrets(docs, model)
    assert not uses_python_worker(redacted)
    assert to_multiset(redacted) == to_multiset(
        (r[0], cases.get(r.text, r.text), *r[2:]) for r in docs.collect()
    )


def test_empty_table(spark):
    docs = table(spark, [])
    model = train_randomness_model(build_weakly_labelled_tokens(docs))
    assert not any(model.log_ratios)
    assert find_secrets(docs, model).collect() == []
