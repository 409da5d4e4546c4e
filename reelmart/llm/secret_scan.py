"""Detect keys and passwords with regex rules and a randomness score, without Python workers.

Two first-order character Markov models are trained, one on random strings and one on ordinary
identifiers. A token is flagged as a secret if it is far more likely under the random model.
"""

import math
import re
import string
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from reelmart.llm.documents import (
    select_corpus_columns,
    repartition_if_small,
    text_or_empty,
)
from reelmart.llm.expressions import constant_array, indices, bind_once, prefix_scan

ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_LOG_RATIO = 10.0
MIN_LOG_RATIO_PER_CHAR = 0.4
SMOOTHING = 0.5
BACKOFF_WEIGHT = 0.2
PLACEHOLDER = "[SECRET]"

# Common words in identifiers, for corpora that contain little source code.
PROGRAMMING_WORDS = """
    abstract access account adapter address application array async attempts auth backup balance
    base bean block buffer builder byte cache callback channel check class client column command
    config connection context controller copy count create current customer database debug default
    delete dialog document dynamic element engine error event exception execute export factory field
    file filter final format function get graph group handler hash header host http image index
    input instance interface item java job json key layout length library link list load local
    lookup main manager map max memory message method model module name network node number object
    offset open option output package page path payload policy primary process project property
    provider proxy public query queue quick read record report request resource response result
    retry schema search server service session set single size source stack start static status
    stream string style sync system table task test text thread timeout type update url user utils
    value view widget window worker write xml zone
""".split()

RANDOM_KIND = "random"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ASCII_SIZE = 128
_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule. Capture group `group` is the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    def is_long_enough(self, secret: Column) -> Column:
        return length(secret) >= self.min_chars


# Match credential assignments, cloud access key ids, and long hex strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Stores ln P(b | a, random) - ln P(b | a, identifier) at index ord(a) * 128 + ord(b)."""

    log_ratios: tuple[float, ...]

    def looks_random(self, token: Column, min_log_ratio: float) -> Column:
        """Test against a length-scaled threshold, so long tokens cannot pass on weak evidence."""
        threshold = greatest(lit(min_log_ratio), length(token) * MIN_LOG_RATIO_PER_CHAR)
        return self.log_ratio(token) > threshold

    def worth_scoring(self) -> str:
        """Build a regex for tokens of any length with a transition above MIN_LOG_RATIO_PER_CHAR.

        No other token can exceed the threshold, so this safely filters out most ordinary words.
        """

        def get_low_score_successors(char: str) -> str:
            ratios = self.log_ratios[ord(char) * _ASCII_SIZE :]
            return "".join(
                c for c in ALPHABET if ratios[ord(c)] <= MIN_LOG_RATIO_PER_CHAR
            )

        successors = {
            re.escape(char): re.escape(get_low_score_successors(char))
            for char in ALPHABET
        }
        transitions = [
            f"{char}(?=[{next_chars}])"
            for char, next_chars in successors.items()
            if next_chars
        ]
        char_class = f"[{re.escape(ALPHABET)}]"
        return f"(?<!{char_class})(?:(?={char_class}{char_class})(?:{'|'.join(transitions) or '(?!)'}))*+{char_class}{{2,}}+"

    def log_ratio(self, token: Column) -> Column:
        ratios = constant_array(self.log_ratios)
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, i: acc + ratios[i]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train on `token` and `is_random`, ignoring nulls and characters outside ALPHABET.

    At most 2 * 66 * 66 transition counts are collected to the driver. With no samples, the two
    models are identical and no token is classified as random.
    """
    runs = explode(regexp_extract_all("token", lit("[A-Za-z0-9+/_-]{2,}"), 0)).alias(
        "run"
    )
    transitions = samples.dropna(subset="is_random").select("is_random", runs)
    transition = explode(_transition_indices(col("run"))).alias("step")
    transitions = transitions.select(
        col("is_random").cast("boolean"), transition
    ).groupBy("is_random", "step")
    counts = transitions.count().collect()
    random_probs, identifier_probs = (
        _transition_probabilities(
            {i: n for label, i, n in counts if label == is_random}
        )
        for is_random in (True, False)
    )
    ratios = (
        math.log(random_probs.get(i, 1) / identifier_probs.get(i, 1))
        for i in range(_ASCII_SIZE**2)
    )
    return RandomnessModel(tuple(round(ratio, 4) for ratio in ratios))


def _transition_probabilities(counts: dict[int, int]) -> dict[int, float]:
    """Estimate P(b | a), interpolated with a character-class model since many pairs are unseen."""

    def sum_smoothed_counts(prev_chars: str, next_chars: str) -> float:
        pairs = product(prev_chars, next_chars)
        return sum(
            counts.get(ord(a) * _ASCII_SIZE + ord(b), 0) + SMOOTHING for a, b in pairs
        )

    totals = {char: sum_smoothed_counts(char, ALPHABET) for char in ALPHABET}
    probabilities = {}
    for prev_chars, next_chars in product(_CHARACTER_CLASSES, repeat=2):
        backoff_prob = (
            sum_smoothed_counts(prev_chars, next_chars)
            / sum(map(totals.get, prev_chars))
            / len(next_chars)
        )
        for a, b in product(prev_chars, next_chars):
            interpolated = (1 - BACKOFF_WEIGHT) * sum_smoothed_counts(a, b) / totals[
                a
            ] + BACKOFF_WEIGHT * backoff_prob
            probabilities[ord(a) * _ASCII_SIZE + ord(b)] = interpolated
    return probabilities


def build_weakly_labelled_tokens(docs: DataFrame, max_rows: int = 500) -> DataFrame:
    """Generate training samples from at most `max_rows` unlabelled texts, sampled by hash.

    Identifiers combine the texts' words and numbers with PROGRAMMING_WORDS, using common naming
    conventions. Random strings are digests of those words, in the encodings typically used for
    keys.
    """
    id_hashes = (
        select_corpus_columns(docs).select(xxhash64("doc_id").alias("draw")).distinct()
    )
    sampled_hashes = broadcast(id_hashes.orderBy("draw").limit(max_rows))
    texts = select_corpus_columns(docs, xxhash64("doc_id").alias("draw")).join(
        sampled_hashes, "draw", "left_semi"
    )
    words = regexp_extract_all("text", lit(r"\b([A-Za-z]{2,20}|[0-9]{1,20})\b"), 0)
    pairs = texts.select(words.alias("parts")).select(
        inline(arrays_zip(col("parts").alias("a"), reverse("parts").alias("b")))
    )
    pair_hash = F.abs(F.hash("a", "b") % 100_000)
    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    a, b = (
        when(pair_hash % 2 == 0, lower(name)).otherwise(
            vocabulary[pmod(F.hash(name), size(vocabulary))]
        )
        for name in ("a", "b")
    )
    numeric_suffix = concat(
        (1990 + pair_hash % 40).cast("string"), lit("-"), pair_hash.cast("string")
    )
    identifiers = [
        concat(a, initcap(b)),
        concat(initcap(a), initcap(b)),
        concat_ws("_", a, b),
        repeat(lit(ALPHABET).substr(pair_hash % len(ALPHABET) + 1, lit(1)), 4),
        upper(concat_ws("_", a, b)),
        concat_ws("-", a, b, numeric_suffix),
        concat_ws("/", a, concat(b, (pair_hash % 100).cast("string"))),
        concat(
            pair_hash.cast("string"), F.abs(F.hash("b", "a") % 10**9).cast("string")
        ),
    ]
    digest = md5(concat_ws(" ", "a", "b"))
    base64 = F.base64(unhex(digest))
    random_tokens = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
    ]
    samples = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in (
            (False, identifiers),
            (True, [*random_tokens, lower(base64)]),
        )
        for token in tokens
    ]
    selected_sample = array(*samples)[
        pmod(xxhash64("a", "b"), lit(len(samples))).cast("int")
    ]
    return pairs.distinct().select(inline(array(selected_sample)))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`) per document. Empty texts have no spans.

    Offsets are zero-based code points, and `end` is exclusive. Rules match independently, leftmost
    first, so kinds may overlap. Spans are sorted by start, then by order in RULES. The model adds
    "random" spans for tokens that no single rule's span covers. An assignment's span is its value
    or, with `whole_matches`, everything from the variable name to the end of the value.
    """
    ranked_spans = _find_secret_spans(col("text"), model, min_log_ratio, whole_matches)
    spans = transform(ranked_spans, lambda span: span.dropFields("rank"))
    return repartition_if_small(select_corpus_columns(docs)).select(
        "doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace secrets in `text` with PLACEHOLDER, merging overlaps. Keeps all rows and nulls."""

    def redact_spans(spans: Column) -> Column:
        running_max_ends = prefix_scan(
            transform(spans, lambda span: span["end"]), greatest
        )
        clean_segments = bind_once(
            split("text", ""),
            lambda chars: bind_once(
                running_max_ends, lambda ends: _text_between_spans(chars, spans, ends)
            ),
        )
        return when(size(spans) == 0, col("text")).otherwise(
            array_join(clean_segments, PLACEHOLDER)
        )

    return repartition_if_small(docs).withColumn(
        "text",
        bind_once(
            _find_secret_spans(text_or_empty(), model, min_log_ratio), redact_spans
        ),
    )


def _text_between_spans(chars: Column, spans: Column, ends: Column) -> Column:
    """Return the text before each span and after the last, with null where spans overlap."""

    def extract_gap(i: Column) -> Column:
        start = when(i > 0, ends[i - 1]).otherwise(0)
        stop = when(i < size(spans), spans[i]["start"]).otherwise(size(chars))
        return when(
            stop >= start, array_join(F.slice(chars, start + 1, stop - start), "")
        )

    return transform(indices(size(spans) + 1), extract_gap)


def _find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    whole_matches: bool = False,
) -> Column:
    rule_spans = [
        _find_rule_spans(text, rule, rank, rule.is_long_enough, whole_matches)
        for rank, rule in enumerate(RULES)
    ]
    model_spans = _find_rule_spans(
        text,
        Rule(RANDOM_KIND, model.worth_scoring()),
        len(RULES),
        lambda token: model.looks_random(token, min_log_ratio),
    )

    def drop_covered_model_spans(spans: Column) -> Column:
        running_max_ends = prefix_scan(
            transform(spans, lambda span: span["end"]), greatest
        )
        prev_max_ends = concat(array(lit(0)), running_max_ends)
        return bind_once(
            prev_max_ends,
            lambda ends: F.filter(
                spans, lambda s, i: (s["kind"] != RANDOM_KIND) | (s["end"] > ends[i])
            ),
        )

    return bind_once(
        sort_array(concat(*rule_spans, model_spans)), drop_covered_model_spans
    )


def _find_rule_spans(
    text: Column, rule: Rule, rank: int, predicate, whole_matches: bool = False
) -> Column:
    """Return the spans of a rule's secrets that satisfy `predicate`, or of their whole matches.

    Spark returns matches without offsets, so offsets are computed as a cumulative sum of match and
    gap lengths. Texts without an accepted match are scanned only once.
    """

    def build_spans(secrets: Column, accepted: Column) -> Column:
        matches = (
            regexp_extract_all(text, lit(rule.pattern), 0) if rule.group else secrets
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(secrets))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches if whole_matches else secrets,
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda match, end: struct(
                end - length(match), lit(rank), end, lit(rule.kind)
            ),
        )
        accepted_spans = F.filter(spans.cast(_SPANS_TYPE), lambda _, i: accepted[i])
        return when(array_contains(accepted, True), accepted_spans).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return bind_once(
        regexp_extract_all(text, lit(rule.pattern), rule.group),
        lambda secrets: bind_once(
            transform(secrets, lambda secret: predicate(secret)),
            lambda accepted: build_spans(secrets, accepted),
        ),
    )


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each adjacent character pair in an ASCII token."""

    def encode_bigram(data: Column, i: Column) -> Column:
        first, second = (
            F.ascii(data.substr(i + k, lit(1)).cast("string")) for k in (1, 2)
        )
        return first * _ASCII_SIZE + second

    return bind_once(
        token.cast("binary"),
        lambda data: transform(
            indices(length(data) - 1), lambda i: encode_bigram(data, i)
        ),
    )
