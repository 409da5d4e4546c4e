"""Score toxicity from exact and fuzzy lexicon matches and their context.

The lexicon is a short list of insults plus words and stems learnt from documents labelled toxic.
A match is down-weighted for each edit and when it is quoted or reported, and up-weighted when it
targets someone. A logistic regression converts the weighted matches into a probability.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    log,
    size,
    substring,
    when,
)

from reelmart.llm.documents import (
    select_corpus_columns,
    map_chunks,
    apply_text_udf,
    repartition_if_small,
)
from reelmart.llm.lexicon import Matcher, Term
from reelmart.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from reelmart.llm.words import (
    Words,
    lengths_to_offsets,
    to_python_strings,
    segment_sums,
)
from reelmart.scratch import materialize

# Common English insults, cues for reported speech or word mentions, and second-person pronouns.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile jackass moron morons scumbag stupid
""".split()
REPORTING_WORDS = (
    "called calling insult quote quoted said says slur term word words wrote".split()
)
SECOND_PERSON_WORDS = "you you're your youre yourself".split()

OPENING_QUOTES = "\"'“‘„«"
CLOSING_QUOTES = "\"'”’“»"
PUNCTUATION = string.punctuation + "“”‘’„«»¿¡…"

CUE_WINDOW = 4
QUOTE_WINDOW = 12
BURST_WINDOW = 50
EDIT_FACTOR = 0.7
QUOTED_FACTOR = 0.15
TARGETED_FACTOR = 1.5

MIN_TOXIC_DOCS = 3
MIN_EVIDENCE = 10.0
STEM_LENGTHS = range(3, 11)
MIN_STEM_ENDINGS = 3
CALIBRATION_FOLDS = 3
WORD_CACHE_SIZE = 1 << 17

# Prior weights for the intercept and the log-scaled mass, burst and document length features.
_PRIOR_WEIGHTS = np.array([-3.5, 2.5, 2.5, -1.0])
_EVIDENCE_SCHEMA = "n_words long, n_matches long, n_misspelt long, n_quoted long, mass double, burst double"
_WORD_DTYPE = np.dtype(
    [("weight", "f4"), ("edits", "u1"), ("reports", "?"), ("addresses", "?")]
)


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, plus an allowlist (`innocent`) of similar words and prefixes from clean text."""

    terms: frozenset[Term] = frozenset(map(Term, INSULTS))
    innocent: frozenset[str] = frozenset()


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = Lexicon()
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` on a sample of at most `max_rows` labelled documents.

    The regression is fitted on a held-out third of the sample, using a lexicon learnt from the
    other two thirds to avoid target leakage. Returns `ToxicityModel()` if there are no labels.
    The lexicon size is bounded only by the sample.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_rows)
    sample = sample.withColumn("calibrates", col("draw") % CALIBRATION_FOLDS == 0)
    doc_freqs = map_chunks(
        sample, _distinct_words, "word string, label int, calibrates boolean"
    )
    doc_freqs = materialize(doc_freqs.groupBy("word", "label", "calibrates").count())
    base_rate = sample.agg(
        (coalesce(F.sum("label"), lit(0)) + 1) / (count("*") + 2)
    ).first()[0]

    train_lexicon = _learn_lexicon(doc_freqs.where(~col("calibrates")), base_rate)
    evidence = apply_text_udf(
        docs.sparkSession,
        lambda texts: _extract_evidence(texts, train_lexicon),
        _EVIDENCE_SCHEMA,
    )
    holdout = (
        sample.where("calibrates")
        .select("label", evidence.alias("e"))
        .select("label", "e.*")
    )
    table = holdout.orderBy(*holdout.columns).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    weights = fit_logistic(
        _build_features(columns), columns["label"], _PRIOR_WEIGHTS, penalty=1.0
    )
    return ToxicityModel(_learn_lexicon(doc_freqs, base_rate), tuple(weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and evidence columns for each document.

    The evidence columns are `n_words`, `n_matches`, `n_misspelt`, `n_quoted`, `mass` (total match
    weight) and `burst` (highest total weight in any 50-word window). A score depends only on the
    document's own text. An empty text is scored like any short text without matches.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            evidence = _extract_evidence(batch["text"], model.lexicon)
            # Avoid a matrix product, whose floating-point rounding varies with the batch size.
            logits = sum(map(np.multiply, model.weights, _build_features(evidence).T))
            yield {"doc_id": batch["doc_id"], "score": sigmoid(logits)} | evidence

    return map_chunks(
        repartition_if_small(select_corpus_columns(docs)),
        score_batches,
        f"doc_id long, score double, {_EVIDENCE_SCHEMA}",
    )


def _build_features(evidence: dict[str, np.ndarray]) -> np.ndarray:
    log_features = np.log1p(
        [evidence["mass"], evidence["burst"], evidence["n_words"] / 500]
    )
    return np.vstack([np.ones(log_features.shape[1]), log_features]).T


def _extract_evidence(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    normalised = Words(_normalise_words(words.items), words.offsets)
    word_features = normalised.apply(_get_word_classifier(lexicon), _WORD_DTYPE)
    hits = np.flatnonzero(word_features["weight"])
    doc_indices = words.text_index[hits]
    doc_starts = words.offsets[doc_indices]
    doc_ends = words.offsets[doc_indices + 1]

    def has_nearby_cue(is_cue: np.ndarray, before: int, after: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(is_cue)
        return (
            prefix_sums[np.minimum(hits + after + 1, doc_ends)]
            > prefix_sums[np.maximum(hits - before, doc_starts)]
        )

    is_quoted = _in_quotes(words, hits, doc_starts, doc_ends) | has_nearby_cue(
        word_features["reports"], CUE_WINDOW, 0
    )
    is_targeted = has_nearby_cue(word_features["addresses"], CUE_WINDOW, CUE_WINDOW)
    context_factors = np.where(
        is_quoted, QUOTED_FACTOR, np.where(is_targeted, TARGETED_FACTOR, 1.0)
    )
    weights = (
        word_features["weight"][hits]
        * EDIT_FACTOR ** word_features["edits"][hits]
        * context_factors
    )

    # Sum in integer thousandths, which is exact, so a score is independent of the rest of the batch.
    prefix_sums = lengths_to_offsets(np.rint(weights * 1000).astype(np.int64))
    window_ends = np.searchsorted(hits, np.minimum(hits + BURST_WINDOW, doc_ends))
    burst = np.zeros(len(texts), np.int64)
    np.maximum.at(burst, doc_indices, prefix_sums[window_ends] - prefix_sums[:-1])
    hit_offsets = np.searchsorted(hits, words.offsets)
    return {
        "n_words": words.counts,
        "n_matches": np.diff(hit_offsets),
        "n_misspelt": segment_sums(word_features["edits"][hits] > 0, hit_offsets),
        "n_quoted": segment_sums(is_quoted, hit_offsets),
        "mass": np.diff(prefix_sums[hit_offsets]) / 1000,
        "burst": burst / 1000,
    }


def _in_quotes(
    words: Words, hits: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray
) -> np.ndarray:
    """Return a mask of hits enclosed in quotation marks within QUOTE_WINDOW words on each side."""

    def find_positions(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(words.encoded.dictionary, pattern)
        positions = np.flatnonzero(
            to_python_strings(is_match)[words.encoded.indices.to_numpy()]
        )
        return np.concatenate([[-1], positions, [len(words)]])

    open_positions = find_positions(f"^[(\\[]*[{OPENING_QUOTES}]")
    close_positions = find_positions(f"[{CLOSING_QUOTES}][.,;:!?)\\]]*$")
    quote_starts = open_positions[np.searchsorted(open_positions, hits, "right") - 1]
    quote_ends = close_positions[np.searchsorted(close_positions, quote_starts)]
    has_opening_quote = quote_starts >= np.maximum(hits - QUOTE_WINDOW, doc_starts)
    return (
        has_opening_quote
        & (quote_ends >= hits)
        & (quote_ends < np.minimum(hits + QUOTE_WINDOW + 1, doc_ends))
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


@lru_cache(maxsize=1)
def _get_matcher(terms: frozenset[Term]) -> Matcher:
    return Matcher(terms)


@lru_cache(maxsize=1)
def _get_word_classifier(lexicon: Lexicon):
    matcher = _get_matcher(lexicon.terms)
    neutral_features = (0.0, 0, False, False)

    @lru_cache(WORD_CACHE_SIZE)
    def classify(word_bytes: bytes) -> tuple:
        word = word_bytes.decode()
        if match := matcher.match(word, lexicon.innocent):
            return match.term.weight, match.edits, False, False
        if word in REPORTING_WORDS or word in SECOND_PERSON_WORDS:
            return 0.0, 0, word in REPORTING_WORDS, word in SECOND_PERSON_WORDS
        return neutral_features

    return classify


def _distinct_words(batches):
    for batch in batches:
        words = Words.of(batch["text"])
        encoded = _normalise_words(words.items).dictionary_encode()
        doc_word_pairs = np.unique(words.text_index << 32 | encoded.indices.to_numpy())
        labels = {
            name: batch[name].take(doc_word_pairs >> 32)
            for name in ("label", "calibrates")
        }
        yield {"word": encoded.dictionary.take(doc_word_pairs & 0xFFFFFFFF)} | labels


def _learn_lexicon(doc_freqs: DataFrame, base_rate: float) -> Lexicon:
    """Learn the words and stems whose documents have a toxicity rate well above `base_rate`."""
    toxic, clean = col("toxic"), col("clean")
    words = (
        doc_freqs.where(col("word") != "")
        .groupBy(col("word").alias("text"))
        .agg(
            F.sum(col("count") * col("label")).alias("toxic"),
            F.sum(col("count") * (1 - col("label"))).alias("clean"),
        )
    )
    stem_length = explode(lit(list(STEM_LENGTHS))).alias("length")
    stems = (
        words.select("*", stem_length)
        .where(length("text") >= col("length"))
        .withColumn("ending", when(toxic > 0, substring("text", col("length") + 1, 1)))
        .groupBy(left("text", col("length")).alias("text"))
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            size(collect_set("ending")).alias("endings"),
        )
        .where(col("endings") >= MIN_STEM_ENDINGS)
        .select("text", "toxic", "clean", lit(True).alias("is_stem"))
    )
    candidates = stems.unionByName(words.withColumn("is_stem", lit(False)))
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_toxic_term = (
        (toxic >= MIN_TOXIC_DOCS)
        & (toxic_rate > (1 + base_rate) / 2)
        & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    weight = F.round(((toxic_rate - base_rate) / (1 - base_rate)) ** 2, 3)
    term_rows = (
        candidates.where(is_toxic_term).select("text", weight, "is_stem").collect()
    )
    terms = Lexicon().terms | {Term(*row) for row in term_rows}

    def find_fuzzy_matches(texts: pa.Array) -> dict:
        matches_per_word = map(_get_matcher(terms).matches, to_python_strings(texts))
        return {
            "all": [
                [match.spelling for match in matches if match.edits]
                for matches in matches_per_word
            ]
        }

    fuzzy_matches = apply_text_udf(
        doc_freqs.sparkSession, find_fuzzy_matches, "all array<string>"
    )["all"]
    allowlist = (
        words.where(clean > toxic).select(explode(fuzzy_matches)).distinct().collect()
    )
    return Lexicon(terms, frozenset(spelling for (spelling,) in allowlist))
