from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm.token_counts import UNKNOWN, PieceCounter, Vocabulary, count_tokens
from reelmart.llm.tokenizing import tokenizer_path
from tests.llm.corpora import to_multiset, make_edge_case_rows, table, split_words


def count_greedy_tokens(
    word: bytes, vocabulary: Vocabulary, max_piece_bytes: int = 70
) -> int:
    offset = n_pieces = 0
    while offset < len(word):
        allowed = vocabulary.continuing if offset else vocabulary.starting
        ends = range(min(len(word), offset + max_piece_bytes), offset, -1)
        offset = next((end for end in ends if word[offset:end] in allowed), None)
        if offset is None:
            return UNKNOWN
        n_pieces += 1
    return n_pieces


vocabulary_strategy = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


@settings(max_examples=300, deadline=None)
@given(
    vocabulary_strategy,
    vocabulary_strategy,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
def test_automaton_matches_greedy_reference(starting, continuing, words):
    vocabulary = Vocabulary(starting, continuing)
    counter = PieceCounter(vocabulary)
    for word in map(str.encode, words):
        assert counter.count(word) == count_greedy_tokens(word, vocabulary)


def test_counts_match_word_piece_tokenizer(spark, tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    tokenizer = Tokenizer(
        models.WordPiece({piece: i for i, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    texts = ["abcdz abcdx", "abcd a", "abcdy éé b", "aéb"]
    vocabulary = Vocabulary.from_file(str(tmp_path / "pieces.json"))
    counts_df = count_tokens(table(spark, list(enumerate(texts))), vocabulary).orderBy(
        "doc_id"
    )
    expected = [tokenizer.encode(text).ids for text in texts]
    assert [(r.n_tokens, r.n_unknown) for r in counts_df.collect()] == [
        (len(ids), ids.count(0)) for ids in expected
    ]


def test_edge_case_rows_with_byte_level_vocabulary(spark):
    vocabulary = Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = make_edge_case_rows()
    expected = [
        (
            doc_id,
            len(words),
            sum(count_greedy_tokens(word.encode(), vocabulary) for word in words),
            0,
        )
        for doc_id, text in rows
        for words in [split_words(text)]
    ]
    assert to_multiset(count_tokens(table(spark, rows), vocabulary)) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert count_tokens(table(spark, []), Vocabulary.from_pieces(["a"])).collect() == []
