"""Check passage deduplication against a brute-force sliding-window comparison."""

from keepline.llm import passages
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_rows
from tests.support.early import early_fixture
from tests.support.sessions import with_fixed_partitions

LETTERS = "a b c d e f g h".split()


def test_identical_windows_have_same_anchors_at_any_offset():
    generator = TextGenerator(2)
    shared, context = (
        [word.encode() for word in generator.words(count)] for count in (70, 33)
    )
    assert list(
        passages.compute_anchors(context + shared + context, 50)[33:54]
    ) == list(passages.compute_anchors(shared, 50))


def test_automaton_finds_overlapping_whole_word_matches():
    automaton = passages.PassageAutomaton([b"a b a", b"b a"], [1, 2])
    assert automaton.find(b"a b a b a ab a") == [
        (0, 3, 1),
        (1, 3, 2),
        (2, 5, 1),
        (3, 5, 2),
    ]


def make_edge_case_texts():
    """Build texts with varied repeated windows over a two-word vocabulary, plus a passage shared by a third of all texts."""
    generator = TextGenerator(3)
    hot_passage = generator.words(30)
    long_passage = generator.words(5000)
    all_texts = [
        " ".join(generator.choices(["x", "y"], k=generator.randrange(30)))
        for _ in range(60)
    ]
    all_texts += [
        " ".join(
            generator.words(5) + hot_passage[n % 7 : 30 - n % 5] + generator.words(5)
        )
        for n in range(50)
    ]
    all_texts += [generator.edited(long_passage, 200) for _ in range(3)] + [
        "la " * 3000,
        "la " * 9,
        "di da " * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.shuffle(all_texts)
    whitespace_cases = {
        -2: " ".join(LETTERS),
        -1: " first\tline\n" + "\n".join(LETTERS) + "  last  words\n",
    }
    return whitespace_cases | dict(enumerate(all_texts))


TEXTS = make_edge_case_texts()


@early_fixture
def cut(spark):
    no_broadcast_session = with_fixed_partitions(spark, 3, broadcasts=False)
    extra_passage = "p q r s t u v w"
    rows = [
        *TEXTS.items(),
        *list(TEXTS.items())[:20],
        (None, TEXTS[-2]),
        (None, extra_passage),
        (999, extra_passage),
        (999, extra_passage + " z"),
    ]
    docs_df = make_documents_df(
        no_broadcast_session,
        rows,
        **{name: list(range(len(rows))) for name in ("version", "repeats", "row")}
    )
    result = collect_rows(
        passages.remove_duplicate_passages(
            docs_df, window=8, automaton_words=400, lane_words=600
        )
    )
    return sorted(result, key=lambda row: row["row"])


def test_remaining_words_match_brute_force(cut):
    expected = brute_force.remove_repeated_passages(TEXTS, window=8)
    for row in cut[:-4]:
        remainder = row["remainder"]
        expected_words = expected[row["doc_id"]]
        assert brute_force.WORD.findall(remainder["text"] or "") == expected_words
        assert remainder["n_words"] == len(brute_force.WORD.findall(row["text"] or ""))
        assert remainder["n_words"] - remainder["n_removed"] == len(expected_words)


def test_preserves_whitespace_and_texts_without_removals(cut):
    assert cut[1]["remainder"]["text"] == " first\tline\nlast  words\n"
    assert all(
        row["remainder"]["text"] == row["text"]
        for row in cut
        if not row["remainder"]["n_removed"]
    )


def test_rows_with_null_or_same_id_are_not_deduplicated_against_each_other(cut):
    assert [row["remainder"]["n_removed"] for row in cut[-4:]] == [0] * 4


def test_preserves_all_rows_and_extra_columns(cut):
    assert [(row["version"], row["repeats"]) for row in cut] == [
        (n, n) for n in range(len(TEXTS) + 24)
    ]
