"""Test repetition metrics against brute-force n-gram counts, and filter decisions against labels."""

from collections import defaultdict

from tests.helpers import frame, load
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)
from wearcast.llm import queries
from wearcast.llm.quality import assess_quality, filter_by_quality

NGRAM_LENGTHS = (5, 7, 10)
COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
    "base_failed",
)
COLUMNS += tuple(f"dup_{n}gram_chars" for n in NGRAM_LENGTHS)


def find_repeated_ngram_tokens(tokens: list[str], n: int) -> list[str]:
    starts_by_ngram = defaultdict(list)
    for start in range(len(tokens) - n + 1):
        starts_by_ngram[tuple(tokens[start : start + n])].append(start)
    covered = {
        start + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(n)
    }
    return [tokens[i] for i in covered]


def brute_force(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    n_repeat_words = len(find_repeated_ngram_tokens(tokens, 8))
    return (
        len(tokens),
        len("".join(tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(duplicate_lines),
        len("".join(split_words(" ".join(duplicate_lines)))),
        n_repeat_words,
        len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
        *(len("".join(find_repeated_ngram_tokens(tokens, n))) for n in NGRAM_LENGTHS),
    )


def test_matches_brute_force_on_edge_cases(spark):
    texts = make_edge_case_texts()
    result = assess_quality(with_conflicting_columns(create_documents_df(spark, texts)))
    assert collect_by_id(result, *COLUMNS) == dict(enumerate(map(brute_force, texts)))


def test_matches_brute_force_on_corpus(spark, small_corpus):
    expected = {
        doc_id: brute_force(text)
        for doc_id, text in read_input_texts(small_corpus).items()
    }
    assert (
        collect_by_id(queries.quality_rules(spark, small_corpus), *COLUMNS) == expected
    )


def test_top_ngram_is_most_frequent_and_counts_overlaps_once(spark):
    texts = [
        "a b a b a b a b x long word y long word z long word",
        "é é é é",
        "a b c a b",
    ]
    texts.append("a b 1 a b 2 a b cc d " * 3)
    actual = collect_by_id(
        assess_quality(create_documents_df(spark, texts, n_partitions=1)),
        "top_2gram_chars",
        "top_3gram_chars",
    )
    assert actual == {0: (8, 7), 1: (4, 0), 2: (0, 0), 3: (18, 12)}


def test_rejects_low_quality_texts_with_expected_reasons(spark):
    expected_failures = {
        generate_text(20, 0): [],
        generate_text(19, 0): ["n_words"],
        generate_text(100, 0).replace(" ", " | "): ["n_symbols"],
        "\n".join(["ok"] * 5 + [generate_text(200, 0)]): ["n_dup_lines"],
        " ".join(f"{generate_text(3, i)} buy bargains" for i in range(30)): [
            "top_2gram_chars"
        ],
        " ".join(
            f"{generate_text(6, i)} {generate_text(5, f'phrase {i // 2}')}"
            for i in range(20)
        ): ["dup_5gram_chars"],
    }
    actual = collect_by_id(
        assess_quality(create_documents_df(spark, list(expected_failures))),
        "failures",
        "kept",
    )
    assert actual == {
        doc_id: (failures, not failures)
        for doc_id, failures in enumerate(expected_failures.values())
    }


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, large_corpus):
    result = frame(queries.quality_rules(spark, large_corpus)).merge(
        load(large_corpus, "labels").to_pandas()
    )
    assert not (result.kept & result.base_failed).any()
    assert result.kept[(result.quality == 1) & ~result.base_failed].mean() > 0.995
    assert result.kept[result.quality == 0].mean() < 0.25


def test_filter_preserves_schema_and_passing_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [generate_text(50, 0)] * 3 + [None, ""], ids=[1, 1, None, 2, 3]
        )
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df) == collect_sorted(docs.where("n_chars > 0"))


def test_handles_empty_input_and_null_text(spark):
    assert (
        assess_quality(create_documents_df(spark, [])).collect()
        == filter_by_quality(create_documents_df(spark, [])).collect()
        == []
    )
    assert collect_by_id(
        assess_quality(create_documents_df(spark, [None])),
        "n_words",
        "word_chars",
        "kept",
    ) == {0: (0, 0, False)}
