"""Test PII detection against a Python regex reference. All addresses, numbers and identifiers here are synthetic."""

import hashlib
import random
import re

import pytest

from tests.helpers import create_df
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import queries
from wearcast.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    mask_personal_data,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


SEED_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_seeds(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in SEED_RULES.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def find_spans(spark, texts, **settings) -> list[list[tuple]]:
    result = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, texts)),
        BootstrapSettings(**settings),
    )
    return [
        [tuple(span[:3]) for span in spans]
        for _, (spans,) in sorted(collect_by_id(result, "spans").items())
    ]


def test_seeds_match_reference_on_edge_case_and_random_texts(spark):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "007",
        "256",
        "😀",
        "é",
        "\n",
        "٣",
    ]
    fragments += ["1.2.3", "4111 1111 1111 1111", "+1 (555) 010"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ] + make_edge_case_texts()
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "0" * 30 + "1.1.1.1"]
    texts += ["+4222222222222", "9 4222222222222"]
    seeds = [
        [span for span in spans if span[0] != "identifier"]
        for spans in find_spans(spark, texts)
    ]
    assert seeds == list(map(plain_seeds, texts))
    assert {span[0] for spans in seeds for span in spans} == set(SEED_RULES)


def test_long_runs_do_not_overflow_or_take_quadratic_time(spark):
    n = 200_000
    texts = [
        "1" * n,
        "1 " * n,
        "a" * n + " @",
        "a@" + "b." * n + "c",
        "+1" + "(" * n,
        "1-" * n,
        "x@y.z " * 20_000,
    ]
    seeds = [
        [span for span in spans if span[0] != "identifier"]
        for spans in find_spans(spark, texts)
    ]
    assert seeds[:-1] == [[], [], [], [("email", 0, 2 * n + 3)], [], []]
    assert seeds[-1] == [("email", 6 * i, 6 * i + 5) for i in range(20_000)]


def test_bootstrapping_discovers_identifiers_and_new_patterns_from_seeds(
    spark, either_plan
):
    first_hop_ids = [f"KD-{4000 + i}-X" for i in range(4)]
    second_hop_id = "ZZ/90210/7"
    snippets = [f"Reach me at user{i}@example.com" for i in range(20)]
    snippets += [f"reach me at: {value}" for value in first_hop_ids]
    snippets += [f"customer file {value}" for value in (*first_hop_ids, second_hop_id)]
    snippets += [f"in the year {1900 + i}-{1950 + i}" for i in range(6)] + [
        "reach me at home",
        "met at 12",
    ]
    texts = [
        f"{generate_text(5, i)} {snippet} {generate_text(5, -i - 1)}"
        for i, snippet in enumerate(snippets)
    ]

    def find_identifiers(n_iterations: int) -> list[tuple[str, float]]:
        rows = sorted(
            find_personal_data(
                create_documents_df(spark, texts), BootstrapSettings(n_iterations)
            ).collect()
        )
        spans = (
            (texts[doc_id], span)
            for doc_id, doc_spans in rows
            for span in doc_spans
            if span.kind == "identifier"
        )
        return [(text[span.start : span.end], span.confidence) for text, span in spans]

    first_iteration = [
        (value, round(20 / (20 + 4 * 0.25 + 1), 9)) for value in first_hop_ids * 2
    ]
    assert find_identifiers(n_iterations=1) == first_iteration
    assert find_identifiers(n_iterations=4) == [
        *first_iteration,
        (second_hop_id, pytest.approx(4 * (20 / 22) / (4 + 0.25 + 1))),
    ]


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    patterns = ["contact", "account", "ticket", "invoice", "parcel", "locker"]
    chain = ["first@example.com", *(f"KD-{4000 + i}-X" for i in range(len(patterns)))]
    # A pattern needs three known values to be accepted: two seeds plus one found in the previous iteration.
    seeds = ["one@example.com", "two@example.com"]
    texts = [
        f"{pattern} {value}"
        for i, pattern in enumerate(patterns)
        for value in (*seeds, *chain[i : i + 2])
    ]
    detected_values = {
        text[start:end]
        for text, spans in zip(texts, find_spans(spark, texts))
        for _, start, end in spans
    }
    assert detected_values == {*seeds, *chain}


def test_common_word_is_not_learned_as_pattern(spark):
    texts = [f"{generate_text(1, i)} the user{i}@example.com" for i in range(10)] + [
        "see the ISO-8601",
        "the end " * 100,
    ]
    assert find_spans(spark, texts)[10] == []
    assert find_spans(spark, texts[:11])[10] == [("identifier", 8, 16)]


def test_matches_reference_on_corpus(spark, small_corpus):
    result = queries.personal_data_spans(spark, small_corpus)
    expected = {}
    for doc_id, text in read_input_texts(small_corpus).items():
        seeds = plain_seeds(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seeds
        )
        counts = (sum(seed[0] == kind for seed in seeds) for kind in SEED_RULES)
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
    # PII in this corpus is surrounded by random words, so no context pattern should be accepted.
    assert collect_by_id(result, *result.columns[1:7]) == expected


def test_finds_all_access_tokens_from_example_subset(spark, large_corpus):
    texts = read_input_texts(large_corpus)
    tokens = {
        (doc_id, *match.span()): match[0]
        for doc_id in texts
        for match in re.finditer("[0-9a-fA-F]{40}", texts[doc_id])
    }
    examples = create_df(spark, "value string", zip(sorted(set(tokens.values()))[::3]))
    result = find_personal_data(
        spark.read.parquet(f"{large_corpus}/documents.parquet"), examples=examples
    )
    spans = result.selectExpr("doc_id", "inline(spans)").where("kind = 'identifier'")
    assert set(collect_sorted(spans.select("doc_id", "start", "end"))) == set(tokens)


def test_handles_duplicate_and_null_ids(spark):
    docs = create_documents_df(
        spark,
        ["a@b.c", "a@b.c", "to a@b.c", "none", "1.1.1.1", None],
        ids=[1, 1, 1, 1, None, None],
    )
    actual = collect_sorted(find_personal_data(docs).select("doc_id", "spans.start"))
    assert actual == [(1, [0]), (1, [0]), (1, [3]), (1, []), (None, [0]), (None, [])]


def test_masking_only_modifies_detected_spans(spark):
    cases = {
        "😀 a@b.c, é 1.2.3.4": "😀 <email>, é <ip>",
        "\ufeffa@b.c\ufeff!": "\ufeff<email>\ufeff!",
        "to x@1.2.3.4.org or +4222222222222.": "to <email> or <phone>.",
        "file KD-4000-X, not KD-4001-X": "file <identifier>, not KD-4001-X",
        "é x@y.z " * 20_000: "é <email> " * 20_000,
        **{text: text for text in (None, "", "999.1.2.3")},
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, list(cases) * 2, ids=[1, None] * len(cases))
    )
    masked = mask_personal_data(
        docs, examples=create_df(spark, "value string", [("KD-4000-X",)])
    )
    assert masked.dtypes == docs.dtypes
    assert collect_sorted(masked) == sorted(
        ((doc_id, cases[text], *rest) for doc_id, text, *rest in docs.collect()),
        key=repr,
    )


def test_handles_empty_input(spark):
    assert mask_personal_data(create_documents_df(spark, [])).collect() == []
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
