"""Test benchmark contamination detection. The questions in this file are synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import load, create_df
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_by_id,
    create_documents_df,
    read_input_texts,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from wearcast.llm import decontamination, queries, templates
from wearcast.llm.decontamination import find_contamination, keep_uncontaminated
from wearcast.llm.templates import TemplateBatch

QUESTION_TEMPLATE = "{} walks {} {} and {} rides {} {}. How much farther than {} has {} gone once {} has covered those {} {}?"
QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", 12, "miles", "Ada", "Ben", "Ada", 3, "miles"
)
REPARAMETERISED_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë", "4.5", "km", "Omar", "1,200", "km", "Zoë", "Omar", "Zoë", "4.5", "km"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë", 4, "km", "Omar", 9, "hours", "Ines", "Karl", "Lena", 77, "cups"
)
SHORT_QUESTION = "Which planet spins the fastest?"


def benchmark(spark):
    items = [
        (5, QUESTION),
        (9, QUESTION),
        (6, SHORT_QUESTION),
        (7, "Yes."),
        (8, None),
        (3, "1 2 3 4 5 6 7 8 9"),
        (None, ""),
    ]
    return create_df(
        spark, "item_id bigint, text string", [*items, (10, generate_text(80, "item"))]
    )


def test_detects_copied_items_without_false_positives(spark, either_plan):
    long_item = generate_text(80, "item").split()
    no_match = (False, None, False)
    cases = {
        QUESTION: (True, 5, False),
        QUESTION.upper(): (True, 5, False),
        QUESTION.lower().replace(" ", " |\n"): (True, 5, False),
        REPARAMETERISED_QUESTION: (True, 5, True),
        REPARAMETERISED_QUESTION.replace("4.5 km", "4.5km"): (True, 5, True),
        INCONSISTENT_QUESTION: no_match,
        SHORT_QUESTION.lower(): (True, 6, False),
        "Which planet spins the slowest?": no_match,
        " ".join(long_item[20:33]): (True, 10, False),
        " ".join(long_item[20:32]): no_match,
        " ".join([*long_item[:9], "inserted", *long_item[9:18]]): (True, 10, False),
        "Yes. 1 2 3 4 5 6 7 8 9": no_match,
    }
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(30, i)} {text} {generate_text(30, -i)}"
            for i, text in enumerate(cases)
        ],
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark(spark)),
        "contaminated",
        "item_id",
        "reparameterised",
    )
    assert actual == dict(enumerate(cases.values()))


def test_matches_variable_length_slots_and_substituted_pronouns(spark):
    def make_question(
        driver,
        speed,
        speed_unit,
        pronoun,
        friend,
        driver_mention,
        fraction,
        distance_unit,
    ) -> str:
        return (
            f"{driver} drives at {speed} {speed_unit} to meet {pronoun} friend {friend}. If {driver_mention} covers {fraction} of the way, "
            f"how many {distance_unit} has {pronoun} friend {friend} left?"
        )

    item = make_question("Ben", 40, "mph", "his", "Ada", "Ben", "0.5", "miles")
    cases = {
        make_question(
            "Mary Jane Smith",
            "twenty-five",
            "km/h",
            "her",
            "Tom Smith",
            "Mary",
            "3/4",
            "km",
        ): (True, 1.0),
        make_question(
            "Exercise Zoë",
            "two hundred",
            "m/s",
            "her",
            "Jean-Luc",
            "Zoë",
            "1/3",
            "feet",
        ): (True, 1.0),
        make_question("Mary Smith", 7, "mph", "her", "Ada", "Ada", 7, "miles"): (
            False,
            0.0,
        ),
    }
    result = find_contamination(
        create_documents_df(spark, list(cases)),
        create_df(spark, "item_id int, text string", [(1, item)]),
    )
    assert collect_by_id(result, "contaminated", "coverage") == dict(
        enumerate(cases.values())
    )


def test_detects_slot_heavy_items_but_ignores_number_lists(spark, either_plan):
    def format_numbers(start: int, n: int) -> str:
        return ", ".join(map(str, range(start, start + n)))

    median_question = "Find the median of 12, 45, 7, 23, 56, 89, 34, 67, 90, 21."
    weight_question = "Tom has 5 kg, Ann has 7 kg, Bob has 3 kg. Who has most?"
    items = [
        (1, median_question),
        (2, weight_question),
        (3, f"Find the sum of {format_numbers(1, 20)}."),
    ]
    no_match = (None, 0.0, False)
    cases = {
        median_question: (1, 1.0, False),
        f"Find the median of {format_numbers(100, 10)}.": (1, 1.0, True),
        weight_question: (2, 1.0, False),
        "Sue has 9 lb, Max has 2 lb, Eve has 4 lb. Who has most?": (2, 1.0, True),
        f"Find the sum of {format_numbers(100, 20)}.": (3, 1.0, True),
        format_numbers(100, 40): no_match,
        f"a table of {format_numbers(100, 40)}": no_match,
        f"Find the sum of {format_numbers(100, 4)} {generate_text(20, 99)} {format_numbers(200, 40)}": no_match,
    }
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(30, i)} {text} {generate_text(30, -i)}"
            for i, text in enumerate(cases)
        ],
    )
    benchmark_df = create_df(spark, "item_id int, text string", items)
    actual = collect_by_id(
        find_contamination(docs, benchmark_df), "item_id", "coverage", "reparameterised"
    )
    assert actual == dict(enumerate(cases.values()))
    assert set(collect_by_id(keep_uncontaminated(docs, benchmark_df))) == {5, 6, 7}


PHRASES = st.lists(
    st.sampled_from(
        [
            "Ada",
            "Lee",
            "two",
            "7",
            "km",
            "h",
            "per",
            "her",
            "go",
            " ",
            " ",
            "-",
            "/",
            ".",
        ]
    )
)


@settings(deadline=None)
@given(st.lists(PHRASES.map("".join), min_size=1))
def test_template_is_independent_of_other_texts_in_batch(texts):
    batched = TemplateBatch(texts).canonical
    unbatched = [TemplateBatch([text]).canonical for text in texts]
    for name in ("symbols", "values", "counts"):
        assert np.array_equal(
            getattr(batched, name),
            np.concatenate([getattr(template, name) for template in unbatched]),
        )


def test_chunking_does_not_split_names_or_numbers(monkeypatch):
    text = "so Mary Jane Smith ran two hundred km/h"
    unchunked = TemplateBatch([text]).canonical
    monkeypatch.setattr(templates, "_PIECE_CHARS", 1)
    assert unchunked.counts == [5] and np.array_equal(
        TemplateBatch([text]).canonical.values, unchunked.values
    )


def test_deduplicates_items_with_same_template(spark, either_plan):
    def make_question(distance: int, second_name: str = "Ben") -> str:
        return QUESTION_TEMPLATE.format(
            "Ada",
            distance,
            "km",
            second_name,
            distance + 1,
            "km",
            "Ada",
            second_name,
            "Ada",
            distance,
            "km",
        )

    items = [
        *((i, make_question(i)) for i in range(100, 2100)),
        (7, make_question(1, second_name="Ada")),
    ]
    docs = create_documents_df(
        spark,
        [
            make_question(150),
            make_question(150),
            make_question(9000),
            make_question(9000, second_name="Ada"),
        ],
    )
    result = find_contamination(
        docs, create_df(spark, "item_id int, text string", items)
    )
    assert collect_by_id(result, "item_id", "coverage", "reparameterised") == {
        0: (100, 1.0, False),
        1: (100, 1.0, False),
        2: (100, 1.0, True),
        3: (7, 1.0, True),
    }
    assert result.where("n_items > 2").isEmpty()


def test_does_not_match_across_document_boundaries(spark):
    docs = (
        create_documents_df(spark, ["Which planet spins", "the fastest?"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert find_contamination(docs, benchmark(spark)).where("contaminated").isEmpty()


def test_matches_across_tokeniser_chunk_boundaries(spark):
    docs = create_documents_df(
        spark,
        [
            "x " * (2**17 - offset) + REPARAMETERISED_QUESTION + " y" * 200_000
            for offset in (0, 5, 30)
        ],
    )
    assert collect_by_id(
        find_contamination(docs, benchmark(spark)), "coverage"
    ) == dict.fromkeys(range(3), (1.0,))


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 6)
    result = find_contamination(
        create_documents_df(
            spark,
            [f"{REPARAMETERISED_QUESTION} {SHORT_QUESTION}", generate_text(500, 0)],
        ),
        benchmark(spark),
    )
    assert collect_by_id(result, "n_items", "coverage") == {0: (2, 1.0), 1: (0, 0.0)}


def test_matches_substring_search_on_corpus(spark, large_corpus):
    def normalise(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalise(text) for text in load(large_corpus, "benchmark")["text"].to_pylist()
    ]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in read_input_texts(large_corpus).items()
    }
    expected = {
        doc_id: (any(item in text for item in items),) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, large_corpus), "contaminated"
        )
        == expected
    )


def test_filters_edge_case_rows_by_text_regardless_of_id(spark, either_plan):
    texts = [QUESTION, QUESTION, REPARAMETERISED_QUESTION, *make_edge_case_texts()]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, texts, ids=[1, 1, None, None, 1, *range(len(texts) - 5)]
        )
    )
    filtered_df = keep_uncontaminated(docs, benchmark(spark))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df) == [
        row
        for row in collect_sorted(docs)
        if row[1] not in (QUESTION, REPARAMETERISED_QUESTION)
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(create_documents_df(spark, []), benchmark(spark)).collect()
        == []
    )
    assert (
        keep_uncontaminated(
            create_documents_df(spark, [QUESTION, None]), benchmark(spark).limit(0)
        ).count()
        == 2
    )
