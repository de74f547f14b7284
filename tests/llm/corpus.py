"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import load, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "hash",
    "size",
    "group",
    "bin",
    "measures",
    "fingerprint",
    "root",
    "kept",
    "spans",
    "a.b c",
)


def generate_text(n_words: int, seed: object) -> str:
    """Generate random lowercase words with almost no repeated n-grams."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi nu re sa té vö wu xe yi zo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[str | None]:
    """Return nulls, blanks, unusual whitespace, (near) duplicates, shared passages, periodic and very long texts."""
    passage = generate_text(70, "passage")
    original = generate_text(400, "original")
    edited = original.split()
    edited[200] = "changed"
    return [
        *(
            None,
            "",
            " \t\r\n\v\f ",
            "one",
            "One TWO three",
            "one two THREE",
            "É é x y\x1cz\x00 😀\x85",
        ),
        *(
            original,
            original,
            " ".join(edited),
            original.replace(" ", " \n\t"),
            original.upper(),
            original[700:],
        ),
        *(
            f"{generate_text(i * 7, i)} {passage} {generate_text(30, -i)}"
            for i in range(1, 13)
        ),
        *(
            f"{generate_text(60, 'twice')} between {generate_text(60, 'twice')}",
            "a " * 300,
            "a " * 120,
            "😀" * 200,
            "\x00" * 500,
        ),
        "\n".join(
            [
                generate_text(9, "line"),
                "",
                " ",
                generate_text(9, "line"),
                generate_text(9, "line") + "\r",
                "",
                generate_text(40, "rest"),
            ]
        ),
        generate_text(25_000, "long") + " " + passage,
        *(generate_text(i * 10, f"plain {i}") for i in range(1, 12)),
        None,
    ]


def create_documents_df(
    spark, texts, ids=None, sources=None, n_partitions: int = 3
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    records = [
        (doc_id, text, "xx", source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_input_texts(data_dir: str) -> dict[int, str | None]:
    table = load(data_dir, "documents")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
