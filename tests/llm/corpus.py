"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import frame

SYLLABLES = {
    "north": "th er an ing ou st ea the wh ble".split(),
    "south": "ción ado ez ll ña que os ita mente rr".split(),
    "east": "щи ко жа ны ст ль по ве дю мя".split(),
}


def prose(seed: int, words: int, language: str = "north") -> str:
    rng = Random(seed)
    syllables = SYLLABLES[language]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    ).strip()


def junk(seed: int, words: int) -> str:
    tokens = prose(seed, words).split()
    return [" | ".join(tokens), "!! ".join(tokens).upper(), "$$$ ".join(tokens)][
        seed % 3
    ]


LONG_TEXT = prose(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "12 345 ?!",
    "\0a\0\0 b\x1fc\x85d\xa0e f",
    "日本語のテキスト 😀𠀀 İß é \U0010ffff",
    "a" * 3_000,
    "again\nagain\n \nagain \n \n" * 30,
    "  two  spaces \n <|endoftext|> <s>" + " " * 40,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_documents(
    spark: SparkSession, texts: list[str | None], *conflicting_columns: str
) -> DataFrame:
    """Like `documents`, but append two duplicates of the first row, one with a null ID.

    Adds a dummy column for each name in `conflicting_columns` to test name collisions.
    """
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = frame(spark, rows, "doc_id bigint, text string")
    return docs.select("*", *(lit("clash").alias(name) for name in conflicting_columns))


def make_labelled_documents(
    spark: SparkSession, num_docs: int, first_seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return documents and their quality labels. Every fourth document is low quality."""
    texts = [
        (prose if n % 4 else junk)(first_seed + n, 30 + n % 90) for n in range(num_docs)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(num_docs)]
    return documents(spark, texts), frame(spark, labels, "doc_id bigint, quality int")
