"""Tests for each pipeline stage on a corpus with injected defects."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import frame
from tests.llm.corpus import LONG_TEXT, junk, prose
from tollbook.llm.queries import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from tollbook.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
PASSAGE = prose(900, 55)
CLEAN_TEXTS = {
    n: prose(n + 1, 20 + 3 * n, ("north", "south")[n % 2]) for n in range(80)
}
JUNK_TEXTS = {100 + n: junk(n, 40 + n) for n in range(30)}
INJECTED_TEXTS = {
    200: prose(901, 100).translate(str.maketrans("theranigouswbl", "zxvkjfypzxvkjf")),
    201: CLEAN_TEXTS[50],
    202: f"{CLEAN_TEXTS[60]} more",
    203: f"{prose(902, 90)}({PASSAGE}){prose(903, 90)}",
    204: f"{prose(904, 90)}[{PASSAGE}]{prose(905, 90)}",
    205: LONG_TEXT,
}


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        (n, text, ("north", "south")[n % 2], "a", len(text), "x")
        for n, text in CLEAN_TEXTS.items()
    ]
    extra_texts = JUNK_TEXTS | INJECTED_TEXTS | {300: None, 301: ""}
    rows += [
        rows[0],
        *((n, text, None, None, None, None) for n, text in extra_texts.items()),
    ]
    labels = [(n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | JUNK_TEXTS]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_removes_its_injected_defects_and_keeps_clean_documents(
    spark, folder
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected, expected_dtypes = CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS, docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK_TEXTS, [200], [201, 202], []]
    ):
        docs = materialize(stage(spark, docs, folder))
        expected = {n: text for n, text in expected.items() if n not in dropped_ids}
        assert docs.dtypes == expected_dtypes
        assert {
            row.doc_id for row in docs.filter("doc_id < 300").collect()
        } == expected.keys()
    expected = {n: text.replace(PASSAGE, "") for n, text in expected.items()}
    actual = docs.select("doc_id", "text", "n_chars").collect()
    assert sorted(actual) == [(n, text, len(text)) for n, text in expected.items()]

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    for segment in corpus_pipeline.pack(spark, docs, folder).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
