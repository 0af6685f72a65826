"""Test the LLM jobs on the sample tables: output columns, rows and held-out accuracy."""

import html
import re
import zlib
from functools import partial

import pytest

from tests.ahead import prefetch_results
from tests.checks import table
from tollbook.llm import queries


@pytest.fixture(scope="module")
def running(request, spark, sample_data):
    def run_job(name: str) -> list:
        return getattr(queries, name)(spark, sample_data).collect()

    yield from prefetch_results(
        request, lambda test: partial(run_job, test.callspec.params["name"])
    )


@pytest.fixture
def rows(request, running, name: str) -> list:
    """Return the output rows of the job selected by the test's `name` parameter."""
    return running[request.node].result()


def parametrize_job(name: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def docs(sample_data) -> dict[int, dict]:
    return {doc["doc_id"]: doc for doc in table(sample_data, "documents")}


@pytest.mark.parametrize(
    "name, verdict", [("quality_classifier", "predicted"), ("quality_rules", "kept")]
)
def test_quality_prediction_accuracy_on_held_out_set(rows, docs, sample_data, verdict):
    labels = {
        label["doc_id"]: label["quality"] for label in table(sample_data, "labels")
    }
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row[verdict] == labels[row.doc_id] for row in eval_rows) >= 0.96 * len(
        eval_rows
    )


@parametrize_job("language_id")
def test_language_id_accuracy_on_held_out_set(rows, docs):
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(correct) >= 0.99 * len(correct)


@parametrize_job("html_extraction")
def test_extracts_exact_article_text_from_every_page(rows, sample_data):
    expected = []
    for page in table(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(rows) == sorted(expected)


@parametrize_job("minhash_near_dedup")
def test_minhash_clusters_exact_and_near_duplicates(rows, docs):
    assignments = {(docs[row.doc_id]["text"], row.class_id) for row in rows}
    texts = {doc["text"] for doc in docs.values()}
    assert len(rows) == len(docs) and len(assignments) == len(texts) > sum(
        row.kept for row in rows
    )


@parametrize_job("sentencepiece")
def test_sentencepiece_round_trips_every_document(rows, docs):
    assert sorted(row.doc_id for row in rows if row.round_trip) == sorted(docs)


@parametrize_job("packing")
def test_packing_preserves_all_document_tokens(rows, docs):
    sizes = {row.doc_id: row.doc_tokens for row in rows}
    assert sizes.keys() == docs.keys() and sum(sizes.values()) == sum(
        row.length for row in rows
    )
    assert sum(sizes.values()) > 0.97 * 2048 * len({row.sequence_id for row in rows})
