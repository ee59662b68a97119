"""Tasks that fail while writing files, or just after, neither lose nor double anything."""

from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from costweave.llm import token_shards, warc
from costweave.llm.files import publish_file
from tests.llm.corpora import to_multiset, generate_text, make_texts_df

ROWS = [(i, generate_text(i % 15, 40)) for i in range(20)]


@pytest.fixture(autouse=True, params=["while writing", "after publishing"])
def first_attempts_fail(request, monkeypatch):
    failure_phase = request.param

    def inject_failure(phase):
        if phase == failure_phase and TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    @contextmanager
    def flaky_publish_file(folder, name):
        with publish_file(folder, name) as output:
            yield output
            inject_failure("while writing")
        inject_failure("after publishing")

    for module in (token_shards, warc):
        monkeypatch.setattr(module, "publish_file", flaky_publish_file)


def test_token_shards_contain_each_document_exactly_once(spark, tmp_path):
    token_shards.write_token_shards(
        make_texts_df(spark, ROWS), str(tmp_path), 2, task_bytes=2000
    )
    rows = (
        token_shards.read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in rows] == list(range(20))
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_archives_contain_each_page_exactly_once(spark, tmp_path):
    pages_df = make_texts_df(spark, ROWS).selectExpr(
        "doc_id AS page_id", "'u' AS url", "text AS html"
    )
    assert (
        warc.write_warc(pages_df, str(tmp_path), datetime(2024, 3, 1, tzinfo=UTC)) == 20
    )
    actual_df = warc.read_warc(spark, str(tmp_path)).select("page_id", "record_type")
    assert to_multiset(actual_df) == to_multiset(
        (i, "response" if i < 15 else "revisit") for i in range(20)
    )
