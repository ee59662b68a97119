"""Text operators keep little memory outside the JVM's heap. The texts are made up for the tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from costweave.llm.memory import run_and_release_memory
from costweave.llm.text import CHUNK_BYTES, with_text_columns


def test_input_batch_size_stays_close_to_chunk_size(spark):
    docs = spark.newSession().range(600, numPartitions=1)
    docs = docs.select(F.repeat(F.format_string("%09d ", "id"), 1000).alias("text"))
    batch_sizes = with_text_columns(
        docs,
        "text",
        "held long",
        lambda texts: [np.full(len(texts), texts.nbytes)],
        1 << 30,
    )
    max_bytes, row_count = batch_sizes.agg(F.max("held"), F.count("*")).first()
    assert max_bytes < 3 * CHUNK_BYTES and row_count == 600


def test_releases_both_memory_pools_after_call(monkeypatch):
    events = []

    class FakePool(str):
        def release_unused(self):
            events.append(self)

    monkeypatch.setattr(pa, "default_memory_pool", lambda: FakePool("arrow"))
    monkeypatch.setattr(pa, "system_memory_pool", lambda: FakePool("system"))
    run_and_release_memory(events.append, "step")
    assert events == ["step", "arrow", "system"]
