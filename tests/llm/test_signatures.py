"""Signatures of many texts at once."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa

from ledgerlens.llm import near_dedup


def test_signing_a_large_batch_takes_bounded_memory(spark):
    # words made up for the test: 1,000 texts of 4 kB
    numbers = np.random.default_rng(1).integers(0, 5000, (1000, 800))
    texts = [" ".join(f"w{n:03}" for n in row).encode() for row in numbers]
    docs = mock.Mock(dtypes=[("doc_id", "bigint")])
    near_dedup.signatures(docs, "doc_id", "text", 5, 25, 5)
    sign = docs.select.return_value.mapInArrow.call_args.args[0]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    with mock.patch.object(near_dedup, "TaskContext") as context:
        context.get.return_value.partitionId.return_value = 0
        tracemalloc.start()
        nodes = [node for signed in sign([batch]) for node in signed.column("node").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert nodes == list(range(len(texts)))
    assert peak < 60e6
