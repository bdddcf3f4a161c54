"""Operators run on executors that can't import this package."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession

repository, scratch = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", scratch).getOrCreate())
workers = spark.range(4).repartition(2)
sys.path[:0] = [repository, repository + "/tests/llm"]  # Spark's driver alone; workers have started without

def importable(batches):
    import importlib.util

    for batch in batches:
        yield batch.assign(id=importlib.util.find_spec("ledgerlens") is not None).astype("int64")

assert {r.id for r in workers.mapInPandas(importable, "id long").collect()} == {0}
from texts import frame, prose

from ledgerlens.llm.class_lm import score_texts
from ledgerlens.llm.decontaminate import benchmark_passages
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.llm.perplexity_rules import judge_quality
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.turn_repair import repair_conversations, repaired_hashes
from ledgerlens.llm.whitening import whiten

docs = frame(spark).filter("doc_id < 45")
items = spark.createDataFrame([("a", prose(3, 40))], "item_id string, text string")
turns = spark.createDataFrame([(1, 1, "user", "Hello.")], "conv_id long, turn long, role string, text string")
vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
repairs = repair_conversations(turns)
for out in (score_texts(docs, docs), benchmark_passages(docs, items), near_duplicates(docs), judge_quality(docs), find_secrets(docs),
            repaired_hashes(turns, repairs), whiten(vectors)):
    assert out.count() == len(out.collect()) > 0
print("all ran")
"""


def test_operators_travel_with_the_job(tmp_path):
    repository = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, repository, str(tmp_path / "work")], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.stdout.endswith("all ran\n"), run.stderr[-3000:]
