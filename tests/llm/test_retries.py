"""Tests that task output files stay correct when a task fails mid-write and is retried."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext

from orthant import build_session
from orthant.llm.queries import VOCABULARY_FILE
from orthant.llm.token_files import read_tokens, write_tokens
from orthant.llm.tokenizing import Encoder


def write_with_and_without_failures(folder: Path) -> list[list[tuple]]:
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().encode(texts)

    config = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session("retries", "local[2, 3]", config)
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "repeat('word ', int(id)) AS text"
    )
    vocabulary_path = Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    results = []
    for name, encoder_cls in (("calm", Encoder), ("retried", FailOnceEncoder)):
        write_tokens(docs, str(folder / name), encoder_cls(vocabulary_path, 1))
        results.append(
            sorted(map(tuple, read_tokens(spark, str(folder / name)).collect()))
        )
    return results


def test_files_from_failed_task_attempts_are_ignored(tmp_path):
    # Task retries can only be enabled at session startup, so run in a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            write_with_and_without_failures, tmp_path
        ).result()
    assert retried == baseline
    assert len(list(tmp_path.glob("retried/shards/*"))) > len(
        list(tmp_path.glob("calm/shards/*"))
    )
