import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from orthant.sources.tables import write_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 15)
    clean = [(n, random_text(rng, 60), "ka", "ab"[n % 2]) for n in range(40)]
    clean += [
        (40, random_text(rng, 60), None, None),
        (None, random_text(rng, 60), "ka", "a"),
    ]
    rejected = [
        (50, None, "ka", "a"),
        (51, "", "ka", "a"),
        (52, "выдуманный текст", None, "a"),
    ]
    duplicates = [
        (60, clean[0][1].upper(), "ka", "a"),
        (61, clean[1][1] + " ka", "ka", "a"),
        clean[2],
    ]
    contaminated = [(70, f"{random_text(rng, 50_000)} {benchmark_text}", "ka", "a")]
    table(spark, [(1, benchmark_text)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = table(spark, clean + rejected + duplicates + contaminated, DOCUMENTS_SCHEMA)
    outputs = [
        with_conflicting_columns(
            docs, "score rejected component_id words size document"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_table(stage(spark, outputs[-1], str(tmp_path)), str(tmp_path / name))
        )

    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    id_counts = [Counter(row.doc_id for row in output.collect()) for output in outputs]
    for before, after, removed in zip(
        id_counts, id_counts[1:], (rejected, duplicates, contaminated)
    ):
        assert after + Counter(row[0] for row in removed) == before
    assert set(id_counts[4]) < set(id_counts[3])
    assert id_counts[4][40] == 3
    assert id_counts[5] == id_counts[4]
    token_rows = outputs[-1].orderBy("doc_id", "start").collect()
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
