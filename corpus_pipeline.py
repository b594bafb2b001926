"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage reads the output of the previous one. Intermediate results are written as Parquet under
``spark.checkpoint.dir``, so losing an executor never forces an earlier stage to be recomputed.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.llm.decontamination import drop_contaminated, index_benchmark
from orthant.llm.jaccard_join import drop_near_duplicates
from orthant.llm.language import drop_rejected, fit_language_model
from orthant.llm.queries import held_out, standard_mix, stored_token_digests
from orthant.plans.workspace import new_scratch_path
from orthant.session import ARROW_BATCH_BYTES, build_session
from orthant.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or match no language in ``lang``."""
    return drop_rejected(docs, fit_language_model(docs.filter(~held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near duplicates, keeping the smallest id per group and all rows without an id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Empty texts are kept."""
    return drop_contaminated(
        docs, index_benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, with up to three copies each. Drop empty documents."""
    return standard_mix(docs).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write every row as token ids to ``path``, and return a digest of each row as read back."""
    return stored_token_digests(docs, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table gives an empty result."""
    *filters, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filters:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return encode(spark, docs, sf_dir, token_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("tokens", help="the new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline", config={ARROW_BATCH_BYTES: "64m"})
    digests = run(spark, args.folder, args.tokens)
    n_documents, n_tokens = digests.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"Wrote {n_tokens or 0} tokens of {n_documents} documents to {args.tokens}")


if __name__ == "__main__":
    main()
