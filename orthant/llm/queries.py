"""Queries that run the corpus operators on a data folder, as ``(spark, folder)`` functions.

Each ``<NAME>_SQL`` constant is the equivalent DuckDB query, used as a reference in the tests.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.llm.decontamination import find_contamination, index_benchmark
from orthant.llm.jaccard_join import near_duplicate_groups
from orthant.llm.language import fit_language_model, identify_language
from orthant.llm.mixing import MixPlan, mix_sources, round_robin_weights
from orthant.llm.secret_scan import PATTERNS, CRF_KIND, fit_secret_tagger, scan_secrets
from orthant.llm.token_files import read_tokens, write_tokens
from orthant.llm.tokenizing import Encoder
from orthant.llm.top_k import quantize, top_k
from orthant.llm.toxicity import fit_toxicity, score_toxicity
from orthant.llm.url_filter import Rule, RuleTrie, apply_url_rules
from orthant.plans.workspace import new_scratch_path
from orthant.sources.tables import read_table

URL_RULES = [
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
]
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_LOWER = f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    pages = read_table(spark, folder, "pages", "page_id", "url")
    return apply_url_rules(pages, RuleTrie(map(Rule.parse, URL_RULES))).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT unnest(regexp_extract(line, '(.*) ([^/]*)(.*)', ['verdict', 'host', 'path']))
    FROM unnest({URL_RULES}) listed(line)
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS found
    FROM pages
),
urls AS (SELECT page_id, {_LOWER.format("found.h")} AS host, found.p AS path FROM parts)
SELECT u.*, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON suffix('.' || u.host, '.' || r.host) AND prefix(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels`` and return each document's toxicity score and toxic passages."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "passages"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using ``lang`` in the training split as the label."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product of every 50th vector, quantized to 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM v q, v c WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its full pattern matches."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span.kind != CRF_KIND)
    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read back each one's position and checksum."""
    return stored_token_digests(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = index_benchmark(read_table(spark, folder, "benchmark"))
    return find_contamination(read_table(spark, folder, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document when mixing sources by ``SOURCE_WEIGHTS``."""
    return standard_mix(read_table(spark, folder, "documents")).shares()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_LOWER.format("text")} AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i + 1:i + 5] FOR i IN range(greatest(len(w) - 4, 1))]) AS s
    FROM split WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of ``docs``, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


def stored_token_digests(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token folder, then read back each document's metadata and checksum.

    :param path: the folder to create. Defaults to a new one under ``spark.checkpoint.dir``.
    :param tokenizer_dir: the directory containing ``VOCABULARY_FILE``. Defaults to
        ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    write_tokens(docs, path, Encoder(vocabulary_path, END_OF_DOCUMENT, by_word=True))
    return read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
