"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "or": "or er el ol do de lo le ro re os es".split(),
    "sz": "sz cz wy rz ów ść ję bą yp żb gw py".split(),
}


def words(rng: random.Random, count: int, language: str = "ka") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "ka") -> str:
    return " ".join(words(rng, count, language))


def table(spark, rows, schema: str = TEXTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys([*names.split(), "odd.name"], F.lit("extra")))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
