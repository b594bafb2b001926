import pyarrow as pa
import pytest

from orthant.llm.batches import small_batches
from orthant.session import ARROW_BATCH_BYTES


def test_limits_arrow_batch_size_for_large_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[len(batch)], [batch.nbytes]], ["n_rows", "n_bytes"])

    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('word ', 20000) AS text")
    with small_batches(spark):
        sizes = texts.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect()
    assert sum(size.n_rows for size in sizes) == 300
    assert max(size.n_bytes for size in sizes) < 8 << 20


@pytest.mark.parametrize("own_limit", [None, "100m"])
def test_restores_session_batch_limit_after_error(spark, own_limit):
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES)
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES, own_limit)
    with pytest.raises(RuntimeError), small_batches(session):
        raise RuntimeError
    assert session.conf.get(ARROW_BATCH_BYTES, None) == own_limit
