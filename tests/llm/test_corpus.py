import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.corpus import rebatch_by_bytes, stored


def rebatch_texts(texts_by_batch, text_bytes):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in texts_by_batch
    )
    return [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, text_bytes)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=30))), st.integers(1, 40))
def test_rebatch_preserves_order_and_exceeds_limit_by_at_most_one_text(
    texts, text_bytes
):
    batches = rebatch_texts(texts, text_bytes)
    assert sum(batches, []) == sum(texts, [])
    assert all(batch and len("".join(batch[:-1])) <= text_bytes for batch in batches)


def test_rebatch_coalesces_small_batches():
    assert rebatch_texts([["abc"]] * 5, text_bytes=12) == [["abc"] * 3, ["abc"] * 2]


def test_stored_leaves_session_conf_unchanged(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    assert stored(spark.range(3)).count() == 3
    assert spark.conf.get(conf_key) == original_value
