from itertools import batched

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.llm.arrays import rebatch_by_bytes


def slice_texts(texts, batch_rows):
    batches = (
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in batched(texts, batch_rows)
    )
    return [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 10)]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.none() | st.text("ab", max_size=14), max_size=30),
    batch_rows=st.integers(1, 5),
)
def test_rebatching_respects_byte_limit_and_is_independent_of_input_batch_size(
    texts, batch_rows
):
    slices = slice_texts(texts, batch_rows)
    assert sum(slices, []) == texts
    assert all(
        len(chunk) == 1 or sum(len(text or "") for text in chunk) <= 10
        for chunk in slices
    )
    assert slices == slice_texts(texts, 30)
