import numpy as np
import pyarrow as pa

from bazaar.llm.linedup import drop_repeated_lines
from bazaar.llm.textbuffers import chunks


def _hash(text):
    (chunk,) = chunks(pa.array([text]))
    return int(chunk.hashes(np.array([0]), np.array([len(chunk.data)]))[0])


def test_texts_that_double_their_mirror_image_have_different_hashes():
    # made up for the test: hashes modulo a power of two can't tell these apart, whatever their base
    one, other = "a", "b"
    for _ in range(14):
        one, other = one + other, other + one
        assert _hash(one) != _hash(other)


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    (chunk,) = chunks(pa.array(["x" * 70_000 + "some words", "some words", "some word", ""]))
    starts, ends = chunk.bounds[:-1] + np.array([70_000, 0, 0, 0]), chunk.bounds[1:]
    first, second, third, empty = chunk.hashes(starts, ends).tolist()
    assert first == second and len({first, third, empty}) == 3


def test_rows_that_share_an_id_keep_what_only_they_hold(spark, prose):
    common, own, other = prose(1, 25), prose(2, 25), prose(3, 25)
    rows = [(1, common), (2, f"{common}\n{own}"), (2, f"{other}\n{common}"), (2, f"{other}\n{common}")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in found.collect()) == sorted([common, own, other, other])
