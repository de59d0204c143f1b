import numpy as np
import pytest

from forgelake.llm.separator_scan import document_lengths


def plain(ids, end_id):
    out, start = [], 0
    for k, x in enumerate(ids):
        if x == end_id:
            out.append((len(out), start, k + 1 - start, True))
            start = k + 1
    return out + ([(len(out), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("width,block", [(2, 7), (4, 64), (2, 10_000)])
def test_lengths_equal_a_plain_scan(spark, tmp_path, width, block):
    rng = np.random.default_rng(block)
    files = {
        "random": np.where(rng.random(900) < 0.03, 9, rng.integers(10, 500, 900)), "all_ends": np.full(20, 9), "empty": np.zeros(0, int),
        "no_end": np.full(50, 11), "long_last": np.array([9] + [12] * 100 + [9]),
    }
    paths = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype(f"<u{width}").tobytes())
        paths.append(f"file://{tmp_path}/{name}")
    got = document_lengths(spark, paths, 9, width, block).collect()
    for name, ids in files.items():
        assert sorted(tuple(r)[1:] for r in got if r.path.endswith(name)) == plain(ids.tolist(), 9), name


def test_no_files_and_broken_files(spark, tmp_path):
    assert document_lengths(spark, [], 9).count() == 0
    (tmp_path / "x").write_bytes(b"123")
    with pytest.raises(ValueError):
        document_lengths(spark, [f"file://{tmp_path}/x"], 9)
