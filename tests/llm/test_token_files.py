import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgelake.llm import token_files as t
from tests.llm.samples import ODD_TEXTS, made_up_texts


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    data = t.pack(ids, bits)
    assert len(data) == -(-len(ids) * bits // 8)
    assert (t.unpack(data, bits, len(ids)) == ids).all()


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ODD_TEXTS + ["a <|endoftext|> b<|endoftext|>c", "it's İstanbul's ΑΣ  don't!!  ... x̧ 12,345"] + made_up_texts(120)
    rows = [(i, x) for i, x in enumerate(texts)] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    how = t.Encoding(path, 2, by_word)
    files = t.write_token_files(docs, f"file://{tmp_path}/out", how)
    got = t.read_digests(files).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((-1 if i is None else i, zlib.crc32(np.array(
        tokenizer.encode(x or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for i, x in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == want
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.start for r in ordered] == np.cumsum([0] + [r.n_tokens for r in ordered])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    one = t.TokenFile(files.first().path)
    whole = one.read(0, one.total)
    assert all((one.document(k) == whole[one.starts[k]:one.starts[k + 1]]).all() for k in range(len(one.names)))


def test_blocks_are_read_alone(tmp_path):
    ids = np.random.default_rng(1).integers(0, 50_000, 3 * t.BLOCK_IDS + 77).astype(np.uint32)
    path = tmp_path / "x.bin"
    import pyarrow as pa
    writer = t.TokenWriter(open(path, "wb"), 16)
    writer.add(pa.array([5]), np.array([len(ids)]), ids)
    assert writer.close() == (1, len(ids))
    file = t.TokenFile(f"file://{path}")
    for a, b in ((0, 1), (t.BLOCK_IDS - 1, t.BLOCK_IDS + 1), (2 * t.BLOCK_IDS, len(ids)), (9, 9)):
        assert (file.read(a, b) == ids[a:b]).all()


def test_no_documents_make_no_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    how = t.Encoding(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, True)
    assert t.read_digests(t.write_token_files(docs, f"file://{tmp_path}/none", how)).count() == 0
