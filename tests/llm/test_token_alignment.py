import os
import random
from collections import Counter

import numpy as np
import pytest

from forgelake.llm import token_alignment as t
from tests.llm.samples import ODD_TEXTS, made_up_texts


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return t.ByteTokenizer(f"{folder}/byte_bpe_50k.tiktoken"), t.PieceTokenizer(f"{folder}/piece_bpe_32k.model")


def test_pieces_of_any_size_merge_alike():
    rng = random.Random(1)
    for _ in range(200):
        last = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, last + 1), rng.randint(0, last)), last})) for _ in range(2))
        want, group = [], 0
        for end in sorted({*a, *b}):
            want.append((int((a < end).sum()), int((b < end).sum()), group))
            group += end in a and end in b
        for steps in (1, 2, 3, 7, 1000):
            got = t.overlaps(a, b, steps)
            assert list(zip(got.a, got.b, got.group)) == want
    assert len(t.overlaps(np.zeros(0, int), np.zeros(0, int)).a) == 0


def byte_ends(ids, piece):
    ends, at = [], 0
    for i in ids:
        ends.append((at, at := at + len(piece(i))))
    return ends


def by_hand(texts, a, b):
    """Groups and links of each text by comparing all tokens of A with all of B."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tok, model = Tokenizer.from_file(a.path.replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=b.path)
    tok.encode_special_tokens = True
    of_byte = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    visible = lambda c: of_byte[c] if c in of_byte else ord(c) if ord(c) < 256 else {chr(256 + k): x for k, x in enumerate([*range(33), *range(127, 161), 173])}[c]
    piece_a = lambda i: bytes(visible(c) for c in tok.id_to_token(i))
    piece_b = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    out, count = [], Counter()
    for text in texts:
        x, y = (tok.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if {b"".join(map(piece_a, x)), b"".join(map(piece_b, y))} != {f" {text}".encode()}:
            x, y = [], []
        ends_x, ends_y = byte_ends(x, piece_a), byte_ends(y, piece_b)
        links = [(i, j) for i, (lo, hi) in zip(x, ends_x) for j, (low, high) in zip(y, ends_y) if lo < high and low < hi]
        count.update(links)
        cuts = sorted({h for _, h in ends_x} & {h for _, h in ends_y})
        groups = ["|".join(",".join(str(i) for i, (_, h) in zip(ids, ends) if lo < h <= hi) for ids, ends in ((x, ends_x), (y, ends_y)))
                  for lo, hi in zip([0, *cuts], cuts)]
        out.append((len(x), len(y), groups, links))
    most = Counter()
    for (i, j), n in count.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, len(g), ";".join(g), len(k), sum(count[p] == most[p[1]] for p in k), sum(count[p] for p in k)) for n_a, n_b, g, k in out]


def test_equals_a_comparison_of_all_tokens(spark, tokenizers):
    texts = ODD_TEXTS + made_up_texts(80) + ["<s> </s> <unk> <|endoftext|>", "<0x41>", "a▁b", "\x00\x7f\xa0\xad", "x" * 900, " lead", "trail  "]
    docs = spark.createDataFrame([(i, 5, x) for i, x in enumerate(texts)], "doc_id long, link int, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in t.with_support(*t.align(docs, *tokenizers)).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, *tokenizers)


def test_blocks_share_their_counts(tokenizers):
    texts = made_up_texts(40)
    block, links = t.Block(), []
    for k in range(0, 40, 7):
        found = t.align_texts(texts[k : k + 7], *tokenizers).links
        links.append((found, block.add(found)))
    found, number = (np.concatenate(x) for x in zip(*links))
    want = Counter(found.tolist())
    assert dict(zip(block.known.tolist(), block.count.tolist())) == want
    assert dict(zip(block.known.tolist(), block.number.tolist())) == dict(zip(found.tolist(), number.tolist()))


def test_a_long_text_and_no_documents(spark, tokenizers):
    docs = spark.createDataFrame([(1, "word and 名前 " * 200_000), (1, None), (None, "a")], "doc_id long, text string")
    got = {(r.doc_id, r.n_groups > 0): r for r in t.with_support(*t.align(docs, *tokenizers, hashed=True)).collect()}
    assert got[1, True].n_links > 600_000 and len(got[1, True].groups) == 64 and got[1, False].groups == "" and got[None, True].n_a == 1
    assert t.with_support(*t.align(docs.limit(0), *tokenizers)).count() == 0
