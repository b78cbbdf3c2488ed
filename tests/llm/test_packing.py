"""Packing against whole-text tokenization. The texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import packing, word_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return word_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    words = "Hello world's 1234 naïve ☃☃ <|endoftext|> don't ΣΑΣ á x\x1cy 　z".split(" ")
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.randint(0, 200)), f"s{min(i % 10, 3)}", "x") for i in range(150)]
    rows += [rows[7], rows[7], (200, None, "s0", "x"), (201, "", None, "x"), (202, " \t\r\n", None, "x"), (203, text(9000), "s1", "x"), (204, "w" * 5000, "s2", "x"), (None, "a b", "s3", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, queue string").repartition(4)


def packed(docs, tokenizer, **options):
    rows = sorted(packing.pack_documents(docs, tokenizer, length=256, cut=32, **options).collect(), key=lambda r: (r.sequence_id, r.offset))
    sequences = {}
    for r in rows:
        assert r.length > 0 and len(r.tokens) == 4 * r.length and r.offset == sum(p.length for p in sequences.get(r.sequence_id, []))
        sequences.setdefault(r.sequence_id, []).append(r)
    return rows, sequences


def test_every_token_lies_in_one_piece(docs, tokenizer):
    rows, sequences = packed(docs, tokenizer)
    whole = Tokenizer.from_str(tokenizer)
    want = sorted((-1 if r.doc_id is None else r.doc_id, *whole.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    found = {}
    for r in rows:
        found.setdefault((-1 if r.doc_id is None else r.doc_id, r.start), []).append(np.frombuffer(r.tokens, "<u4").tolist())
    # Repeated rows give several pieces with one start, all with the same ids to the shorter's end.
    for doc in want:
        for (doc_id, start), pieces in found.items():
            if doc_id == doc[0]:
                assert all(list(doc[1 + start:1 + start + len(ids)]) == ids for ids in pieces)
    assert sum(r.length for r in rows) == sum(len(d) - 1 for d in want)
    sizes = [sum(p.length for p in pieces) for _, pieces in sorted(sequences.items())]
    tail = [n for n in sizes if n != 256]
    assert list(sequences) == list(range(len(sizes))) and all(n & n - 1 == 0 for n in tail) and sum(tail) < 256


@pytest.mark.parametrize("shares", [None, {"s0": 0.5, "s1": 0.1}])
def test_sequences_hold_the_shares_of_their_sources(docs, tokenizer, shares):
    rows, sequences = packed(docs.where("doc_id is not null"), tokenizer, shares=shares)
    source = {r.doc_id: r.source for r in docs.collect()}
    total = {}
    for r in rows:
        total[source[r.doc_id]] = total.get(source[r.doc_id], 0) + r.length
    share = {s: (shares or {}).get(s, n / sum(total.values())) for s, n in total.items()}
    sent = dict.fromkeys(total, 0)
    for at, pieces in sequences.items():
        for p in pieces:
            sent[source[p.doc_id]] += p.length
        if shares and at > 20:  # by then s0 may run out
            break
        for s in ["s0", "s1"] if shares else total:
            assert abs(sent[s] - share[s] * min((at + 1) * 256, sum(total.values()))) <= 3 * 32


def test_no_documents_make_no_pieces(docs, tokenizer):
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0
