"""Document operators against plain versions, exact round trips and held-out rows.

All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import (
    chain, language_id, personal_data, queries, sentencepiece_codec, sharding, shingle_join, source_mixing, text_likelihood, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"
WORDS = {"aa": "bora tuli mena soko rami".split(), "bb": "xith quorn zzel wyk vhex".split()}


def row(doc_id, text, lang="aa", source="s", score="x"):
    return doc_id, text, lang, source, score, "x"


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang])[:2] for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two invented languages, near copies, repeated rows, nulls and empty or odd texts."""
    rng = random.Random(3)
    rows = [row(i, prose(rng, "aa" if i % 2 else "bb", 40), "aa" if i % 2 else "bb", f"s{i % 3}") for i in range(60)]
    rows += [row(100 + i, rows[0][1].upper() + " tail" * (i % 2), "bb") for i in range(4)]
    rows += [rows[5], rows[5], row(200, None), row(201, ""), row(202, " \t\n "), row(203, "one two"), row(204, "One  two"), row(None, "a b c d e"),
             row(205, "☃ é\x00 " * 50, None, None), row(206, "long" * 20_000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_components(rows, percent, words):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = part[j], part[i]
            part = [new if p == old else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    return sorted(map(str, ((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part))))


def test_similar_documents_equal_all_pairs(docs):
    got = shingle_join.similar_documents(docs, words=4, percent=85)
    assert sorted(map(str, map(tuple, got.select("doc_id", "n_shingles", "component_id").collect()))) == plain_components(docs.select("doc_id", "text").collect(), 85, 4)
    linked = got.where("n_shingles > 0")
    assert linked.where("kept").count() == linked.select("component_id").distinct().count()


def test_languages_of_unseen_texts(docs):
    tree = language_id.fit_languages(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.predict_language(docs, tree).select("doc_id", "lang_pred", "score").collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") and got[i].score > 0.9 for i in range(40, 60))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (200, 201, 202))
    empty = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_language(docs, empty).collect()} == {"und"}


def test_likelihood_matches_word_counts_and_is_a_probability(docs):
    got = text_likelihood.score_texts(docs, F.col("doc_id") % 3 != 0)
    assert got.count() == docs.count()
    rows = docs.select("doc_id", "text").collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) + [None]
    seen = [w for r in rows if r.doc_id is not None and r.doc_id % 3 for w in tokens(r.text)]
    base = lambda t: sum(np.log10((seen.count(w) + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for w in tokens(t))
    want = {r.doc_id: (len(tokens(r.text)), sum(w in seen for w in tokens(r.text)), base(r.text)) for r in rows}
    for r in got.collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], len(seen))
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and r.score < 0


def test_likelihood_uses_rare_contexts(docs):
    held_in_tasks, looked_up = (
        {(r.doc_id, r.text): r.score for r in text_likelihood.score_texts(docs, F.col("doc_id") % 3 != 0, min_share=share).collect()}
        for share in (1e-9, 0.02))
    assert held_in_tasks.keys() == looked_up.keys()
    for key, score in held_in_tasks.items():
        assert looked_up[key] == pytest.approx(score, rel=1e-5, abs=1e-5)


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    potential, links = rng.normal(size=8), rng.normal(size=(2, 2))
    first = np.array([1, 0, 0, 1, 1, 0, 0, 0], bool)
    weight = {y: np.exp(potential @ y + sum(links[y[i - 1], y[i]] for i in range(8) if not first[i])) for y in itertools.product((0, 1), repeat=8)}
    want = sum(w * np.array(y) for y, w in weight.items()) / sum(weight.values())
    assert np.allclose(chain.marginals(potential, first, links)[0], want)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(5)
    # "grumblat" with varying endings stands for an insult.
    text = lambda bad: " ".join(prose(rng, "aa", 15).split() + ["Grumblat" + rng.choice("aeiou")] * bad + prose(rng, "aa", 15).split())
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)] + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(200)) and got[300].score == got[301].score == 0
    span = got[196].toxic_spans[0]
    assert got[196].text[span.start:span.end].startswith("Grumblat")


def plain_targets(sizes, weights, share, most):
    """Targets by pouring: whole shares by weight, what is over a source's cap goes to the rest."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, free, target = share * sum(sizes.values()), set(sizes), {}
    while True:
        each = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if each[s] > most * sizes[s]}
        if not full:
            return target | each
        target |= {s: most * sizes[s] for s in full}
        left, free = left - sum(most * sizes[s] for s in full), free - full


def test_mix_reaches_targets(spark, docs):
    long_one = spark.createDataFrame([row(900, "w " * 5000, source="s1"), row(901, "one", source="t")], SCHEMA)
    sized = docs.unionByName(long_one).withColumn("size", source_mixing.count_words(F.col("text"))).withColumn("row", F.lit("kept"))
    mixed = source_mixing.mix_sources(sized, "size")
    rows = mixed.collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    assert len(rows) == sized.count() and all(0 <= r.taken <= 2 * r.size and r.row == "kept" for r in rows)
    for source, target in want.items():
        of = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in of)
        assert abs(sum(r.taken for r in of) - target) <= 2
        # In order of finish time, every document but the last is taken as often as the first, or once less.
        assert sum(r.taken % r.size > 0 for r in of if r.size) <= 1
    texts = source_mixing.in_mixed_order(mixed, "size").withColumn("left", source_mixing.count_words(F.col("text")))
    assert texts.agg(F.sum("left")).first()[0] == sum(r.taken for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sources(sized.repartition(5), "size").collect()))
    assert source_mixing.mix_sources(sized.limit(0), "size").count() == 0


def test_piece_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, whole = sentencepiece_codec.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, model), model).collect():
        assert r.ids == whole.encode(r.text or "") and r.decoded == whole.decode(r.ids)


def test_personal_data_equals_plain_patterns(spark):
    # Addresses and numbers are invented.
    texts = ["a@b.c@d.e f@g.h", "1.2.3.4.5.6.7.8 256.1.1.1", "x@@y.z +1 (234) 567-8901", "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", None, "", "é 1.2.3.4"]
    got = {r.text: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got[texts[0]] == [("email", 0, 5), ("email", 10, 15)] and got[texts[1]] == [("ip", 0, 7), ("ip", 8, 15)]
    assert got[texts[2]] == [("phone", 7, 24)] and got[texts[3]] == [("card", 0, 19)] and ("iban", 0, 27) in got[texts[4]]
    assert got[None] == got[""] == [] and got[texts[7]] == [("ip", 2, 9)]
    assert personal_data.masked(texts[3], personal_data.find_spans(texts[3])) == "<CARD>"


def test_masking_leaves_no_copy_of_the_text(spark):
    # An invented address. Columns of any name come back as they were.
    df = spark.createDataFrame([("to a@b.cc now", "kept", "also")], "text string, whole string, _whole string")
    assert [tuple(r) for r in personal_data.mask_personal_data(df).collect()] == [("to <EMAIL> now", "kept", "also")]


def test_account_numbers_end_where_their_country_ends_them():
    # Published example numbers, in made-up surroundings.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, found in [(f"{german} BIC COBADEFFXXX", [german]), (f"{german} {british} 2024", [german, british]), (f"REF AB12 {german} EUR 50", [german]),
                        (f"{german}X", []), (german.replace("89", "88"), [])]:
        assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"] == found
    text = f"{german} {british} OK"
    assert personal_data.masked(text, personal_data.find_spans(text)) == "<IBAN> <IBAN> OK"


def test_shards_are_even_and_stable(spark):
    names = [hashlib.md5(bytes([i])).hexdigest() for i in range(20)]
    before, after = sharding.slot_table(names, 10_007), sharding.slot_table(names[:-1], 10_007)
    assert np.ptp(np.bincount(before)) <= 1
    assert (before == after).mean() > 0.85
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    got = sharding.assign_shards(df, ["id"], names, 10_007).collect()
    assert len(got) == 3 and got[0].shard in names and len({r.shard for r in got if r.id == 1}) == 1


def test_sharded_documents_are_whole(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = queries.shard_documents(spark, str(tmp_path))
    assert set(placed.columns) == {*docs.columns, "shard"}
    assert sorted(map(str, placed.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
