"""The corpus operators on small built tables, odd rows included."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecheck.llm import (
    attention,
    chat,
    decontamination,
    language_model,
    licenses,
    packing,
    quality_rules,
    quality_trees,
    simhash,
    toxicity,
)

PROSE = "The river rose in spring and the people of the town moved their boats up to the old wall. " * 2
ODD = [None, "", "   \n", PROSE, PROSE, "one", "a b c " * 30]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_rules_count_repeated_words(documents):
    rows = quality_rules.text_measures(documents([*ODD, "a b c x a b c", "u\nv\nu\n \n "])).orderBy("id").collect()
    assert [r.n_repeat_words for r in rows] == [0, 0, 0, 38, 38, 0, 90, 6, 0]
    assert rows[-1].n_dup_lines == 1


def test_rules_tell_marked_texts_from_prose(documents):
    prose = [" ".join(f"word{n}x{k}" + "." * (k % 9 == 8) for k in range(60)) for n in range(30)]
    marked = [" ".join(f"w{n}{k}###" for k in range(60)) for n in range(5)]
    scored = quality_rules.score_quality(documents(prose + marked)).orderBy("doc_id").collect()
    assert max(r.quality for r in scored[30:]) < 0.25 < min(r.quality for r in scored[:30])


def test_chats_round_trip(spark):
    # Made-up turns that imitate the control strings.
    texts = ["plain", "\\</turn> <turn>user\n", None, "\\\\l \\n", "tail"]
    roles = ["user", "assistant", None, "assistant", "user"]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(zip(roles, texts))] + [(2, 0, "user", "alone")],
                                  "conv_id int, turn int, role string, text string")
    examples = chat.format_chats(turns)
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 3), (2, 1)]
    reply = chat.unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.orderBy("conv_id", "example").select(reply.alias("reply"), chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [r.reply for r in rows] == [texts[1], texts[3], "", ""]
    assert [tuple(t) for t in rows[2].turns] == [(r or "", t or "") for r, t in zip(roles, texts)]


def test_benchmark_matches(spark, documents):
    item = " ".join(f"w{k}" for k in range(20))
    benchmark = spark.createDataFrame([(7, item), (8, "Short, item"), (9, None)], "item_id int, text string")
    docs = documents([f"x y {item.upper()} z", "a short item", " ".join(item.split()[:12]), None, ""])
    rows = decontamination.match_benchmark(docs, benchmark).orderBy("doc_id").collect()
    assert [[tuple(m) for m in r.benchmark_match.matches] for r in rows] == [[(7, 2, 20)], [(8, 1, 2)], [], [], []]
    assert [r.benchmark_match.n_hit for r in rows] == [20, 2, 0, 0, 0]
    assert decontamination.match_benchmark(docs, benchmark.limit(0)).where(decontamination.contaminated()).isEmpty()


def test_close_pairs_match_popcount():
    pick = np.random.default_rng(3)
    values = pick.integers(0, 2**63, 150, dtype=np.uint64)
    values[50:120] = values[0] ^ (np.uint64(1) << pick.integers(0, 64, 70).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 70).astype(np.uint64))
    for radius in range(4):
        found = {(a, b) for left, right in simhash.close_pairs(values, np.array([130, 20]), radius) for a, b in zip(left.tolist(), right.tolist())}
        wanted = {(a, b) for lo, hi in ((0, 130), (130, 150)) for a in range(lo, hi) for b in range(a + 1, hi)
                  if int(np.bitwise_count(values[a] ^ values[b])) <= radius}
        assert found == wanted


def test_near_duplicates_of_odd_rows(documents):
    rows = simhash.near_duplicates(documents(ODD)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 3, 5, 6]
    assert simhash.near_duplicates(documents([])).isEmpty()


def test_packing_is_gapless_and_whole(documents, tokenizer):
    rows = packing.pack_documents(documents([*ODD, PROSE * 20]), tokenizer, capacity=64).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
    encoder = packing.load_encoder(tokenizer)
    joined = b"".join(bytes(r.token_ids) for r in sorted((r for r in rows if r.doc_id == 7), key=lambda r: r.piece))
    assert np.frombuffer(joined, "<u4").tolist() == [*encoder.encode_ordinary(PROSE * 20), 2]


def test_packed_ids_equal_the_tokenizers_library(documents, tokenizer):
    # Made up for the test: an end marker inside a text, and white space beyond what a splitting pattern can step through.
    texts = ["One.<|endoftext|>Two.", "a" + " " * 1_100_000 + "b", "a" + "\n\u00a0" * 600_000 + "b", PROSE]
    exact = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(documents(texts), tokenizer, capacity=1 << 21).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*exact.encode(text, add_special_tokens=False).ids, 2]


def test_toxicity_finds_the_sentence(documents):
    clean = [f"The day number {n} was fine. We went home." for n in range(60)]
    toxic = [f"The day number {n} was fine. You are a fool. We went home." for n in range(60)]  # made up for the test
    model = toxicity.train(clean + toxic, [0] * 60 + [1] * 60)
    rows = toxicity.score_toxicity(documents([None, "", "A calm day.", "All well. He is a fool. Good night."]), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in rows] == [False, False, False, True]
    assert [(s.start, s.end) for s in rows[3].toxic_sentences] == [(9, 22)]


def test_trees_learn_an_interaction():
    pick = np.random.default_rng(5)
    rows = pick.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) & (rows[:, 2] < 0.4)).astype(float)
    model = quality_trees.train(rows[:2000], labels[:2000])
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.98


def test_attention_gradients():
    pick = np.random.default_rng(2)
    given, wanted = attention.windows(pick.integers(0, 5, 70), 5)
    model = attention.Attention.fresh(5, 4, np.zeros(5))
    for name in vars(model):
        setattr(model, name, getattr(model, name).astype(float))

    def likelihood():
        hidden, real = model.hidden(given)[0], wanted >= 0
        logits = hidden @ model.out + model.bias
        return (np.take_along_axis(logits, np.maximum(wanted, 0)[..., None], 2)[..., 0] - np.log(np.exp(logits).sum(axis=2)))[real].mean()

    for name, slope in model.gradients(given, wanted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights, step = getattr(model, name), 1e-4
        weights[at] += step
        above = likelihood()
        weights[at] -= 2 * step
        assert slope[at] == pytest.approx((likelihood() - above) / (2 * step), rel=1e-2)
        weights[at] += step


def test_language_scores_of_odd_rows(documents, tokenizer):
    rows = language_model.score_texts(documents(ODD), tokenizer).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [1, 1, 1, 39, 39, 2, 91]
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)


def test_words_with_very_long_blanks_are_spelt(tokenizer):
    speller, words = language_model.Speller(tokenizer), ["one", "two" + "\u00a0" * 1_200_000 + "three", "four"]
    words = [word.encode() for word in words]
    ids, starts = speller.starts(speller.spell(words), words)
    assert len(starts) == 3 and speller.encoder.decode(ids.tolist()).encode() == b" " + b" ".join(words)


def test_every_word_has_its_share_of_the_corpus(documents, tokenizer, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE_TEXTS", 1)
    rows = language_model.score_texts(documents([f"w{n % 40}qzxv" * 3 for n in range(400)]), tokenizer).collect()
    for r in rows:
        n = sum(not other.held_out and other.doc_id % 40 == r.doc_id % 40 for other in rows)
        n_texts = r.train_tokens / 2
        assert r.score >= np.log10(language_model.WHOLE * n / r.train_tokens) + np.log10(language_model.WHOLE * n_texts / r.train_tokens)


def test_network_learns_from_all_texts(documents, tokenizer):
    follows, pick = dict(zip("abcdefgh", "hgfedcba")), np.random.default_rng(3)
    texts = [" ".join(c + " " + follows[c] for c in pick.choice(list(follows), 100)) for _ in range(1500)]
    speller, ids = language_model.Speller(tokenizer), documents(texts).selectExpr("doc_id as row", "text").coalesce(2)
    speller.classify(np.bincount(speller.spell(texts[0].encode().split()), minlength=len(speller.opens)), 1)
    start = attention.Attention.fresh(len(speller.prior), 32, speller.prior)
    given, wanted = attention.windows(speller.classes(texts[1].encode().split()), speller.end + 1)
    before, after = (network.score(given, wanted).mean() for network in (start, language_model._learn_from_all(ids, speller, start)))
    assert after > before + 0.3


def test_licenses(documents):
    notice = "x " * 50 + "Released under the MIT license. " + "y " * 9 + licenses.TEMPLATES["BSD"][0]
    rows = licenses.find_licenses(documents([None, "", notice, "Released under the old wall"])).orderBy("doc_id").collect()
    assert [[(m.license, m.start) for m in r.licenses] for r in rows] == [[], [], [("MIT", 50), ("BSD", 64)], []]


@pytest.mark.parametrize(("text", "name"), [
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "GPL-3.0"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 7", None),
    ("It is licensed under the MIT License.", "MIT"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
])
def test_licenses_and_versions_are_told_apart(text, name):
    found = licenses.Templates(licenses.TEMPLATES, 0.8).find("word " * 30 + text + " other" * 30)
    assert [match["license"] for match in found] == [name] * bool(name)
