"""Operators for training data against brute force, round trips and held-out rows.

All texts, labels, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from lexiscope.llm import (
    attention_lm,
    byte_bpe,
    language,
    neighbours,
    packing,
    personal_data,
    quality_rules,
    ranking,
    sharding,
    simhash,
    subwords,
    text_scores,
    texts,
)
from lexiscope.llm.components import connected_components
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " \n\t", "word", "Ünï cödé 漢字 ", "a b", "x" * 3000, "one two three " * 2000, "### 12 |"]
SCHEMA = "doc_id long, text string, lang string, score double, shard int, cell int, stratum string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, each twice, beside columns whose names the operators use themselves."""
    rows = [(k, t, None, 0.5, 9, 9, "s") for k, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (3, 0), (4, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def word_tokenizer():
    return subwords.read_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_plain_personal_data_equals_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    draw = random.Random(1)
    bits = ["a", "b.c", "@", ".", "@x.y", "_", "1", "23", "4", "+", " ", "-", "(", "456", "0000 ", "1.2.3"]
    for _ in range(3000):
        text, found = "".join(draw.choices(bits, k=20)), []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (
                    kind == 0
                    or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == 2 and 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits))
                    or (kind == 3 and 9 <= len(digits) <= 15)
                ):
                    found.append((*m.span(), kind))
        assert personal_data.plain_spans(text) == sorted(found, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize(
    ("text", "clean"),
    [
        ("to jane (dot) doe [at] mail [dot] example [dot] com now", "to [email] now"),
        ("jane at example dot com ok", "[email] ok"),
        ("to jane (at) example dot com now", "to [email] now"),
        ("to jane@example dot com now", "to [email] now"),
        ("to jane at example (dot) com now", "to [email] now"),
        ("to jane at mail.example dot com now", "to [email] now"),
        ("to jane dot doe at example dot com now", "to [email] now"),
        ("to jane dot m (dot) doe [at] example dot com now", "to [email] now"),
        ("jane at example dot dev or joe at example dot biz", "[email] or [email]"),
        ("jane (at) example dot anything", "[email]"),
        ("available at example.com (at) last", "available at example.com (at) last"),
        ("10 dot 0.0[.]1 x", "[ip] x"),
        ("call plus four nine one five one two three four five six now", "call [phone] now"),
        ("jаne@exаmple.com", "[email]"),
        ("ja​ne@exa­mple.com", "[email]"),
        ("card four one one one 1111 1111 1111.", "card [card]."),
        ("192[.]168[.]1[.]1 x", "[ip] x"),
        ("look at this dot matrix", "look at this dot matrix"),
        ("", ""),
        (None, None),
    ],
)
def test_disguises_map_back_to_the_source(text, clean):
    assert personal_data.redact(text) == clean


@pytest.mark.parametrize("unit", ["1.", "a.b@", "x dot ", "a at b ", "1 dot ", "7 (at) ", "one two ", "@", "+1 "])
def test_long_runs_take_linear_time(unit):
    """A quadratic search would take minutes for a million characters."""
    text = unit * (1_000_000 // len(unit)) + " dot x at y dot com"
    began = time.process_time()
    personal_data.personal_spans(text)
    assert time.process_time() - began < 60


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111")
    assert not personal_data.passes_luhn("4111111111111112")


def test_attention_gradients_and_single_scoring():
    model = attention_lm.AttentionModel(np.log(np.full(8, 1 / 8)))
    draw = np.random.default_rng(0)
    inputs = draw.integers(8, size=(2, attention_lm.WINDOW))
    targets = draw.integers(16, size=inputs.shape)
    gradients = model.gradients(inputs, targets)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    for name, weight in model.weights.items():
        at, step, losses = tuple(np.array(weight.shape) // 3), 1e-5, []
        for move in (step, -2 * step):
            weight[at] += move
            losses.append(-model.log_probabilities(inputs, targets).mean())
        weight[at] += step
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2 / step, abs=1e-4)
    sizes = [1, 31, 32, 33, 500]
    assert len(model.score([draw.integers(8, size=n) for n in sizes])) == sum(sizes)


def test_training_steps_leave_out_absent_subwords():
    """The work of a step follows the batch, not the number of all subwords."""
    model = attention_lm.AttentionModel(np.log(np.full(40_000, 1 / 40_000)))
    inputs = np.tile([5, 9, 30_000, 9], (2, attention_lm.WINDOW // 4))
    found = model.row_gradients(inputs, 2 * inputs + 1)
    assert sorted(found) == sorted(model.weights)
    assert list(found["embed"][0]) == list(found["end_bias"][0]) == [5, 9, 30_000]
    assert len(found["out"][0]) == len(found["bias"][0]) == 2 * attention_lm.GROUP
    before = {k: w.copy() for k, w in model.weights.items()}
    attention_lm.Adam(model.weights).step(found, 0.01)
    assert list(np.flatnonzero((model.weights["embed"] != before["embed"]).any(1))) == [5, 9, 30_000]


@pytest.mark.parametrize("ends", [[3], [*range(18), *range(24, 32)]])
def test_training_counts_every_subword_once(ends):
    """Less than half of the subwords end a word, unless padding or the overlap of windows counts again."""
    text = np.zeros(4 if len(ends) == 1 else 56, np.int64)
    text[ends] = 1
    model = attention_lm.AttentionModel(np.log(np.full(8, 1 / 8)))
    model.read([[text]])
    assert model.weights["end_bias"][0] < 0


def test_probabilities_of_all_that_can_follow_add_up_to_one():
    """Eight subwords, each inside or at the end of a word."""
    kinds = attention_lm.subword_classes(np.arange(8, 0, -1), np.array([8, 0, 3, 2, 1, 0, 2, 0]))
    model = attention_lm.AttentionModel(kinds.log_class, kinds.end_odds)
    model.fit([np.random.default_rng(1).integers(16, size=400)], steps=20)
    past = [5, 12, 3]
    follows = model.score([np.array([*past, code]) for code in range(16)]).reshape(16, 4)[:, -1]
    assert np.exp(follows).sum() == pytest.approx(1, abs=1e-4)


def test_attention_learns_a_pattern():
    model = attention_lm.AttentionModel(np.log(np.full(5, 0.2)))
    text = np.tile([2, 5, 6, 2, 9], 200)
    before = model.score([text]).mean()
    model.fit([text] * 3, steps=150)
    assert model.score([text]).mean() > before / 4


def test_attention_tells_rare_subwords_apart():
    kinds = attention_lm.subword_classes(np.concatenate((np.full(300, 50), np.full(400, 2))))
    assert sorted(kinds.class_of) == list(range(700))
    rare = kinds.class_of[[600, 650]]
    model = attention_lm.AttentionModel(kinds.log_class)
    text = np.tile(2 * rare + 1, 300)
    model.fit([text], steps=100)
    assert model.score([text]).mean() > -0.5


def test_attention_learns_from_texts_outside_the_first_ones(spark, word_tokenizer, monkeypatch):
    monkeypatch.setattr(text_scores, "FIRST_TEXTS", 0)
    monkeypatch.setattr(text_scores, "WORDS_PER_TASK", 100_000)
    rows = [(k, "the cat and the dog " * 100) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = text_scores.word_counts(docs)
    kinds = attention_lm.subword_classes(*text_scores.subword_counts(counts, word_tokenizer, 400))
    model = attention_lm.AttentionModel(kinds.log_class, kinds.end_odds)
    own = subwords.WordIds(word_tokenizer).of_words(b" the cat and the dog".split() * 20)
    codes = text_scores.text_codes(own, kinds)
    before = model.score([codes]).mean()
    text_scores.train(model, docs, 400, 200_000, kinds, word_tokenizer)
    assert model.score([codes]).mean() > before / 4


def test_base_scores_equal_plain_counting(spark, word_tokenizer):
    rng = random.Random(2)
    own = [" ".join(rng.choice(["End", "end.", "the", "x", "Ünï"]) for _ in range(rng.randrange(9))) for _ in range(12)]
    rows = [(k, text, k % 3 == 0) for k, text in enumerate([*own, "never seen", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, apart boolean")
    tokens = lambda text: [*re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split(), None]
    times = Counter(token for _, text, apart in rows if not apart for token in tokens(text))
    n, kinds = sum(times.values()), len(times)
    share = lambda token: math.log10((times[token] + 0.1) / (n + 0.1 * (kinds + 1)))
    for r in text_scores.text_scores(docs, F.col("apart"), word_tokenizer).collect():
        found = tokens(rows[r.doc_id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in times for t in found), n)
        assert r.base_score == pytest.approx(sum(map(share, found)))


def test_text_scores_of_odd_texts(odd, none, word_tokenizer):
    scores = text_scores.text_scores(odd, F.col("doc_id") >= len(ODD_TEXTS), word_tokenizer)
    found = {r.doc_id: r for r in scores.collect()}
    assert len(found) == 2 * len(ODD_TEXTS)
    assert found[0].n_tokens == found[1].n_tokens == 1 and found[7].n_tokens == 6001
    for k in range(len(ODD_TEXTS)):
        assert found[k].score == pytest.approx(found[k + len(ODD_TEXTS)].score)
        assert np.isfinite(found[k].score)
    assert text_scores.text_scores(none, F.lit(False), word_tokenizer).count() == 0


def test_nearest_equals_brute_force_for_few_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 8))
    vectors[200:] = vectors[100]  # a third of the rows are the same
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    single = vectors.astype(np.float32).astype(float)
    unit = single / np.linalg.norm(single, axis=1)[:, None]
    for query in range(0, 300, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -9
        assert found[query] == np.lexsort((np.arange(300), -cosine))[:5].tolist()
    assert len(found) == 6
    assert neighbours.nearest(frame.where("vec_id > 899"), F.lit(True)).count() == 0


def test_nearest_finds_neighbours_among_many_copies(spark):
    draw = np.random.default_rng(9)

    def directions(*shape):
        drawn = draw.normal(size=shape)
        return drawn / np.linalg.norm(drawn, axis=-1, keepdims=True)

    # Groups of six near vectors around a common middle; a third of the rows are copies of the middle.
    middle, groups, own = directions(64), directions(667, 64), directions(4000, 64)
    vectors = 0.7 * middle + 0.5 * np.repeat(groups, 6, 0)[:4000] + 0.26**0.5 * own
    vectors = np.concatenate((vectors, np.tile(middle, (2000, 1)))).astype(np.float32).astype(float)
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    asked = (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < 4000)
    found, hits = neighbours.nearest(frame, asked).toPandas().groupby("query_id").vec_id, []
    for query, near in found:
        cosine = (unit @ unit[query]).round(12)
        cosine[query] = -9
        hits.append(len({*near} & {*np.lexsort((np.arange(6000), -cosine))[:5]}) / 5)
    assert len(hits) == 80 and np.mean(hits) >= 0.98


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick Brown fox jumps over the lazy dog the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    bits = (2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64))
    assert simhash.fingerprint(text) == sum(bit << b for b, bit in enumerate(bits))
    assert simhash.fingerprint("Two WORDS") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, max_bits):
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(6)]
    for _ in range(40):
        bits = draw.sample(range(64), draw.randint(1, 4))
        prints.append(draw.choice(prints) ^ sum(1 << b for b in bits))
    prints = [p - (1 << 64) if p >> 63 else p for p in dict.fromkeys(prints)]

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [tuple(r) for r in simhash.links(frame, max_bits).collect()]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits]
    assert groups(found) == groups(near)
    assert {(min(p), max(p)) for p in found} <= set(near)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k + 1, k) for k in range(60)] + [(90, 91), (5, 5)], "a long, b long")
    found = dict(tuple(r) for r in connected_components(chain).collect())
    assert found == {k: 0 for k in range(61)} | {90: 90, 91: 90}
    assert connected_components(chain.where("a > 999")).count() == 0


def test_near_duplicates_of_odd_texts(odd, none):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert found[0] == found[1] == found[2] == 0
    assert all(found[k] == found[k + len(ODD_TEXTS)] for k in range(len(ODD_TEXTS)))
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_copy_stays(spark):
    copied, other = "one text that stands here more than once", "something else entirely, seen a single time"
    rows = [(5, copied), (3, copied), (3, copied), (None, copied), (None, other), (None, other), (8, "a third")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.first_of_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, copied), (None, other), (8, "a third")}
    assert len(kept) == 3


def test_surface_counts():
    s = texts.surface("a b c\na b c\n\n\nx # d\n")
    assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == (9, 9, 1, 1, 6)


def test_binomial_bound():
    assert quality_rules.binomial_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert quality_rules.binomial_upper_bound(5, 5, 0.05) == 1


def test_rules_reject_junk_and_keep_good_texts(spark):
    good = "plain words that say nothing twice number {} " + " ".join(f"w{k}x" for k in range(60))
    docs = [(k, good.format(k) if k % 5 else "### ".join(f"q{j}" for j in range(80)), "en") for k in range(900)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = docs.select("doc_id", F.when(F.col("doc_id") % 5 > 0, 1).otherwise(0).alias("quality"))
    verdicts = quality_rules.quality_verdicts(docs, marks)
    assert verdicts.where("kept != (doc_id % 5 > 0)").count() == 0


def test_quality_of_odd_texts(odd, none, labels):
    assert quality_rules.quality_verdicts(odd, labels).where("kept").count() == 0
    assert quality_rules.quality_verdicts(none, labels).count() == 0
    model = ranking.learn_strength(odd, labels)
    scores = [r.s for r in odd.select(ranking.quality_score(F.col("text"), model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    untrained = ranking.learn_strength(none, labels)
    assert untrained.weights.sum() == 0


def test_ranking_orders_held_out_rows():
    draw = np.random.default_rng(4)
    good = draw.random(2000) < 0.8
    rows = draw.normal(size=(2000, 3)) + 3 * good[:, None] * np.array([1, 0, -1])
    model = ranking.fit(rows[:1000], good[:1000])
    assert ((model.score(rows[1000:]) >= ranking.THRESHOLD) == good[1000:]).mean() > 0.95


def test_languages(spark, odd, none):
    kinds = {"aa": "kalo miru tane soki", "bb": "strng wprch dlfft grmpf"}
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choices(w.split(), k=30)), c) for k in range(40) for c, w in kinds.items()]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    model = language.RankOrder(profiles)
    assert [model.identify(w)[0] for w in kinds.values()] == ["aa", "bb"]
    found = odd.select("text", language.language_of(F.col("text"), profiles).alias("f")).collect()
    for r in found:
        assert (r.f.lang == language.UNDETERMINED) == (not any(map(str.isalpha, r.text or "")))
    assert language.learn_profiles(none) == language.learn_profiles(odd) == {}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(6).integers(1, 60, 500)
    room = packing.Capacities(tokens=100, documents=4, attention=4000)
    own = packing.best_fit(lengths, room, rule)
    for bin_ in np.unique(own):
        inside = lengths[own == bin_]
        assert inside.sum() <= 100 and len(inside) <= 4 and (inside**2).sum() <= 4000


def test_packing_places_every_token_once(odd, none, word_tokenizer):
    tokenizer = Tokenizer.from_str(word_tokenizer)
    rows = packing.packed(odd, word_tokenizer, packing.Capacities(512)).toPandas()
    for k, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[rows.doc_id == k].length.sum() == len(ids) + 1
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 512
    assert packing.packed(none, word_tokenizer).count() == 0


def test_subword_ids_equal_the_tokenizer_on_whole_texts(word_tokenizer):
    tokenizer = Tokenizer.from_str(word_tokenizer)
    tokenizer.encode_special_tokens = True
    ids_of, draw = subwords.WordIds(word_tokenizer), random.Random(8)
    signs = [*map(chr, range(256)), *"''sStTlLdDmM", "'RE", "\u0130", "\u017f", "\u212a", "e\u0301", "漢"]
    drawn = ["".join(draw.choices(signs, k=40)) for _ in range(3000)]
    for text in [*ODD_TEXTS, "<|endoftext|> Straße, ÉTÉ's", *drawn]:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text), "<u4").tolist() == expected


def test_byte_bpe_equals_tiktoken_and_decodes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.parse_ranks(subwords.read_text(path))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    for text in [*ODD_TEXTS, "it's  12.5%  x \x1c\x1f y <|endoftext|> \U0001f600", "aaaa" * 50, "ab" * 50 + " abc"]:
        ids = bpe.encode(text)
        assert ids == other.encode_ordinary(text or "")
        assert bpe.decode(ids) == (text or "").encode()


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one_and_has_an_inverse(size):
    numbers = np.arange(size)
    shard, slot = sharding.place(numbers, size, 4, key=8)
    assert len(set(zip(shard, slot))) == size
    assert (sharding.number_at(shard, slot, size, 4, key=8) == numbers).all()


def test_shards_are_even_and_gapless(odd, none):
    rows = sharding.shuffled_shards(odd, 4, key=8).toPandas()
    sizes = rows.groupby("shard").slot.agg(["size", "max"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and (sizes["max"] + 1 == sizes["size"]).all()
    assert rows.set_index("doc_id")["size"][0] == 1
    assert sharding.shuffled_shards(none, 4, key=8).count() == 0
