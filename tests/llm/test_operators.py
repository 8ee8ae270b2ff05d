"""Each operator against a brute-force version, an exact round trip or held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roundhouse.llm import (bpe, chat, embeddings, jobs, language_model, order_minhash, packing, quality, simhash,
                            suffixes, toxicity)
from roundhouse.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def smallest_reachable(nodes, links):
    best = {n: n for n in nodes}
    while True:
        before = dict(best)
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
        if best == before:
            return best


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for e in links for x in e}, links)
    linked = {x for a, b in links for x in (a, b) if a != b}
    assert got == {n: c for n, c in want.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# Embeddings

def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    rows = [v + rng.normal(size=16) * s for v in base for s in (0, 0.02, 0.08, 0.12)]
    rows = [r.astype(np.float32).tolist() for r in rows] + [rows[0].astype(np.float32).tolist()] * 3
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").withColumn("node", F.lit("x"))
    for cell in (16, 4096):
        got = {r[0]: (r[1], r[2]) for r in embeddings.near_duplicate_vectors(df, 0.95, cell=cell).collect()}

        def cosine(a, b):
            if not a or not b or len(a) != len(b) or None in a + b or not np.isfinite(a + b).all() or not any(a) or not any(b):
                return -1
            a, b = np.array(a, float), np.array(b, float)
            return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

        links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if cosine(rows[i], rows[j]) >= 0.95]
        best = smallest_reachable(range(len(rows)), links)
        assert got == {i: (sum(i in e for e in links), best[i]) for i in range(len(rows))}


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [1.0, 2.01]), (None, [5.0, -1.0]), (None, None)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 1), (2, 1, 1), *[(None, 0, None)] * 3]


def test_no_vectors(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


# Byte-pair encoding

ODD_TEXTS = [None, "", " \n\t ", "don't we'll it's 'sup ''s !!'s", "<|endoftext|>a <|startoftext|>", "a<|endoftext|>b", "<|",
             "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ", "中文字符 和 12345 ½²", "a\x00b \x00", "a\x1cb c\xa0d e", "é", "🙂👍🏽 x_y__",
             "ªµº×÷ “x”—…", "x" * 5000, "ab!?" * 3000, "é" * 3001 + "z", "in" * 4000]


def test_encoding_equals_the_library(spark, tokenizer):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdehinst") for _ in range(20_000)),
                         "".join(rng.choice("abcé中!1'") for _ in range(9_000)),
                         " ".join("".join(rng.choice("abcdéins.,'1") for _ in range(rng.randrange(1, 12))) for _ in range(3_000))]
    library = Tokenizer.from_file(tokenizer)
    for row in bpe.encode_documents(documents(spark, texts), tokenizer).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids, texts[row["doc_id"]]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_cut_of_an_unsplit_text_joins_exactly(tokenizer):
    model = bpe.load(tokenizer)
    rng = random.Random(3)
    for _ in range(200):
        raw = "".join(rng.choice("aeinorstlé") for _ in range(rng.randrange(2, 200))).encode() + b" "
        cut = rng.randrange(1, len(raw))
        assert model.join(model._piece(raw[:cut]), model._piece(raw[cut:])) == model._piece(raw)


# SimHash

def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(spark):
    texts = [None, "", " ", "One", "one two", "A b c A b c a B c", "é È x y z"] + [" ".join(map(str, range(k, k + 90))) for k in range(9)]
    got = {r["doc_id"]: r["fp"] % 2 ** 64 for r in simhash.simhash_fingerprints(documents(spark, texts)).collect()}
    assert got == {i: plain_simhash(t) for i, t in enumerate(texts)}
    spark_hash = spark.createDataFrame([("one two",)], "t string").select(F.xxhash64("t")).first()[0]
    assert xxhash.xxh64_intdigest(b"one two", 42) == spark_hash % 2 ** 64


@pytest.mark.parametrize("bucket", [1, 64])
def test_fingerprint_links_miss_no_pair(spark, bucket):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:30]:
        for _ in range(4):
            for _ in range(rng.randrange(1, 4)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    df = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p, i) for i, p in enumerate(prints)], "fp long, node long")
    links = [(r["a"], r["b"]) for r in simhash.similar_fingerprints(df, 2, bucket).collect()]
    near = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if bin(prints[i] ^ prints[j]).count("1") <= 2]
    assert {tuple(sorted(e)) for e in links} <= set(near)
    assert smallest_reachable(range(len(prints)), links) == smallest_reachable(range(len(prints)), near)


def test_covering_masks_cover(spark):
    masks = [m % 2 ** 64 for m in simhash.covering_masks(2)]
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i, j in itertools.combinations(range(64), 2))


# Classifiers

def test_rules_find_a_conjunction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(quality.STATISTICS)))
    y = ((x[:, 2] > 0.4) & (x[:, 5] <= 0.7)).astype(float)
    model = quality.fit_rules(x[:3000], y[:3000])
    margin = np.full(1000, model.intercept)
    for rule, weight in model.rules:
        margin += weight * np.logical_and.reduce([(x[3000:, k] > c) == above for k, above, c in rule])
    assert ((margin > 0) == y[3000:]).mean() > 0.97


@pytest.mark.parametrize("job,label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_labels(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").select(
        F.col(label).cast("int").alias("y"), "predicted", "score").toPandas()
    assert rows["score"].between(0, 1).all()
    assert (rows["y"] == rows["predicted"]).mean() > 0.97
    assert rows["predicted"][rows["y"] == 1].mean() > 0.9


def test_classifiers_take_odd_texts_and_no_labels(spark):
    docs = documents(spark, [None, "", "   ", "!!! ???", "word"], lang=None)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stats = quality.text_statistics(docs)
    assert stats.select(quality.train(stats, none).score().alias("s")).where("s between 0 and 1").count() == 5
    assert toxicity.score_documents(docs, toxicity.train(docs, none)).where("score between 0 and 1").count() == 5


def test_texts_without_a_label_stay_behind_before_training(spark):
    docs = spark.range(-10_000, 10_000).selectExpr("id doc_id", "'a text' text")
    labels = docs.where("doc_id % 10 = 0").select("doc_id")
    kept = toxicity.likely_labelled(docs, labels, 2_000)
    assert kept.columns == docs.columns
    assert kept.join(labels, "doc_id").count() == 2_000
    assert kept.count() < 4_000
    assert toxicity.likely_labelled(docs, labels.limit(0), 0).count() == 0


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    ids = [r["id"] for r in spark.range(7_000).orderBy(F.xxhash64("id"), "id").collect()]
    # Made-up insults: one only in the 300 documents whose ids hash highest.
    insult = dict.fromkeys(ids[:6_000:20], "blarg") | dict.fromkeys(ids[-300:], "zorgle")
    rng = random.Random(5)
    texts = [" ".join([*rng.choices(["a", "calm", "quiet", "day", "went", "by"], k=5), insult.get(i, "friend")]) for i in range(7_000)]
    labels = spark.createDataFrame([(i, int(i in insult)) for i in range(7_000)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts), labels, part=2_000)
    scores = model.scores(*toxicity.word_units(pa.array(["a quiet day zorgle", "a quiet day blarg", "a quiet day friend"])))
    assert scores[0] > 0.3 and scores[1] > 0.3 and scores[2] < 0.3


# Suffix arrays

def brute_repeats(texts, length, keep_first):
    raw = [(t or "").encode() for t in texts]
    where = {}
    for i, t in enumerate(raw):
        for at in range(len(t) - length + 1):
            where.setdefault(t[at:at + length], []).append((i, at))
    gone = [set() for _ in raw]
    for places in where.values():
        for i, at in (places[1:] if keep_first else places if len(places) > 1 else []):
            gone[i].update(range(at, at + length))
    return {i: bytes(b for k, b in enumerate(t) if k not in gone[i]) for i, t in enumerate(raw)}


def test_longest_previous_factors_equal_brute_force():
    rng = random.Random(12)
    match = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for _ in range(40):
        text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 70)))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        common = [0, *(match(text[a:], text[b:]) for a, b in zip(order, order[1:]))]
        want = [max((match(text[j:], text[i:]) for j in range(i)), default=0) for i in order]
        assert suffixes.longest_previous_factors(np.array(order), np.array(common)).tolist() == want


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket", [1, 2000])
def test_removed_repeats_equal_brute_force(spark, keep_first, bucket, monkeypatch):
    rng = random.Random(6)
    make = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared, other = make(90), make(60)
    texts = [None, "", make(30), "a" * 120, "ab" * 70, shared, shared, make(40) + shared + make(20)]
    for _ in range(25):
        body = list(make(20) + shared[rng.randrange(40):] + make(rng.randrange(30)) + other + make(10) + shared[:rng.randrange(30, 90)])
        for _ in range(rng.randrange(3)):
            body[rng.randrange(len(body))] = "x"
        texts.append("".join(body))
    whole = suffixes.repeated_windows
    monkeypatch.setattr(suffixes, "repeated_windows", lambda t, n, k: whole(t, n, k, bucket))
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_repeats(documents(spark, texts), 40, keep_first).collect()}
    assert got == brute_repeats(texts, 40, keep_first)


def test_repeats_far_apart_in_one_long_text_are_removed(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_SEGMENT", 500)
    rng = random.Random(11)
    make = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = make(400)
    texts = [make(300) + passage + make(2500) + passage + make(1700) + passage, make(50)]
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_repeats(documents(spark, texts), 40).collect()}
    assert got == brute_repeats(texts, 40, True)


# Packing

def test_packing_is_whole_and_tight(spark, tokenizer):
    rng = random.Random(7)
    texts = [None, "", "same text here"] * 5 + [" ".join(rng.choice(["the", "cat", "ran"]) for _ in range(rng.randrange(260))) for _ in range(150)]
    rows = [r.asDict() for r in packing.pack_documents(documents(spark, texts), tokenizer, capacity=64).collect()]
    library = Tokenizer.from_file(tokenizer)
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        n = len(library.encode(t or "", add_special_tokens=False).ids) + 1
        assert [r["length"] for r in own] == [64] * (n // 64) + [n % 64] * (n % 64 > 0)
        assert [r["start"] for r in own] == [64 * k for k in range(len(own))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for slots in sequences.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) * 1.03 + 1


# Language model

def test_likelihood_equals_the_sum_over_all_state_paths():
    rng = np.random.default_rng(8)
    model = language_model.HiddenMarkovModel(*(m / m.sum(a, keepdims=True) for m, a in (
        (rng.random(2), 0), (rng.random((2, 2)), 1), (rng.random((3, 2)), 0))))
    texts = [[0], [1, 2, 0], [2, 2, 1, 1, 0]]
    offsets = np.cumsum([0, *map(len, texts)])
    got = language_model.log_likelihoods(model, offsets, np.concatenate(texts))
    counts = language_model.expected_counts(model, offsets, np.concatenate(texts))
    moves = np.zeros((2, 2))
    for text, log in zip(texts, got):
        paths = {}
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for k in range(1, len(text)):
                p *= model.move[path[k - 1], path[k]] * model.emit[text[k], path[k]]
            paths[path] = p
        assert np.isclose(np.exp(log), sum(paths.values()))
        for path, p in paths.items():
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / sum(paths.values())
    assert np.allclose(counts.move, moves) and np.isclose(counts.emit.sum(), 9)


def test_scores_beat_word_shares_on_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.language_model_scores(spark, folder).toPandas()
    held = rows[rows["held_out"]]
    assert len(rows) == jobs.table(spark, folder, "documents").count()
    assert held["score"].sum() > held["base_score"].sum()


def test_base_scores_equal_brute_force(spark):
    texts = ["a b a", "B c", None, "", "zzz a"]
    docs = documents(spark, texts)
    training = docs.where("doc_id < 4")
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, training, states=2).collect()}
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    seen = [w for t in tokens[:4] for w in t]
    for i, own in enumerate(tokens):
        want = sum(np.log10((seen.count(w) + 0.1) / (len(seen) + 0.1 * (len(set(seen)) + 1))) for w in own)
        assert rows[i]["base_score"] == pytest.approx(want)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(own), sum(w in seen for w in own))
        assert rows[i]["train_tokens"] == len(seen)


# Order MinHash

def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    text, moved = " ".join(words), " ".join(words[200:] + words[:200])
    edited, shuffled = " ".join(words[:300] + ["new"] * 100), " ".join(rng.sample(words, 400))
    rows = [(text, text), (text, moved), (text, edited), (text, shuffled), ("", None), ("", "a"), ("a" * 900, "a" * 900), ("x y " * 99, "x y " * 99)]
    a, b = (order_minhash.order_minhash(F.col(c)) for c in "ab")
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(order_minhash.likeness(a, b)).collect()]
    assert got[0] == got[4] == got[6] == got[7] == 1 and got[5] == 0
    assert got[1] > 0.8 and 0.5 < got[2] < 0.95 and got[3] < 0.1


def test_repeated_lines_stay_like_their_edited_copies(spark):
    line = [f"w{i}" for i in range(10)]
    rows = [(" ".join(line * n), " ".join((line * n)[:n * 15 // 2] + [f"new{i}" for i in range(n * 5 // 2)])) for n in (10, 100, 1000)]
    a, b = (order_minhash.order_minhash(F.col(c)) for c in "ab")
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(order_minhash.likeness(a, b)).collect()]
    assert all(0.4 < x < 0.95 for x in got)


def test_an_insertion_in_front_costs_little_likeness(spark):
    rng = random.Random(13)
    words = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(500)]
    rows = [("\n".join(words), "new " + "\n".join(words)), ("".join(words), "n" + "".join(words)), ("z" * 200, "z" * 200)]
    a, b = (order_minhash.order_minhash(F.col(c)) for c in "ab")
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(order_minhash.likeness(a, b)).collect()]
    assert min(got) > 0.9


# Chat

def test_layouts_become_the_same_turns():
    want = [("user", "hi"), ("assistant", "yo")]
    for record in ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
                   {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
                   {"prompt": "hi", "response": "yo"}, {"instruction": "hi", "input": "", "output": "yo"},
                   {"id": 7, "messages": [{"role": "user", "content": "hi", "at": 1}, {"role": "assistant", "content": "yo"}]}):
        assert chat.canonical_turns(record) == want
    assert chat.canonical_turns({"unknown": 1}) is None


def test_formatted_turns_read_back():
    rng = random.Random(10)
    parts = ["[TURN] ", "[/TURN]\n", "\\", "[/INST]", "</s>", "<|x|>", "<", "[", "\n", "user\n", "<<SYS>>", "é", ""]
    for _ in range(300):
        turns = [("".join(rng.choices(parts, k=rng.randrange(3))), "".join(rng.choices(parts, k=rng.randrange(8)))) for _ in range(3)]
        turns.append(("assistant", "".join(rng.choices(parts, k=5))))
        text, spans = chat.format_turns(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_conversation_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    got = {r["conv_id"]: r for r in jobs.formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\na\nuser\na\nassistant\nb\n") and got[1]["loss_sha256"] == digest("b")
    assert got[2]["turns_sha256"] == digest("\n\n") and got[2]["loss_chars"] == 0


def test_empty_tables(spark, tokenizer):
    docs = documents(spark, []).withColumn("fp", F.lit(1)).withColumn("gram", F.lit(1))
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert suffixes.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer).count() == 0
    assert language_model.score_texts(docs, docs).count() == 0
    assert bpe.encode_documents(docs, tokenizer).count() == 0


def test_frequent_words_by_share_and_count(spark):
    n = {f"w{i:03d}": 1 + 3000 // (1 + i // 3) for i in range(300)}
    counts = spark.createDataFrame(list(n.items()), "word string, n long").repartition(7)
    for share, least in ((0.5, 1), (0.01, 1), (1e-6, 5), (1e-6, 40), (0, 1)):
        found = language_model.vocabulary(counts, 5, share, least)
        want = sorted(w for w in n if n[w] >= max(least, share * (sum(n.values()) + 5)))
        assert found.words.to_pylist() == want and found.counts.tolist() == [n[w] for w in want]
    empty = language_model.vocabulary(counts.limit(0), 0)
    assert len(empty.words) == 0 and empty.tokens == 0


def test_rows_with_one_id_or_none_are_scored_alike(spark):
    texts = ["a b a rare", "b c other", "rare other b", "a b a rare", None]
    docs = spark.createDataFrame([(i, t) for i in (1, 1, None) for t in texts], "doc_id long, text string")
    rows = language_model.score_texts(docs, docs.where("text not like '%rare%'"), states=2).toPandas()
    assert len(rows) == 15
    assert rows["score"].round(9).value_counts().tolist() == [6, 3, 3, 3]


def test_windows_and_whole_texts_have_equal_toxicity_scores():
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (5, 0, 900, 1, 2, 3, 300, 0)]
    offsets, units = toxicity.word_units(pa.array(texts))
    chance, places = np.random.default_rng(4), toxicity.FILTERS * len(toxicity.WIDTHS)
    model = toxicity.ConvolutionalClassifier(
        chance.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)),
        [chance.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS],
        np.zeros(places), chance.normal(0, 0.02, places), 0.0)
    whole = model.scores(offsets, units)
    assert len(set(whole.round(6))) > 4
    for window in (1, 2, 7, 100, 905):
        assert np.allclose(model.scores(offsets, units, window), whole)
