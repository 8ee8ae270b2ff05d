"""Spelling variants, token counts and ranked search against brute-force versions.

All texts here are made up for the tests.
"""

import collections
import math
import os
import random
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roundhouse.llm import ranked_search, spelling, token_counts

ODD = [None, "", "  \n ", "a", "ÀÉ éà×÷ß ñÑ", "x" * 50_000, "word " * 3000, "\x00\x01-_-", "日本語のテキスト。", "éa ́b"]


# Spelling variants

def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_brute_force(texts, least_length=6, least_count=5, ratio=5):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: sorted((u for u in counts if one_letter_apart(w, u)), key=lambda u: (-counts[u], u)) for w in counts}
    form = {w: us[0] if us and counts[us[0]] >= ratio * counts[w] else None for w, us in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(spark, texts, **options):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    return {tuple(r) for r in spelling.spelling_variants(docs, **options).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)]
    for w in list(words):
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + rng.choice("abñ") + w[i:], w[:i] + rng.choice("abñ") + w[i + 1:]]
    texts = [" ".join(rng.choices([w, w.upper(), w.capitalize()], k=rng.choice([3, 6, 30, 200]))) for w in words] + ODD
    assert found_variants(spark, texts) == variants_by_brute_force(texts)


def test_forms_are_followed_to_the_last(spark):
    # Each form is one letter longer and five times as frequent.
    texts = [" ".join(["abcdefghijkl"[:6 + k]] * 2 * 5 ** k) for k in range(6)]
    found = found_variants(spark, texts, least_count=2)
    assert found == variants_by_brute_force(texts, least_count=2)
    assert {r[2] for r in found} == {"abcdefghijk"}


def test_words_of_no_texts(spark):
    assert found_variants(spark, []) == set() == found_variants(spark, ODD[:4])


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(9)
    for _ in range(2000):
        a = "".join(rng.choices("aabcdé", k=rng.randint(1, 12)))
        i = rng.randrange(len(a))
        b = rng.choice([a[:i] + a[i + 1:], a[:i] + rng.choice("abz") + a[i:], a[:i] + rng.choice("abz") + a[i + 1:]])
        if b and a != b:
            a, b = sorted((a, b), key=len)
            roles = {(spelling.SAME, spelling.SAME)} if len(a) == len(b) else {(spelling.SHORTER, spelling.LONGER)}
            assert any(x == y and (r, s) in roles for x, r in spelling.signatures(a) for y, s in spelling.signatures(b)), (a, b)


# Token counts

@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, tokenizer):
    rng = random.Random(2)
    texts = ODD + ["<|endoftext|> a<|startoftext|>b <|endoftext", "It's they'll 'd 12345 a1b2,c.d!", "ab1,c/d" * 3000, "Aİẞﬁ   x"]
    texts += ["".join(rng.choices("ab'sé1 \n.,<|>", k=rng.randint(1, 300))) for _ in range(200)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    got = {r["doc_id"] or 0: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, tokenizer).collect()}
    library = Tokenizer.from_file(tokenizer)
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_small_stretches_and_batches_count_alike(tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc'12.,é \n", k=n)) for n in (0, 1, 900, 5000, 0)] + [None, "a1" * 4000]
    whole = token_counts.TokenCounter(tokenizer).count(pa.array(texts))
    small = token_counts.TokenCounter(tokenizer, stretch_bytes=100, batch_bytes=50, run_chars=5)
    assert small.count(pa.array(texts)).tolist() == whole.tolist()
    assert small.count(pa.array(["x", *texts]).slice(1)).tolist() == whole.tolist()


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Ranked search

def ranked_by_brute_force(docs, items, k):
    lower = {i: i + 32 for i in range(65, 91)}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    held = [(i, collections.Counter(words(t))) for i, t in docs if words(t)]
    size, total = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(w for _, c in held for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in words(text) if c[w])
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def searched(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "ñandú", "x-y"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(64)], k=n)).title()
    docs = [text(rng.choice([1, 5, 30, 300])) for _ in range(400)] + [text(40)] * 90 + ODD
    rng.shuffle(docs)
    items = [text(rng.choice([1, 3, 12, 60])) for _ in range(25)] + [None, "", "unknown", docs[3]]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("options", [{}, {"k": 3, "block_terms": 20, "shard_docs": 1100, "shard_postings": 50}])
def test_ranking_equals_brute_force(spark, searched, options):
    docs, items = searched
    found = ranked_search.ranked_search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int"),
                                        spark.createDataFrame(items, "item_id int, text string"), **options)
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == ranked_by_brute_force(
        docs, items, options.get("k", 20))


def test_search_with_odd_rows(spark):
    docs = spark.createDataFrame([(None, "apple pie"), (4, "apple pie"), (4, "apple pie"), (5, "plum")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "pie"), (None, "pie")], "item_id string, text string")
    found = ranked_search.ranked_search(docs, items)
    assert [r["doc_id"] for r in found.where("item_id = 'a'").orderBy("rank").collect()] == [4, 4, None]
    assert found.where("item_id is null").count() == 3
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0
