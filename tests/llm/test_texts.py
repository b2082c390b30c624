"""Tokens, shards, page text, benchmark leaks and the learned scores."""

from __future__ import annotations

import base64
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from adlens.llm import quality, toxicity
from adlens.llm.bpe import PATTERN, Codec, decode_ids, encode_texts, load_ranks
from adlens.llm.decontaminate import drop_leaks, find_leaks
from adlens.llm.html import FEATURES, article_tree, extract_main_text, main_text
from adlens.llm.labels import held_out
from adlens.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ranks, tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_another_encoder(reference):
    ranks, other = reference
    rng = random.Random(1)
    texts = ["", " " * 60, "a" * 3000, "-=" * 900, "<|endoftext|>", "日本語のテキスト" * 20, "é̀😀\n\n 12345 I'll"]
    texts += ["".join(rng.choice("abcdehtin <é!?\n09") for _ in range(rng.randint(1, 300))) for _ in range(500)]
    codec = Codec(ranks)
    ids, counts = codec.encode([*texts, None])
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [*map(other.encode_ordinary, texts), []]
    assert codec.decode(ids)[0].tobytes() == "".join(texts).encode()


def test_very_long_words_take_time_in_proportion(reference):
    ranks, other = reference
    rng, codec = random.Random(2), Codec(ranks)
    word = lambda n: "".join(rng.choice("etaoinshrdlu") for _ in range(n))
    texts = [word(n) for n in (2047, 2048, 2049, 9000)] + ["a" * 5000, "é" * 3000]
    ids, counts = codec.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [*map(other.encode_ordinary, texts)]
    seconds = []
    for n in (40_000, 160_000):
        start = time.process_time()
        codec.encode([word(n)])
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_encoding_a_table_round_trips(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "Tokens, tokens.", None), (None, "x" * 50_000, 7)]
    ranks = load_ranks(spark, RANKS)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {i: t or "" for i, t, _ in rows}


def test_encoding_and_decoding_in_one_pass(spark):
    docs = spark.createDataFrame([(1, None), (2, "Tokens, tokens."), (2, "é" * 9)], "doc_id long, text string")
    ranks = load_ranks(spark, RANKS)
    apart = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert encode_texts(docs, ranks, bytes_col="decoded").collect() == apart
    assert encode_texts(docs.limit(0), ranks, bytes_col="decoded").count() == 0


def test_short_items_and_shared_ids_remove_no_clean_document(spark):
    question = "which river flows through the old town of the northern province"
    docs = spark.createDataFrame([(1, f"so {question} then"), (1, "yes a clean text"), (2, "we met in Paris")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Paris"), (3, question)], "item_id long, text string")
    assert sorted(r.text for r in drop_leaks(docs, benchmark).collect()) == ["we met in Paris", "yes a clean text"]


def test_shards_are_gapless_even_and_keep_every_row(spark):
    rows = [(i % 400 or None, "same" if i % 3 else str(i)) for i in range(1003)]
    got = shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, slot string").withColumnRenamed("slot", "text"), 8).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert [len(s) for s in slots] == [126] * 3 + [125] * 5
    assert all(s == list(range(len(s))) for s in slots)


def test_counts_sent_to_shards_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    drawn = [hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    large = hypergeometric(rng, 4 * 10**10, 28 * 10**10, 10**7)
    assert abs(large - 1_250_000) < 12_000
    matrix = communication_matrix([5, 0, 7], [4, 4, 4], seed=1)
    assert matrix.sum(axis=0).tolist() == [4, 4, 4] and matrix.sum(axis=1).tolist() == [5, 0, 7]


#: A page made up for the test, with broken markup as found on the web.
PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><a href=/>Home</a></header><nav><li>News</nav>
<article><header><h1>A&amp;B</h1></header><p>First   part<br>goes on<p>No.<div class="cookie-notice">We use cookies</div>
<script>if (a < b) "</p>"</script><form>Mail <input></form><ul><li>one<li>two</ul></article>
<section id="comments"><p>I am a reader with an opinion that is as long as an article.</p></section><footer>&copy; x</footer>"""


def test_only_the_article_is_extracted(spark):
    assert main_text(PAGE, article_tree()) == "A&B\n\nFirst part goes on\n\nNo.\n\none\n\ntwo"
    rows = [(1, None, "a"), (2, "", "b"), (3, PAGE, "c"), (4, "<", None), (5, "<nav>x</nav>", "d")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    assert got[1] == got[2] == got[5] == "" and got[3].startswith("A&B")


LONG = "This paragraph of the article is long enough to stand on its own among the blocks of a page."


@pytest.mark.parametrize("page, expected", [
    (f'<div class="layout has-sidebar"><article><p>{LONG}</article></div>', LONG),
    (f'<form action="/"><nav>Menu</nav><article><p>{LONG}</article></form>', LONG),
    (f"<html><head><title>t</title><meta charset=utf-8><body><article><p>{LONG}</article>", LONG),
    (f'<div id="hidden-nav-open"><nav>Menu</nav><main><p>{LONG}</main></div>', LONG),
    (f'<div id="hidden-nav-open"><nav><a href=/>Home</a></nav><h1>Five words make a heading</h1><p>{LONG}</div>', f"Five words make a heading\n\n{LONG}"),
    ('<article><p class="share-price">Up by 3<p class="share">Share it</article>', "Up by 3"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.</article>", "So x=2."),
    ('<article><p>Seen <span style="display:none">not <span>at</span> all</span>again</article>', "Seen again"),
    (f'<article><p>{LONG}</article><aside class="related"><article><p>Another one</article></aside>', LONG),
    (f'<div><p>{LONG}</div><article class="comment"><p>{LONG} I think.</article>', LONG),
])
def test_elements_around_the_article_never_exclude_it(page, expected):
    assert main_text(page, article_tree()) == expected


def test_neighbours_decide_on_short_blocks_outside_an_article():
    def used(tree):
        return {tree[0]} | used(tree[2]) | used(tree[3]) if isinstance(tree, tuple) else set()

    assert used(article_tree()) & {FEATURES.index(f) for f in ("words_before", "links_before", "words_after", "links_after")}
    page = f"<div>Site name<ul><li><a>One</a><li><a>Two</a></ul><h2>A heading of six words here</h2><p>{LONG}<p>Short.<p>{LONG}<p>All rights reserved</div>"
    assert main_text(page, article_tree()) == f"A heading of six words here\n\n{LONG}\n\nShort.\n\n{LONG}"


#: A question made up for the test.
ITEM = "If Tom has 3 apples and buys 4 more apples from Mary how many apples does Tom have after 5 days?"


def test_reparameterised_questions_are_found_only_when_slots_agree(spark):
    docs = spark.createDataFrame(
        [
            (1, f"Some words before it. {ITEM} And after.", 0),
            (2, "If Ann has 7 apples and buys 9 more apples from Bob how many apples does Ann have after 2 weeks?", 0),
            (3, "If Ann has 7 apples and buys 9 more apples from Bob how many apples does Zoe have after 2 days?", 0),
            (4, "Tom has three apples.", 0), (5, None, 0), (6, "", 0), (None, ITEM, 0),
        ],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (None, "x"), (3, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(docs, benchmark).collect()} == {(1, 1, True), (2, 1, False)}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6, None}
    assert drop_leaks(docs, benchmark.where("false")).count() == 7


def test_short_items_and_items_of_mostly_placeholders_are_found(spark):
    """Questions made up for the test."""
    items = [
        "Who discovered penicillin?", "What is the capital city of northern France?", "Compute 12 + 7 * 31 - 4 + 95 / 5 * 8 - 16",
        "The Old Man And The Sea By Ernest Hemingway First Edition 1952 New York",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(
        [*((i, f"they asked, {item} and went on") for i, item in enumerate(items)), (9, "Compute 13 + 6 * 30 - 5 + 94 / 4 * 9 - 17, who discovered it?")],
        "doc_id long, text string",
    )
    assert {tuple(r) for r in find_leaks(docs, benchmark).collect()} == {(i, i, 1.0, True) for i in range(len(items))}


def test_a_quotation_from_a_long_item_is_found(spark):
    """Also if it is a small part of the item; words in another order are not one."""
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    quotes = {1: words[10:42], 2: words[30:43], 3: words[30:42], 4: words[::-1]}
    docs = spark.createDataFrame([(i, " ".join(["before", *quote, "after"])) for i, quote in quotes.items()], "doc_id long, text string")
    assert {(r.doc_id, r.verbatim) for r in find_leaks(docs, benchmark).collect()} == {(1, True), (2, True)}


def test_misspelled_terms_are_found():
    automaton = toxicity.TermAutomaton({"stupid": True, "lowei": False, "scum": True})
    found = {"stupid": 2, "stupidity": 2, "stvpid": 1, "stpid": 1, "stupiid": 1, "stupi": 1, "stuipd": 0, "loweix": 2, "lowex": 0, "scam": 0, "": 0}
    assert dict(zip(found, automaton.match(list(found)).tolist())) == found


def test_quoted_terms_weigh_less_than_aimed_ones():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [" ".join([*(word() for _ in range(30)), "idiot" if i % 4 == 0 else word(), word()]) for i in range(400)]
    model = toxicity.ToxicityModel(texts, np.array([float(i % 4 == 0) for i in range(400)]))
    clean, quoted, aimed, misspelled = model.score([None, 'they called him an "idiot" then', "you are an idiot", "you are an idi0t"])
    assert clean < quoted < aimed and clean < 0.5 < misspelled


def test_quality_network_tells_prose_from_noise():
    """Held-out accuracy on made-up texts: lower-case words against runs of symbols."""
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
    make = lambda good: " ".join(word("etaoinshr" if good or rng.random() < 0.7 else "#$%&") for _ in range(60))
    labels = np.array([float(i % 3 > 0) for i in range(600)])
    texts = [make(y) for y in labels]
    net = quality.train(texts[:450], labels[:450], epochs=6)
    assert ((net.score(texts[450:]) > 0.5) == labels[450:]).mean() > 0.95
    assert 0 <= net.score([None])[0] == net.score([""])[0] <= 1
    assert len(net.score(["long " * 100_000])) == 1


def test_models_without_both_labels_give_a_constant():
    assert quality.train(["a", "b"], np.ones(2)).score(["c"])[0] > 0.9
    assert quality.train([], np.zeros(0)).score(["c"])[0] == 0.5
    assert toxicity.ToxicityModel([], np.zeros(0)).score(["c", None]).shape == (2,)


def test_a_fifth_of_the_ids_is_held_out(spark):
    share = spark.range(5000).agg(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.17 < share < 0.23
