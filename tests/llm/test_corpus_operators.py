"""The corpus operators on small made-up texts, against brute force where there is an answer to compare."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from omnicrm.llm import (
    boilerplate, byte_bpe, class_model, decontamination, near_duplicates, quality, quotations, repeated_passages, shards, vector_search,
)

WORDS = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]


def made_up(n: int, seed: int = 5, most: int = 120) -> list[tuple]:
    """Random texts with copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(seed)
    passage = " ".join(rng.choice(WORDS) for _ in range(90))
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, most))) for _ in range(n)]
    texts = [f"{t} {passage} {i}" if i % 7 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[0], texts[0], None, "", " \t\n", "x", "a" * 3000, " ".join(WORDS * 900)]
    return [(i, text, f"s{i % 3}") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(150), "doc_id long, text string, source string").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates_equal_all_pairs(spark, nothing):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(300)]
    prints = [s ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) for s in seeds for _ in range(4)] + [seeds[0]] * 5
    prints = np.array([p % 2**64 for p in prints], np.uint64)
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "doc_id long, fingerprint long")
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    component = np.arange(len(prints))
    while True:
        low = component.copy()
        np.minimum.at(low, a, component[b])
        if (low == component).all():
            break
        component = low
    found = near_duplicates.fingerprint_components(table, radius=4).collect()
    assert {r.doc_id: r.component for r in found} == dict(enumerate(component.tolist()))
    assert near_duplicates.fingerprint_components(near_duplicates.simhash_fingerprints(nothing)).count() == 0


def test_one_of_each_group_of_near_duplicates_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs.withColumn("component", F.lit("clash")))
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not {150, 151} & ids  # copies of the first text
    assert 152 in ids and not {153, 154} & ids  # texts without words are alike
    assert kept.columns == ["doc_id", "text", "source", "component"]


@pytest.mark.parametrize("most_vectors", [32_768, 50])
def test_nearest_vectors_equal_sorting(spark, monkeypatch, most_vectors):
    monkeypatch.setattr(vector_search, "MOST_VECTORS", most_vectors)
    monkeypatch.setattr(vector_search, "PAIRS", 3 * most_vectors)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(400)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", vector_search.whole_numbers("embedding", 2).alias("vector"))
    found = vector_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5).collect()
    whole = {i: np.floor(2 * np.array(v)).astype(int) for i, v in rows if i not in (400, 401, 402)}
    wanted = []
    for q in range(0, 400, 50):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted
    other_length = spark.createDataFrame([(1, [1, 2])], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(other_length, vectors).count() == 0
    assert vector_search.top_inner_products(vectors, vectors.limit(0)).count() == 0


def test_fingerprints_equal_counting_bits(spark):
    # Texts made up for the test; the last has no words.
    texts = ["One two  three four five ONE two three four", "just two", "a b c d a b c d a b", "É é\tx y z", None]
    wanted = {}
    for i, text in enumerate(texts):
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    found = near_duplicates.simhash_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), shingle_words=4)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found.collect()} == wanted


def test_quality_on_held_out_texts(spark, nothing):
    rng = random.Random(4)
    clean = lambda: " ".join(rng.choice(WORDS) for _ in range(40))
    rows = [(i, clean() if i % 3 else clean().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)] + [(600, None, None), (601, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(table, table.where("doc_id < 300").select("doc_id", "quality"))
    scores = table.select("doc_id", "quality", quality.quality_score(model, F.col("text")).alias("score")).collect()
    held = [r for r in scores if 300 <= r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in scores)
    unlearnt = quality.fit_quality_model(nothing, table.select("doc_id", "quality").limit(0))
    assert table.select(quality.quality_score(unlearnt, F.col("text"))).distinct().collect() == [(0.5,)]


def test_shards_are_even_and_gapless(docs, nothing):
    dimensions = {"length": F.char_length("text")}
    dealt = shards.kd_shards(docs.where("doc_id < 152"), dimensions, shards=5).toPandas()
    assert len(dealt) == 152 and set(dealt["shard"]) == set(range(5))
    sizes = dealt.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 3 * dealt["size"].max()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in dealt.groupby("shard"))
    assert shards.kd_shards(nothing, dimensions, shards=5).count() == 0


def test_benchmark_phrases_equal_sliding_windows(spark, docs):
    words = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    texts = {i: words(t) for i, t, _ in made_up(150)}
    items = [(1, " ".join(texts[7][3:20])), (2, "Kappa IOTA"), (3, None), (4, "..."), (5, "not there at all"), (6, " ".join(texts[9][:10]))]
    index = decontamination.positional_index(docs)
    found = decontamination.phrase_matches(index, spark.createDataFrame(items, "item_id int, text string"), width=4).collect()
    for r in found:
        hit, ids = set(), set()
        for item, text in items:
            phrase = words(text)
            n = min(4, len(phrase))
            for start in range(len(phrase) - n + 1 if n else 0):
                at = [k for k in range(len(texts[r.doc_id]) - n + 1) if texts[r.doc_id][k : k + n] == phrase[start : start + n]]
                hit |= {k + j for k in at for j in range(n)}
                ids |= {str(item)} if at else set()
        assert (r.n_words, r.n_hit, r["items"]) == (len(texts[r.doc_id]), len(hit), sorted(ids))
    assert len(found) == len(texts)


def test_benchmark_in_parts_gives_the_same(spark, docs, monkeypatch):
    items = docs.where("doc_id < 20").select(F.col("doc_id").alias("item_id"), "text")
    index = decontamination.positional_index(docs)
    rows = lambda: sorted(map(tuple, decontamination.phrase_matches(index, items, width=5).collect()))
    whole = rows()
    monkeypatch.setattr(decontamination, "SEARCH_BYTES", 4000)
    assert rows() == whole


def test_words_near_each_other(spark):
    rows = [(1, "a b c d e f"), (2, "f a"), (3, "a x x x x c"), (4, None)]
    index = decontamination.positional_index(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1))
    found = decontamination.proximity_matches(index, ["C a", "a F", "zz", ""], within=3).collect()
    assert sorted(map(tuple, found)) == [(1, "C a"), (2, "a F")]


def test_language_model_counts_and_gain(docs):
    corpus = class_model.counted_blocks(docs, id="doc_id", text="text", train="doc_id % 5 != 0")
    model = class_model.fit_class_model(corpus)
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, _ in made_up(150)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    found = class_model.text_scores(corpus, model).collect()
    assert len(found) == len(tokens)
    for r in found:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (model.tokens + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert (10**model.follows).sum(axis=1) == pytest.approx(np.ones(class_model.CLASSES + 1))


def test_words_leave_the_class_of_their_ending(spark):
    # Made-up words: some stand between "on" and "day", the others between "to" and "go".  One of the first ends like the others.
    rng = random.Random(3)
    days, places = ["monotown", *(f"d{i}feast" for i in range(7))], [f"p{i}town" for i in range(8)]
    texts = [f"on {rng.choice(days)} day" if i % 2 else f"to {rng.choice(places)} go" for i in range(2000)]
    rows = [(i, " ".join(texts[i * 10 : i * 10 + 10]), True) for i in range(200)]
    rows += [(1000, f"on {days[0]} day", False), (1001, f"on {places[0]} day", False), (1002, None, False)]
    corpus = class_model.counted_blocks(spark.createDataFrame(rows, "doc_id int, text string, train boolean").repartition(3), id="doc_id", text="text", train="train")
    scores = {r.doc_id: r.score for r in class_model.text_scores(corpus, class_model.fit_class_model(corpus)).collect()}
    assert len(scores) == len(rows) and scores[1000] > scores[1001] + 1


def test_language_model_of_nothing(nothing):
    corpus = class_model.counted_blocks(nothing, id="doc_id", text="text", train="true")
    assert class_model.text_scores(corpus, class_model.fit_class_model(corpus)).count() == 0


def test_replies_find_what_they_quote(spark):
    # Mails made up for the test.
    mails = [
        (1, 1, "Hello all,\nhow are you?"), (2, 2, "Fine.\nOn Monday x wrote:\n> Hello all,\n> how are you?"),
        (3, 3, "And you?\n> Fine.\n>> hello  all,\n> > how are you?"), (4, 4, None), (5, 5, "> Fine.\nok"), (6, 6, "> never said\nhm"), (2, 9, "again"),
    ]
    found = quotations.conversations(spark.createDataFrame(mails, "id int, sent int, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 1, None, 0, "Hello all,\nhow are you?"), (1, 1, 2, 1, 1, "Fine."), (1, 2, 3, 2, 2, "And you?"), (1, 3, 5, 2, 2, "ok"),
        (4, 0, 4, None, 0, ""), (6, 0, 6, None, 0, "hm"),
    ]


def test_equal_openers_keep_their_replies(spark):
    # Mails made up for the test.
    mails = [(10 * i + k, ["Hello", f"Answer {i}\n> Hello", f"Thanks\n> Answer {i}\n>> Hello"][k]) for i in range(30) for k in range(3)]
    found = quotations.conversations(spark.createDataFrame(mails, "id int, text string").withColumn("sent", F.col("id")))
    assert {r.id: (r.conversation, r.parent) for r in found.collect()} == {i: (i - i % 10, i - 1 if i % 10 else None) for i, _ in mails}


def test_shortened_quotations_find_the_whole_message(spark):
    # Mails made up for the test.
    mails = [(1, "One"), (2, "Two\n\nlines\n> One"), (3, "> Two\n>\n> lines\n>> One"), (4, "Four\n> > Two\n> >\n> > lines"), (5, "Lines"), (6, "Six\n> Two\n>\n> lines")]
    found = quotations.conversations(spark.createDataFrame(mails, "id int, text string").withColumn("sent", F.col("id")))
    assert {r.id: r.parent for r in found.collect()} == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: 2}


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "big" if i < 40 else "small", f"menu\nstory {i}\n\n menu ") for i in range(44)] + [(44, None, "menu"), (45, "big", None), (46, "big", "menu")]
    pages = spark.createDataFrame(rows, "page_id int, boilerplate string, text string")  # a clashing name
    kept = boilerplate.drop_boilerplate(pages, site="boilerplate", max_ratio=0.5)
    text = {r.page_id: r.text for r in kept.collect()}
    assert text[0] == "story 0\n" and text[40] == "story 40\n" and text[44] == "menu" and text[45] is None and text[46] == ""
    assert len(text) == len(rows) and kept.columns == pages.columns


def test_copies_are_no_boilerplate(spark):
    # Texts made up for the test: a third of the site is one copied page.
    rows = [(i, "site", "a copied\npage\nnotice" if i < 10 else f"page {i}\nnotice") for i in range(30)] + [(30, "lone", "one\npage"), (31, "lone", "one\npage")]
    pages = spark.createDataFrame(rows, "page_id int, site string, text string")
    text = {r.page_id: r.text for r in boilerplate.drop_boilerplate(pages, site="site").collect()}
    assert text[3] == "a copied\npage" and text[12] == "page 12" and text[30] == text[31] == "one\npage"
    assert boilerplate.drop_boilerplate(pages.limit(0), site="site").count() == 0


@pytest.mark.parametrize("length", [129, 200, 400])
def test_repeats_equal_brute_force(docs, length):
    texts = {i: (t or "").encode() for i, t, _ in made_up(150)}
    starts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    found = repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs, length=length)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if starts[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(text), gone.sum(), kept)
        assert r.n_spans == len(repeated_passages.runs_of(gone)[0])


def test_common_passage_in_different_texts_is_not_searched_at_once(spark, monkeypatch):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    notices = [noise(n) for n in (300, 395, 700)]
    rows = [(i, noise(rng.randint(0, 500)) + notices[i % 3] + noise(rng.randint(0, 500))) for i in range(120)]
    rows += [(120 + i, text) for i, (_, text) in enumerate(rows[:7])] + [(130, rows[1][1][:-30] + "!"), (131, "?" + rows[2][1][20:])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    starts = Counter(t[k : k + 400] for _, t in rows for k in range(len(t) - 399))
    wanted = {}
    for i, text in rows:
        gone = {k + j for k in range(len(text) - 399) if starts[text[k : k + 400]] > 1 for j in range(400)}
        wanted[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    searched, most = repeated_passages.repeated_windows, 4000

    def within_memory(data, length):
        assert len(data) < 4 * most
        return searched(data, length)

    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", most)
    monkeypatch.setattr(repeated_passages, "repeated_windows", within_memory)
    found = repeated_passages.remove_spans(table, repeated_passages.repeated_spans(table, length=400)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == wanted


def test_bpe_equals_tiktoken_and_decodes(spark, docs):
    import tiktoken

    ranks = byte_bpe.default_ranks()
    peer = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    odd = [(1000 + i, "".join(rng.choice(["a", "aa", "th", "ing", " ", "  ", "é", "1", "\n", "==", "x" * 9]) for _ in range(30)), None) for i in range(200)]
    every = docs.union(spark.createDataFrame(odd, docs.schema))
    text = {r.doc_id: r.text or "" for r in every.collect()}
    found = byte_bpe.decode(byte_bpe.encode(every, ranks, check=True), ranks, out="again").collect()
    assert len(found) == len(text)
    for r in found:
        assert r.token_ids == peer.encode_ordinary(text[r.doc_id])
        assert r.again == r.decoded
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256(text[r.doc_id].encode()).digest()


def test_only_repeats_of_full_length_go(spark):
    # Texts made up for the test: two pairs share a passage, one of 400 bytes and one a byte shorter.
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    long, short = letters(400), letters(399)
    texts = [f"A{long}1", f"B{long}2", f"C{short}3", f"D{short}4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs, length=400)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {0: "A1", 1: "B2", 2: texts[2], 3: texts[3]}
