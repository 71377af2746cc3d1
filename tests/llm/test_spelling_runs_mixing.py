"""Spelling groups, repeated runs and mixed sources on small made-up texts, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from omnicrm.llm import mixing, periodic_runs, spelling


def plain_runs(words: list, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(least_words, least_repeats * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_every_period_tried():
    rng = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < rng.randint(1, 150):
            part = [rng.randint(1, 3) for _ in range(rng.randint(1, 15))]
            words += (part * rng.randint(1, 7))[: rng.randint(1, 90)]
        assert periodic_runs.find_runs(np.array(words + [99]), len(words), 6, 4) == plain_runs(words)


def test_repeated_runs_of_documents(spark):
    # Texts made up for the test.
    texts = ["a b " * 5 + "end", "ha ha ha ha ha ha", "ha ha ha ha ha", None, "", " \n", "x y z " * 3000, "ha ha ha", "ha ha ha"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, runs int").coalesce(1)
    rows = {r.doc_id: r for r in periodic_runs.repeated_runs(docs).collect()}
    assert [tuple(map(tuple, rows[i].runs)) for i in range(10)] == [
        ((0, 10, 2),), ((0, 6, 1),), (), (), (), (), ((0, 9000, 3),), (), (), ((0, 10, 2),),
    ]
    assert [rows[i].collapsed for i in (0, 1, 2, 3, 6)] == ["a b end", "ha", "ha ha ha ha ha", "", "x y z"]
    assert periodic_runs.repeated_runs(docs.limit(0)).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns one word into the other."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "aß÷xyzuvw"])
def test_near_words_equal_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(4, 8))) for _ in range(300)}
    counts = {word: rng.randint(1, 40) for word in words}
    rows = spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert {r.word for r in rows} == words
    forms = {}
    for word, n in counts.items():
        near = [other for other in words if one_letter_apart(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (len(near), best if best and counts[best] >= 2 * n else None)
    for row in rows:
        assert (row.n_near, row.form) == forms[row.word]
        root = row.word
        while forms[root][1]:
            root = forms[root][1]
        assert row.root == root and row.form_n == counts.get(row.form)


def test_word_counts_and_empty_vocabulary(spark):
    docs = spark.createDataFrame([("Hallo, hallo! éCOLE école", 1), (None, 2), ("HALLO x1y", 3)], "text string, n int")
    counts = spelling.word_counts(docs, least_letters=5, least_count=1)
    assert dict(counts.collect()) == {"hallo": 3, "école": 2}
    assert spelling.spelling_groups(counts.limit(0)).count() == 0


def test_permutation_hits_every_place_once(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select(F.lit(size).cast("long").alias("size"), F.lit(5).alias("key"), "id")
        image = rows.select(mixing.permuted(F.col("id"), F.col("size"), "key")).collect()
        assert sorted(r[0] for r in image) == list(range(size))
    assert [r[0] for r in image] != list(range(size))


def mixed_corpus() -> list[tuple]:
    """Texts made up for the test: one source holds most words, one is null, some texts are empty."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(rng.randint(0, 300))), rng.choice(["big"] * 5 + ["small", "other", None])) for i in range(300)]
    return rows + [(900, None, "big"), (901, " \t", "blank"), (902, " ".join(f"long{k}" for k in range(9000)), "big"), (903, "unweighted " * 50, "left out")]


def test_mixture_reaches_its_targets(spark):
    docs = spark.createDataFrame(mixed_corpus(), "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 4.0), ("other", 1.0), (None, 1.0), ("blank", 1.0), ("absent", 1.0)], "source string, weight double")
    mixture = mixing.mix_sources(docs.repartition(4), weights, share=1.0, texts=True)
    texts = {i: (text or "").split() for i, text, _ in mixed_corpus()}
    documents, spans = mixture.documents.collect(), mixture.spans.collect()
    assert {r.doc_id: r.size for r in documents} == {i: len(words) for i, words in texts.items()}
    taken, source_of = Counter(), {i: s for i, _, s in mixed_corpus()}
    times = Counter()
    for span in spans:
        words = texts[span.doc_id][span.first_word : span.first_word + span.n_words]
        assert span.text.split(" ") == words and len(words) == span.n_words
        taken[source_of[span.doc_id]] += len(words)
        times.update((span.doc_id, span.first_word + k) for k in range(len(words)))
    assert max(times.values()) <= 2
    targets = {r.source: r.target for r in documents}
    assert abs(sum(targets.values()) - sum(map(len, texts.values()))) < 1e-6
    assert targets["left out"] == targets["blank"] == 0
    assert all(abs(taken[source] - target) <= 100 for source, target in targets.items())
    again = mixing.mix_sources(docs.repartition(7), weights, share=1.0).spans
    columns = ["shard", "place", "doc_id", "first_word", "n_words"]
    assert sorted(map(tuple, again.select(*columns).collect())) == sorted(tuple(span[c] for c in columns) for span in spans)


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    mixture = mixing.mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double"), share=1.5)
    assert mixture.documents.count() == mixture.spans.count() == 0
