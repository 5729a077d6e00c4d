"""Spelling variants against all single edits.  The words are made up for the tests."""

import random
from collections import Counter

from tidemark.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    pick = random.Random(12)
    stems = ["".join(pick.choices("abcdeé", k=pick.randrange(5, 10))) for _ in range(60)]
    counts = Counter()
    for stem in stems:
        counts[stem] += pick.choice([40, 300])
        for _ in range(6):
            k = pick.randrange(len(stem))
            stem = pick.choice([stem[:k] + stem[k + 1 :], stem[:k] + pick.choice("abzüø") + stem[k:], stem[:k] + "b" + stem[k + 1 :]])
            counts[stem] += pick.choice([2, 5, 8, 60])
    texts = [f"{w.replace('a', 'A', 1)} 12 " * n for w, n in counts.items()]
    frame = spark.createDataFrame([(t, 1, "x") for t in [*texts, None, "", "short 漢字漢字漢字漢字 " * 9]], "text string, n int, word string")

    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: best for w, found in near.items() if found and words[best := min(found, key=lambda x: (-words[x], x))] >= 5 * words[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    for cell_words in (20_000, 15):  # one tree, and many cells
        assert {tuple(r) for r in spelling_variants(frame, cell_words).collect()} == want
    assert len(form) > 20 and any(root(w) != f for w, f in form.items())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("few words",)], "text string")).count() == 0
