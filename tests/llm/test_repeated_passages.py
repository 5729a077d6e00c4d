"""Removal of repeated passages against a plain search.  The texts are made up for the tests."""

import random

from tidemark.llm.repeated_passages import without_repeated_passages


def plain(rows, window):
    """Words left per row: a window goes if a row with a smaller id has it (no id: last)."""
    ids = [float("inf") if i is None else i for i, _ in rows]
    words = [(t or "").split() for _, t in rows]
    first = {}
    for i, found in zip(ids, words):
        for k in range(len(found) - window + 1):
            run = tuple(found[k : k + window])
            first[run] = min(first.get(run, i), i)
    left = []
    for i, found in zip(ids, words):
        stays = [True] * len(found)
        for k in range(len(found) - window + 1):
            if first[tuple(found[k : k + window])] < i:
                stays[k : k + window] = [False] * window
        left.append(" ".join(w for w, s in zip(found, stays) if s))
    return left


def check(spark, rows, window, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 piece", "2 id", "3 n_words")
    got = without_repeated_passages(frame, window=window, **options).collect()
    want = [(i, len((t or "").split()), text) for (i, t), text in zip(rows, plain(rows, window))]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted([(r["doc_id"], r["n_words"], r["text"]) for r in got], key=key) == sorted(want, key=key)
    assert all(r["n_removed"] == r["n_words"] - len(r["text"].split()) for r in got)


def test_every_overlap_of_random_texts(spark):
    pick = random.Random(11)
    texts = [" ".join(pick.choices("abcdefgh", k=pick.randrange(0, 60))) for _ in range(80)]
    for _ in range(80):  # passages from other texts at any offset
        a, b = pick.choice(texts).split(), pick.choice(texts).split()
        start = pick.randrange(len(a) + 1)
        texts.append(" ".join(b[: pick.randrange(9)] + a[start : start + pick.randrange(30)] + b[5:9]))
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    for window in (1, 6, 7):
        check(spark, rows, window, piece_bytes=500)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a b c d e"), (4, "a b c d e"), (5, "x\x0ba b\nc  d e é漢字🎉"), (None, "a b c d e"), (None, "q r s t u v"), (7, long), (6, long)]
    check(spark, rows, 5)
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
