"""Spelling variants: rare words one letter away from a frequent one.

Words are counted over all texts.  Each becomes a vector of letter counts; one inserted, deleted or
replaced letter moves it by at most two in all, so near words are found by range searches in k-d
trees, one search per pair of lengths, whose boxes rule out most words.  What is left is compared
letter by letter.  A coarse tree, fitted on a bounded sample, deals every word out to cells; a cell
builds its own tree, so no task holds all words of a length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import kept

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
MUCH_MORE_FREQUENT = 5  # times as many occurrences as the word whose form it is
SAMPLE_WORDS = 100_000  # on which the coarse trees are fitted
CELL_WORDS = 20_000
LEAF_WORDS = 64
DIMENSIONS = 32  # a to z, and the other letters by code point
MOST = 60  # of one letter that is told apart
LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JOB = "spelling"


def frequent_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over the whole texts of ``docs``.

    Words are maximal runs of letters; A-Z count as a-z.  Null texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS))).alias("word")).where(F.length("word") >= min_letters)
    counted = words.groupBy("word").agg(F.count("*").alias("n"))  # spellings in capitals are joined once counted
    return counted.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), len(words[0]) if words else 0)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    letter = codes.astype(np.int64) - ord("a")
    letter = np.where((letter >= 0) & (letter < 26), letter, 26 + codes % (DIMENSIONS - 26))
    places = letter + np.arange(len(codes))[:, None] * DIMENSIONS
    counts = np.bincount(places.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.minimum(counts, MOST).astype(np.int8)  # a cap brings vectors closer together, so it loses no near word


@dataclass
class Box:
    """A node of a k-d tree: the letter counts it may hold, and its halves or the rows of a leaf."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    letter: int = 0
    bound: int = 0
    halves: list[Box] = field(default_factory=list)
    number: int = 0

    def split(self, points: np.ndarray, most: int) -> list[Box]:
        """Halve at the mean of the most varied letter down to ``most`` rows; returns the leaves."""
        held = points[self.rows]
        letter = int(np.argmax(held.var(0))) if len(held) > most else 0
        if len(held) <= most or held[:, letter].min() == held[:, letter].max():
            return [self]
        self.letter, self.bound = letter, int(held[:, letter].mean())
        below, above = self.high.copy(), self.low.copy()
        below[letter], above[letter] = self.bound, self.bound + 1
        small = held[:, letter] <= self.bound
        self.halves = [Box(self.low, below, self.rows[small]), Box(above, self.high, self.rows[~small])]
        return [leaf for half in self.halves for leaf in half.split(points, most)]

    def reached(self, columns: np.ndarray, asked: np.ndarray, outside: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray, np.ndarray]]:
        """Leaves within ``reach`` of any point asked for, with those points and their distances ``outside``.

        ``columns`` has the letter counts of all points, a row for each letter.
        """
        if not self.halves:
            yield self, asked, outside
            return
        count, low, high = columns[self.letter, asked], self.low[self.letter], self.high[self.letter]
        below = outside + np.maximum(count - self.bound, 0) - np.maximum(count - high, 0)
        above = outside + np.maximum(self.bound + 1 - count, 0) - np.maximum(low - count, 0)
        for half, distance in zip(self.halves, (below, above)):
            near = np.flatnonzero(distance <= reach)
            if len(near):
                yield from half.reached(columns, asked[near], distance[near], reach)

    def search(self, points: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray, np.ndarray]]:
        return self.reached(points.T.copy(), np.arange(len(points)), np.zeros(len(points), np.int8), reach)


def _tree(points: np.ndarray, most: int) -> Box:
    root = Box(np.zeros(DIMENSIONS, np.int8), np.full(DIMENSIONS, MOST, np.int8), np.arange(len(points)))
    for number, leaf in enumerate(root.split(points, most)):
        leaf.number = number
    return root


def _odd_letters(points: np.ndarray) -> np.ndarray:
    """One bit for each letter that occurs an odd number of times; an edit changes as many bits as counts."""
    return np.packbits(points & 1 == 1, axis=1).view(np.uint32).ravel()


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, whether replacing one letter of ``a``, or inserting one, gives ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= a.shape[1]


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """Pairs of near words between a cell's members and the words that ask there."""
    members = cell.filter(cell["member"])
    held = _codes(members["word"].to_pylist())
    counts = _letter_counts(held)
    tree, odd = _tree(counts, LEAF_WORDS), _odd_letters(counts)
    found = []
    for shorter in (0, 1):
        asking = cell.filter(pc.equal(cell["shorter"], shorter))
        if not len(asking) or not len(members):
            continue
        codes = _codes(asking["word"].to_pylist())
        points = _letter_counts(codes)
        own, pairs = _odd_letters(points), []
        for leaf, asked, _ in tree.search(points, 2 - shorter):
            a, b = np.nonzero(np.bitwise_count(own[asked][:, None] ^ odd[leaf.rows]) <= 2 - shorter)
            a, b = asked[a], leaf.rows[b]
            near = _one_edit(codes[a], held[b])
            pairs.append((a[near], b[near]))
        one, other = (side.take(np.concatenate(rows)) for side, rows in zip((asking, members), zip(*pairs))) if pairs else (asking[:0], members[:0])
        found.append(pa.table([one["word"], other["word"], other["n"]], ["word", "near", "near_n"]))
        if shorter:
            found.append(pa.table([other["word"], one["word"], one["n"]], ["word", "near", "near_n"]))
    return pa.concat_tables([pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())}), *found])


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` that one letter tells apart, both ways.

    ``words`` has different words and their ``n``; it is read several times and must not change.
    """
    total = words.count()
    sample = words.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).select("word").toArrow()["word"].to_pylist()
    most = max(1, cell_words * len(sample) // max(total, 1))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {length: _tree(_letter_counts(_codes(same)), most) for length, same in by_length.items()}
    whole = _tree(np.zeros((0, DIMENSIONS), np.int8), most)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy()
            for length in np.unique(lengths):
                same = batch.filter(pa.array(lengths == length))
                points = _letter_counts(_codes(same["word"].to_pylist()))
                for shorter in (0, 1):
                    for cell, asked, outside in trees.get(length + shorter, whole).search(points, 2 - shorter):
                        inside = (outside == 0) & (shorter == 0)
                        rows = same.take(pa.array(asked))
                        key = [pa.array(np.full(len(asked), v, np.int32)) for v in (length + shorter, cell.number, shorter)]
                        yield pa.RecordBatch.from_arrays([*key, pa.array(inside), rows["word"], rows["n"]], ["length", "cell", "shorter", "member", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, shorter int, member boolean, word string, n long")
    tasks = 1 + 4 * total // cell_words  # by the work in a cell, which its bytes don't show
    return dealt.repartition(tasks, "length", "cell").groupBy("length", "cell").applyInArrow(_near_in_cell, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each step doubles the part of a chain that is known; frequencies rise fivefold along it, so a few do.
    """
    roots, before = forms.select("word", F.col("form").alias("root")), None
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = kept(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), JOB)
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Every frequent word of ``docs`` with the word that it is a variant of.

    ``docs`` has a ``text`` column; other columns take no part, and repeated rows count again.  ``form``
    is the most frequent word one letter away (ties: the smaller in code-point order), if it occurs at
    least five times as often; ``root`` follows forms to the last.  Returns word, form, root, ``n``,
    ``n_near`` (how many words are one letter away) and ``form_n``.
    """
    words = kept(frequent_words(docs), JOB)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words, cell_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    much = -F.col("best.order") >= MUCH_MORE_FREQUENT * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, F.col("best.near")).alias("form"), F.when(much, -F.col("best.order")).alias("form_n"),
    )
    judged = kept(judged, JOB)
    rooted = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
