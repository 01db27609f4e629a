"""Spelling variants: rare words one edit away from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored

#: Letters a to z are counted one by one, all others in so many groups.
OTHERS = 6
#: Counts from this on are told apart no further; a distance can only be taken for less than it is.
LEVELS = 4
#: Words that a leaf of a tree compares with each other.
LEAF = 48


def lowered_runs(text: Column, letters: str = r"A-Za-zÀ-ÿ") -> Column:
    """The maximal runs of ``letters`` in a text, with A-Z lower-cased and all else as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), F.lit(0))


def code_points(words: pd.Series | list[str], size: int) -> np.ndarray:
    """Words of ``size`` characters as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), size)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word, up to ``LEVELS``."""
    letter = np.where((points >= 97) & (points < 123), points - 97, 26 + points % OTHERS).astype(np.int64)
    counts = np.zeros((len(points), 26 + OTHERS), np.int64)
    np.add.at(counts, (np.arange(len(points))[:, None], letter), 1)
    return np.minimum(counts, LEVELS).astype(np.int8)


def _bits(counts: np.ndarray) -> np.ndarray:
    """Counts in unary, as two rows of 64-bit numbers: each letter more or less is a bit more or less."""
    return np.packbits(counts[:, :, None] > np.arange(LEVELS), axis=None).view(np.uint64).reshape(len(counts), -1).T.copy()


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row are one replaced or, if the second is longer, one inserted character apart."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    begin = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begin + end >= short.shape[1]


def _split(counts: np.ndarray, free: np.ndarray) -> tuple[int, int] | None:
    """Which of the ``free`` letters, and which count of it, halves the words best; None if none parts them."""
    below = np.stack([(counts <= level).sum(axis=0) for level in range(LEVELS)])
    uneven = np.where(free, np.abs(2 * below - len(counts)), len(counts))
    level, letter = np.unravel_index(uneven.argmin(), uneven.shape)
    return (int(letter), int(level)) if uneven[level, letter] < len(counts) else None


def _sides(count: np.ndarray, level: int, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which words are asked for on either side of a split, and with what is left of their range there.

    The first side holds words with at most ``level`` of a letter, the second those with more. Every letter
    splits once on the way down, so what is taken off for it is never taken off again.
    """
    for up, down in ((more, less - np.maximum(count - level, 0)), (more - np.maximum(level + 1 - count, 0), less)):
        inside = np.flatnonzero((up >= 0) & (down >= 0))
        yield inside, up[inside], down[inside]


def _range(size: int, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full(size, more, np.int8), np.full(size, less, np.int8)


def near_words(words: np.ndarray, asked: np.ndarray, more: int, less: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (word, asked word) where the word has at most ``more`` letters more and ``less`` letters less.

    A k-d tree over the words' letter counts is built on the way down. Each node splits its words by
    the count of one letter. An asked word goes on to the sides that its range reaches, so whole boxes are
    passed over. Leaves are compared in full.
    """
    have, want = _bits(words), _bits(asked)
    open_ = [(np.arange(len(words)), np.arange(len(asked)), *_range(len(asked), more, less), np.ones(words.shape[1], bool))]
    while open_:
        own, who, up, down, free = open_.pop()
        if not len(own) or not len(who):
            continue
        cut = _split(words[own], free) if len(own) > LEAF else None
        if cut:
            low, free = words[own, cut[0]] <= cut[1], free & (np.arange(len(free)) != cut[0])
            for side, (inside, *left) in zip((low, ~low), _sides(asked[who, cut[0]], cut[1], up, down)):
                open_.append((own[side], who[inside], *left, free))
            continue
        for start in range(0, len(who), step := max(1, (1 << 18) // len(own))):
            some = who[start:start + step]
            far = sum(np.bitwise_count(h[own][:, None] ^ w[some]) for h, w in zip(have, want))
            i, j = np.nonzero(far <= more + less)
            i, j = own[i], some[j]
            added = sum(np.bitwise_count(h[i] & ~w[j]).astype(np.int16) for h, w in zip(have, want))
            lost = sum(np.bitwise_count(w[j] & ~h[i]).astype(np.int16) for h, w in zip(have, want))
            fits = (added <= more) & (lost <= less)
            yield i[fits], j[fits]


class Cells:
    """The top of the tree: splits fitted on a sample, whose leaves are the cells that tasks search."""

    def __init__(self, sample: np.ndarray, cells: int) -> None:
        self.splits: list[tuple[int, int] | None] = []
        rows = [(np.arange(len(sample)), np.ones(sample.shape[1], bool))]
        while len(self.splits) < cells - 1:  # node n has the children 2n + 1 and 2n + 2
            own, free = rows[len(self.splits)]
            cut = _split(sample[own], free) if len(own) > 1 else None
            self.splits.append(cut)
            low = sample[own, cut[0]] <= cut[1] if cut else np.ones(len(own), bool)
            free = free & (np.arange(len(free)) != cut[0]) if cut else free
            rows += [(own[low], free), (own[~low], free)]

    def touched(self, counts: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cells: every cell that can hold words within this range of each word."""
        found, open_ = [], [(0, np.arange(len(counts)), *_range(len(counts), more, less))]
        while open_:
            node, who, up, down = open_.pop()
            if node >= len(self.splits):
                found.append((who, np.full(len(who), node)))
            elif self.splits[node] is None:
                open_.append((2 * node + 1, who, up, down))
            else:
                letter, level = self.splits[node]
                for child, (inside, *left) in enumerate(_sides(counts[who, letter], level, up, down), 2 * node + 1):
                    open_.append((child, who[inside], *left))
        return tuple(np.concatenate(x) for x in zip(*found))


def _placed(cells: Cells):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word at home in its own cell, and asked for in all that can hold a near word.

        It is asked for among the words of its own length and those one longer; shorter ones ask for it.
        """
        for batch in batches:
            batch["word"] = batch["word"].astype(object)
            sizes = batch["word"].str.len().to_numpy()
            for size in np.unique(sizes):
                rows = batch[sizes == size]
                counts = letter_counts(code_points(rows["word"], size))
                for more, less, among, home in ((0, 0, size, True), (1, 1, size, False), (1, 0, size + 1, False)):
                    at, cell = cells.touched(counts, more, less)
                    out = rows.iloc[at].reset_index(drop=True)
                    yield out.assign(cell=cell.astype(np.int32), among=np.int32(among), home=home)
    return run


def _compared(key: tuple, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Per word of one cell and length: how many near words it has here, and the most frequent of them."""
    out = [pd.DataFrame({"word": [], "near": [], "n": [], "form": []})]
    held, among = held.sort_values("word", ignore_index=True), key[1]
    for size in (among - 1, among):
        own = asked[asked["word"].str.len() == size].reset_index(drop=True)
        if not len(own) or not len(held):
            continue
        long, short = code_points(held["word"], among), code_points(own["word"], size)
        pairs = [(i[ok], j[ok]) for i, j in near_words(letter_counts(long), letter_counts(short), 1, int(size == among))
                 for ok in [one_edit(short[j], long[i])]]
        i, j = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
        ways = [(own, held, j, i)] + ([(held, own, i, j)] if size < among else [])  # words of one length ask for each other
        for one, other, a, b in ways:
            found = pd.DataFrame({"word": one["word"].to_numpy()[a], "n": other["n"].to_numpy()[b], "form": other["word"].to_numpy()[b]})
            # Strings of Python compare by code point.
            found = found.sort_values(["n", "form"], ascending=[False, True])
            out.append(found.groupby("word", as_index=False).agg(near=("n", "size"), n=("n", "first"), form=("form", "first")))
    return pd.concat(out, ignore_index=True).astype({"word": object, "form": object})


def spelling_variants(words: DataFrame, min_chars: int = 7, min_count: int = 2, dominance: int = 10, cell_words: int = 32768,
                      sample_rows: int = 20_000, word_col: str = "word") -> DataFrame:
    """Group words with the more frequent spelling that each is one edit away from.

    ``words`` has one row per occurrence. Words of at least ``min_chars`` characters and ``min_count``
    occurrences are compared; two are near if one inserted, deleted or replaced character tells them
    apart. A word's ``form`` is its near word with most occurrences, the first in code-point order among
    equals, if it has at least ``dominance`` times the word's own. Returns ``word, form, root`` (where
    following forms ends; the word itself without a form), ``n``, ``n_near`` (how many near words) and
    ``form_n``. Null words are left out.

    One edit adds at most one letter and takes away at most one, so letter counts differ by two at most. Near words are found by range
    searches in k-d trees over letter counts, for each pair of lengths. The top of the tree is fitted on
    at most ``sample_rows`` words and deals all of them into cells of about ``cell_words``, which are
    searched apart; a word is asked for in every cell that its range touches. Letters are then compared
    in order, so the result is exact.
    """
    counted = (words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_chars)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    counted = stored(counted, "words")
    total = counted.count()
    sample = counted.orderBy(F.xxhash64("word")).limit(sample_rows).toPandas()["word"]
    sizes = sample.str.len()
    points = [letter_counts(code_points(sample[sizes == size], size)) for size in sizes.unique()]
    depth = max(0, int(np.ceil(np.log2(max(1, total / cell_words)))))
    cells = Cells(np.concatenate(points) if points else np.zeros((0, 26 + OTHERS), np.int8), 1 << depth)
    placed = stored(counted.mapInPandas(_placed(cells), "word string, n long, cell int, among int, home boolean"), "placed-words")
    # Cells whose ranges hold many asked words are searched in several turns.
    turns = (placed.where("NOT home").groupBy("cell", "among").agg(F.ceil(F.count(F.lit(1)) / (4 * cell_words)).cast("int").alias("turns")))
    planned = placed.join(F.broadcast(turns), ["cell", "among"])  # one row per cell and length
    held = planned.where("home").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    asked = planned.where("NOT home").withColumn("turn", F.pmod(F.xxhash64("word"), F.col("turns")).cast("int"))
    key = ["cell", "among", "turn"]
    grouped = lambda side: side.select(*[F.col(c).alias(c) for c in (*key, "word", "n")]).groupBy(*key)
    found = (grouped(held).cogroup(grouped(asked))
             .applyInPandas(_compared, "word string, near long, n long, form string"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= dominance * F.col("n")
    named = stored(counted.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "variants")
    return named.join(_roots(named.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends, for every word that has one. Each round doubles the steps taken."""
    reached = forms.withColumnRenamed("form", "root")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached
