"""Grouping words with their misspellings.

Two words are near when one letter more, less or other turns one into the other.
Near words share their first or their last half, so words meet in buckets by
half, and each bucket is searched with a bit-sliced index: for every position and
letter, the set of words that have this letter there, one bit per word.  Reading a
word letter by letter, a few operations on whole sets keep the words that agree so
far and those that differ by one letter, whose positions are then shifted by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import join_by_size
from tabstat.session import stored

WORD = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 7  # letters of a word that is looked at
LEAST = 2  # occurrences of such a word
RATIO = 10  # how much more frequent the right form must be
BUCKET = 8_192  # words that should meet in a bucket
BLOCK = 16_384  # words of one bucket that are indexed together
HELD_WORDS = 500_000  # distinct words that a task counts before passing them on
CELLS = 1 << 17  # 64-bit cells of a set table in use at once

FOUND = "word string, n_near long, near_n long, near string"


def _count_words(pattern: str, shortest: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches):
        runs, held = re.compile(pattern), Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.update(runs.findall(text.encode().lower().decode()))  # bytes lower A-Z only
                if len(held) > HELD_WORDS:
                    yield _long_words(held, shortest)
                    held = Counter()
        yield _long_words(held, shortest)

    return count


def _long_words(held: Counter, shortest: int) -> pd.DataFrame:
    return pd.DataFrame([(w, n) for w, n in held.items() if len(w) >= shortest], columns=["word", "n"])


def word_counts(docs: DataFrame, pattern: str = WORD, shortest: int = SHORTEST) -> DataFrame:
    """``(word, n)``: occurrences of every word of at least ``shortest`` letters, ``A-Z`` lowered."""
    return docs.select("text").mapInPandas(_count_words(pattern, shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_sets(letters: np.ndarray) -> list[np.ndarray]:
    """For each position, a table from letter to the set of words that have it there, 64 words a cell."""
    n, width = letters.shape
    tables = []
    for p in range(width):
        table = np.zeros((int(letters.max()) + 1, (n + 63) // 64), np.uint64)
        np.bitwise_or.at(table, (letters[:, p], np.arange(n) // 64), np.uint64(1) << (np.arange(n) % 64).astype(np.uint64))
        tables.append(table)
    return tables


def near_sets(words: np.ndarray, size: int, index: list[np.ndarray], short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which indexed words are near each of ``words``, and which share its first half.

    ``words`` hold letters by row, all of ``size`` or of ``size + 1``; ``short``
    and ``long`` are the sets of indexed words of these two lengths."""
    length = words.shape[1]
    same = np.full((len(words), len(short)), ~np.uint64(0))  # no error so far
    replaced, shifted = np.zeros_like(same), np.zeros_like(same)  # one error so far
    half = same
    for i in range(length):
        here = index[i][words[:, i]]
        if length == size:
            replaced = replaced & here | same & ~here
            shifted = (shifted | same) & index[i + 1][words[:, i]]  # the other word has a letter more
        else:
            shifted = same | (shifted & index[i - 1][words[:, i]] if i else shifted)  # or a letter less
        same = same & here
        if i + 1 == size // 2:
            half = same
    if length == size:
        return replaced & short | (shifted | same) & long, half
    return shifted & short, half


def _near_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one bucket: how many each word has, and the best of them."""
    found = []
    for (side, size), group in rows.groupby(["side", "size"]):
        # In order of preference, so the best near word is the lowest bit of a set.
        group = group.sort_values(["n", "word"], ascending=[False, True])
        lengths = group["word"].str.len().to_numpy()
        if len(group) < 2 or not (lengths == size).any():
            continue
        width = int(size) + 1
        points = np.frombuffer("".join(w.ljust(width, "\0") for w in group["word"]).encode("utf-32-le"), np.uint32)
        letters = np.unique(points, return_inverse=True)[1].reshape(len(group), width)
        index = letter_sets(letters)
        block, first, second = (group[c].to_numpy() for c in ("block", "first", "second"))

        def members(chosen: np.ndarray) -> np.ndarray:
            return np.packbits(np.pad(chosen, (0, -len(chosen) % 64)), bitorder="little").view(np.uint64)

        short, long = members(lengths == size), members(lengths == width)
        # Words of one block meet where both blocks are this one, else only words of the other block.
        partners = {b: members((block != b) | (first == second)) for b in np.unique(block)}
        step = max(1, CELLS // len(short))
        for length in (int(size), width):
            own = np.flatnonzero(lengths == length)
            for at in range(0, len(own), step):
                rows_at = own[at : at + step]
                near, half = near_sets(letters[rows_at, :length], int(size), index, short, long)
                near &= np.stack([partners[b] for b in block[rows_at]])
                near &= half if side == "first" else ~half  # each two words count on one side only
                counts = np.bitwise_count(near).sum(1)
                hit = np.flatnonzero(counts)
                cell = (near[hit] != 0).argmax(1)
                bits = near[hit, cell]
                best = cell * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
                found.append(pd.DataFrame({"word": group["word"].to_numpy()[rows_at[hit]], "n_near": counts[hit], "near_n": group["n"].to_numpy()[best], "near": group["word"].to_numpy()[best]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for every row of ``words(word, n)`` that
    has near words: their number and the most frequent one (ties: the first in
    code-point order).  Words must be distinct, of two letters at least."""
    # A word meets words of its own length and of one letter more or less, by the half that the shorter has.
    meets = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.explode(F.array(F.struct(F.lit("first").alias("side"), F.substring(F.col("word"), F.lit(1), half).alias("half")), F.struct(F.lit("last").alias("side"), F.right("word", half).alias("half"))))
    met = words.select("word", "n", meets).select("word", "n", "size", sides.alias("key")).select("word", "n", "size", "key.*")
    buckets = max(1, 4 * words.count() // BUCKET)
    met = met.withColumn("bucket", F.pmod(F.xxhash64("side", "size", "half"), F.lit(buckets))).drop("half")
    # A bucket with too many words is cut into blocks, and every two blocks meet once.
    full = met.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = join_by_size(met, full, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other", "blocks")
    found = met.groupBy("bucket", "first", "second").applyInPandas(_near_in_bucket, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.order")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``forms(word, form)`` ends for every
    word that has a form.  Chains must not lead back; each pass halves them."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, pattern: str = WORD, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """Every word of ``docs(text)`` with the form that it is likely a misspelling of.

    Words are runs of ``pattern`` with at least ``shortest`` letters and
    ``least`` occurrences; ``A-Z`` are lowered.  A word's form is its most
    frequent near word, if that one occurs ``ratio`` times as often.

    Returns ``word, form, root, n, n_near, form_n``: the form and its count are
    NULL if there is none, and root is where the forms lead (the word itself
    without a form).  NULL and empty texts have no words, repeated rows count as
    often as they occur, and an empty table gives no rows."""
    words = stored(word_counts(docs, pattern, shortest).where(F.col("n") >= least))
    near = words.join(near_words(words), "word", "left")
    right = F.col("near_n") >= F.col("n") * ratio
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, F.col("near")).alias("form"), F.when(right, F.col("near_n")).alias("form_n")))
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
