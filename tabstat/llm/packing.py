"""Packing documents into training windows by non-negative least squares.

Documents are cut at every full window; what is left of each is one piece.
Pieces matter only by length, so the whole job reduces to a histogram with one
count per length.  Shallow combinations of lengths that fill a window exactly
are enumerated, their repeat counts solved against the histogram by
non-negative least squares and rounded down, and the lengths still left are
packed greedily.  The resulting plan is a small table that Spark joins to the
pieces by their length and their rank among pieces of that length.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.storage import stored_texts

WINDOW = 2048
END_ID = 1
DEPTH = 4  # pieces in an enumerated combination
DRAWS = 12  # combinations of each depth tried for every length
STEPS = 600  # of the least-squares solver
RANK_GROUP = 100_000  # pieces that one task ranks together
CACHED_WORDS = 200_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the text of a byte-level BPE ``tokenizer.json`` whose ids follow its merge order."""
    held = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
    merged = [held["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in held["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow its merge order")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordIds(dict):
    """Little-endian 32-bit ids of words behind a space, encoded once while they are kept."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.special = encoding, tuple(encoding.special_tokens_set)

    def encode(self, text: str) -> bytes:
        marked = any(mark in text for mark in self.special)
        ids = self.encoding.encode(text, allowed_special="all") if marked else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """All ids of a text.  A token never spans a word's end and the space after it."""
        first, *rest = text.split(" ")
        if "" in rest or not first or first.isspace():
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(byte_level_encoding(vocabulary))


def _cut(vocabulary, window: int, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches):
        words = _word_ids(vocabulary.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (words.of(text) if text else b"") + end
                n = len(ids) // 4
                rows += [(doc_id, at, min(window, n - at), zlib.crc32(ids[4 * at : 4 * (at + window)]), n) for at in range(0, n, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        words.clear()  # the process goes on to other work

    return cut


def combinations(counts: np.ndarray, window: int, seed: int = 7) -> np.ndarray:
    """Distinct sorted length combinations that fill the window, one per row,
    padded with 0: for every length that occurs, its complement whole or
    divided into up to ``DEPTH - 1`` lengths drawn as often as they occur."""
    rng = np.random.default_rng(seed)
    have = np.flatnonzero(counts)
    share = counts[have] / max(1, counts.sum())
    rows = [np.stack([have, window - have], 1)]
    for extra in range(1, DEPTH - 1):
        base = np.repeat(have, DRAWS)
        drawn = rng.choice(have, (len(base), extra), p=share) if len(have) else np.zeros((0, extra), int)
        rows.append(np.column_stack([base, drawn, window - base - drawn.sum(1)]))
    table = np.concatenate([np.pad(r, ((0, 0), (0, DEPTH - r.shape[1]))) for r in rows])
    last = np.array([len(r[r != 0]) > 1 for r in table], bool) if len(table) else np.zeros(0, bool)
    fits = last & (table >= 0).all(1) & (table.sum(1) == window)
    table = table[fits]
    return np.unique(np.sort(table[((table == 0) | (counts[table] > 0)).all(1)], 1)[:, ::-1], axis=0)


def solve_repeats(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used by all combinations
    close to ``counts`` (accelerated projected gradient on the squared error)."""
    wanted = counts.astype(float)
    size = len(counts)

    def used(x):
        total = np.bincount(table.ravel(), np.repeat(x, table.shape[1]), size)
        total[0] = 0
        return total

    def back(y):
        return np.where(table > 0, y[table], 0).sum(1)

    probe = np.ones(len(table))
    for _ in range(30):
        probe = back(used(probe))
        bound = np.linalg.norm(probe)
        probe /= bound
    x = z = np.zeros(len(table))
    t = 1.0
    for _ in range(STEPS):
        step = np.maximum(0, z - back(used(z) - wanted) / (1.05 * bound))
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        z, x, t = step + (t - 1) / t_next * (step - x), step, t_next
    return x


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """``(lengths of one window, repeats)`` that use up every counted length.

    ``counts[n]`` is the number of pieces of length n, up to ``window``."""
    left = counts.astype(np.int64).copy()
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    table = combinations(left, window)
    if len(table):
        x = solve_repeats(table, left)
        order = np.argsort(-x, kind="stable")
        for rounding in (np.floor, np.ceil):
            for row, wish in zip(table[order].tolist(), rounding(x[order] - 1e-6).astype(np.int64).tolist()):
                if wish <= 0:
                    break
                row = [n for n in row if n]
                repeats = min(wish, *(int(left[n]) // row.count(n) for n in row))
                if repeats > 0:
                    plan.append((row, repeats))
                    for n in row:
                        left[n] -= repeats
    while left.any():
        row, room, free = [], window, left.copy()
        while room and (fitting := np.flatnonzero(free[: room + 1])).size:
            n = int(fitting[-1])
            row.append(n)
            free[n] -= 1
            room -= n
        repeats = min(int(left[n]) // row.count(n) for n in row)
        plan.append((row, repeats))
        for n in row:
            left[n] -= repeats
    return plan


def _slots(plan: list[tuple[list[int], int]], size: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)``: which ranks of each length a window's place takes."""
    taken, sequence, rows = np.zeros(size, np.int64), 0, []
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, int(taken[n]), int(taken[n]) + repeats, sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)`` with their place in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  ``tokenizer_path`` names a byte-level ``tokenizer.json``
    (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``).  Each document ends
    with ``end_id``, so a NULL or empty text is one piece of length 1.  Repeated
    rows are packed as often as they occur; an empty table gives no pieces."""
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    pieces = stored_texts(docs.select("doc_id", "text").mapInPandas(_cut(vocabulary, window, end_id), PIECES))

    counts = np.zeros(window + 1, np.int64)
    for n, count in pieces.groupBy("length").count().collect():
        counts[n] = count
    slots = spark.createDataFrame(_slots(plan_windows(counts, window), window + 1), "length long, first long, stop long, sequence long, offset long")

    # Ranks within a length: numbered in small groups, then shifted by the groups before.
    groups = max(1, int(counts.sum()) // RANK_GROUP)
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = keyed.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = keyed.withColumn("own", F.row_number().over(own) - 1).join(shifts, ["length", "part"]).withColumn("rank", F.col("own") + F.col("shift"))
    # The plan has a few rows for each of at most ``window`` lengths, whatever the input.
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & F.col("rank").between(F.col("first"), F.col("stop") - 1))
    return placed.select("doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
