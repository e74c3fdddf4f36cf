"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of one or more words.  A context becomes a state
only if the words that follow it diverge from what its own suffix predicts, so
contexts have different lengths.  Each word of a text is scored in the longest
state that its past ends with.

A context and a continuation are counted for a state once they are frequent.
What that takes grows with the square root of the corpus, and so does the most
states that there can be: a larger corpus gives a larger tree, which still fits
in memory.  The root, which predicts every word by itself, knows the whole
vocabulary: common words travel with the states, rare ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import stored
from tabstat.llm.words import chunks, word_hashes

COMMON = 1e-6  # least share of a word that travels with the model: at most a million do
FREQUENT = 0.02  # least count of a context and of a continuation, over the square root of all words
LONGEST = 4  # words in a context; growth ends before where a length adds no state
DIVERGENCE = 20.0  # nats that a state must save over its suffix on the training words
TRUST = 0.95  # weight of a state's own counts; the rest follows its suffix
ADD = 0.1  # added to every word's count at the root
END = np.uint64(0x5851F42D4C957F2D)  # closes every text


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Documents kept from training: one fold by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts, the text each is from, and its place there."""
    hashes, at = word_hashes(texts)
    tokens = np.insert(hashes, at[1:], END)
    counts = np.diff(at) + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    return tokens, owner, np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class States:
    """Common words, the root's log probabilities, and what contexts add to them.

    ``plain[d]`` maps a context of d words to the change for any continuation,
    ``listed[d]`` a continuation to its own change instead.  Contexts are
    numbered: those of one word as the word is, those of d + 1 words by their
    place in ``grams[d]``, the frequent continuations of d words.  All arrays
    are sorted by key."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    frequent: np.ndarray
    grams: dict[int, np.ndarray]
    plain: dict[int, tuple[np.ndarray, np.ndarray]]
    listed: dict[int, tuple[np.ndarray, np.ndarray]]

    def root(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + ADD) / (self.total + ADD * (self.distinct + 1)))

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Numbers of the common words, -1 for others."""
        return _find(self.words, tokens)

    def contexts(self, codes: np.ndarray, place: np.ndarray) -> Iterator[np.ndarray]:
        """For each context length, the number of the context before each word (-1: none that is counted)."""
        last = np.where((place >= 1) & np.roll((codes >= 0) & self.frequent[codes], 1), np.roll(codes, 1), -1)
        found = last
        yield found
        for depth in sorted(self.grams):
            # A word's context is the context of the word before it, and that word.
            before = np.roll(found, 1)
            found = _find(self.grams[depth], np.where((before >= 0) & (last >= 0), before * len(self.words) + last, -1))
            yield found


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _sum_by_key(batches: Iterator[pd.DataFrame], keys_of) -> Iterator[pd.DataFrame]:
    """``(key, n)`` for the keys that ``keys_of`` gives for each group of texts, summed per batch."""
    for batch in batches:
        found = [np.unique(keys_of(held), return_counts=True) for held in chunks(batch["text"])]
        if found:
            keys, code = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            yield pd.DataFrame({"key": keys, "n": np.bincount(code, np.concatenate([n for _, n in found])).astype(np.int64)})


def _counted(texts: DataFrame, keys_of) -> DataFrame:
    return texts.select("text").mapInPandas(lambda batches: _sum_by_key(batches, keys_of), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _changes(context: np.ndarray, n: np.ndarray, size: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts diverge from their suffix, and the log10 changes they bring.

    ``context``, ``n`` and ``suffix`` describe listed continuations: their
    context, count and probability in the suffix; ``size`` counts the contexts."""
    share = n / size[context]
    covered = np.minimum(1.0, np.bincount(context, share, len(size)))
    rest = 1 - TRUST * covered
    own = TRUST * share + rest[context] * suffix
    saved = np.bincount(context, n * np.log(own / suffix), len(size)) + np.maximum(0, 1 - covered) * size * np.log(rest)
    return saved >= DIVERGENCE, np.log10(rest), np.log10(own / suffix)


def grow_tree(training: DataFrame, vocabulary: DataFrame) -> States:
    """States from ``training(text)`` and the ``(key, n)`` counts of all its words."""
    spark = training.sparkSession
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2.0, FREQUENT * total**0.5)
    common = vocabulary.where(F.col("n") >= max(1.0, min(least, COMMON * total))).toPandas()
    words = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    counts = common["n"].to_numpy(np.int64)[order]
    states = States(words[order], counts, total, distinct, np.append(counts >= least, False), {}, {}, {})
    sizes, suffixes = counts, {}
    for depth in range(1, LONGEST + 1):
        shared = spark.sparkContext.broadcast(states)

        def keys_of(held: list[bytes], shared=shared) -> np.ndarray:
            model = shared.value
            tokens, _, place = _tokens(held)
            codes = model.codes(tokens)
            *_, context = model.contexts(codes, place)
            use = (context >= 0) & (codes >= 0) & model.frequent[codes]
            return context[use] * len(model.words) + codes[use]

        rows = _counted(training, keys_of).where(F.col("n") >= least).toPandas().sort_values("key")
        keys, n = rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        if not len(keys):
            break
        context, word = np.divmod(keys, len(states.words))
        expected, shorter = states.root(counts[word]), context
        for length in range(depth - 1, 0, -1):
            shorter = suffixes[length + 1][shorter]
            expected = expected + _change(states, length, shorter, word)
        keep, rest, own = _changes(context, n, sizes.astype(float), 10**expected)
        kept = np.flatnonzero(keep)
        if not len(kept):
            break
        states.plain[depth] = (kept, rest[kept])
        states.listed[depth] = (keys[keep[context]], own[keep[context]])
        if depth < LONGEST:
            # A context is never more frequent than its suffix, so that is counted as well.
            suffixes[depth + 1] = word if depth == 1 else _find(states.grams[depth - 1], suffixes[depth][context] * len(states.words) + word)
            states.grams[depth], sizes = keys, n
    return states


def _change(states: States, depth: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What the contexts of one length add to each word's log10 probability."""
    if depth not in states.plain or not len(states.plain[depth][0]):
        return np.zeros(len(word))
    kept, rest = states.plain[depth]
    state = _find(kept, context)
    keys, own = states.listed[depth]
    listed = _find(keys, np.where((state >= 0) & (word >= 0), context * len(states.words) + word, -1))
    return np.where(state < 0, 0.0, np.where(listed < 0, rest[state], own[listed] if len(own) else 0.0))


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: ``base_score`` is the root's alone, ``score`` the tree's.  The
    model learns from all documents that are not held out.  A NULL or empty
    text is its end alone; repeated rows are scored each; without training
    documents every word has the same small probability."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    vocabulary = stored(_counted(training, lambda held: _tokens(held)[0].view(np.int64)))
    states = grow_tree(training, vocabulary)
    shared = spark.sparkContext.broadcast(states)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            parts = []
            for held in chunks(batch["text"]):
                tokens, owner, place = _tokens(held)
                codes = model.codes(tokens)
                known = codes >= 0
                base = np.where(known, model.root(model.counts[codes]) if len(model.counts) else 0.0, 0.0)
                # A longer state replaces what its suffix predicts.
                change = sum(_change(model, depth, context, codes) for depth, context in enumerate(model.contexts(codes, place), 1))
                rare = np.split(tokens[~known].view(np.int64), np.searchsorted(owner[~known], np.arange(1, len(held))))
                sums = [np.bincount(owner, v, len(held)) for v in (np.ones(len(tokens)), known, base, change)]
                parts.append(pd.DataFrame({"n_tokens": sums[0].astype(np.int64), "known": sums[1].astype(np.int64), "base": sums[2], "change": sums[3], "rare": rare}))
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), pd.concat(parts, ignore_index=True)], axis=1)

    schema = "doc_id long, held_out boolean, n_tokens long, known long, base double, change double, rare array<long>"
    scored = stored(rows.mapInPandas(read, schema).withColumn("row", F.monotonically_increasing_id()))
    words = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key", "left")
    unseen = float(states.total + ADD * (states.distinct + 1))
    per_word = F.log10((F.coalesce("n", F.lit(0)) + ADD) / unseen)
    rest = words.groupBy("row").agg(F.sum(per_word).alias("rare_base"), F.count("n").alias("rare_known"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(states.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("change")).alias("score"),
    )
