"""Phrases whose words occur together more than their parts would by chance.

Counts of frequent phrases of all lengths lie in one stream, kept once in the
order of their first words and once in the order of their last words.  In the
first order a phrase stands beside its own beginnings and the phrases that
extend it to the right; in the second beside its endings and its extensions to
the left.  One pass over each stream merges all lengths in step and gives every
phrase the counts of its parts and extensions, with no lookup by key.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.words import chunks
from tabstat.operators.ordering import top_k_per_group
from tabstat.session import stored

LONGEST = 4  # words in a phrase
LEAST = 30  # occurrences of a phrase
ABSORBED = 80  # percent of a phrase's occurrences inside a longer one that make it a mere part
BEST = 2000  # phrases listed per language
SCALE = 2_000_000  # score of two words that only occur together
SLOTS = 1 << 27  # bits that mark frequent phrases, 16 MB at any size of corpus
SPREAD = 31  # multiplier of a phrase's slot for each further word
CHUNK_BYTES = 4_000_000

_KIND = np.zeros(256, np.uint8)  # 0: part of a word
_KIND[[9, 32]] = 1  # between words
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2  # between pieces


def split_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words in order with ``A-Z`` lowered, and each word's piece and text number."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0].tobytes()))
    breaks = np.flatnonzero(kind == 2)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.searchsorted(breaks, starts), np.searchsorted(ends, starts, "right")


def _count(size: int, marked) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of ``size`` words whose two phrases of one word less are both ``marked``."""

    def count(batches):
        known = None if marked is None else np.frombuffer(marked.value, np.uint8)
        for batch in batches:
            langs, done = batch["lang"], 0
            for texts in chunks(batch["text"].to_pylist(), CHUNK_BYTES):
                words, piece, text = split_words(texts)
                text, done = text + done, done + len(texts)
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy()
                at = np.arange(len(words) - size + 1) if len(words) >= size else np.zeros(0, np.int64)
                at = at[piece[at] == piece[at + size - 1]]
                if known is not None:
                    sums = np.array([zlib.crc32(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)[codes]
                    slots = np.zeros(len(words) - size + 2 if len(at) else 0, np.int64)
                    for k in range(size - 1 if len(at) else 0):
                        slots = (slots * SPREAD + sums[k : k + len(slots)]) % SLOTS
                    frequent = known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
                    at = at[(frequent[at] & frequent[at + 1]).astype(bool)]
                names = [f"w{k}" for k in range(size)]
                found = pa.table([langs.take(pa.array(text[at])), *(codes[at + k] for k in range(size))], ["lang", *names])
                found = found.group_by(["lang", *names]).aggregate([([], "count_all")])
                phrases = pc.binary_join_element_wise(*(coded.dictionary.take(found[n].combine_chunks()) for n in names), " ")
                yield from pa.table([found["lang"], phrases, found["count_all"]], ["lang", "phrase", "f"]).to_batches()

    return count


def phrase_counts(docs: DataFrame, size: int, marked=None) -> DataFrame:
    """``(lang, phrase, f)``: occurrences of all phrases of ``size`` words within pieces, overlaps included."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(_count(size, marked), "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _mark(phrases: DataFrame):
    """A bit for every phrase, in a bitmap of fixed size.  Other phrases may
    share a bit, so it only spares work: what passes is still counted exactly."""
    slot = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), lambda a, w: (a * SPREAD + F.crc32(w.cast("binary"))) % SLOTS)
    position = phrases.select((slot + 1).alias("slot"))
    blocks = position.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = bytearray(SLOTS // 8)
    for block, bits in blocks.toLocalIterator():
        bitmap[(block - 1) * len(bits) : block * len(bits)] = bits
    return phrases.sparkSession.sparkContext.broadcast(bytes(bitmap))


def _beside(longest: int, word: Callable[[int], Column]) -> tuple[Column, Column]:
    """For phrases in the order of ``word(0), word(1), ...``: the counts of each
    one's first 1, 2, ... words, and the most frequent phrase of one word more."""
    size, counts, longer = F.col("size"), [], F.lit(None).cast("long")
    for k in range(1, longest):
        same = Window.partitionBy("lang", *(word(i) for i in range(k)))
        counts.append(F.max(F.when(size == k, F.col("f"))).over(same))
        longer = F.when(size == k, F.max(F.when(size == k + 1, F.col("f"))).over(same)).otherwise(longer)
    return F.array(*counts), longer


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, absorbed: int = ABSORBED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words per language of ``docs(lang, text)``.

    A phrase with a occurrences is cut in two where the parts, with l and r
    occurrences, make its score 2,000,000 a / (l + r) lowest.  Phrases below
    ``least`` occurrences are left out, and so are those with ``absorbed``
    percent of their occurrences inside one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``, n being the language's
    words.  A NULL language counts as ``und``; NULL and empty texts have no
    words; repeated rows count as often as they occur; ties go to the more
    frequent phrase, then to the first in byte order; no rows give no rows."""
    words = stored(phrase_counts(docs, 1))
    levels, marked = [words.where(F.col("f") >= least)], None
    for size in range(2, longest + 1):
        marked = _mark(levels[-1])
        levels.append(stored(phrase_counts(docs, size, marked).where(F.col("f") >= least)))
    stream = reduce(DataFrame.union, levels).withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    heads, right = _beside(longest, lambda i: F.get("words", F.lit(i)))
    stream = stream.select("*", heads.alias("heads"), right.alias("right"))
    tails, left = _beside(longest, lambda i: F.get("words", F.col("size") - 1 - i))
    stream = stream.select("*", tails.alias("tails"), left.alias("left")).where("size > 1")

    # Decimals, as the product may pass 64 bits.
    cuts = f"""transform(sequence(1, size - 1), k -> struct(
        cast(f AS DECIMAL(38, 0)) * {SCALE} DIV (heads[k - 1] + tails[size - k - 1]) AS score, k, heads[k - 1] AS l, tails[size - k - 1] AS r))"""
    stream = stream.withColumn("lowest", F.array_min(F.expr(cuts)))
    part = F.greatest(F.coalesce("left", F.lit(0)), F.coalesce("right", F.lit(0))) * 100 >= F.col("f") * absorbed
    kept = stream.where(~part).select("lang", "phrase", F.col("f").alias("a"), "lowest.l", "lowest.r", "lowest.score")
    ranked = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best, "rank")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
