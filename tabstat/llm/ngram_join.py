"""Similarity join of texts on word n-grams by T-occurrence search.

Two texts are linked when their sets of n-grams overlap enough (Jaccard).

1. Equal sets are found by a 128-bit digest and represented by one text.
2. Every set is divided by hash into more classes than linked sets can have
   differences, so linked texts agree on at least one whole class.  Texts that
   share a class digest form a neighbourhood; few others do.  Texts made of
   the same passages can still be chained by chance, so a neighbourhood too
   large for one search is first split by larger classes, in more divisions.
3. Inside a neighbourhood an inverted list per n-gram answers, for each text,
   which others hold at least T of its n-grams.  As in DivideSkip, the longest
   lists are set aside, the short ones are merged, and only texts that can
   still reach T are looked up in the long ones by binary search.
4. Links are joined to components.

A neighbourhood that stays too large for one task is cut into blocks that share a set of
hubs; whatever the hubs do not connect is then searched against every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.components import connected_components
from tabstat.llm.storage import join_by_size, stored, stored_texts
from tabstat.llm.words import chunks, mix, word_hashes

WORDS = 3
PERCENT = 90
BLOCK = 400  # texts that one search holds besides the hubs
HUBS = 100
CLASS_SIZE = 8  # least mean n-grams of a class; smaller ones would be shared by chance
MISSED = 1e-6  # most odds of missing a link at the threshold where the size of classes rules out the guarantee
FIRST_CLASSES = (4, 32)  # classes by which each text is tied to one other, in turn, before all are looked at
FINE_SIZE = 10  # mean n-grams of the larger classes, up to the spread of sizes that can be linked
FINE_TRIES = 320  # larger classes tried; a link at the threshold is missed with odds below 1e-6

_A, _B, _EMPTY = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB), np.uint64(0x8EBC6AF09C88C6E3)


def ngram_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer words is one n-gram."""
    hashes, at = word_hashes(texts)
    grams = hashes.copy()
    for i in range(1, words):
        grams = mix(grams * _A + np.uint64(i))
        grams[: len(hashes) - i] += hashes[i:]
    grams = mix(grams)
    found = []
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= words:
            found.append(np.unique(grams[start : end - words + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64) ^ _EMPTY
            for i in range(start, end):
                whole = mix(whole * _A + hashes[i : i + 1])
            found.append(whole)
        else:
            found.append(np.zeros(0, np.uint64))
    return found


@cache
def _tries(bits: int, percent: int) -> int:
    """Divisions into ``2**bits`` classes after which the odds that linked sets agree
    on no class are below ``MISSED``, for the largest sets that are divided so.

    Sets with ``most`` differences agree on a given class with odds ``agree``;
    that all classes differ is no likelier than if they were independent."""
    classes = 1 << bits
    most = (10 * classes - 1) * (100 - percent) // percent
    agree = (1 - 1 / classes) ** most
    return ceil(log(MISSED) / (classes * log1p(-agree)))


def _classes(size: int, percent: int) -> tuple[int, int, int]:
    """``(bits, tries, most differences)`` for a set of ``size`` whose partners are no smaller."""
    most = size * (100 - percent) // percent
    if most == 0:
        return 0, 0, 0
    if size >= CLASS_SIZE * most:
        return most.bit_length(), 1, most
    bits = max(1, (size // 5).bit_length() - 1)
    return bits, _tries(bits, percent), most


def class_digests(grams: np.ndarray, percent: int) -> np.ndarray:
    """Digests of the set's classes.  Linked sets that are not equal share at least one.

    The number of classes follows from the smaller set, so a set also counts
    as the larger one of a pair where that gives another number."""
    found = []
    for size in (len(grams), -(-len(grams) * percent // 100)):
        bits, tries, most = _classes(size, percent)
        if not tries or (found and bits == found[0][0]):
            continue
        salts = np.arange(tries, dtype=np.uint64) * _B
        dealt = mix(grams[None, :] ^ salts[:, None])
        place = (dealt >> np.uint64(64 - bits)) + (np.arange(tries, dtype=np.uint64) << np.uint64(bits))[:, None]
        order = np.argsort(place, axis=None, kind="stable")
        flat = place.ravel()[order]
        first = np.flatnonzero(np.diff(flat, prepend=np.uint64(2**63)))
        names = flat[first]
        sums = np.add.reduceat(mix(dealt.ravel()[order] * _A), first)
        if tries == 1 and len(names) <= most:  # then the class that agrees may be one without n-grams
            empty = np.setdiff1d(np.arange(1 << bits, dtype=np.uint64), names)
            names, sums = np.concatenate([names, empty]), np.concatenate([sums, np.full(len(empty), _EMPTY)])
        found.append((bits, mix(sums ^ mix(names * _B + np.uint64(bits)))))
    return np.concatenate([digests for _, digests in found]) if found else np.zeros(0, np.uint64)


def size_band(size, percent: int, log=np.log, floor=np.floor):
    """Number of the band of set sizes that ``size`` is in; linked sets are in the same or neighbouring bands."""
    return floor(log(size) / (np.log(100 / percent) + 1e-9))


def fine_digests(grams: np.ndarray, percent: int) -> np.ndarray:
    """Digests of ``FINE_TRIES`` larger classes for the set's band of sizes and as many for the band below."""
    found = []
    band = size_band(len(grams), percent)
    for low in {max(0, int((100 / percent) ** b)) for b in (band, band - 1)}:
        classes = low // FINE_SIZE + 2
        tries = np.arange(-(-FINE_TRIES // classes), dtype=np.uint64)[:, None]
        dealt = mix(grams[None, :] ^ (tries * _B))
        place = ((dealt >> np.uint64(32)) * np.uint64(classes) >> np.uint64(32)) + tries * np.uint64(classes)
        tried = place < FINE_TRIES
        place, dealt = place[tried], dealt[tried]
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=np.uint64(2**63)))
        if len(first):
            sums = np.add.reduceat(mix(dealt[order] * _A), first)
            found.append(mix(sums ^ mix(place[order][first] * _B + np.uint64(classes))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _refine(words: int, percent: int):
    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for held in chunks(batch["text"]) for s in ngram_sets(held, words)]
            filled = [len(s) > 0 for s in sets]
            digests = [fine_digests(s, percent).view(np.int64) for s in sets if len(s)]
            yield pd.DataFrame({"doc_id": batch["doc_id"][filled], "classes": digests})

    return refine


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for held in chunks(batch["text"]) for s in ngram_sets(held, words)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(mix(s * _A).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set_b": [int(mix(s * _B).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "classes": [class_digests(s, percent).view(np.int64) for s in sets],
                }
            )

    return describe


class InvertedLists:
    """Sets of n-grams, searchable for those that share at least T with a query."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.grams, code = np.unique(grams, return_inverse=True)
        order = np.lexsort((owner, code))
        self.lists = owner[order]
        self.keys = code[order] * len(sets) + self.lists  # ascending: a list is a range, its members are sorted
        self.at = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(self.grams)))])

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose overlap with ``query`` is at least ``percent`` of their union."""
        place = np.minimum(np.searchsorted(self.grams, query), len(self.grams) - 1)
        codes = place[self.grams[place] == query]
        wanted = -(-len(query) * percent // 100)
        if len(codes) < wanted:
            return np.zeros(0, np.int64)
        lengths = self.at[codes + 1] - self.at[codes]
        codes = codes[np.argsort(lengths, kind="stable")]
        longest = max(2, int(lengths.max()))
        aside = min(wanted - 1, int(wanted / (0.05 * np.log2(longest) + 1)))
        short, long = codes[: len(codes) - aside], codes[len(codes) - aside :]
        merged = np.concatenate([self.lists[self.at[c] : self.at[c + 1]] for c in short])
        counts = np.bincount(merged, minlength=len(self.sizes))
        able = np.flatnonzero(counts >= wanted - aside)
        probes = long[:, None] * len(self.sizes) + able[None, :]
        hit = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        overlap = counts[able] + (self.keys[hit] == probes).sum(0)
        return able[100 * overlap >= percent * (len(query) + self.sizes[able] - overlap)]


def _search(words: int, percent: int):
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        """Links that connect what is linked in one block: each text to the least one of its component there."""
        cell = cell.sort_values("doc_id")
        ids = cell["doc_id"].to_numpy()
        sets = [s for held in chunks(cell["text"]) for s in ngram_sets(held, words)]
        lists = InvertedLists(sets)
        root = np.arange(len(ids))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in np.flatnonzero(cell["asks"].to_numpy()):
            for j in lists.linked(sets[i], percent):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        least = np.array([find(i) for i in range(len(ids))])
        tied = least != np.arange(len(ids))
        return pd.DataFrame({"a": ids[tied], "b": ids[least[tied]]})

    return search


def _links(texts: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in ``cells(doc_id, area, block, asks)``, each searched as a whole."""
    rows = join_by_size(texts, cells, "doc_id")
    return stored(rows.groupBy("area", "block").applyInPandas(_search(words, percent), "a long, b long"))


def _tied(own: DataFrame) -> DataFrame:
    """``(a, b)``: rows of ``own(a, class)`` tied to the least ``a`` of each class that several share."""
    shared = own.groupBy("class").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b <> last").drop("last")
    return join_by_size(own, stored(shared), "class").where("a <> b").select("a", "b")


def _class_rows(texts: DataFrame, classes: Column) -> DataFrame:
    """``(a, class)`` for ``texts(a, named)``; texts that stand under another's number give each class once."""
    rows = texts.select("a", "named", F.explode(classes).alias("class"))
    return rows.where("NOT named").select("a", "class").union(rows.where("named").select("a", "class").distinct())


def _neighbourhoods(described: DataFrame) -> DataFrame:
    """``(doc_id, area)``: texts of ``described(doc_id, classes)`` that agree on a class, directly or through others.

    Near copies agree on most classes.  So each text is first tied to one other by
    a few classes and then stands under that one's number, once more by some more
    classes, and all classes tie the few numbers left, each class of a number once."""
    texts, ties = described.select(F.col("doc_id").alias("a"), "classes", F.lit(False).alias("named")), []
    for some in FIRST_CLASSES:
        ties.append(stored(_tied(_class_rows(texts, F.slice("classes", 1, some))).groupBy("a").agg(F.min("b").alias("b"))))
        texts = join_by_size(texts, ties[-1], "a", "left").select(F.coalesce("b", "a").alias("a"), "classes", (F.col("named") | F.col("b").isNotNull()).alias("named"))
    rest = _tied(_class_rows(texts, F.col("classes"))).distinct()
    found = connected_components(reduce(DataFrame.union, ties, rest))
    return stored(found.select(F.col("node").alias("doc_id"), F.col("component").alias("area")))


def similar_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Texts are linked when the overlap of their sets of ``words``-word n-grams
    is at least ``percent`` of their union; ``component_id`` is the least
    ``doc_id`` reachable by links.  A text with fewer words is one n-gram.
    NULL and empty texts have none and are linked with nothing.  Repeated rows
    stay; every copy of a text is in its component.

    From 89 percent on, every link is found; below, a link just at the
    threshold is missed with odds below one in a million."""
    texts = docs.select("doc_id", "text")
    described = stored_texts(texts.mapInPandas(_describe(words, percent), "doc_id long, n_shingles long, set_a long, set_b long, classes array<long>"))
    filled = described.where("n_shingles > 0")
    digest = ["set_a", "set_b", "n_shingles"]
    copied = stored(filled.groupBy(*digest).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    copies = stored(join_by_size(filled.select("doc_id", *digest), copied, digest).where("doc_id <> first").select("doc_id", "first"))

    alone = join_by_size(filled.select("doc_id", "classes"), copies.select("doc_id"), "doc_id", "left_anti")
    areas = _neighbourhoods(alone)
    wide = stored(join_by_size(areas, areas.groupBy("area").count().where(F.col("count") > BLOCK), "area").select("doc_id"))
    if not wide.isEmpty():
        fine = stored_texts(join_by_size(texts, wide, "doc_id").mapInPandas(_refine(words, percent), "doc_id long, classes array<long>"))
        areas = join_by_size(areas, wide, "doc_id", "left_anti").union(_neighbourhoods(fine))

    sizes = areas.groupBy("area").count()
    placed = stored(join_by_size(areas, sizes, "area").withColumn("place", F.xxhash64("doc_id")))
    blocks = F.ceil(F.col("count") / BLOCK)
    hub_share = F.when(F.col("count") > BLOCK, HUBS / F.col("count")).otherwise(0.0)
    hubs = placed.where(F.pmod("place", F.lit(1_000_003)) < hub_share * 1_000_003)
    cells = placed.select("doc_id", "area", F.pmod(F.shiftright("place", 20), blocks).alias("block")).union(
        hubs.select("doc_id", "area", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    )
    links = _links(texts, cells.distinct().withColumn("asks", F.lit(True)), words, percent)

    # Areas of several blocks: what is not in the largest component so far is compared with every block.
    large = placed.where(F.col("count") > BLOCK)
    if not large.isEmpty():
        parts = connected_components(links).withColumnRenamed("node", "doc_id")
        named = stored(large.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        main = named.groupBy("area", "component").agg(F.count("*").alias("n")).groupBy("area").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
        apart = join_by_size(named, main, "area").where(F.col("component") != F.col("main"))
        # Linked sets differ in size by no more than the threshold allows.  So askers
        # of one size band meet only that band and its neighbours, in groups no
        # larger than a block, and each group meets each block once.
        sizes = filled.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
        band = size_band(F.col("n"), percent, F.log, F.floor).alias("band")
        asking = join_by_size(sizes, apart, "doc_id").select("doc_id", "area", "place", band)
        near_bands = F.explode(F.array(*[band + i for i in (-1, 0, 1)])).alias("band")
        held = join_by_size(sizes, named, "doc_id").select("doc_id", "area", "place", near_bands)
        keys = ["area", "band"]
        groups = stored(asking.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("groups")))
        counts = join_by_size(held, groups, keys).groupBy(*keys).agg(F.max("groups").alias("groups"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
        counts = stored(counts)
        group, block = F.pmod(F.shiftright("place", 40), F.col("groups")), F.pmod(F.shiftright("place", 20), F.col("blocks"))
        every = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}s") - 1)).alias(name) for name in ("group", "block")}
        meet = join_by_size(asking, counts, keys).select("doc_id", *keys, group.alias("group"), every["block"], F.lit(True).alias("asks"))
        held = join_by_size(held, counts, keys).select("doc_id", *keys, every["group"], block.alias("block"), F.lit(False).alias("asks"))
        pairs = meet.union(held).groupBy("doc_id", *keys, "group", "block").agg(F.max("asks").alias("asks"))
        pairs = pairs.select("doc_id", "area", F.struct("band", "group", "block").alias("block"), "asks")
        links = links.union(_links(texts, pairs, words, percent))

    found = connected_components(links.union(copies.toDF("a", "b"))).withColumnRenamed("node", "doc_id")
    named = join_by_size(described.select("doc_id", "n_shingles"), stored(found), "doc_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that of its least ``doc_id``."""
    found = stored(similar_components(docs, words, percent))
    others = found.where("component_id <> doc_id").select("doc_id")
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = join_by_size(docs, others, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = join_by_size(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_by_size(kept, repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)
