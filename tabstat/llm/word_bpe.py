"""Encoding and decoding texts with a byte-pair vocabulary whose tokens mark word ends.

The symbols of many words lie in one flat array.  A round looks up all adjacent
pairs by binary search among the sorted pair keys of the vocabulary and merges
each word's pairs of lowest rank, so a batch costs as many rounds as its slowest
word, not a Python loop per word.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import stored_texts

CHUNK = 2_000_000  # characters encoded at once
CACHED_WORDS = 200_000
NEVER = np.iinfo(np.int64).max
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``data[start : start + size]`` one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Vocabulary:
    """Merge rules and tokens of a ``tokenizer.json`` for lower-cased words with an end mark."""

    def __init__(self, described: str):
        held = json.loads(described)
        model, splits = held["model"], held["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in held["normalizer"]["normalizers"]]
        if steps != NORMALIZERS or [s["type"] for s in splits] != ["Split", "ByteLevel"] or held["decoder"]:
            raise ValueError("only vocabularies of lower-cased words with an end mark are supported")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        sign = dict(zip(plain, map(chr, plain))) | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.inside = np.array([ids[sign[b]] for b in range(256)])
        self.last = np.array([ids[sign[b] + end] for b in range(256)])
        self.added = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.word = regex.compile(splits[0]["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max([*ids.values(), *self.added.values()]) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])

        tokens = [b""] * self.size
        for token, i in (ids | self.added).items():
            tokens[i] = token.encode() + b" "
        self.token_sizes = np.array(list(map(len, tokens)))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NEVER`` where the vocabulary has no such merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has.  No word may be empty."""
        sizes = np.array(list(map(len, words)), np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inside[raw]
        final = np.zeros(len(raw), bool)
        final[np.cumsum(sizes) - 1] = True
        ids[final] = self.last[raw[final]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(ids), NEVER)
        inner = np.flatnonzero(~final)
        ranks[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            busy = least < NEVER
            done.append((word[~busy], ids[~busy]))
            word, ids, ranks, least = word[busy], ids[busy], ranks[busy], least[busy]
            if not len(ids):
                break
            # Of overlapping equal pairs, as in "aaa", every second one merges.
            hit = np.flatnonzero(ranks == least)
            run = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            ids[hit] = self.merged[ranks[hit]]
            kept = np.ones(len(ids), bool)
            kept[hit + 1] = False
            place = np.cumsum(kept) - 1
            word, ids, ranks = word[kept], ids[kept], ranks[kept]
            changed = np.unique(np.concatenate([place[hit], np.maximum(place[hit] - 1, 0)]))
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(ids)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.pair_ranks(ids[changed], ids[changed + 1])
        word, ids = (np.concatenate(part) for part in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts, each followed by one space."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


class Words(dict):
    """Numbers of words and added tokens, in the order in which they were first seen, with their ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.update({("added", i): n for n, i in enumerate(self.vocabulary.added.values())})
        self.ids = np.array(list(self.vocabulary.added.values()), np.int64)
        self.sizes = np.ones(len(self), np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: str) -> list[int]:
        """Word numbers of a text; the strings of added tokens stand for these."""
        vocabulary = self.vocabulary
        found: list[int] = []
        for part in vocabulary.marks.split(text) if vocabulary.marks else [text]:
            if part in vocabulary.added:
                found.append(self["added", vocabulary.added[part]])
            elif part:
                # Letters are lowered one by one, so a sigma has one form wherever it stands.
                lowered = part.lower() if part.isascii() else normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.__getitem__, vocabulary.word.findall(lowered))
        return found

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self) > CACHED_WORDS:
            self.reset()
        known = len(self)
        numbers = [np.array(self.numbers(text) if text else [], np.int64) for text in texts]
        if len(self) > known:
            ids, sizes = self.vocabulary.merge([word.encode() for word in list(self)[known:]])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        flat = np.concatenate(numbers)
        totals = np.concatenate([[0], np.cumsum(self.sizes[flat])])
        ends = np.cumsum(list(map(len, numbers)))
        starts = np.cumsum(self.sizes) - self.sizes
        return gather(self.ids, starts[flat], self.sizes[flat]), np.diff(totals[ends], prepend=0)


@functools.lru_cache(maxsize=2)
def _vocabulary(described: str) -> Vocabulary:
    return Vocabulary(described)


def _broadcast(df: DataFrame, tokenizer_path: str | None):
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _in_chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``CHUNK`` characters; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and size + n > CHUNK:
            yield first, i
            first, size = i, 0
        size += n
    if texts:
        yield first, len(texts)


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``, without special tokens around a text.

    ``tokenizer_path`` names a ``tokenizer.json`` (default: ``word_bpe_49k.json``
    in ``TOKENIZER_DIR``).  A NULL or empty text has no ids; repeated rows and
    NULL document ids stay as they are."""
    vocabulary = _broadcast(docs, tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(_vocabulary(vocabulary.value))
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, stop in _in_chunks(texts):
                ids, sizes = words.encode(texts[first:stop])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, stop - first), lists], ["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the tokens of every row of ``encoded(doc_id,
    ids)``, joined by one space each.  No ids, or NULL, give an empty text."""
    vocabulary = _broadcast(encoded, tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary.value)
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            ends = np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())
            bytes_before = np.concatenate([[0], np.cumsum(known.token_sizes[ids])])
            stops = bytes_before[ends].tolist()
            joined = known.decode(ids)
            texts = [joined[a : max(a, b - 1)].decode() for a, b in zip([0, *stops], stops)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, ids array<int>, text string")


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the number of tokens and digests of
    the ids and of the text that they decode to, to compare corpora that were
    encoded elsewhere.  An empty table gives no rows."""
    decoded = decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path)
    digests = decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    return stored_texts(digests)
