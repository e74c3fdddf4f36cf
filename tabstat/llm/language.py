"""Language identification by fusing several kinds of evidence.

A text's letters give a likelihood for each language.  What its markup
declares, the suffix of its address and the host it comes from each shift the
odds.  How far a declaration or suffix can be trusted is counted from the rows
themselves, and a host's languages are smoothed towards those of its parent
domain and of all rows, so that a host with few pages does not decide alone.
All counts are grouped aggregations over every row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import join_by_size, stored, stored_texts
from tabstat.llm.words import chunks

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
TRAIN_ROWS = 1000  # labelled rows per language that the letter model is fitted on
BUCKETS = 1 << 16  # hashed runs of three bytes
SMOOTH = 20.0  # rows that a parent level counts for
EVIDENCE = 30.0  # natural-log odds that letters alone can give, so that no kind of evidence is deaf to the others
ACCEPT = 0.6  # least probability of an accepted language

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes with a letter in the middle and no
    digit, and the text each is from."""
    data = _LOWER[np.frombuffer(b" ".join(texts) + b"  ", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    runs = (data[:-2] * 961 + data[1:-1] * 31 * 257 + data[2:] * 131_071) % BUCKETS
    letters = _LETTER[data[1:-1]] & ~_DIGIT[data[:-2]] & ~_DIGIT[data[2:]]
    return runs[letters], owner[: len(runs)][letters[: len(owner)]]


def fit_letters(docs: DataFrame, languages: Sequence[str] = LANGUAGES, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Log probability of each bucket (rows) in each language and, last, in
    text of no language, where all buckets are alike.

    Fitted on at most ``rows`` whole texts per language that declare it, taken
    in the order of a hash; everything else in this module uses every row."""
    labelled = docs.where(F.col("declared").isin(*languages) & F.col("text").isNotNull())
    picks = [labelled.where(F.col("declared") == name).select("text", F.xxhash64("text").alias("place"), "declared").orderBy("place").limit(rows) for name in languages]
    counts = np.full((BUCKETS, len(languages) + 1), 0.05)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("declared"):
                total = sum(np.bincount(_trigrams(c)[0], minlength=BUCKETS) for c in chunks(part["text"]))
                found = np.flatnonzero(total)
                yield pd.DataFrame({"declared": name, "bucket": found, "n": total[found]})

    for i, pick in enumerate(picks):
        table = pick.select("text", "declared").mapInPandas(count, "declared string, bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        counts[table["bucket"].to_numpy(np.int64), i] += table["n"].to_numpy(float)
    return np.log(counts / counts.sum(0)).astype(np.float32)


def letter_evidence(model: np.ndarray, texts: pd.Series) -> np.ndarray:
    """Log likelihood of each text (rows) in each language, the best one at 0."""
    found = []
    for held in chunks(texts):
        runs, owner = _trigrams(held)
        found.append(np.stack([np.bincount(owner, column[runs], len(held)) for column in model.T], 1))
    scores = np.concatenate(found) if found else np.zeros((0, model.shape[1]))
    return np.maximum(scores - scores.max(1, initial=-np.inf, keepdims=True), -EVIDENCE)


def _shares(rows: DataFrame, keys: list[str], names: Sequence[str]) -> DataFrame:
    """Expected number of rows in each language per key, as an array."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("likely")[i]) for i in range(len(names))]).alias("n"))


def _smoothed(own: Column, parent: Column) -> Column:
    """A level's shares, with its parent's counted as ``SMOOTH`` rows."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + SMOOTH
    return F.zip_with(own, parent, lambda n, p: (n + SMOOTH * p) / total)


def identify_languages(rows: DataFrame, languages: Sequence[str] = LANGUAGES, accept: float = ACCEPT) -> DataFrame:
    """``(row_id, language, probability, accepted)`` for each row of
    ``rows(row_id, text, declared, suffix, host, domain)``.

    ``declared`` is the language that markup or metadata states, ``suffix`` the
    end of the address, ``domain`` the host's parent; any may be NULL, which is
    a value of its own.  Rows without letters get ``und`` unless their other
    evidence is clear, and are never accepted; NULL and empty texts likewise.
    Ties go to the first language in order.  An empty table gives no rows."""
    names = [*languages, UNKNOWN]
    model = rows.sparkSession.sparkContext.broadcast(fit_letters(rows, languages))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = letter_evidence(model.value, batch["text"])
            share = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
            has_letters = np.ptp(scores, axis=1) > 0
            yield batch.drop(columns="text").assign(score=list(scores), likely=list(share), lettered=has_letters)

    keys = ["declared", "suffix", "domain", "host"]
    schema = f"row_id long, {', '.join(f'{k} string' for k in keys)}, score array<double>, likely array<double>, lettered boolean"
    named = rows.select("row_id", "text", *[F.coalesce(F.lower(k), F.lit("")).alias(k) for k in keys])
    letters = stored_texts(named.mapInPandas(read, schema))

    # Shares of all rows, then of each key, each smoothed by the level above.
    overall = _shares(letters, [], names).select(F.transform("n", lambda x: (x + 1) / (F.aggregate("n", F.lit(0.0), lambda a, y: a + y) + len(names))).alias("all"))
    level = overall.first()[0] or [1 / len(names)] * len(names)
    top = F.array(*map(F.lit, level))
    stated = _shares(letters, ["declared"], names).select("declared", _smoothed(F.col("n"), top).alias("by_declared"))
    ends = _shares(letters, ["suffix"], names).select("suffix", _smoothed(F.col("n"), top).alias("by_suffix"))
    hosts = _shares(letters, ["domain", "host"], names)
    domains = hosts.groupBy("domain").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(names))]).alias("m"))
    by_host = hosts.join(domains, "domain").select("domain", "host", _smoothed(F.col("n"), _smoothed(F.col("m"), top)).alias("by_host"))

    # A few declarations, suffixes and hosts hold most rows, so these tables travel to the rows while they are small.
    joined = join_by_size(join_by_size(letters, stored(stated), "declared"), stored(ends), "suffix")
    joined = join_by_size(joined, stored(by_host), ["domain", "host"])
    # Bayes: the host's shares are the prior; a declaration or suffix counts by how much it raises a language's share.
    odds = F.array(*[F.col("score")[i] + F.log(F.col("by_host")[i]) + F.log(F.col("by_declared")[i] / top[i]) + F.log(F.col("by_suffix")[i] / top[i]) for i in range(len(names))])
    fused = joined.select("row_id", "lettered", odds.alias("odds")).withColumn("best", F.array_max("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("odds", F.col("best")).cast("int"))
    found = fused.select("row_id", "lettered", language.alias("language"), (1 / total).alias("probability"))
    return found.select("row_id", "language", "probability", (F.col("lettered") & (F.col("language") != UNKNOWN) & (F.col("probability") >= accept)).alias("accepted"))


def document_rows(docs: DataFrame) -> DataFrame:
    """``documents`` as evidence: ``lang`` is what they declare, ``source`` where they come from."""
    none = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"))


def page_rows(pages: DataFrame) -> DataFrame:
    """``pages`` as evidence: the ``lang`` of their markup, the last label of
    their host, the host itself and its last two labels."""
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    markup = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&[#a-zA-Z0-9]+;"
    return pages.select(
        F.col("page_id").alias("row_id"),
        F.regexp_replace("html", markup, " ").alias("text"),
        F.substring(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1), 1, 2).alias("declared"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is not accepted."""
    found = identify_languages(document_rows(docs))
    return join_by_size(docs, found.where(~F.col("accepted")).select(F.col("row_id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)
