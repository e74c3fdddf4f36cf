"""Order MinHash fingerprints: likeness of texts under edits.

A text's k-mers are runs of ``K`` words; equal ones are numbered.  Hashes of
k-mer and number deal them over the buckets, each bucket keeps its ``KEPT``
smallest, puts them back in text order and hashes the tuple of k-mers.  Two
texts agree on a bucket only if the same k-mers stand there in the same order,
so moved or rewritten passages lower their likeness as edits do.

Only DataFrame functions are used; no row is exploded and no text is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.storage import stored

K = 3
KEPT = 2
BUCKET_BITS = 6  # 64 buckets
PLACE_BITS = 24  # low bits of a k-mer's number that hold its place in the text
WORD = r"[^\x20\x09-\x0D]{1,16}"  # longer words are taken in parts


def _kmer(words: Column, place: Column) -> Column:
    """Hash of the k-mer that starts at ``place``; at the end of the text it is shorter."""
    return F.xxhash64(*[F.get(words, place + i) for i in range(K)])


def _number(hashed: Column, place: Column) -> Column:
    """A hash in the high bits and a place in the low ones."""
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place)


def _place(number: Column) -> Column:
    return number.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def kmers(words: Column) -> Column:
    """One number per word, ascending: the hash of the k-mer that starts there
    in the high bits, its place in the low ones.  Equal k-mers are neighbours."""
    return F.sort_array(F.transform(words, lambda _, i: _number(_kmer(words, i), F.pmod(i, F.lit(1 << PLACE_BITS)).cast("long"))))


def occurrences(numbers: Column) -> Column:
    """The k-mers of ``numbers`` hashed anew with how many equal ones precede
    them, ascending.  The first equal one is found by halving steps."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(PLACE_BITS))])

    def number(x: Column, i: Column) -> Column:
        def same(back: Column) -> Column:
            return (i >= back) & (F.shiftright(F.get(numbers, i - back), PLACE_BITS) == F.shiftright(x, PLACE_BITS))

        before = F.aggregate(steps, F.lit(0), lambda back, step: F.when(same(back + step), back + step).otherwise(back))
        nth = F.when(same(F.lit(1)), before).otherwise(0)
        return _number(F.xxhash64(F.shiftright(x, PLACE_BITS), nth), _place(x))

    return F.sort_array(F.transform(numbers, number))


def _bucket(number: Column) -> Column:
    return F.shiftright(number, 64 - BUCKET_BITS)


def smallest(numbers: Column) -> Column:
    """The ``KEPT`` first numbers of each bucket."""
    return F.filter(numbers, lambda x, i: (i < KEPT) | (_bucket(F.get(numbers, i - KEPT)) != _bucket(x)))


def sketch(kept: Column, words: Column) -> Column:
    """One number per bucket that has k-mers: the bucket above, the hash of its
    k-mers in text order below."""

    def tuple_hash(x: Column, i: Column) -> Column:
        bucket = _bucket(x)
        after = F.get(kept, i + 1)
        second = F.when(_bucket(after) == bucket, after)
        swapped = _place(second) < _place(x)
        a, b = _kmer(words, _place(x).cast("int")), F.when(second.isNotNull(), _kmer(words, _place(second).cast("int")))
        hashed = F.when(swapped, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
        return F.when((i == 0) | (_bucket(F.get(kept, i - 1)) != bucket), F.shiftleft(bucket, 32).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFFFFFF))))

    return F.filter(F.transform(kept, tuple_hash), lambda x: x.isNotNull())


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text`` (NULL as empty).  Each step is a column
    of its own, so Spark computes it once."""
    words = df.withColumn("_words", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)))
    numbered = words.withColumn("_numbers", kmers(F.col("_words")))
    told = numbered.withColumn("_told", occurrences(F.col("_numbers"))).drop("_numbers")
    kept = told.withColumn("_kept", smallest(F.col("_told"))).drop("_told")
    return kept.withColumn(name, sketch(F.col("_kept"), F.col("_words"))).drop("_kept", "_words")


def likeness(a: Column, b: Column) -> Column:
    """Share of the buckets used by either text on which both agree; 1 for two texts without words."""
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(sketch: Column) -> Column:
    """The fingerprint as a string: 16 hexadecimal digits per bucket."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def following(ids: DataFrame) -> DataFrame:
    """``next_id`` added to every row of ``ids``, whose ``doc_id`` is unique: the
    next one in ascending order, and the first one after the last.

    Ids are dealt into ranges and compared within them; only each range's first
    id is compared with other ranges."""
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    ahead = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("ahead"))
    inside = ranged.withColumn("own_next", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return inside.join(ahead, "part").withColumn("next_id", F.coalesce("own_next", "ahead")).drop("part", "own_next", "ahead")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose second half is replaced.

    In the copy, the last ``floor(n_chars / 2)`` code points give way to the
    first as many of the next document's text.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``
    for each row of ``docs(doc_id, text)``.  A NULL text counts as empty; a lone
    document is followed by itself; rows that share a ``doc_id`` share the next
    document, and where that has several texts the least one is taken.  Rows
    without ``doc_id`` have no next document and are left out."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    pairs = following(texts.groupBy("doc_id").agg(F.max(half).alias("half"))).select(F.col("doc_id").alias("before"), "half", F.col("next_id").alias("doc_id"))
    # Only what an edit needs of the next text travels on: its first code points and its sketch.
    ahead = with_sketch(texts.join(pairs, "doc_id"), "text", "next").select("before", F.substring("text", F.lit(1), F.col("half")).alias("head"), "next")
    ahead = ahead.groupBy(F.col("before").alias("doc_id")).agg(F.min(F.struct("head", "next")).alias("ahead"))
    kept = F.substring("text", F.lit(1), F.char_length("text") - half)
    edited = texts.join(ahead, "doc_id").withColumn("edited", F.concat(kept, F.substring("ahead.head", F.lit(1), half)))
    made = with_sketch(with_sketch(edited, "text", "own"), "edited", "changed")
    return made.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("ahead.next")).alias("near_next"),
    )
