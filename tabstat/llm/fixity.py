"""Fixity audits of archive replicas with Merkle trees.

Records are hashed, hashes are combined over ordered ranges of offsets, and
ranges over wider ranges up to one root per archive.  Two replicas whose roots
agree are equal.  Where they differ, only the branches that mismatch are
entered, level by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import stored

LEAF_BITS = 16  # a leaf covers 64 KiB of offsets
FAN_BITS = 4  # and every node above 16 nodes
LEVELS = 12  # enough for all 63-bit offsets


def warc_records(pages: DataFrame, archives: Column) -> DataFrame:
    """``pages(page_id, url, html)`` as WARC response records
    ``(archive, record_id, record)``; ``archives`` names each row's file."""
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return pages.select(archives.alias("archive"), F.col("page_id").alias("record_id"), F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, position, hash)`` of ``records(archive, position, record)``.

    A NULL record counts as empty and a NULL archive as a name of its own;
    rows listed twice count once."""
    hashed = records.select(F.coalesce("archive", F.lit("")).alias("archive"), "position", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    return hashed.where("position IS NOT NULL").distinct()


def merkle_tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels from leaves to roots, each ``(archive, range, hash)``.

    A range's hash covers its members' hashes in order, with their places.  A
    leaf's members are bounded by the bytes it spans, a node's by the fan-out,
    so no group grows with the archive."""
    own = hashes.select("archive", F.shiftright("position", LEAF_BITS).alias("range"), F.col("position").alias("place"), "hash")
    levels = []
    for _ in range(LEVELS):
        members = F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda m: F.concat_ws(":", m["place"], m["hash"]))
        level = own.groupBy("archive", "range").agg(F.sha2(F.array_join(members, ",").cast("binary"), 256).alias("hash"))
        levels.append(stored(level))
        own = levels[-1].select("archive", F.shiftright("range", FAN_BITS).alias("range"), F.col("range").alias("place"), "hash")
        if levels[-1].where("range > 0").isEmpty():
            break
    return levels


def _differences(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or that only one side has."""
    joined = one.alias("a").join(other.alias("b"), keys, "full")
    return joined.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(*keys, F.col("a.hash").alias("expected"), F.col("b.hash").alias("found"))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Damage in ``replica`` against ``primary``, both ``(archive, position, record)``.

    Returns ``archive, position, damage, expected, found``: ``changed``,
    ``missing`` or ``extra`` records with their hashes.  Equal replicas, also
    empty ones, give no rows.  A position that holds several different records
    is damaged unless both sides hold the same ones."""
    combined = [stored(record_hashes(side).groupBy("archive", "position").agg(F.array_join(F.sort_array(F.collect_set("hash")), "+").alias("hash"))) for side in (primary, replica)]
    trees = [merkle_tree(hashes) for hashes in combined]
    height = max(map(len, trees))
    for tree in trees:  # an archive that fits one range has the same root at every level above
        while len(tree) < height:
            top = tree[-1].select("archive", F.shiftright("range", FAN_BITS).alias("range"), F.concat_ws(":", "range", "hash").alias("hash"))
            tree.append(top.withColumn("hash", F.sha2(F.col("hash").cast("binary"), 256)))
    suspects = _differences(trees[0][-1], trees[1][-1], ["archive", "range"]).select("archive", "range")
    for one, other in list(zip(*trees))[-2::-1]:
        below = [side.join(suspects.withColumnRenamed("range", "above"), (side["archive"] == suspects["archive"]) & (F.shiftright(side["range"], FAN_BITS) == F.col("above")), "left_semi") for side in (one, other)]
        suspects = _differences(*below, ["archive", "range"]).select("archive", "range")
    leaves = [side.join(suspects, (side["archive"] == suspects["archive"]) & (F.shiftright(side["position"], LEAF_BITS) == suspects["range"]), "left_semi") for side in combined]
    kind = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return _differences(*leaves, ["archive", "position"]).select("archive", "position", kind.alias("damage"), "expected", "found")
