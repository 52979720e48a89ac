"""Near-duplicate documents by SimHash fingerprints and anchor points."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from geotrends.llm.batches import bound_batches, free_worker
from geotrends.llm.components import connected_components
from geotrends.sources import materialize, work_path, work_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Shingles hashed at once, which bounds the memory that a very long text takes.
SHINGLE_BLOCK = 1 << 16
# Up to this many fingerprints of one anchor are compared by shifting the whole
# batch; a larger group is searched block by block.
SMALL_GROUP = 48
# An anchor that more fingerprints go to is split, so that no task compares them all.
CROWD = 20_000
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    text with fewer words than a shingle counts as one shingle; a text without
    words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    first, last = starts[:len(words) - k + 1], ends[k - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), SHINGLE_BLOCK):
        spans = zip(first[at:at + SHINGLE_BLOCK].tolist(), last[at:at + SHINGLE_BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[8 * i:8 * i + 8] += np.bincount(octets[:, i], minlength=256) @ BYTE_BITS
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.uint64)[0])


def anchor_flips() -> np.ndarray:
    """For each syndrome, the bit flips that lead from a 32-bit half to its anchors.

    Anchors are the words of a covering code: a Hamming code on bits 1 to 31
    (every word is within one bit of a codeword) with bit 0 free.  Two halves
    that differ in at most one bit share an anchor within 1 + 1 bits of both, so
    a half goes to every anchor within two bits: its nearest one, the one
    beside it in bit 0, and the codewords two flips away.  Rows are filled up by
    repeating the nearest anchor.
    """
    rows = []
    for syndrome in range(32):
        nearest = 1 << syndrome if syndrome else 0
        flips = [nearest, nearest ^ 1]
        if syndrome:
            flips += [1 << i | 1 << (i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome and i != syndrome]
        rows.append(flips + [nearest] * (17 - len(flips)))
    return np.array(rows, np.uint32)


FLIPS = anchor_flips()
SYNDROME_MASKS = np.array([sum(1 << i for i in range(32) if i >> bit & 1) for bit in range(5)], np.uint32)


def syndromes(halves: np.ndarray) -> np.ndarray:
    """Which bit of each 32-bit half to flip to reach its nearest anchor; 0 for none."""
    odd = np.bitwise_count(halves[:, None] & SYNDROME_MASKS) & 1
    return odd @ (1 << np.arange(5))


def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``(fingerprint, doc_id)`` to the anchors of both its halves.

    Of two fingerprints that differ in at most three bits, one half differs in
    at most one, so the pair meets at an anchor of that half.
    """
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for half in (0, 1):
            halves = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)
            flips = FLIPS[syndromes(halves)]
            wanted = flips != flips[:, :1]
            wanted[:, 0] = True
            row, which = np.nonzero(wanted)
            anchor = (halves[row] ^ flips[row, which]).astype(np.int64) | (half << 32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(prints[row]), batch.column(1).take(pa.array(row))],
                ["anchor", "print", "doc"])


def split_crowds(copies: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Deal the copies at anchors with more than ``crowd`` of them to smaller groups, which lose no link.

    Of a close pair, the halves that the anchor doesn't stand for differ in at most
    three bits, so one of their four bytes is equal.  Each copy goes to a group for each
    of its four bytes, numbered above the 33 bits of an anchor.
    """
    crowded = materialize(copies.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor", F.lit(True).alias("crowded")),
                          work_path(copies.sparkSession, f"crowds-{uuid.uuid4().hex}"))
    other = F.when(F.col("anchor") >= 1 << 32, F.col("print")).otherwise(F.shiftrightunsigned("print", 32))
    groups = F.array(*[F.shiftrightunsigned(other, 8 * i).bitwiseAND(255) + (256 * i + 1) for i in range(4)])
    dealt = copies.join(crowded, "anchor", "left").withColumn("group", F.explode(F.when(F.col("crowded"), groups).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.select((F.col("anchor") + F.shiftleft("group", 33)).alias("anchor"), "print", "doc")


def _near_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows of equal ``group``, which is sorted.

    Small groups give all their close pairs.  A large one is walked from each
    row to the rows not reached so far, which gives a tree over every linked set,
    so that the output grows with the rows and not with their square.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    at = np.flatnonzero(small)
    for shift in range(1, int(sizes[sizes <= SMALL_GROUP].max(initial=1))):
        at = at[at + shift < len(group)]
        at = at[group[at] == group[at + shift]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= max_bits]
        left.append(near)
        right.append(near + shift)
    for start, size in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        rest = np.arange(start, start + size)
        queue: list[int] = []
        while len(rest):
            if not queue:
                queue, rest = [int(rest[0])], rest[1:]
            here = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[here]) <= max_bits
            left.append(np.full(near.sum(), here))
            right.append(rest[near])
            queue += rest[near].tolist()
            rest = rest[~near]
    return np.concatenate(left or [starts[:0]]), np.concatenate(right or [starts[:0]])


def linked_at_anchors(max_bits: int):
    """A function for ``mapInArrow`` over rows sorted by anchor: the links found at each."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"anchor": pa.array([], pa.int64()), "print": pa.array([], pa.int64()),
                         "doc": pa.array([], pa.int64())})

        def found(rows: pa.Table) -> pa.RecordBatch:
            anchor, prints, docs = (rows.column(i).to_numpy() for i in range(3))
            a, b = _near_pairs(prints.view(np.uint64), anchor, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], ["a", "b"])

        for batch in batches:
            rows = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            anchor = rows.column(0).to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if whole:
                yield found(rows.slice(0, whole))
            held = rows.slice(whole)
        if held.num_rows:
            yield found(held)

    return links


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` for every row of ``docs``, the fingerprint as a signed long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_worker()
        for texts in batches:
            prints = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                       simhash(F.col(f"`{text}`").cast("string")).alias("print"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` (0 to 3)
    of 64 bits; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Exact copies share a fingerprint, so a group of
    copies of any size enters the comparison as one row.  Null and empty texts
    have fingerprint zero and link like any other.  Repeated rows are kept.  A
    row without an id links others in no way and takes the component of the
    rows that share its fingerprint.  Other columns are ignored.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of 0 to 3 bits")
    work_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    prints = fingerprints(docs, text, doc_id, shingle_words).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("doc")).checkpoint()
    copies = firsts.where("doc is not null").mapInArrow(anchored, "anchor long, print long, doc long")
    links = (split_crowds(copies).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(linked_at_anchors(max_bits), "a long, b long"))
    parts = connected_components(links).withColumnRenamed("node", "doc")
    classes = firsts.join(parts, "doc", "left").select("print", F.coalesce("component", "doc").alias("component_id"))
    return (prints.join(classes, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document under ``base``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
