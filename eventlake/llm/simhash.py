"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits are linked.

Fingerprints within the distance agree on some whole blocks of bits, so they meet in a cell that is keyed by
those blocks. A cell with too many members is split again on the bits that its key leaves open, which
bounds every cell and loses no link. Inside a cell, a hierarchical index over the members in Gray order finds
the links: upper nodes hold the bits that all their members share, and differences add up on the way
down, so that whole groups are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_table
from .batches import slices
from .components import connected_components
from .rows import ROW, keep_one_each, with_row_id

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: The open bits of a key are parted into so many blocks, of which all but ``MAX_DISTANCE`` must agree.
BLOCKS = 5
#: Members of a cell above which it is split again.
CELL_MEMBERS = 4096
#: Members below one node of the index, at each of its two levels. So few that the 256 upper nodes of a full cell
#: share enough bits to tell many of them apart.
FAN_OUT = 4
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    import xxhash

    words = text.encode().lower().split()  # bytes: lowers A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist(), strict=False)],
                      dtype=">u8")
    ones = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, fingerprint``, the fingerprint as a signed 64-bit number; texts without words have 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            found = np.fromiter((fingerprint(t, size) for t in texts.to_pylist()), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def split_masks(mask: int, distance: int, blocks: int = BLOCKS) -> list[int]:
    """Wider key masks: for each choice of blocks of the open bits that must agree, those bits added.

    ``distance`` differences touch at most as many blocks, so two members within it share one of the keys.
    """
    open_bits = [b for b in range(64) if not mask >> b & 1]
    parts = [sum(1 << b for b in open_bits[i * len(open_bits) // blocks:(i + 1) * len(open_bits) // blocks])
             for i in range(blocks)]
    return [mask | sum(chosen) for chosen in combinations(parts, blocks - distance)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def cells(members: DataFrame, distance: int, most: int = CELL_MEMBERS) -> DataFrame:
    """``members``: arrays of distinct fingerprints such that any two within the distance meet in one.

    Splitting ends by itself: a key that fixes ``k`` bits has at most ``2 ** (64 - k)`` members.
    """
    spark = members.sparkSession
    level, ready = members.withColumn("mask", F.lit(0).cast("long")), []
    masks = [0]
    while masks:
        wider = {m: split_masks(m, distance) for m in masks}
        table = F.create_map(*[x for m, new in wider.items() for x in
                               (F.lit(signed(m)), F.array(*[F.lit(signed(n)) for n in new]))])
        keyed = (level.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask"))
                 .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct())
        path = new_work_path(spark, "fingerprint-cells")
        keyed.write.parquet(path)
        keyed = spark.read.parquet(path)
        sizes = keyed.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        ready.append(keyed.join(sizes.where(F.col("n") <= most).drop("n"), ["mask", "part"])
                     .groupBy("mask", "part").agg(F.collect_list("fingerprint").alias("members")).select("members"))
        crowded = sizes.where(F.col("n") > most).drop("n")
        masks = [r["mask"] % (1 << 64) for r in crowded.select("mask").distinct().collect()]
        level = keyed.join(crowded, ["mask", "part"]).select("fingerprint", "mask")
    found = ready[0]
    for more in ready[1:]:
        found = found.unionByName(more)
    return found


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def shared_bits(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``size`` codes, the mask of bits on which all agree, and their values."""
    at = np.arange(0, len(codes), size)
    ones, any_one = np.bitwise_and.reduceat(codes, at), np.bitwise_or.reduceat(codes, at)
    return ~(ones ^ any_one), ones


def near_groups(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaf groups that may hold a link, found from the top of the index down, for each upper node."""
    leaves_mask, leaves = shared_bits(codes, FAN_OUT)
    tops_mask, tops = shared_bits(codes, FAN_OUT * FAN_OUT)
    for top in range(len(tops)):
        fixed = tops_mask[top] & tops_mask[top:]
        so_far = np.bitwise_count((tops[top] ^ tops[top:]) & fixed)
        below = np.flatnonzero(np.repeat(so_far <= distance, FAN_OUT)[:len(leaves) - top * FAN_OUT])
        upper, later = below // FAN_OUT, below + top * FAN_OUT
        own = np.arange(top * FAN_OUT, min((top + 1) * FAN_OUT, len(leaves)))[:, None]
        rest = leaves_mask[own] & leaves_mask[later] & ~fixed[upper]  # bits that only the lower nodes fix
        total = so_far[upper] + np.bitwise_count((leaves[own] ^ leaves[later]) & rest)
        g, h = np.nonzero((total <= distance) & (own <= later))
        yield own[g, 0], later[h]


def links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes within the distance of each other, fewer than there are codes."""
    codes = codes[np.argsort(gray_rank(codes))]
    group = np.arange(len(codes))  # codes connected so far share a number
    member = np.minimum(np.arange(-(-len(codes) // FAN_OUT) * FAN_OUT), len(codes) - 1).reshape(-1, FAN_OUT)
    found: list[tuple[int, int]] = []
    for g, h in near_groups(codes, distance):
        a, b = member[g], member[h]
        near = np.bitwise_count(codes[a][:, :, None] ^ codes[b][:, None, :]) <= distance
        pair, i, j = np.nonzero(near & (group[a][:, :, None] != group[b][:, None, :]))
        left, right = a[pair, i], b[pair, j]
        for one in np.unique(left).tolist():
            others = right[left == one]
            groups, first = np.unique(group[others], return_index=True)
            new = groups != group[one]
            found += [(one, other) for other in others[first[new]].tolist()]
            group[np.isin(group, groups[new])] = group[one]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return codes[pairs[:, 0]], codes[pairs[:, 1]]


def fingerprint_links(members: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links between distinct fingerprints that join all those within the distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            values = np.asarray(groups.values.slice(groups.offsets[0].as_py())).view(np.uint64)
            starts = np.asarray(groups.offsets) - groups.offsets[0].as_py()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if b - a == 2 and int(values[a] ^ values[a + 1]).bit_count() > distance:
                    continue  # most cells are two strangers
                left, right = links(values[a:b], distance)
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))],
                                                     ["a", "b"])

    return cells(members, distance).mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, fingerprint, component_id``, the smallest key it is linked to.

    ``fingerprint`` is a signed 64-bit number. Texts without words have 0 and are linked like any others. An
    empty table gives no rows; other columns are ignored. Fingerprints are written to the shared folder.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "fingerprints")
    fingerprints(docs, size, text, key).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, of which each linked group keeps the one with the smallest key.

    Rows that repeat a key are judged by their own texts, and of rows that repeat both, one stays.
    """
    marked = with_row_id(docs, text, key)
    found = near_duplicates(marked, text=text, key=ROW)
    return keep_one_each(marked, found.select(ROW, (F.col("component_id") == F.col(ROW)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
