"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of word
shingles reaches a threshold.  The space of shingle hashes is cut into
segments.  Sets that are similar enough differ in fewer shingles than there
are segments, so they agree in all of some segment: documents that share no
segment need never be compared.

* The number of segments follows the size of a set, in bands; a document
  just above a band's edge is indexed in the band below as well.
* Somewhere on the ring of segments, similar sets agree in a segment and
  differ in fewer shingles than segments over any stretch that starts there.
  A segment of fewer than two shingles would bring unrelated documents
  together, so it is indexed along with all one-deletion neighbours of the
  next one.  Documents with a common key are then compared over 16 segments.
* Documents with equal sets are joined first; one of them stands for all.
* Documents that pass form clusters.  Each is compared exactly,
  as a matrix product over its members' shingles; large clusters are cut
  into blocks and every pair of blocks is a task of bounded size.  So are the
  documents that share a very common key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import sieve, text
from tarmac.llm.components import components
from tarmac.session import materialize

BAND_RATIO = 1.4
BLOCK_SHINGLES = 1_000_000
"""Shingles of the documents that one task compares with each other."""
BLOCK_DOCUMENTS = 1000
"""Documents that one task compares with as many others: it holds a number for every pair."""
RING = 16
"""Segments in a row that are compared, as 256 bits, before whole sets are."""
INDEX_ROWS = 50_000
"""Index rows that one task compares, on average."""
PACKED_KEYS = 500_000
"""Index keys that a task packs at a time."""
RANGE_SHINGLES = 1_000_000
"""Shingles whose index keys one range of keys holds, on average."""
KEY_ROWS = 10_000
"""Rows of one key above which they are dealt over several tasks."""


def allowance(size: int, percent: int) -> int:
    """Most shingles in which a set of this size and a similar one that is
    at least as large can differ."""
    return size * (100 - percent) // percent


def _bands(percent: int, largest: int) -> list[int]:
    """Upper set sizes of the bands."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO)))
    return tops


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of one sorted, non-empty set of shingle hashes: keys, for each
    the bits of the ring of segments that starts there, and in how many bits
    a similar set's ring may differ."""
    size = len(shingles)
    tops = _bands(percent, size)
    mixed = text.mix(shingles + np.uint64(percent))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))
    bits = np.zeros((size + 1, 4), np.uint64)
    bits[np.arange(1, size + 1), (mixed >> np.uint64(62)).astype(np.int64)] = np.uint64(1) << (mixed >> np.uint64(56) & np.uint64(63))
    bits = np.bitwise_xor.accumulate(bits, axis=0)
    keys, rings, limits = [], [], []
    for number in range(len(tops) - 1, -1, -1):
        if size * percent > 100 * tops[number]:
            break
        count = allowance(tops[number], percent) + 1
        edges = np.searchsorted(shingles, _edges(count))
        edges[-1] = size
        content, sizes = sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)
        salt = text.mix(np.arange(count, dtype=np.uint64) + np.uint64((number + 1) << 32))
        weak = np.flatnonzero(sizes < 2) if count > 1 else np.zeros(0, np.int64)
        strong = np.flatnonzero(sizes >= 2) if count > 1 else np.zeros(1, np.int64)
        following = (weak + 1) % count
        owner = np.repeat(np.arange(len(weak)), sizes[following])
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[following]) - sizes[following], sizes[following])
        without_one = content[following][owner] - mixed[edges[following][owner] + place]
        near = text.mix(np.concatenate((content[following], without_one)) + np.uint64(1))
        start = np.concatenate((weak, weak[owner]))
        keys += [text.mix(content[strong] + salt[strong]), text.mix(near + content[start] + ~salt[start])]
        start = np.concatenate((strong, start))
        length = min(RING, count)
        stop = start + length
        wrapped = bits[-1] ^ bits[edges[np.maximum(stop - count, 0)]]
        rings.append(bits[edges[start]] ^ np.where((stop > count)[:, None], wrapped, bits[edges[np.minimum(stop, count)]]))
        limits.append(np.full(len(start), length - 1))
    keys, first = np.unique(np.concatenate(keys), return_index=True)
    return keys, np.concatenate(rings)[first], np.concatenate(limits)[first]


_known_edges: dict[int, np.ndarray] = {}


def _edges(count: int) -> np.ndarray:
    """Borders of equal ranges of the hash space."""
    if count not in _known_edges:
        _known_edges[count] = np.array([min((i << 64) // count, 2**64 - 1) for i in range(count + 1)], np.uint64)
    return _known_edges[count]


def shingle_sets(texts: pa.Array, width: int, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text; a text of
    fewer words than ``width`` has one shingle of all its words, a text
    without words an empty set."""
    for block in text.blocks(texts):
        if wanted is not None and not wanted[block.first : block.first + block.rows].any():
            continue
        starts, ends, bounds = block.words(text.NOT_SPACE)
        words = block.hasher(lower=True)(starts, ends)
        shingles = text.windows(words, width)
        for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if wanted is not None and not wanted[block.first + row]:
                continue
            if high - low >= width:
                own = np.sort(shingles[low : high - width + 1])
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                own = text.windows(words[low:high], high - low) if high > low else np.zeros(0, np.uint64)
            yield block.first + row, own


def _fingerprint(shingles: np.ndarray) -> int:
    return int(text.mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size and fingerprint of every document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), _fingerprint(own)) for _, own in shingle_sets(batch.column("text"), width)]
            sizes, prints = (pa.array(values, pa.int64()) for values in (zip(*found, strict=True) if found else ([], [])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, prints], ["doc_id", "n_shingles", "print"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, print long")


def _shared_keys(docs: DataFrame, width: int, percent: int, wanted: Broadcast, ranges: int) -> DataFrame:
    """``key, count`` of the index keys that several documents in the bitmap
    ``wanted`` have.  Most keys are unique, so they travel as packed arrays,
    one for each range of keys, and not as rows."""
    borders = _edges(ranges)[1:-1]

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, uses = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.searchsorted(keys, borders)
        packed = [[part.tobytes() for part in np.split(column, cuts)] for column in (keys, uses.astype(np.int32))]
        batch = pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int64()), *(pa.array(c, pa.binary()) for c in packed)], ["range", "keys", "uses"])
        return batch.filter(pa.array([len(part) > 0 for part in packed[0]]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            mask = sieve.passes(wanted, batch.column("hash").to_numpy())
            for _, own in shingle_sets(batch.column("text"), width, mask):
                if len(own):
                    found.append(segment_keys(own, percent)[0])
                    held += len(found[-1])
                if held >= PACKED_KEYS:
                    yield pack(found)
                    found, held = [], 0
        if found:
            yield pack(found)

    def count(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
        uses = np.frombuffer(b"".join(table["uses"].to_pylist()), np.int32)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        totals = np.add.reduceat(uses[order], first, dtype=np.int64)
        return pa.table({"key": keys[first[totals > 1]], "count": totals[totals > 1]})

    return docs.mapInArrow(deal, "range long, keys binary, uses binary").groupBy("range").applyInArrow(count, "key long, count long")


def _index(docs: DataFrame, width: int, percent: int, wanted: Broadcast, shared: Broadcast) -> DataFrame:
    """Index keys of the documents in the bitmap ``wanted``, if they are in
    the bitmap of shared keys, with their rings."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            mask = sieve.passes(wanted, batch.column("hash").to_numpy())
            found = []
            for row, own in shingle_sets(batch.column("text"), width, mask):
                if len(own):
                    keys, rings, limits = segment_keys(own, percent)
                    kept = sieve.passes(shared, keys)
                    found.append((keys[kept].view(np.int64), np.full(int(kept.sum()), ids[row]), limits[kept], rings[kept].view(np.int64)))
                if len(found) >= 250:
                    yield _index_batch(found)
                    found = []
            if found:
                yield _index_batch(found)

    return docs.mapInArrow(index, INDEX_COLUMNS)


INDEX_COLUMNS = "key long, doc_id long, limit long, ring0 long, ring1 long, ring2 long, ring3 long"


def _index_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(parts) for parts in zip(*found, strict=True)]
    columns[3:] = columns[3].T.copy()
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in INDEX_COLUMNS.split(", ")])


def _chains(table: pa.Table) -> pa.Table:
    """Of documents with a common key, connect those whose rings are close,
    directly or through others, by as few edges as possible."""
    keys, ids, limits = (table[c].to_numpy() for c in ("key", "doc_id", "limit"))
    rings = np.stack([table[f"ring{k}"].to_numpy() for k in range(4)], axis=1).view(np.uint64)
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0, [True])))
    sizes = np.diff(cuts)
    first, second = order[cuts[:-1][sizes == 2]], order[cuts[:-1][sizes == 2] + 1]
    close = np.bitwise_count(rings[first] ^ rings[second]).sum(axis=1) <= limits[first]
    edges = [(ids[first[close]], ids[second[close]])]
    for low, high in zip(cuts[:-1][sizes > 2].tolist(), cuts[1:][sizes > 2].tolist(), strict=True):
        rest, reached = order[low:high], []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            one = reached.pop()
            close = np.bitwise_count(rings[rest] ^ rings[one]).sum(axis=1) <= limits[one]
            if close.any():
                edges.append((np.full(int(close.sum()), ids[one]), ids[rest[close]]))
                reached.extend(rest[close])
                rest = rest[~close]
    a, b = (np.concatenate(c) for c in zip(*edges, strict=True))
    pairs = np.unique(np.stack((a, b), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links among the documents of one task: for each document one row that
    stands for its group, and how many documents it links with."""
    clusters, sides = table["cluster"].to_numpy(), table["side"].to_numpy()
    order = np.lexsort((sides, clusters))
    cuts = np.flatnonzero(np.diff(clusters[order], prepend=clusters[order[0]] - 1, append=clusters[order[-1]] + 1))
    ids, copies, sets = (table[c].to_numpy() for c in ("doc_id", "copies", "set"))
    across = table["low"][0] != table["high"][0]
    out = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        rows = order[low:high]
        own = [np.frombuffer(sets[r], np.uint64) for r in rows]
        sizes = np.array([len(s) for s in own])
        _, codes, uses = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(rows)), sizes)
        shared = uses[codes] > 1
        codes, member = (np.cumsum(uses > 1) - 1)[codes[shared]], member[shared]
        by_code = np.argsort(codes, kind="stable")
        codes, member = codes[by_code], member[by_code]
        # Two blocks are compared with each other only, one block with itself.
        border = int((sides[rows] == sides[rows[0]]).sum()) if across else 0
        first = border if across else len(rows)
        common = np.zeros((first, len(rows) - border), np.float32)
        step = max(256, 4_000_000 // len(rows))
        for begin in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
            part = slice(*np.searchsorted(codes, (begin, begin + step)))
            matrix = np.zeros((len(rows), step), np.float32)
            matrix[member[part], codes[part] - begin] = 1
            common += matrix[:first] @ matrix[border:].T
        links = np.zeros(len(rows), np.int64)
        label = np.arange(len(rows))
        weights = copies[rows]
        for begin in range(0, first, 256):
            end = min(begin + 256, first)
            linked = common[begin:end].astype(np.int64) * (100 + percent) >= percent * (sizes[begin:end, None] + sizes[None, border:])
            if across:
                links[border:] += weights[begin:end] @ linked
            else:
                linked[np.arange(end - begin), np.arange(begin, end)] = False
            links[begin:end] += linked @ weights[border:]
            for one in np.flatnonzero(linked.any(axis=1)).tolist():
                near = label[border:][linked[one]]
                if (near != label[begin + one]).any():
                    joined = np.unique(np.append(near, label[begin + one]))
                    label[np.isin(label, joined)] = joined[0]
        out.append((ids[rows], ids[rows][label], links))
    a, b, links = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"a": a, "b": b, "links": links})


def _deal_keys(entries: DataFrame, shared: DataFrame) -> DataFrame:
    """Index rows with the task that compares them: ``home, low, high``.  The
    rows of a very common key are cut into parts, and every two parts meet."""
    bins = 1 + (shared.agg(F.sum("count")).first()[0] or 0) // INDEX_ROWS
    common = shared.where(F.col("count") > KEY_ROWS).select("key", F.ceil(F.col("count") / KEY_ROWS).alias("parts"))
    entries = entries.join(materialize(common, "common-keys"), "key", "left")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    entries = entries.withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(others)))
    return entries.select(
        *(c.split()[0] for c in INDEX_COLUMNS.split(", ")),
        F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("key"), F.lit(bins))).otherwise(F.col("key")).alias("home"),
        F.least(part, "other").alias("low"),
        F.greatest(part, "other").alias("high"),
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, directly or through others.

    Words are lower-cased (A to Z) and split at ASCII white space.  Returns
    one row per input row: ``doc_id, n_shingles, component_id`` (smallest
    linked ``doc_id``, itself included) and ``n_links`` (documents directly
    linked).  Null, empty and blank texts have no shingles and link with
    nothing.  Rows that repeat a ``doc_id`` count as one document for groups;
    a row without ``doc_id`` gets a null group.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(_sketches(docs, width), "shingle-sketches")
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    equal = filled.groupBy("print", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")
    )
    equal = materialize(equal, "equal-sets")
    copied = equal.where("copies > 1")
    members = filled.select("doc_id", "print", "n_shingles").join(copied, ["print", "n_shingles"])
    members = materialize(members.select("doc_id", "first", "copies").distinct(), "equal-members")
    hashed = docs.where("doc_id is not null").withColumn("hash", F.xxhash64("doc_id"))
    distinct = sieve.build(equal, F.xxhash64("first"))
    ranges = 1 + (equal.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE_SHINGLES
    shared = materialize(_shared_keys(hashed, width, percent, distinct, ranges), "shared-keys")
    entries = _deal_keys(_index(hashed, width, percent, distinct, sieve.build(shared, F.col("key"))), shared)
    close = entries.groupBy("home", "low", "high").applyInArrow(_chains, "a long, b long")
    clusters = materialize(components(close), "clusters")
    clusters = clusters.join(members.where("doc_id <> first").select(F.col("doc_id").alias("node")).distinct(), "node", "left_anti")

    # Cut clusters into tasks of bounded size.
    sizes = filled.groupBy("doc_id").agg(F.max("n_shingles").alias("size"))
    sized = clusters.withColumnsRenamed({"node": "doc_id", "component": "cluster"}).join(sizes, "doc_id")
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS))
    totals = sized.groupBy("cluster").agg(blocks.alias("blocks"), F.sum("size").alias("total"))
    totals = materialize(totals, "cluster-sizes")
    bins = 1 + (totals.where("blocks = 1").agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES
    placed = sized.join(totals, "cluster").withColumn("side", F.pmod(F.xxhash64("doc_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select(
        "doc_id",
        "cluster",
        "side",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("home"),
        F.least("side", "other").alias("low"),
        F.greatest("side", "other").alias("high"),
        (F.col("blocks") == 1).alias("small"),
    )

    wanted = sieve.build(clusters, F.xxhash64("node"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = sieve.passes(wanted, batch.column("hash").to_numpy())
            found = [(row, own.tobytes()) for row, own in shingle_sets(batch.column("text"), width, mask) if len(own)]
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), pa.array([s for _, s in found], pa.binary())], ["doc_id", "set"])

    sets = hashed.mapInArrow(load, "doc_id long, set binary")
    weights = members.where("doc_id = first").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    units = placed.join(weights, "doc_id", "left").fillna(1, ["copies"]).join(sets, "doc_id")
    compared = units.groupBy("small", "home", "low", "high").applyInArrow(
        lambda table: _compare(table, percent), "a long, b long, links long"
    )
    compared = materialize(compared, "near-links")

    edges = compared.select("a", "b").union(members.select("doc_id", "first"))
    groups = components(edges)
    standing = members.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    near = compared.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("near"))
    rows = sketches.select("doc_id", "n_shingles").join(standing, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
    return (
        rows.join(near, "first", "left")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        )
    )


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
