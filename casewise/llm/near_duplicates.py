"""Near-duplicate documents, found with a forest of sorted MinHash signatures.

Documents are compared as sets of word shingles. Texts with equal sets become one node.
Every node's signature is sorted under several orders (trees); in each, nodes whose
signatures share a prefix stand together, those with the longest common prefix next to
each other, so a crowded region is searched at a greater depth than a sparse one. Each
node is compared with a few neighbours per tree. Links are confirmed on the full sets.
Later rounds sort the regions by other signature positions and compare only nodes that
are not connected yet, until a round adds no link: work stays proportional to the nodes even in
a group of thousands of copies.

What these rounds leave apart is then joined exactly. Two sets as similar as a link asks
share an item among the first of each, whatever the order of items, so sets of different
groups that share one are compared. The order puts common items last.

Before two full sets are brought together, a small sketch of each bounds how much they can
share. The bound holds always, so it loses no link, and few pairs but links pass it.

The pairs name few of the texts and sets. A sieve of fixed size drops most of the others where
they lie, so that the joins with pairs do not shuffle whole tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from casewise.llm.components import components
from casewise.llm.storage import row_mark, stored
from casewise.llm.words import mix, ngram_hashes, texts, word_hashes

HASHES = 128
TREES = 24
REGION = 3
DEPTH = 8
AGREEING = 4
NEIGHBOURS = 1
LATER_NEIGHBOURS = 12
MARGIN = 0.13
COUNTED_SHARE = 16
COMMON_ITEMS = 500_000
PAIRS_AT_ONCE = 1 << 18
#: A sieve has 64 bits a row, so at most 2^18 rows are broadcast, however many keys it is made of.
SIEVE_BITS = 1 << 24

_SLOPES = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(8).integers(1, 2**63, HASHES, dtype=np.uint64)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, A-Z lower-cased.

    A text of fewer words than ``size`` has its whole word sequence as its one shingle.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(ngram_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(items: np.ndarray) -> np.ndarray:
    """16 bits of the smallest item under each of ``HASHES`` random orders."""
    least = np.full(HASHES, 2**32 - 1, np.uint64)
    for start in range(0, len(items), 4096):
        block = items[start:start + 4096]
        least = np.minimum(least, ((block * _SLOPES[:, None] + _OFFSETS[:, None]) >> np.uint64(32)).min(1))
    return mix(least + _SLOPES).astype(">u2")


def sketch(items: np.ndarray) -> bytes:
    """A bit for each value of the items' low bits: whether an odd number of items has it. There are two to four bits an item."""
    bits = max(512, 1 << (2 * len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def most_shared(left: bytes, right: bytes, total: int) -> int:
    """An upper bound of the items that two sets of ``total`` items together share.

    Items of both sets cancel out in the difference of the sketches, and every bit left needs an item of only one set.
    """
    x, y = (int.from_bytes(side, "little") for side in (left, right))
    sizes = [8 * len(left), 8 * len(right)]
    while sizes[0] > sizes[1]:
        sizes[0] //= 2
        x = (x >> sizes[0]) ^ (x & ((1 << sizes[0]) - 1))
    while sizes[1] > sizes[0]:
        sizes[1] //= 2
        y = (y >> sizes[1]) ^ (y & ((1 << sizes[1]) - 1))
    return (total - (x ^ y).bit_count()) // 2


def _common_items(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles, sorted, and how often each occurs in one of ``COUNTED_SHARE`` documents.

    They only set the order of items, so a share of the documents is enough.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size) for text in texts(batch)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["item"])

    counted = (docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(COUNTED_SHARE)) == 0)
               .mapInArrow(spread, "item long").groupBy("item").count().where("count > 2")
               .orderBy(F.desc("count"), "item").limit(COMMON_ITEMS).toPandas())
    items, counts = counted["item"].to_numpy(np.int64).view(np.uint64), counted["count"].to_numpy(np.int64)
    order = np.argsort(items)
    return items[order], counts[order]


def first_items(items: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The items of a set, rare ones first, of which any set similar enough shares at least one."""
    known, counts = common
    ranks = np.zeros(len(items), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, items), len(known) - 1)
        ranks = np.where(known[at] == items, counts[at], 0)
    return items[np.argsort(ranks, kind="stable")[:len(items) - -(-percent * len(items) // 100) + 1]]


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    common = _common_items(docs, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, firsts, sketches = [], [], [], [], []
            for text in texts(batch):
                items = shingles(text, size)
                sizes.append(len(items))
                keys.append(xxh3_128_digest(items.tobytes()) if len(items) else None)
                signatures.append(signature(items).tobytes() if len(items) else None)
                firsts.append(first_items(items, common, percent).tobytes() if len(items) else None)
                sketches.append(sketch(items) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(firsts, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "mark", "n_shingles", "set_key", "signature", "firsts", "sketch"])

    return docs.select("doc_id", row_mark(), "text").mapInArrow(
        sign, "doc_id long, mark long, n_shingles long, set_key binary, signature binary, firsts binary, sketch binary")


def _sieved(rows: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``wanted`` (one column); all that are among them stay.

    With ``how`` "left_anti" it returns the rows left out: none of their keys is wanted.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(SIEVE_BITS))
    sieve = (wanted.select(slot(wanted.columns[0]).alias("slot")).groupBy(F.shiftright("slot", 6).alias("sieve_row"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("sieve_bits")))
    marked = F.getbit("sieve_bits", (slot(key) % 64).cast("int")) == 1
    return rows.join(F.broadcast(sieve), (F.shiftright(slot(key), 6) == F.col("sieve_row")) & marked, how)


def _ends(pairs: DataFrame) -> DataFrame:
    """The ids that ``pairs`` (a, b) name."""
    return pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()


def _distinct_sets(signed: DataFrame) -> DataFrame:
    """One row for each distinct set, whose ``id`` is the smallest doc_id that has it. Only repeated sets are shuffled whole."""
    named = signed.where("set_key is not null and doc_id is not null")
    repeated = named.groupBy("set_key").count().where("count > 1").select("set_key")
    columns = ["n_shingles", "signature", "firsts", "sketch"]
    return (_sieved(named, "set_key", repeated, "left_anti").select("set_key", F.col("doc_id").alias("id"), *columns)
            .unionByName(_sieved(named, "set_key", repeated).groupBy("set_key")
                         .agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in columns])))


def _neighbours(nodes: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of nodes of different components that stand close together in some tree."""
    width = 1 + 2 * DEPTH
    reach = LATER_NEIGHBOURS if turn else NEIGHBOURS

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, HASHES)
            ids, groups = batch.column("id"), batch.column("component")
            for tree in range(TREES):
                at = tree * HASHES // TREES
                region = (at + np.arange(REGION)) % HASHES
                rest = (at + REGION + turn * (DEPTH - REGION) + np.arange(DEPTH - REGION)) % HASHES
                keys = np.empty((len(rows), width), np.uint8)
                keys[:, 0] = tree
                keys[:, 1:] = np.ascontiguousarray(rows[:, np.r_[region, rest]]).view(np.uint8)
                packed = pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(keys.tobytes())])
                yield pa.RecordBatch.from_arrays([packed.cast(pa.binary()), ids, groups], ["key", "id", "component"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, groups = np.empty((0, width), np.uint8), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, width)
            old = len(ids)
            keys = np.concatenate([keys, fresh])
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            groups = np.concatenate([groups, batch.column("component").to_numpy()])
            for step in range(1, min(reach, len(ids) - 1) + 1):
                late = np.arange(max(step, old), len(ids))
                late = late[groups[late] != groups[late - step]]
                same = keys[late] == keys[late - step]
                rest = (same[:, 1 + 2 * REGION::2] & same[:, 2 + 2 * REGION::2]).sum(1)
                near = late[same[:, :1 + 2 * REGION].all(1) & (rest >= AGREEING)]
                a, b = ids[near], ids[near - step]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            keys, ids, groups = keys[-reach:], ids[-reach:], groups[-reach:]

    trees = nodes.select("id", "signature", "component").mapInArrow(plant, "key binary, id long, component long")
    return (trees.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
            .mapInArrow(pair, "a long, b long").distinct())


def _apart(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different components that can be similar enough for a link: none is left out."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = [np.frombuffer(f, np.int64) for f in batch.column("firsts").to_pylist()]
            if not firsts:
                continue
            lengths = np.array([len(f) for f in firsts])
            ids, groups, sizes = (np.repeat(batch.column(c).to_numpy(), lengths) for c in ("id", "component", "n_shingles"))
            place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.concatenate(firsts), groups, ids, sizes.astype(np.int32), (sizes - place).astype(np.int32))],
                ["item", "component", "id", "size", "left"])

    def partners(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        items, groups, ids, sizes, left = rows
        fresh = items[1:] != items[:-1]
        ends = []
        for new in (fresh | (groups[1:] != groups[:-1]), fresh):
            ends.append(np.append(np.flatnonzero(new) + 1, len(ids))[np.append(0, np.cumsum(new))])
        many = ends[1] - ends[0]
        total = np.cumsum(many)
        start = 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(total, total[start] - many[start] + PAIRS_AT_ONCE, "right")))
            part = many[start:end]
            a = np.repeat(np.arange(start, end), part)
            b = np.arange(len(a)) - np.repeat(np.cumsum(part) - part, part) + ends[0][a]
            # The first item that two sets share leaves at most so many others to share.
            most = np.minimum(left[a], left[b])
            fit = 100 * most >= percent * (sizes[a] + sizes[b] - most)
            a, b = ids[a[fit]], ids[b[fit]]
            if len(a):
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            start = end

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((5, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([kept, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1]))
            if whole:
                yield from partners(rows[:, :whole])
            kept = rows[:, whole:]
        if kept.size:
            yield from partners(kept)

    items = nodes.select("id", "component", "n_shingles", "firsts").mapInArrow(
        spread, "item long, component long, id long, size int, left int")
    return (items.repartition("item").sortWithinPartitions("item", "component")
            .mapInArrow(pair, "a long, b long").distinct())


def _similar(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs whose signatures agree in a share of at least ``least`` positions."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").reshape(-1, HASHES)
                           for c in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(1) >= least))

    nodes = nodes.hint("merge")
    return (pairs.join(nodes.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
            .join(nodes.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(agree, "a long, b long"))


def _bounded(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar enough, as far as the sketches of their sets tell."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch.column("total").to_pylist()
            shared = [most_shared(*row) for row in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), totals)]
            yield batch.select(["a", "b"]).filter(pa.array(
                [100 * most >= percent * (total - most) for most, total in zip(shared, totals)], pa.bool_()))

    nodes = nodes.hint("merge")
    return (pairs.join(nodes.select(F.col("id").alias("a"), F.col("sketch").alias("left"), F.col("n_shingles").alias("x")), "a")
            .join(nodes.select(F.col("id").alias("b"), F.col("sketch").alias("right"), F.col("n_shingles").alias("y")), "b")
            .select("a", "b", "left", "right", (F.col("x") + F.col("y")).alias("total")).mapInArrow(bound, "a long, b long"))


def _item_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the named documents, as sorted packed 64-bit hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(t, size).tobytes() for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["id", "items"])

    return (_sieved(docs.select("doc_id", "text"), "doc_id", ids)
            .join(ids.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left_semi")
            .mapInArrow(pack, "id long, items binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sets = _sieved(sets, "id", _ends(pairs)).hint("merge")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, mark, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets have 100 * intersection >=
    ``percent`` * union; ``component_id`` is the smallest doc_id reachable over links,
    and ``kept`` marks the document that bears it. A text that is NULL or has no word
    has an empty set and is linked with nothing. A row without a doc_id cannot be named
    by a link: its component is NULL and it is kept. Rows that repeat a doc_id are
    judged each by its own text; ``mark`` (see ``row_mark``) tells them apart. Other columns are ignored.
    """
    signed = stored(_signed(docs, shingle_words, percent), "signatures")
    nodes = stored(_distinct_sets(signed), "nodes")
    searched = all_nodes = nodes.count()
    least = percent / 100 - MARGIN
    crowded, active = nodes, nodes.withColumn("component", F.col("id"))
    seen = found = sets = labels = None
    for turn in count():
        fresh = _neighbours(active, turn)
        fresh = stored(fresh if seen is None else fresh.join(seen, ["a", "b"], "left_anti"), "neighbours",
                       searched * TREES * (LATER_NEIGHBOURS if turn else NEIGHBOURS))
        most = fresh.count()
        seen = fresh if seen is None else seen.unionByName(fresh)
        near = _sieved(crowded, "id", _ends(fresh))
        pairs = stored(_bounded(_similar(fresh, near, least), near, percent), "pairs", most)
        if sets is None:
            sets = stored(_item_sets(docs, _ends(pairs), shingle_words), "shingles")
            ids = sets.select("id").distinct()
            crowded = stored(_sieved(nodes, "id", ids).join(ids, "id", "left_semi").select(
                "id", "signature", "sketch", "n_shingles"), "crowded")
            searched = crowded.count()
        links = stored(_confirmed(pairs, sets, percent), "links", most)
        if links.isEmpty():
            break
        found = links if found is None else found.unionByName(links)
        labels = stored(components(found), "labels", all_nodes)
        active = crowded.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = nodes.withColumn("component", F.col("id")) if labels is None else nodes.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    pairs = stored(_apart(apart, percent), "apart")
    most = pairs.count()
    pairs = stored(_bounded(pairs, _sieved(nodes, "id", _ends(pairs)), percent), "bounded", most)
    if not pairs.isEmpty():
        more = stored(_item_sets(docs, _ends(pairs).join(sets.select("id"), "id", "left_anti"), shingle_words), "shingles")
        links = stored(_confirmed(pairs, sets.unionByName(more), percent), "links", most)
        if not links.isEmpty():
            labels = stored(components(links if found is None else found.unionByName(links)), "labels", all_nodes)
    groups = nodes.select("set_key", "id")
    if labels is not None:
        groups = groups.join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id"))
    return (signed.select("doc_id", "mark", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), "mark")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
