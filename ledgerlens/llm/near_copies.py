"""Near copies: documents linked by the Jaccard similarity of their word shingles, in connected groups.

A document is the set of its distinct SHINGLE_WORDS-word runs. Two sets link
if their intersection has at least 75 % of the size of their union; the result
is exact. Equal sets are one class, so copies cost nothing further on.

1. A document can only link if 75 % of its shingles stand in other classes.
   Two rounds of counting sort out the rest: first over the shingles with
   small hashes, then over all shingles of the documents still left.
2. Linked sets must share one of their rarest 25 % of shingles. These are the
   keys by which classes meet.
3. A T-occurrence search decides. A set is the query against inverted lists of
   the sets it meets. By DivideSkip, short lists are merged with a heap and
   long ones are only probed for what the merge finds.
4. First, each class is searched against the one it most likely links with, and
   links join to groups. Then classes that still share a key with another group
   search an index, cut into blocks, of all sets that they could link with. A
   block returns only links that join groups. So a large group of near copies is
   never expanded into pairs, and keys that only one group has are dropped
   before the search.

Sets are stored once, by document. A class is called by the row of one of its
documents, so that no set has to be moved to tell copies apart.

Defined cases: a null text or one without words links with nothing; texts with
fewer words than a shingle are one shingle; repeated rows are one class; a null
doc_id is never a group's id unless there is no other; an empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import add_columns, emit, hash_filter, in_filter, may_meet, stored, table, without
from ledgerlens.llm.words import Runs, Words, chunks, mix

SHINGLE_WORDS = 5
PERCENT = 75
EXTRA_PERCENT = 10
FREQUENT = (8, 64, 512)
BLOCK_SETS = 1000
BUCKET_TEXT_BYTES = 4 << 20
COUNT_AT_ONCE = 1 << 18
# Of so many keys of each class, likely partners share at least so many.
FIRST_KEYS = 16
LIKELY_KEYS = 3
# What a look-up in a long list costs next to a step of the merge, per halving of the list.
PROBE_COST = 0.01


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first shingle of each text and the end, shingle hashes in ascending order per text, class hash of each text)."""
    hashes, counts = words.hashes(lower=True), words.counts
    owner = words.text_of_word()
    start = np.flatnonzero(owner[SHINGLE_WORDS - 1 :] == owner[: max(0, len(owner) - SHINGLE_WORDS + 1)])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    start, end = np.r_[start, words.first[short]], np.r_[start + SHINGLE_WORDS, words.first[short + 1]]
    shingles, owner = Runs(hashes).hash(start, end), owner[start]
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(counts) + 1))
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
    return first, shingles, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _need(sizes: np.ndarray) -> np.ndarray:
    """The least intersection with any set that links."""
    return -(-PERCENT * sizes // 100)


def _place(first: np.ndarray) -> np.ndarray:
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def _may_link(first: np.ndarray, shingles: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Whether enough of a set's small shingles stand in other classes too.

    Sets that link share n small shingles if each counts its smallest
    size - need + n. A partner may be smaller, which lowers n.
    """
    sizes = np.diff(first)
    small = _place(first) < np.repeat(_small(sizes), sizes)
    found = np.diff(np.r_[0, np.cumsum(small & in_filter(shared, shingles))][first])
    return (found >= 1 + EXTRA_PERCENT * PERCENT * sizes // 10_000) & (sizes > 0)


def _small(sizes: np.ndarray) -> np.ndarray:
    return sizes - _need(sizes) + 1 + EXTRA_PERCENT * sizes // 100


def _bucket_bits(docs: DataFrame) -> int:
    """How many bits of a hash name its bucket, so that a bucket's hashes fit in a task at any input size."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8 * spread, size // BUCKET_TEXT_BYTES).bit_length()


def _combined(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ascending distinct hashes with their least and greatest class and their count."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    if not len(first):
        return hashes, low, high, n
    return hashes[first], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first), np.add.reduceat(n[order], first)


def _count(docs: DataFrame, chosen, bits: int) -> DataFrame:
    """hash and n for those shingles picked by chosen(first, shingles) that several classes have.

    A hash's lowest bits name its bucket. Tasks send, per bucket, one block of
    32-bit numbers: further bits of the hashes, their least class, how the
    greatest differs from it, and their count. The last two are mostly 0 and 1,
    so a block packs to about 8 bytes a shingle. Bits above these are lost, which
    at worst makes a shingle look shared.
    """
    inside, shift = np.uint64((1 << bits) - 1), np.uint64(bits)

    def blocks(hashes: np.ndarray, classes: np.ndarray) -> list:
        turned = (hashes << (np.uint64(64) - shift)) | (hashes >> shift)
        turned, low, high, n = _combined(turned, classes, classes, np.ones(len(hashes), np.uint32))
        names, first = np.unique(turned >> (np.uint64(64) - shift), return_index=True)
        packed = np.stack([turned.astype(np.uint32), low, low ^ high, n.astype(np.uint32)])
        return [names.astype(np.int32), [packed[:, a:b].tobytes() for a, b in zip(first, [*first[1:], len(turned)])]]

    def compute(batch: pa.RecordBatch) -> Iterator[list]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for _, stop, words in chunks(batch["text"]):
            first, shingles, classes = shingle_sets(words)
            picked = chosen(first, shingles)
            held.append((shingles[picked], np.repeat((classes >> np.uint64(32)).astype(np.uint32), np.diff(first))[picked]))
            if stop == batch.num_rows or sum(len(x) for x, _ in held) > COUNT_AT_ONCE:
                yield blocks(*map(np.concatenate, zip(*held)))
                held = []

    def merge(group: pa.Table) -> pa.Table:
        part, low, differs, n = np.hstack([np.frombuffer(x, np.uint32).reshape(4, -1) for x in group["block"].to_pylist()])
        part, low, high, n = _combined(part, low, low ^ differs, n.astype(np.int64))
        shared = low != high
        hashes = (part[shared].astype(np.uint64) << shift) | (np.uint64(group["bucket"][0].as_py()) & inside)
        return pa.table({"hash": hashes.view(np.int64), "n": n[shared]})

    return emit(docs.select("text"), "bucket int, block binary", compute).groupBy("bucket").applyInArrow(merge, "hash long, n long")


def find_classes(docs: DataFrame) -> DataFrame:
    """docs without text, with n_shingles, class, _set, and for classes that may link keys and shingles (sorted, as bytes).

    _set is another number for each row.
    """
    bits = _bucket_bits(docs)
    (small,) = hash_filter(_count(docs, lambda first, _: _place(first) < np.repeat(_small(np.diff(first)), np.diff(first)), bits), F.lit(True))
    left = _count(docs, lambda first, shingles: np.repeat(_may_link(first, shingles, small.value), np.diff(first)), bits)
    shared, *frequent = hash_filter(left, F.lit(True), *(F.col("n") > n for n in FREQUENT))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, names, keys, sets = [], [], [], []
        for _, _, words in chunks(batch["text"]):
            first, shingles, classes = shingle_sets(words)
            size = np.diff(first)
            known = in_filter(shared.value, shingles)
            may = _may_link(first, shingles, small.value) & (np.diff(np.r_[0, np.cumsum(known)][first]) >= _need(size))
            for i in range(len(size)):
                if not may[i]:
                    keys.append(None)
                    sets.append(None)
                    continue
                own, other = shingles[first[i] : first[i + 1]], known[first[i] : first[i + 1]]
                rank = other + sum(in_filter(f.value, own) & other for f in frequent)
                rarest = np.argsort(rank, kind="stable")[: size[i] - _need(size[i]) + 1]
                keys.append(own[rarest[other[rarest]]].view(np.int64))
                sets.append(own.tobytes())
            sizes.append(size)
            names.append(classes.view(np.int64))
        numbers = [pa.array(np.concatenate(x or [[]]), pa.int64()) for x in (sizes, names)]
        return [*numbers, pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())]

    found = add_columns(docs, "n_shingles long, class long, keys array<long>, shingles binary", compute)
    classes = stored(found.drop("text").withColumn("_set", F.monotonically_increasing_id()), "shingle-classes")
    for bits in (small, shared, *frequent):
        bits.destroy()
    return classes


def divide_skip(lists: list[np.ndarray], least: int) -> dict[int, int]:
    """Which numbers stand in at least ``least`` of the ascending lists, and in how many.

    The longest lists are left out of the heap. A number then has to stand in
    fewer of the short ones, and what the merge finds is looked up in the long ones.
    """
    if len(lists) < least:
        return {}
    lists = sorted(lists, key=len)
    long = min(least - 1, int(least / (PROBE_COST * np.log2(len(lists[-1]) + 1) + 1)))
    short, wanted = [x.tolist() for x in lists[: len(lists) - long]], least - long
    heap = [(x[0], i, 0) for i, x in enumerate(short) if x]
    heapq.heapify(heap)
    merged, counts = [], []
    while len(heap) >= wanted:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heapq.heappop(heap))
        if len(popped) >= wanted:
            merged.append(top)
            counts.append(len(popped))
            goal = top + 1
        else:
            # Nothing before the wanted-th smallest front can reach the count: skip to it.
            while heap and len(popped) < wanted - 1:
                popped.append(heapq.heappop(heap))
            if not heap:
                break
            goal = heap[0][0]
        for _, i, at in popped:
            at = bisect_left(short[i], goal, at)
            if at < len(short[i]):
                heapq.heappush(heap, (short[i][at], i, at))
    found, total = np.array(merged, dtype=np.int64), np.array(counts, dtype=np.int64)
    for x in lists[len(lists) - long :]:
        total += x[np.minimum(np.searchsorted(x, found), len(x) - 1)] == found
    return dict(zip(found[total >= least].tolist(), total[total >= least].tolist()))


def inverted_lists(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the sets in ascending order, and beside each the place of its set, ascending too."""
    shingles = np.concatenate(sets or [np.zeros(0, np.uint64)])
    order = np.argsort(shingles, kind="stable")
    return shingles[order], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]


def search(query: np.ndarray, sets: list[np.ndarray], lists: tuple[np.ndarray, np.ndarray], wanted: np.ndarray | None = None) -> list[int]:
    """The sets that link with query, by their place; only those wanted, if given."""
    shingles, places = lists
    ends = zip(np.searchsorted(shingles, query), np.searchsorted(shingles, query, side="right"))
    met = [places[a:b] for a, b in ends if a < b]
    if wanted is not None:
        met = [x for x in (x[wanted[x]] for x in met) if len(x)]
    found = divide_skip(met, int(_need(np.int64(len(query)))))
    return [i for i, both in found.items() if 100 * both >= PERCENT * (len(query) + len(sets[i]) - both)]


def asked_for(sets: DataFrame, members: DataFrame) -> DataFrame:
    """sets without nearly all of those whose class is not in members, found without a shuffle of the sets."""
    return sets.where(may_meet(members, ["class"]))


def with_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """members with the shingles of their class."""
    members = stored(members, "set-members")
    return members.join(asked_for(sets, members), "class")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those (query, other) pairs of classes that link. A query's sets are searched in blocks of bounded size."""
    pairs = stored(pairs, "pairs-to-search")
    blocks = pairs.groupBy("query").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("long").alias("blocks"))
    pairs = pairs.join(blocks, "query").withColumn("block", F.pmod(F.xxhash64("other"), F.col("blocks")))
    queries = pairs.select("query", "block", F.col("query").alias("class")).distinct()
    members = with_sets(queries.unionByName(pairs.select("query", "block", F.col("other").alias("class"))), sets)

    def compute(group: pa.Table) -> pa.Table:
        query, names = group["query"][0].as_py(), group["class"].to_pylist()
        sets = dict(zip(names, (np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist())))
        own = sets.pop(query)
        names, others = list(sets), list(sets.values())
        found = [names[i] for i in search(own, others, inverted_lists(others))]
        return pa.table({"query": pa.array([query] * len(found), pa.int64()), "other": pa.array(found, pa.int64())})

    return members.groupBy("query", "block").applyInArrow(compute, "query long, other long")


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """class and group after the links (query, other) have joined groups; a group is called by its smallest class.

    Each round, a group takes the smallest name among its neighbours, then the
    name that this one has taken itself, so chains halve in length.
    """
    named = groups.select(F.col("class").alias("query"), F.col("group").alias("a"))
    edges = links.join(named, "query").join(named.select(F.col("query").alias("other"), F.col("a").alias("b")), "other")
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "group-links")
    edges = edges.union(edges.select("b", "a")).distinct()
    names = stored(edges.select(F.col("a").alias("group"), F.col("a").alias("name")).distinct(), "group-names")
    while True:
        near = edges.join(names.select(F.col("group").alias("b"), "name"), "b").groupBy("a").agg(F.min("name").alias("near"))
        near = names.join(near, names["group"] == near["a"]).select("group", "name", F.least("name", "near").alias("next"))
        jump = near.select(F.col("group").alias("next"), F.col("next").alias("after"))
        new = near.join(jump, "next").select("group", F.least("next", "after").alias("name"), (F.least("next", "after") != F.col("name")).alias("moved"))
        new = stored(new, "group-names")
        moved = new.where("moved").limit(1).count()
        names = new.drop("moved")
        if not moved:
            break
    joined = groups.join(names, "group", "left").select("class", F.coalesce("name", "group").alias("group"))
    return stored(joined, "class-groups")


def _one_each(keys: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """For each class the class of another group with which it shares the most keys, out of one class per key.

    The smallest keys of each class are enough to tell: similar sets have most of them in common.
    """
    few = keys.select("class", F.slice(F.sort_array("keys"), 1, FIRST_KEYS).alias("keys"))
    rows = few.join(groups, "class").select("class", "group", F.explode("keys").alias("key"))
    order = F.xxhash64("class", F.lit(turn))
    first = rows.groupBy("key").agg(
        F.min_by(F.struct("class", "group"), order).alias("first"), F.min("group").alias("a"), F.max("group").alias("b")
    )
    rows = rows.join(first.where("a != b").select("key", "first.class", "first.group").toDF("key", "query", "of"), "key")
    met = rows.where("group != of").groupBy("class", "query").count().where(F.col("count") >= LIKELY_KEYS)
    return met.groupBy("class").agg(F.max_by("query", F.struct("count", "query")).alias("query")).select("query", F.col("class").alias("other"))


def keys_between(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """class, group and key, for the keys that several groups have."""
    rows = keys.join(groups, "class").select("class", "group", F.explode("keys").alias("key"))
    several = rows.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    return stored(rows.join(several.select("key"), "key"), "class-keys")


def spanning_links(names: np.ndarray, groups: np.ndarray, asks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (query, other) from sets that ask to sets that do not: enough to join all groups that links join, and no more."""
    joined, group = np.unique(groups, return_inverse=True)
    index = np.flatnonzero(~asks)
    others = [sets[i] for i in index]
    lists, found = inverted_lists(others), []
    for i in np.flatnonzero(asks):
        apart = joined[group[index]] != joined[group[i]]
        for j in search(sets[i], others, lists, apart) if apart.any() else []:
            own, other = joined[group[i]], joined[group[index[j]]]
            if own != other:
                joined[joined == other] = own
                found.append((names[i], names[index[j]]))
    return found


def _find_homes(keys: DataFrame) -> DataFrame:
    """class and home: the most common of its keys."""
    common = keys.groupBy("key").agg(F.count(F.lit(1)).alias("classes"))
    homes = keys.join(common, "key").groupBy("class").agg(F.max_by("key", F.struct("classes", "key")).alias("home"))
    return stored(homes, "class-homes")


def _search_homes(keys: DataFrame, homes: DataFrame, groups: DataFrame, sets: DataFrame, whole: bool) -> DataFrame:
    """Links (query, other) that join groups which share a key; all such groups with whole.

    A class is indexed once, at its home. A query visits the homes of the
    classes that it shares a key with. On each key the largest group need not
    ask, as all others do. Homes are cut into blocks of sets, and their visitors
    too, so a common key is spread over many tasks. Without whole, a visitor
    asks one block of each home only, so no set is sent to more blocks than
    there are visitors for.
    """
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    rows = keys.join(sizes, "group")
    largest = rows.groupBy("key").agg(F.max(F.struct("size", "group")).alias("largest"))
    asking = rows.join(largest, "key").where(F.col("group") != F.col("largest.group")).select("key", "class", "group")
    at = keys.join(homes, "class")
    visits = stored(asking.join(at.select("key", "home").distinct(), "key").select("home", "class", "group").distinct(), "home-visits")
    homes = at.select("home", "class", "group").distinct()

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """rows once for each part of the other side that they meet: every one, or every step-th."""
        rows = rows.join(cut, "home").withColumn(own, F.pmod(F.xxhash64("class"), F.col(f"{own}s")).cast("int"))
        start = F.col(own) % F.col("step")
        met = F.explode(F.sequence(start, F.greatest(start, F.col(f"{other}s") - 1), F.col("step"))).alias(other)
        return rows.select("home", "class", "group", own, f"{other}s", met).where(F.col(other) < F.col(f"{other}s")).drop(f"{other}s")

    cut = blocks(homes, "blocks").join(blocks(visits, "visitors"), "home")
    cut = stored(cut.withColumn("step", F.lit(1) if whole else F.col("blocks")), "home-blocks")
    indexed = dealt(homes, "block", "visitor").withColumn("asks", F.lit(False))
    visitors = dealt(visits, "visitor", "block").withColumn("asks", F.lit(True))
    members = with_sets(indexed.unionByName(visitors), sets)

    def compute(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist()]
        found = spanning_links(group["class"].to_numpy(), group["group"].to_numpy(), group["asks"].to_numpy(), own)
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"query": pairs[:, 0], "other": pairs[:, 1]})

    return members.groupBy("home", "block", "visitor").applyInArrow(compute, "query long, other long")


def join_by_keys(keys: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """class and group after all links between groups that share a key have joined them.

    In a home of several blocks, one block joins nearly all that links can join.
    Only what is still apart then asks the whole home.
    """
    between = keys_between(keys, groups)
    homes = _find_homes(between)
    groups = join_groups(groups, _search_homes(between, homes, groups, sets, whole=False))
    large = homes.groupBy("home").count().where(F.col("count") > BLOCK_SETS)
    if large.isEmpty():
        return groups
    unsettled = between.join(homes.join(large, "home"), "class").select("key").distinct()
    between = stored(keys_between(keys, groups).join(unsettled, "key"), "class-keys")
    return join_groups(groups, _search_homes(between, homes, groups, sets, whole=True))


def _grouped(docs: DataFrame) -> DataFrame:
    """docs without text, with n_shingles and group (null for documents without words)."""
    rows = find_classes(without(docs, ["n_shingles", "component_id", "class", "_set", "group", "keys", "shingles"]))
    able = rows.where("keys is not null")
    named = stored(able.groupBy("class").agg(F.min("_set").alias("_set")), "class-names")
    # Only one row of each class is in groups, so joins with them leave its copies out.
    keys, sets = able.select(F.col("_set").alias("class"), "keys"), able.select(F.col("_set").alias("class"), "shingles")
    groups = named.select(F.col("_set").alias("class"), F.col("_set").alias("group"))
    for turn in range(2):
        groups = join_groups(groups, linked(_one_each(keys, groups, turn), sets))
    groups = join_by_keys(keys, groups, sets)
    groups = named.join(groups.toDF("_set", "group"), "_set").select("class", "group")
    rows = rows.drop("keys", "shingles", "_set").join(groups, "class", "left")
    return rows.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("group", "class"))).drop("class")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text and others) without text, with n_shingles and component_id.

    component_id is the smallest doc_id that links lead to.
    """
    rows = _grouped(docs)
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.join(smallest, "group", "left").withColumn("component_id", component).drop("group", "smallest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """docs with one document of each group, that with the smallest doc_id; repeated rows of it stay together."""
    row = F.xxhash64("doc_id", "text")
    rows = _grouped(docs.select("doc_id", "text", row.alias("_row"))).where("group is not null")
    first = rows.groupBy("group").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    others = stored(rows.join(first, "group").where("_row != first").select("_row").distinct(), "near-copies")
    docs = docs.select(F.struct("*").alias("document"), row.alias("_row"))
    dropped = may_meet(others, ["_row"])
    return docs.where(~dropped).union(docs.where(dropped).join(others, "_row", "left_anti").select("document", "_row")).select("document.*")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_copies(docs).select("doc_id", "n_shingles", "component_id")
