"""Exact Jaccard self-join of documents on word shingles, by token-combination prefixes.

Shingles are hashed to tokens, and documents with equal sets become one. One
shuffle of packed tokens counts in how many sets each occurs, and only those of
two or more sets go back to theirs; a set with too few of them has no partner
and is done. Tokens are ordered from rare to frequent. The first tokens of two
similar sets have several in common, if these prefixes are long enough.

Large groups of near copies are joined first: every document is compared with
the one document that most of its prefix tokens name, the most typical one that
has them. In a group of copies that is the text they were made from, whatever
its id. What is left are tokens whose documents still lie in several groups. The rare of these are indexed one
by one. The frequent ones fall into classes, whose number grows with the size
of the set, and are indexed in pairs of one class: prefixes are so long that
two similar sets share such a pair. Documents that meet in this index across
groups are compared, unless bitmaps of their tokens show that they differ in too
many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.llm.columns import beside_others
from deskhouse.llm.components import connected_components
from deskhouse.session import new_workspace

SHINGLE_WORDS = 5
#: Similar documents share so many hundredths of their united shingles.
PERCENT = 75
#: Tokens that are counted together in one group, about.
GROUP_TOKENS = 2_000_000
#: Groups of documents beyond which a token counts as frequent.
FREQUENT = 16
#: A set whose size has this many binary digits has one class of frequent tokens; each further digit doubles them.
CLASS_BITS = 4
#: Rounds in which every document is compared with one other before all that are left meet.
HUB_ROUNDS = 1
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a text given as bytes, A to Z in lower case.

    A word's bytes are weighted by hashes of their place in the word.
    """
    inside = np.concatenate([[False], ~_SPACE[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.repeat(starts, lengths)
    at = np.flatnonzero(inside[1:-1])
    weights = _mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64))
    parts = (_LOWER[text[at]].astype(np.uint64) + np.uint64(1)) * weights[at - first]
    return _mix(np.add.reduceat(parts, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_hashes(text: str | bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of all its words if they are fewer than a shingle."""
    data = np.frombuffer(text.encode() if isinstance(text, str) else text or b"", np.uint8)
    words = _word_hashes(data)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total) + words[i:len(words) - width + 1 + i]
    return np.unique(_mix(total))


def _set_key(tokens: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set, the same for equal sets."""
    total = _mix(tokens ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64, keepdims=True)
    return int(_mix(total + np.uint64(len(tokens))).astype(np.int64)[0])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingle_hashes(text.as_buffer().to_pybytes() if text.is_valid else None)


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, a hash of all shingles, of every row of ``doc_id`` and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(tokens), _set_key(tokens)) for tokens in _sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
                ["doc_id", "n_shingles", "set_key"])
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_shingles long, set_key long")


def packed_tokens(docs: DataFrame, groups: int) -> DataFrame:
    """Tokens of all different sets, dealt to groups by hash and packed per task batch.

    A row holds for one group the ``keys`` of some sets, how many tokens each
    has there in ``lengths``, and the low 32 bits of these tokens, set by set,
    in ``tokens``. Equal sets of a batch are packed once.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_set_key(tokens): tokens for tokens in _sets(batch.column(1)) if len(tokens)}
            if not sets:
                continue
            keys, tokens = np.array(list(sets), np.int64), np.concatenate(list(sets.values()))
            owners = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(t) for t in sets.values()])
            part = ((tokens >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(groups + 1))
            for g in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[g]:bounds[g + 1]]
                used, lengths = np.unique(owners[own], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(g)], pa.int64())] + [pa.array([x.tobytes()], pa.binary()) for x in (
                        keys[used], lengths.astype(np.min_scalar_type(lengths.max())), tokens[own].astype(np.uint32))],
                    ["part", "keys", "lengths", "tokens"])
    return docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()) \
        .mapInArrow(deal, "part long, keys binary, lengths binary, tokens binary")


def _repeated(key: tuple, table: pa.Table) -> pa.Table:
    """For each set of a group of tokens, those that other sets have too, with their counts.

    They are packed into ``found`` as 32-bit integers: the group, then each
    token's low bits and its count.
    """
    keys, tokens, lengths = [], [], []
    for k, n, t in zip(*(table.column(c).to_pylist() for c in ("keys", "lengths", "tokens"))):
        keys.append(np.frombuffer(k, np.int64))
        lengths.append(np.frombuffer(n, f"u{len(n) // len(keys[-1])}").astype(np.int64))
        tokens.append(np.frombuffer(t, np.uint32))
    keys, places = np.unique(np.concatenate(keys), return_inverse=True)
    # Equal sets of different batches are one from here on.
    owned = np.unique(np.concatenate(tokens).astype(np.uint64) << np.uint64(32)
                      | np.repeat(places.astype(np.uint64), np.concatenate(lengths)))
    tokens, owners = owned >> np.uint64(32), (owned & np.uint64(0xFFFFFFFF)).astype(np.int64)
    _, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    keep = np.flatnonzero(counts[places] > 1)
    keep = keep[np.argsort(owners[keep], kind="stable")]
    used, starts = np.unique(owners[keep], return_index=True)
    pairs = np.column_stack([tokens[keep].astype(np.uint32), counts[places[keep]].astype(np.uint32)]).ravel()
    packed = np.insert(pairs, 2 * starts, np.uint32(key[0].as_py()))
    ends = 4 * (2 * np.append(starts, len(keep)) + np.arange(len(used) + 1))
    found = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
    return pa.table({"set_key": keys[used], "found": found})


def _rare_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the tokens of every set and sort them by their counts."""
    for batch in batches:
        typical, sets = [], []
        for size, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            parts = [np.frombuffer(p, np.uint32).astype(np.int64) for p in parts]
            tokens = np.concatenate([(p[0] << 32) | p[1::2] for p in parts])
            counts = np.concatenate([p[2::2] for p in parts])
            order = np.lexsort((tokens, counts))
            typical.append(float(np.log2(counts[order]).sum()) / size)
            sets.append(tokens[order])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(typical, pa.float64()), pa.array(sets, pa.list_(pa.int64()))],
            ["doc_id", "size", "typical", "tokens"])


def shared_tokens(docs: DataFrame, first: DataFrame, groups: int) -> DataFrame:
    """Sets that may have a partner: ``doc_id``, ``size`` and ``tokens``, those of several sets, rare first.

    ``typical`` is high if many sets have the tokens of this one. ``first`` names
    the document and the size of every ``set_key``.
    """
    # Most sets have a few such tokens in each of many groups, so what a group returns for a set is kept small.
    parts = packed_tokens(docs, groups).groupBy("part").applyInArrow(_repeated, "set_key long, found binary")
    whole = parts.groupBy("set_key").agg(F.collect_list("found").alias("parts"),
                                         F.sum((F.length("found") - 4) / 8).alias("known"))
    return whole.join(first, "set_key").filter(100 * F.col("known") >= PERCENT * F.col("size")) \
        .select("doc_id", "size", "parts") \
        .mapInArrow(_rare_first, "doc_id long, size long, typical double, tokens array<long>")


def _classes(size: Column) -> Column:
    """Classes that the frequent tokens of a set of this size fall into: a power of two that grows with the size."""
    return F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(size.cast("long"))) - CLASS_BITS, F.lit(0)))


def _least_partner(size: Column) -> Column:
    """The size of the smallest set that a set of this size can be similar to."""
    return F.ceil(size * PERCENT / 100)


def prefix_tokens(sets: DataFrame) -> DataFrame:
    """The first tokens of every set, as ``doc_id``, ``size``, ``typical``, ``token`` and ``most``.

    Two similar sets share one token more there than they have classes, so two
    of these are in the same class. Tokens that a document has alone come first
    in the order and are left out. ``most`` limits what two sets can share if
    the token is among these first ones: all of them and everything after it.
    """
    classes = _classes(F.col("size"))
    length = F.size("tokens") - _least_partner(F.col("size")) + classes + 1
    first = F.slice("tokens", 1, F.greatest(length, F.lit(0)).cast("int"))
    return sets.select("doc_id", "size", "typical", F.size("tokens").alias("known"),
                       F.posexplode(first).alias("place", "token")) \
        .select("doc_id", "size", "typical", "token",
                F.least("known", (F.col("known") - F.col("place") + classes).cast("int")).alias("most"))


def similar(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a`` and ``b`` whose sets are similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"),
                                    F.col("tokens").alias(f"tokens_{name}"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .filter(100 * common >= PERCENT * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def token_bitmaps(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``bits``, a bitmap of the tokens' hashes, and ``spare``, tokens beyond its set bits, of every set."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            known = lists.value_lengths().to_numpy(zero_copy_only=False)
            tokens = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
            marks = np.zeros((len(lists), 64 * BITMAP_WORDS), bool)
            marks[np.repeat(np.arange(len(lists)), known), (_mix(tokens) % np.uint64(64 * BITMAP_WORDS)).astype(int)] = True
            words = np.packbits(marks, axis=1).view(np.int64)
            ends = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * BITMAP_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known - marks.sum(1), pa.int32()), pa.ListArray.from_arrays(ends, pa.array(words.ravel()))],
                ["doc_id", "spare", "bits"])
    return sets.select("doc_id", "tokens").mapInArrow(mark, "doc_id long, spare int, bits array<long>")


def most_common() -> Column:
    """The most tokens that the sets of a pair can share: one for each common bit, and those that share bits."""
    common = [F.bit_count(F.get("bits_a", F.lit(i)).bitwiseAND(F.get("bits_b", F.lit(i)))) for i in range(BITMAP_WORDS)]
    return F.least("spare_a", "spare_b") + sum(common[1:], common[0])


def nearest_hubs(grouped: DataFrame) -> DataFrame:
    """For each document the one of another group that most of its tokens name, as pairs ``a`` and ``b``.

    A token names the most typical document that it occurs in.
    """
    hubs = grouped.groupBy("token").agg(F.max(F.struct("typical", "doc_id", "component")).alias("hub"),
                                        F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low < high").select("token", "hub")
    named = grouped.join(hubs, "token").filter(F.col("hub.component") != F.col("component")) \
        .groupBy("doc_id", F.col("hub.doc_id").alias("hub")).count()
    return named.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", "hub")).alias("b")) \
        .select(F.col("doc_id").alias("a"), "b")


def meeting_across(grouped: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Pairs of documents of different groups that share a rare token or two frequent ones of a class.

    Pairs that can't be similar by the place of that token or by their bitmaps are left out.

    Classes of a smaller number are unions of those of a larger one, so two
    frequent tokens that are together for the larger set are so for the smaller.
    """
    spread = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.approx_count_distinct("component").alias("groups")).filter("low < high")
    grouped.join(spread.select("token", (F.col("groups") > FREQUENT).alias("frequent")), "token") \
        .write.parquet(f"{folder}/contested")
    contested = grouped.sparkSession.read.parquet(f"{folder}/contested")
    document = ["doc_id", "size", "component"]
    # Tokens of a class in order: what can follow them falls.
    own_class = F.pmod(F.xxhash64("token"), _classes(_least_partner(F.col("size"))))
    many = contested.filter("frequent").groupBy(*document, own_class.alias("class")) \
        .agg(F.sort_array(F.collect_list(F.struct("most", "token")), asc=False).alias("t")).filter(F.size("t") > 1)
    two = F.flatten(F.transform("t", lambda x, i: F.transform(F.slice("t", i + 2, F.size("t")), lambda y: F.struct(
        F.xxhash64(F.least(x["token"], y["token"]), F.greatest(x["token"], y["token"])).alias("token"),
        y["most"].alias("most")))))
    index = contested.filter("not frequent").select(*document, "token", "most") \
        .unionByName(many.select(*document, F.inline(two)))
    index = index.join(token_bitmaps(sets.join(contested.select("doc_id").distinct(), "doc_id", "left_semi")), "doc_id")
    left, right = (index.select("token", *(F.col(c).alias(f"{c}_{s}") for c in [*document, "most", "spare", "bits"]))
                   for s in "ab")
    # Similar sets share at least this part of their summed sizes.
    enough = lambda common: (100 + PERCENT) * common >= PERCENT * (F.col("size_a") + F.col("size_b"))
    # The smaller set of a pair must share more of itself, so fewer of its tokens can be the first in common.
    left = left.filter((100 + PERCENT) * F.col("most_a") >= 2 * PERCENT * F.col("size_a"))
    ordered = F.struct("size_a", "doc_id_a") < F.struct("size_b", "doc_id_b")
    return left.join(right, "token").filter((F.col("component_a") != F.col("component_b")) & ordered
                                            & enough(F.least("most_a", "most_b"))
                                            & enough(most_common())) \
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """Component of similar documents for every row of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. Null, empty and wordless texts have no shingles and
    link with nothing. Rows of one id count as separate texts of one document;
    a null id keeps its row and a null component. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "jaccard")
    set_sizes(docs).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    groups = 12 + (sizes.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_TOKENS

    # Equal sets become one, that of the smallest id, so that copies cost nothing further on.
    worded = sizes.filter("doc_id is not null and n_shingles > 0")
    first = worded.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    copies = worded.select(F.col("doc_id").alias("a"), "set_key") \
        .join(first.select("set_key", F.col("doc_id").alias("b")), "set_key").select("a", "b").filter("a != b")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    shared_tokens(docs, first, int(groups)).write.option("compression", "zstd").parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    prefix_tokens(sets).write.option("compression", "zstd").parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    links, grouped = copies, entries.withColumn("component", F.col("doc_id"))
    for step in range(HUB_ROUNDS):
        similar(sets, nearest_hubs(grouped)).write.parquet(f"{folder}/near-{step}")
        links = links.unionByName(spark.read.parquet(f"{folder}/near-{step}"))
        found = connected_components(links).withColumnRenamed("node", "doc_id")
        grouped = entries.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    similar(sets, meeting_across(grouped, sets, folder)).write.parquet(f"{folder}/far")
    links = links.unionByName(spark.read.parquet(f"{folder}/far"))
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return sizes.join(found, "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies in the whole document table."""
    return link_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, null last, as it was.

    Rows count by themselves, whether their ids are null, repeated or unique.
    They are numbered in a written table, so that the numbers stay the same. Texts
    without words all stay. Other columns may have any names.
    """
    return beside_others(docs, ["doc_id", "text"], _first_rows)


def _first_rows(docs: DataFrame) -> DataFrame:
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "copies")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = link_documents(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(*docs.columns)
