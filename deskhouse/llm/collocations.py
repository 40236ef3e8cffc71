"""Phrases whose words keep company: collocations of two to four words, per language.

Every word starts a suffix, the next words of its piece up to the longest
phrase. Each task sorts the suffixes of its texts and counts equal ones once.
They are then routed by their leading words: by the first alone, or by more
where these are so common that one task would get too much. A task sorts all
suffixes of its group by three-way partitioning, word by word: a part whose
suffixes agree in their first words is as large as the phrase is frequent, and
parts that are too small are given up with everything in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.session import new_workspace

MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one has this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2_000
#: A phrase that always occurs whole scores half of this.
SCALE = 2_000_000
#: Words that are sorted together before the shuffle, and suffixes that a group gets after it, about.
BATCH_WORDS = 1_000_000
GROUP_WORDS = 2_000_000
#: Distinct words that a task counts in memory before it hands them on.
COUNTED_WORDS = 200_000
#: The most frequent words, which all tasks know: they have two-byte numbers, and their shares guide the routing.
COMMON_WORDS = 49_000
#: Suffixes that are sorted outright, without further partitioning.
SMALL_PART = 100_000
#: Bits of the map of frequent words.
MAP_BITS = 1 << 24

_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_SPACE[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def split_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text given as bytes, and the number of the piece that each is in."""
    inside = np.concatenate([[False], ~(_SPACE | _BREAK)[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.cumsum(_BREAK[text])[starts] if len(starts) else starts


def word_codes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A 64-bit code of every word of a lower-case text; the same word has another code in another language."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    parts = (text[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) \
        * _mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64))[within]
    return _mix(_mix(np.add.reduceat(parts, offsets) + lengths.astype(np.uint64)) ^ lang)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, bytes, word starts, ends, pieces and codes of each document that has words."""
    langs, hashes = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.uint64)
    for lang, own, text in zip(langs, hashes, batch.column(2)):
        data = _LOWER[np.frombuffer(text.as_buffer(), np.uint8)] if text.is_valid and text.as_py() else np.zeros(0, np.uint8)
        starts, ends, pieces = split_words(data)
        if len(starts):
            yield lang, data, starts, ends, pieces, word_codes(data, starts, ends, own)


def word_counts(texts: DataFrame) -> DataFrame:
    """``code``, ``lang``, ``word`` and ``n`` of every word of every language; ``texts`` has these, hashed, and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for lang, data, starts, ends, _, codes in _documents(batch):
                distinct, first, counts = np.unique(codes, return_index=True, return_counts=True)
                for code, at, n in zip(distinct.astype(np.int64).tolist(), first.tolist(), counts.tolist()):
                    if code in found:
                        found[code][2] += n
                    else:
                        found[code] = [lang, data[starts[at]:ends[at]].tobytes(), n]
            if len(found) > COUNTED_WORDS:
                yield _counted(found)
                found = {}
        if found:
            yield _counted(found)
    return texts.mapInArrow(count, "code long, lang string, word string, n long") \
        .groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def _counted(found: dict[int, list]) -> pa.RecordBatch:
    lang, word, n = zip(*found.values())
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(lang, pa.string()),
                                       pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                                      ["code", "lang", "word", "n"])


def frequent_words_map(words: DataFrame, least: int) -> np.ndarray:
    """A map of fixed size with a mark for every frequent word; rare words may share some of the marks."""
    cell = F.pmod("code", F.lit(MAP_BITS))
    bits = words.filter(F.col("n") >= least).groupBy(F.shiftright(cell, 5).alias("at")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(code, {MAP_BITS}) % 32))")).alias("bits"))
    found = bits.toArrow()
    marks = np.zeros(MAP_BITS // 32, np.uint32)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return np.unpackbits(marks.view(np.uint8), bitorder="little").view(bool)


def _suffixes(codes: np.ndarray, pieces: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes of two or more words with their counts, in order.

    Returns the codes of all words, the suffixes as rows of places in them
    (from 1; 0 is the end of a suffix), and the counts. A suffix ends with its
    piece and before a rare word.
    """
    known = frequent[(codes & np.uint64(MAP_BITS - 1)).astype(np.int64)]
    follows = np.append(known[:-1] & known[1:] & (pieces[1:] == pieces[:-1]), False)
    distinct, places = np.unique(codes, return_inverse=True)
    places = np.append(places.astype(np.uint64) + np.uint64(1), np.zeros(MOST_WORDS, np.uint64))
    at = np.flatnonzero(follows)
    goes_on, columns = np.ones(len(at), bool), [places[at]]
    for i in range(1, MOST_WORDS):
        goes_on = goes_on & follows[np.minimum(at + i - 1, len(follows) - 1)]
        columns.append(places[at + i] * goes_on)
    keys = [columns[i] << np.uint64(32) | columns[i + 1] for i in range(0, MOST_WORDS, 2)]
    order = np.lexsort(keys[::-1])
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)) if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return distinct, np.stack([c[order[first]] for c in columns], 1).astype(np.uint32), np.diff(np.append(first, len(at)))


def routed_suffixes(texts: DataFrame, frequent: np.ndarray, common: dict[int, float], groups: int) -> DataFrame:
    """Suffixes of all texts packed by group: ``part``, the ``codes`` of their rarer words, ``suffixes`` and ``counts``.

    Words are numbered: 0 is the end, then come the ``common`` ones in the order
    of their codes, then those in ``codes``. A suffix is routed by as many leading words as it takes to make them rare:
    the shares of the words, multiplied, fall to a part of a group. The last
    digit of ``part`` in base ``MOST_WORDS`` is that number less one.
    """
    known = np.array(sorted(common), np.uint64)
    shares = np.array([common[c] for c in known.tolist()])
    limit = 1 / (4 * groups)

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        # A document's pieces are numbered after those of the one before it.
        after = np.cumsum([0] + [int(p[-1]) + 1 for _, p in held])
        codes, suffixes, counts = _suffixes(np.concatenate([c for c, _ in held]),
                                            np.concatenate([p + a for (_, p), a in zip(held, after)]), frequent)
        at = np.searchsorted(known, codes).clip(0, max(len(known) - 1, 0))
        share = np.where(known[at] == codes, shares[at], shares.min()) if len(known) else np.zeros(len(codes))
        number = np.where(known[at] == codes, at + 1, 0) if len(known) else np.zeros(len(codes), np.int64)
        share, codes, number = np.append(1.0, share), np.append(np.uint64(0), codes), np.append(0, number)
        route, product = np.zeros(len(suffixes), np.uint64), np.ones(len(suffixes))
        depth, open_ = np.zeros(len(suffixes), np.uint64), np.ones(len(suffixes), bool)
        for i in range(MOST_WORDS):
            word = suffixes[:, i]
            route = np.where(open_, _mix(route + codes[word]), route)
            depth[open_] = i
            product = product * share[word]
            open_ = open_ & (product > limit)
        part = (route % np.uint64(groups) * np.uint64(MOST_WORDS) + depth).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.append(np.flatnonzero(np.append(True, np.diff(part[order]) > 0)), len(order)) if len(order) else []
        for start, end in zip(bounds, bounds[1:]):
            own = order[start:end]
            # Word by word: the first words are in order and compress well.
            words = np.ascontiguousarray(suffixes[own].T)
            numbers = number[words]
            rare = (numbers == 0) & (words > 0)
            used, places = np.unique(words[rare], return_inverse=True)
            numbers[rare] = places + len(known) + 1
            columns = numbers.astype(np.uint16 if len(known) + len(used) < 65535 else np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[own[0]])], pa.int64())] + [pa.array([x.tobytes()], pa.binary()) for x in (
                    codes[used], columns, counts[own].astype(np.uint32))], ["part", "codes", "suffixes", "counts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, _, _, pieces, codes in _documents(batch):
                held.append((codes, pieces))
                size += len(codes)
                if size >= BATCH_WORDS:
                    yield from deal(held)
                    held, size = [], 0
        if held:
            yield from deal(held)
    return texts.mapInArrow(pack, "part long, codes binary, suffixes binary, counts binary")


def frequent_prefixes(columns: np.ndarray, counts: np.ndarray, least: int, whole: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of first words, and how many suffixes begin with them, for those of two or more words.

    ``columns`` holds the words of the suffixes by place, 0 after the end.
    Prefixes of fewer than ``whole`` words have suffixes elsewhere too, so
    they are returned however small they are; others only from ``least`` on.
    """
    parts = [(np.arange(columns.shape[1]), 0)]
    while parts:
        own, depth = parts.pop()
        if depth >= whole and counts[own].sum() < least:
            continue
        if len(own) <= SMALL_PART:
            yield from _sorted_prefixes(columns[:, own], counts[own], depth, least, whole)
            continue
        words = columns[depth, own]
        pivot = words[len(words) // 2]
        parts += [(side, depth) for side in (own[words < pivot], own[words > pivot]) if len(side)]
        equal = own[words == pivot]
        if pivot == 0:
            continue
        total = counts[equal].sum()
        if depth > 0 and (total >= least or depth + 1 < whole):
            yield columns[:, equal[:1]].T * (np.arange(MOST_WORDS) <= depth), np.array([total])
        if depth + 1 < MOST_WORDS:
            parts.append((equal, depth + 1))


def _sorted_prefixes(columns: np.ndarray, counts: np.ndarray, depth: int, least: int,
                     whole: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for suffixes that agree in ``depth`` words and are few enough to be sorted outright."""
    order = np.lexsort(columns[depth:][::-1])
    columns, counts = columns[:, order], counts[order]
    new = np.zeros(len(order), bool)
    new[0] = True
    for i in range(depth, MOST_WORDS):
        new[1:] |= columns[i, 1:] != columns[i, :-1]
        first = np.flatnonzero(new)
        totals = np.add.reduceat(counts, first)
        keep = (columns[i, first] > 0) & ((totals >= least) | (i + 1 < whole))
        if i > 0 and keep.any():
            yield columns[:, first[keep]].T * (np.arange(MOST_WORDS) <= i), totals[keep]


def phrase_counts(suffixes: DataFrame, common: dict[int, float], least: int) -> DataFrame:
    """``phrase``, the codes of its words, and ``a``, its occurrences, for all phrases of two or more words."""
    known = np.array([0, *sorted(common)], np.uint64)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        codes, columns, counts, offset = [known], [], [], 0
        for c, s, n in zip(*(table.column(name).to_pylist() for name in ("codes", "suffixes", "counts"))):
            counts.append(np.frombuffer(n, np.uint32).astype(np.int64))
            kind = np.uint16 if len(s) == 2 * MOST_WORDS * len(counts[-1]) else np.uint32
            numbers = np.frombuffer(s, kind).reshape(MOST_WORDS, -1).astype(np.uint32)
            numbers[numbers >= len(known)] += np.uint32(offset)
            columns.append(numbers)
            codes.append(np.frombuffer(c, np.uint64))
            offset += len(codes[-1])
        # The end of a suffix has code 0, the smallest.
        codes, places = np.unique(np.concatenate(codes), return_inverse=True)
        columns = places.astype(np.uint32)[np.concatenate(columns, 1)]
        found = list(frequent_prefixes(columns, np.concatenate(counts), least, key[0].as_py() % MOST_WORDS + 1))
        rows = np.concatenate([r for r, _ in found] or [np.zeros((0, MOST_WORDS), np.int64)])
        lengths = (rows > 0).sum(1)
        words = pa.array(codes[rows[rows > 0]].astype(np.int64))
        return pa.table({"phrase": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), words),
                         "a": pa.array(np.concatenate([n for _, n in found] or [np.zeros(0, np.int64)]), pa.int64())})
    return suffixes.groupBy("part").applyInArrow(count, "phrase array<long>, a long") \
        .groupBy("phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def scored_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``."""
    counts = phrases.select("phrase", "a", F.lit(None).cast("string").alias("lang")) \
        .unionByName(words.select(F.array("code").alias("phrase"), F.col("n").alias("a"), "lang")) \
        .select(F.col("phrase").alias("part"), F.col("a").alias("n"), "lang")
    cuts = range(1, MOST_WORDS)
    size = F.size("phrase")
    sides = [F.when(size > k, F.struct(F.lit(f"{side}{k}").alias("side"), part.alias("part")))
             for k in cuts for side, part in (("l", F.slice("phrase", 1, k)), ("r", F.slice("phrase", k + 1, MOST_WORDS)))]
    count = lambda side: F.max(F.when(F.col("side") == side, F.col("n"))).alias(side)
    joined = phrases.select("phrase", "a", F.inline(F.array_compact(F.array(*sides)))).join(counts, "part") \
        .groupBy("phrase", "a").agg(F.max("lang").alias("lang"), *(count(f"{side}{k}") for k in cuts for side in "lr"))
    # The product may pass 64 bits.
    score = lambda k: F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l{k} + r{k})").alias("score")
    cut = F.least(*(F.when(size > k, F.struct(score(k), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                                              F.col(f"r{k}").alias("r"))) for k in cuts))
    return joined.withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases most of whose occurrences lie in one longer phrase."""
    inner = [F.when(F.size("phrase") >= max(start + n - 1, n + 1), F.slice("phrase", start, n))
             for n in range(2, MOST_WORDS) for start in range(1, MOST_WORDS - n + 2)]
    longest = phrases.select(F.explode(F.array_compact(F.array(*inner))).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(longest, "phrase").filter(100 * F.col("longer") >= COVERED_PERCENT * F.col("a")).select("phrase")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language, as ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Null texts
    are empty, a null language is ``und``. A to Z count as lower case. Words
    are parted by spaces and tabs, and phrases never reach over punctuation or
    line ends. A phrase of two to four words counts when it occurs ``least``
    times (``a``, repeated rows and overlaps included). Cut in two, its parts
    occur ``l`` and ``r`` times; the score compares them with ``a`` at the
    weakest cut. Phrases that mostly occur inside one longer phrase are left
    out. ``n`` is the number of words of the language. Equal scores and counts
    are ordered by the phrase's bytes. No words, no rows.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    word_counts(texts).write.parquet(f"{folder}/words")
    every_word = spark.read.parquet(f"{folder}/words")
    words = every_word.filter(F.col("n") >= least)
    total = every_word.agg(F.sum("n")).first()[0] or 0
    groups = 12 + total // GROUP_WORDS
    often = words.select("n", "code").orderBy(F.desc("n"), "code").limit(COMMON_WORDS).collect()
    common = {r["code"] % 2 ** 64: r["n"] / total for r in often}
    suffixes = routed_suffixes(texts, frequent_words_map(words, least), common, groups)
    phrase_counts(suffixes, common, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    best = scored_phrases(phrases, words).join(covered_phrases(phrases), "phrase", "left_anti")
    # First the best of parts of each language, then of these together; ties stay until the words are known.
    by_score = (F.desc("score"), F.desc("a"))
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        best = best.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*by_score))) \
            .filter(F.col("rank") <= top)
    best.write.parquet(f"{folder}/best")
    best = spark.read.parquet(f"{folder}/best")
    spelled = best.select("phrase", F.posexplode("phrase").alias("place", "code")).join(words.select("code", "word"), "code") \
        .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words")) \
        .select(F.col("phrase").alias("codes"), F.array_join("words.word", " ").alias("spelled"))
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("n"))
    final = F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "spelled"))
    return best.join(spelled, F.col("phrase") == F.col("codes")).join(totals, "lang") \
        .withColumn("rank", final.cast("long")).filter(F.col("rank") <= top) \
        .select("lang", "rank", F.col("spelled").alias("phrase"), "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best 2,000 phrases of every language in the whole document table."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
