"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every input partition writes its rows as a run sorted by digest. In each round,
runs of neighbouring partitions exchange slices: a task takes the same slice of
digests from all runs of its group, merges them and keeps, for every digest, the
row with the smallest id and the number of rows. Groups grow and slices shrink
by the same factor, so a task's share stays the same size, and a text that a
third of all rows copy reaches it only once per run. When one group is left,
the result goes back the same way, slice by slice, to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.session import new_workspace

#: Binary digits by which groups of runs grow in a round: up to 32 runs are merged at once.
ROUND_BITS = 5
#: Rows of one sorted run; a larger partition writes several.
RUN_ROWS = 500_000

#: A digest with the row that stays for it (its id, whether that is missing, its number) and how many rows have it.
ENTRY = np.dtype([("digest", "S32"), ("missing", "u1"), ("id", "<i8"), ("row", "<i8"), ("size", "<i8")])
RUNS = "run long, entries binary"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    # A single space stays as it is, so only other runs are replaced.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def merge(entries: np.ndarray) -> np.ndarray:
    """One entry for every digest, that of the smallest id, with the sizes added up.

    Ids that are missing come last, and rows of one id count in the order of
    their numbers. Two entries are equal only if all 32 bytes of the digest are.
    """
    # The stable sort finds the runs that are in order already and merges them.
    order = np.lexsort((entries["row"], entries["id"], entries["missing"]))
    entries = entries[order][np.argsort(entries["digest"][order], kind="stable")]
    first = np.flatnonzero(np.append(True, entries["digest"][1:] != entries["digest"][:-1]))
    merged = entries[first]
    merged["size"] = np.add.reduceat(entries["size"], first)
    return merged


def unpack(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.frombuffer(e, ENTRY) for e in table.column("entries").to_pylist()] or [np.zeros(0, ENTRY)])


def pack(run: int, entries: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([run], pa.int64()), pa.array([entries.tobytes()], pa.binary())],
                                      ["run", "entries"])


def sorted_runs(rows: DataFrame) -> DataFrame:
    """Runs of all rows, sorted by digest and numbered by partition; ``rows`` has ``digest``, ``id`` and ``row``."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            own = np.zeros(len(batch), ENTRY)
            own["digest"] = batch.column(0).to_pylist()
            own["missing"] = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            own["id"] = batch.column(1).fill_null(0).to_numpy()
            own["row"] = batch.column(2).to_numpy()
            own["size"] = 1
            held, count = [*held, own], count + len(own)
            if count >= RUN_ROWS:
                yield _sorted_run(held)
                held, count = [], 0
        if count:
            yield _sorted_run(held)
    return rows.select("digest", "id", "row").mapInArrow(sort, RUNS)


def _sorted_run(held: list[np.ndarray]) -> pa.RecordBatch:
    entries = np.concatenate(held)
    # Row numbers start with the number of the partition.
    return pack(int(entries["row"][0]) >> 33, entries[np.argsort(entries["digest"], kind="stable")])


def exchange(runs: DataFrame, group_bits: int, slice_bits: int) -> DataFrame:
    """Runs cut into slices of digests, as ``cell``, ``run`` and ``entries``.

    A cell is a group of ``2 ** group_bits`` partitions and one of ``2 ** slice_bits`` slices.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = np.frombuffer(packed.as_buffer(), ENTRY)
                leading = np.ascontiguousarray(entries["digest"]).view(">u8")[::4].astype(np.uint64)
                slices = (leading >> np.uint64(64 - slice_bits)).astype(np.int64)
                bounds = np.append(np.flatnonzero(np.append(True, slices[1:] != slices[:-1])), len(slices))
                for start, end in zip(bounds, bounds[1:]):
                    cell = (run >> group_bits << slice_bits) + int(slices[start])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell], pa.int64()), *pack(run, entries[start:end]).columns], ["cell", "run", "entries"])
    return runs.mapInArrow(cut, f"cell long, {RUNS}")


def merge_round(runs: DataFrame, group_bits: int, slice_bits: int) -> DataFrame:
    """One run for every cell, merged from those of its group; its number is that of the group's first partition."""
    def merge_cell(key: tuple, table: pa.Table) -> pa.Table:
        first = key[0].as_py() >> slice_bits << group_bits
        return pa.Table.from_batches([pack(first, merge(unpack(table)))])
    return exchange(runs, group_bits, slice_bits).groupBy("cell").applyInArrow(merge_cell, RUNS)


def answer_round(asking: DataFrame, answers: DataFrame, group_bits: int, slice_bits: int,
                 reply: Callable[[int, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """What ``reply`` makes of every run of ``asking`` and the final entries of its digests."""
    def answer_cell(own: pa.Table, merged: pa.Table) -> pa.Table:
        found, out = unpack(merged), []
        found = found[np.argsort(found["digest"], kind="stable")]
        for part in own.to_batches(max_chunksize=1):
            entries = unpack(pa.Table.from_batches([part]))
            out.append(reply(part.column("run")[0].as_py(), entries,
                             found[np.searchsorted(found["digest"], entries["digest"])]))
        return pa.concat_tables(out)
    cells = [exchange(runs, group_bits, slice_bits).groupBy("cell") for runs in (asking, answers)]
    return cells[0].cogroup(cells[1]).applyInArrow(answer_cell, schema)


def _pass_on(run: int, entries: np.ndarray, final: np.ndarray) -> pa.Table:
    return pa.Table.from_batches([pack(run, final)])


def _describe(run: int, entries: np.ndarray, final: np.ndarray) -> pa.Table:
    """The result's rows for the rows of a run."""
    return pa.table({
        "row": entries["row"], "id": pa.array(entries["id"], mask=entries["missing"] > 0),
        "keep_id": pa.array(final["id"], mask=final["missing"] > 0), "group_size": final["size"],
        "kept": entries["row"] == final["row"],
        # Numpy drops zero bytes at the end, so the digests are cut from the whole buffer.
        "digest": pa.Array.from_buffers(pa.binary(32), len(entries), [None, pa.py_buffer(entries["digest"].tobytes())])
        .cast(pa.binary())})


def mark_copies(rows: DataFrame, text: str, row_id: str, number: str | None = None) -> DataFrame:
    """For each row its group of equal texts: ``row``, ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``text`` and ``row_id`` name the columns to read; others are ignored.
    Texts are equal when they differ only in white space between words (a run
    of it counts as one space); null counts as empty, and empty texts are
    equal. Exactly one row of a group is kept: that with the smallest id, a
    null id last, the first of repeated ones. ``number`` may name a column that
    numbers the rows as ``monotonically_increasing_id`` does. An empty table
    gives an empty result.
    """
    spark, folder = rows.sparkSession, new_workspace(rows.sparkSession, "exact-copies")
    numbered = rows.select(F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"),
                           F.col(row_id).cast("long").alias("id"),
                           (F.col(number) if number else F.monotonically_increasing_id()).alias("row"))
    sorted_runs(numbered).write.parquet(f"{folder}/0")
    levels, sizes = [spark.read.parquet(f"{folder}/0")], []
    partitions = (levels[0].agg(F.max("run")).first()[0] or 0) + 1
    bits, done = max(1, (partitions - 1).bit_length()), 0
    while done < bits:
        step = min(ROUND_BITS, bits - done)
        done += step
        sizes.append(done)
        merge_round(levels[-1], done, done).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))

    answers = levels.pop()
    while len(levels) > 1:
        done = sizes.pop()
        answer_round(levels.pop(), answers, done, done, _pass_on, RUNS).write.parquet(f"{folder}/back-{len(levels)}")
        answers = spark.read.parquet(f"{folder}/back-{len(levels)}")
    return answer_round(levels[0], answers, sizes[0], sizes[0], _describe,
                        "row long, id long, keep_id long, group_size long, kept boolean, digest binary")


def drop_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The rows that stay when one of each group of equal texts is kept, with all their columns.

    Cases are settled as in ``mark_copies``. The rows are written once with
    their numbers, so a lost task numbers none of them anew.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "numbered")
    number = "row_number_" + "_".join(docs.columns)
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    kept = mark_copies(rows, text, row_id, number).filter("kept").select(F.col("row").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the whole document table, one row per document."""
    marked = mark_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), "text", "doc_id")
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
