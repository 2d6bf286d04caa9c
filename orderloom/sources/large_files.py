"""Split exports that are too large for one task into chunks aligned to record boundaries.

A newline ends a record only outside quotes, but a task starting mid-file does not know the quote state.
Each block is therefore scanned for both initial states. Each block's final state then determines the
initial state of the next, and the chunks are read. Only a few numbers per block are shuffled.

Quoting follows ``functions.delimited``. An even-length run of quotes leaves the state unchanged.
An odd-length run closes an open quoted field; otherwise it opens one if it is at the start of a field.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.delimited import SEPARATOR
from orderloom.sources.fetching import map_files
from orderloom.sources.workspace import materialize

# Each array is indexed by the block's initial quote state: 0 for outside quotes, 1 for inside.
_BLOCK_SCAN_SCHEMA = "found struct<ends_inside array<int>, n_ends array<bigint>, first_end array<bigint>>"


def fetch_chunks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read each file as one row per chunk. Requires ``uri`` and ``size_bytes`` columns.

    Adds ``content`` (the header plus about ``block_bytes`` of records) and a ``records_before`` count.
    """

    def read_chunk(file: pa.NativeFile, header_end: int, begin: int, end: int) -> str:
        return (file.read_at(header_end, 0) + file.read_at(end - begin, begin)).decode(
            errors="replace"
        )

    file_window = Window.partitionBy("uri").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves the quote state, flips it, or resets it to a value independent of preceding blocks.
    flips = F.zeroifnull(F.sum(F.expr("found.ends_inside[0]")).over(preceding_window))
    flips_before_reset = F.max(
        F.expr("if(found.ends_inside[0] = found.ends_inside[1], flips, 0)")
    ).over(preceding_window)
    # A chunk starts after its block's first record boundary. The first boundary in a file ends the header.
    chunks_df = (
        _scan_blocks(files_df, block_bytes)
        .withColumn("flips", flips)
        .withColumn("inside", (F.col("flips") - F.zeroifnull(flips_before_reset)) % 2)
        .selectExpr(
            "*",
            "found.n_ends[inside] AS n_ends",
            "found.first_end[inside] + 1 AS begin",
        )
        .where("n_ends > 0")
        .select(
            *files_df.columns,
            F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
                "records_before"
            ),
            F.first("begin").over(file_window).alias("header_end"),
            "begin",
            F.coalesce(F.lead("begin").over(file_window), "size_bytes").alias("end"),
        )
    )
    offset_cols = ["header_end", "begin", "end"]
    texts_df = map_files(
        materialize(chunks_df, "pieces"),
        F.lit(block_bytes),
        "content string",
        read_chunk,
        offset_cols,
    )
    return texts_df.drop(*offset_cols)


def _scan_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its byte offset in ``block`` and its scan results in ``found``."""

    def find_odd_quote_runs(
        file: pa.NativeFile, offset: int, data: bytes
    ) -> np.ndarray:
        """Return the start positions of odd-length quote runs that begin within the block."""
        size = len(data)
        while data.endswith(b'"') and (
            lookahead := file.read_at(64, offset + len(data) - 2)
        ):
            data += lookahead
        edges = np.flatnonzero(
            np.diff(
                np.frombuffer(data, np.uint8) == ord('"'), prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        return starts[(lengths % 2 == 1) & (starts >= 2) & (starts < size)]

    def scan_block(file: pa.NativeFile, offset: int) -> dict[str, object]:
        # Look back two bytes to detect whether the block starts at a field boundary or at the end of a blank line.
        raw_bytes = file.read_at(min(offset, 2), max(offset - 2, 0)).rjust(
            2, b"\n"
        ) + file.read_at(block_bytes, offset)
        data = np.frombuffer(raw_bytes, np.uint8)
        run_starts = find_odd_quote_runs(file, offset, raw_bytes)
        is_lf = data == ord("\n")
        is_cr = data == ord("\r")
        is_blank = is_lf[1:-1] | (is_cr[1:-1] & is_lf[:-2])
        line_ends = np.flatnonzero(is_lf[2:] & ~is_blank)

        # A run that can open a field flips the quote state; any other run resets it to outside quotes.
        can_open = is_lf[run_starts - 1] | (data[run_starts - 1] == ord(SEPARATOR))
        run_counts = np.arange(len(run_starts) + 1)
        last_reset = np.maximum.accumulate(
            np.where(np.append(True, can_open), 0, run_counts)
        )
        quote_states = [
            (run_counts - last_reset + np.where(last_reset, 0, initial_state)) % 2
            for initial_state in (0, 1)
        ]
        record_ends = [
            line_ends[in_quotes[np.searchsorted(run_starts, line_ends + 2)] == 0]
            for in_quotes in quote_states
        ]
        return {
            "ends_inside": [int(in_quotes[-1]) for in_quotes in quote_states],
            "n_ends": [len(ends) for ends in record_ends],
            "first_end": [
                offset + int(ends.min(initial=block_bytes)) for ends in record_ends
            ],
        }

    blocks_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS block"
    )
    return map_files(
        blocks_df, F.lit(block_bytes), _BLOCK_SCAN_SCHEMA, scan_block, ["block"]
    )
