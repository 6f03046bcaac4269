"""Read CSV files as records in parallel splits, even when quoted fields contain line breaks.

Files are read as lines. A quote opens a field only at the start of the field, so whether a line
ends inside a quoted field can be computed independently for both possible start states (inside or
outside a quoted field). Propagating that state through a file identifies the lines of each record.

A task doesn't know whether its file block starts inside a quoted field, so it tracks both cases.
They converge quickly, after which the task merges the lines of each record as it reads them. One
summary row per block then resolves the actual start state. Only the remaining partial records,
such as those at block boundaries, are shuffled.

Summaries, partial records and headers are each selected by a filter on stored flags, which lets
Parquet skip the pages in the middle of a block.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from cardflow.functions.csv_fields import ends_in_open_field
from cardflow.operators.keyed import lookup_join
from cardflow.operators.timelines import SlicedWindow, last_before, sum_before
from cardflow.schemas import CSV_LINES
from cardflow.sources.scratch import materialize, materialize_with_metrics

# A quoted field that spans more lines than this is assumed to be missing its closing quote.
MAX_RECORD_LINES = 10_000

_BLOCK_KEY = ["table_name", "file_name", "block"]
_RECORD_KEY = ["file_name", "record"]
# The quote states a block can start in, and the per-line columns computed for each of them.
_START_STATES = ("outside", "inside")
_STATE_COLUMN_TYPES = {"continues": "boolean", "ends_open": "boolean", "record": "long"}


def read_records(
    text_df: DataFrame,
    table_name: Column,
    multiline: bool = True,
    numbered: bool = True,
) -> DataFrame:
    """Return CSV records as `line_id`, `file_name`, `table_name`, `line` and `unclosed`.

    A record with an unclosed quote ends at its first line and is flagged `unclosed`. The following
    lines become separate records. With `multiline`, an additional `at_edge` column flags the first
    and last record of each block, which includes each file's header.

    Args:
        text_df: The files as returned by `spark.read.text(..., lineSep="\\n")`.
        multiline: If false, an open quote ends at the end of its line.
        numbered: If true, `line_id` numbers each table's lines sequentially in file path order.
            Otherwise it is only a sort key for the records within one file.
    """
    # Keep each line terminator, since it may be part of a quoted field.
    value = concat("value", lit("\n"))
    split_on_cr = when(value.contains("\r"), split(value, r"(?<=\r)(?!\n)"))
    lines = text_df.select(
        table_name.alias("table_name"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        explode(split_on_cr.otherwise(array(value))).alias("line"),
    ).withColumn("read_order", monotonically_increasing_id())
    has_parts = False
    if multiline:
        open_count = count_if("ends_open_outside")
        lines, metrics = materialize_with_metrics(
            _merge_lines_within_blocks(lines), "lines", opened=open_count
        )
        has_parts = metrics["opened"] > 0
        boundary_rows = lines.where("at_edge")
    else:
        boundary_rows = lines = materialize(lines.withColumn("size", lit(1)), "lines")
    if numbered or has_parts:
        # Materialize the summaries for accurate size statistics, so the join doesn't shuffle the lines.
        lines = lookup_join(
            lines,
            materialize(_summarize_blocks(boundary_rows, has_parts), "blocks"),
            _BLOCK_KEY,
        )
    line_id = (
        col("read_order") + col("shift") if numbered else struct("block", "read_order")
    )
    lines = lines.withColumn("line_id", line_id)
    if has_parts:
        return _merge_record_parts(_with_quote_states(lines))
    return _lines_to_records(lines, unclosed=lit(False))


def _lines_to_records(lines: DataFrame, unclosed: Column) -> DataFrame:
    trimmed = lines.withColumn("line", rtrim("line", lit("\r\n")))
    flag_cols = ["at_edge"] if "at_edge" in lines.columns else []
    return trimmed.select(*CSV_LINES.names, unclosed.alias("unclosed"), *flag_cols)


def _merge_lines_within_blocks(lines: DataFrame) -> DataFrame:
    """Merge lines that form a complete record under either start state, without a shuffle.

    Each row gets its `size` in lines and, for each of `_START_STATES`, whether it `continues` a
    field, whether it `ends_open`, and `record`: the block's running count of multi-row records.
    The first and last row of each block are flagged `at_edge`.
    The helper functions are nested so that executors don't need this package installed.
    """
    line, max_lines = col("line"), MAX_RECORD_LINES
    passthrough_cols = [*_BLOCK_KEY, "read_order"]
    state_types = {
        f"{name}_{start}": dtype
        for start in _START_STATES
        for name, dtype in _STATE_COLUMN_TYPES.items()
    }
    output_types = {
        "line": "string",
        "size": "long",
        "at_edge": "boolean",
        **state_types,
    }

    def scan_quote_state(batch: pa.RecordBatch, is_open: bool) -> np.ndarray:
        """Return whether a quoted field is open before each line and after the last one."""
        opens, stays_open = (
            batch[n].to_numpy(zero_copy_only=False) for n in ("opens", "stays_open")
        )
        toggles = np.r_[0, np.cumsum(opens & ~stays_open)]
        last_reset = np.maximum.accumulate(
            np.r_[True, opens == stays_open] * np.arange(len(toggles))
        )
        return (
            np.r_[is_open, opens][last_reset] + toggles - toggles[last_reset]
        ) % 2 == 1

    def merge_batch(
        batch: pa.RecordBatch, prev_state: dict, is_last: bool
    ) -> pa.RecordBatch:
        """Merge a batch's lines, leaving those after the last complete record for the block's next batch."""
        quote_states = [
            scan_quote_state(batch, prev_state.get(f"ends_open_{s}", s == "inside"))
            for s in _START_STATES
        ]
        record_ends = np.flatnonzero(~quote_states[0] & ~quote_states[1])
        is_boundary = np.ones(len(batch) + 1, bool)
        if len(record_ends):
            sizes = np.diff(record_ends)
            is_boundary[record_ends[0] : record_ends[-1]] = np.repeat(
                sizes > max_lines, sizes
            )
            is_boundary[record_ends] = True
            if record_ends[-1] > 0 and not is_last:
                is_boundary[record_ends[-1] + 1 :] = False
        offsets = np.flatnonzero(is_boundary)
        at_edge = np.zeros(len(offsets) - 1, bool)
        at_edge[0] = not prev_state
        at_edge[-1] |= is_last
        line_groups = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), batch["line"]
        )
        text = pc.binary_join(line_groups, pa.scalar("", batch["line"].type))
        columns = [
            *batch.select(passthrough_cols).take(offsets[:-1]).columns,
            text,
            np.diff(offsets),
            at_edge,
        ]
        for start, in_quotes in zip(_START_STATES, quote_states):
            continues = in_quotes[offsets[:-1]]
            ends_open = in_quotes[offsets[1:]]
            record = prev_state.get(f"record_{start}", 0) + np.cumsum(
                ends_open & ~continues
            )
            columns += [continues, ends_open, record]
        return pa.record_batch(columns, names=[*passthrough_cols, *output_types])

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split the batches at block boundaries."""
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_name", "block")
            )
            for first, end in itertools.pairwise([0, *np.union1d(*run_ends).tolist()]):
                yield batch[first:end]

    def get_block_key(batch: pa.RecordBatch) -> tuple[str, int]:
        return batch["file_name"][0].as_py(), batch["block"][0].as_py()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in itertools.groupby(
            split_by_block(batches), get_block_key
        ):
            prev_state, remainder = {}, []
            for batch, next_batch in itertools.pairwise(
                itertools.chain(block_batches, [None])
            ):
                pending = pa.concat_batches([*remainder, batch])
                merged = merge_batch(pending, prev_state, is_last=next_batch is None)
                prev_state = {name: merged[name][-1].as_py() for name in state_types}
                remainder = [pending.slice(pc.sum(merged["size"]).as_py())]
                yield merged

    quote_flags = {
        "opens": ends_in_open_field(line),
        "stays_open": ends_in_open_field(concat(lit('"'), line)),
    }
    template_df = lines.select(
        *passthrough_cols,
        *(lit(None).cast(dtype).alias(n) for n, dtype in output_types.items()),
    )
    return lines.withColumns(quote_flags).mapInArrow(
        merge_partition, template_df.schema
    )


def _summarize_blocks(lines: DataFrame, has_parts: bool) -> DataFrame:
    """Compute each block's `shift` from read order to line number, to avoid sorting the text.

    With `has_parts`, also compute whether the block `starts_inside` a quoted field, and `earlier`,
    the number of preceding multi-row records in its file. A block either preserves the quote state,
    toggles it, or resets it to a fixed value. The state therefore follows from the last block that
    reset it and the number of toggles since.

    `lines` only needs to contain the first and last row of each block.
    """
    first = F.min("read_order")
    end = F.max(col("read_order") + col("size"))
    agg_exprs = [(end - first).alias("size"), first.alias("start")]
    if has_parts:
        end_state_cols = (
            f"{name}_{start}"
            for name in ("ends_open", "record")
            for start in _START_STATES
        )
        agg_exprs += [max_by(name, "read_order").alias(name) for name in end_state_cols]
    blocks = lines.groupBy(*_BLOCK_KEY).agg(*agg_exprs)
    table_window = SlicedWindow(("table_name",), ("file_name", "block"))
    blocks = table_window.scan(blocks, ahead=sum_before(col("size")))
    shift = (col("ahead") - col("start") + 1).alias("shift")
    if not has_parts:
        return blocks.select(*_BLOCK_KEY, shift)

    file_window = SlicedWindow(("table_name", "file_name"), ("block",))
    opens = col("ends_open_outside")
    stays_open = col("ends_open_inside")
    blocks = file_window.scan(
        blocks, flips=sum_before((opens & ~stays_open).cast("int"))
    )
    reset_state = when(opens == stays_open, opens.cast("int") + col("flips"))
    blocks = file_window.scan(blocks, setting=last_before(reset_state))
    starts_inside = (coalesce("setting", lit(0)) + col("flips")) % 2 == 1
    blocks = blocks.withColumn("starts_inside", starts_inside)
    blocks = file_window.scan(blocks, earlier=sum_before(_resolve_state("record")))
    return blocks.select(*_BLOCK_KEY, shift, "starts_inside", "earlier")


def _resolve_state(state: str) -> Column:
    """Select the variant of a `_STATE_COLUMN_TYPES` column for the block's actual start state."""
    inside = when(col("starts_inside"), col(f"{state}_inside"))
    return inside.otherwise(col(f"{state}_outside"))


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add whether each row `continues` a field, whether it `ends_open`, and its `record` number.

    `may_be_part` flags rows that are partial records under either start state. A filter on it can
    be pushed down to the scan.
    """
    outside, inside = (
        col(f"continues_{s}") | col(f"ends_open_{s}") for s in _START_STATES
    )
    return lines.select(
        *CSV_LINES.names,
        "at_edge",
        (outside | inside).alias("may_be_part"),
        _resolve_state("continues").alias("continues"),
        _resolve_state("ends_open").alias("ends_open"),
        (col("earlier") + _resolve_state("record")).alias("record"),
    )


def _merge_record_parts(lines: DataFrame) -> DataFrame:
    """Merge the remaining partial records and return them along with the complete ones."""
    is_part = col("continues") | col("ends_open")
    is_closed = ~bool_and("ends_open") & (count("*") <= MAX_RECORD_LINES)
    parts = lines.where(col("may_be_part") & is_part)
    parts = lookup_join(
        parts, parts.groupBy(*_RECORD_KEY).agg(is_closed.alias("closes")), _RECORD_KEY
    )
    # Group unclosed records by line ID, so that each of their lines stays a separate record.
    unclosed_line_id = when(~col("closes"), col("line_id")).alias("alone")
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))["line"]
    merged = parts.groupBy("table_name", *_RECORD_KEY, unclosed_line_id).agg(
        F.min("line_id").alias("line_id"),
        array_join(sorted_lines, "").alias("line"),
        bool_or(~col("closes") & ~col("continues")).alias("unclosed"),
        bool_or("at_edge").alias("at_edge"),
    )
    merged = materialize(_lines_to_records(merged, col("unclosed")), "joined-records")
    return _lines_to_records(lines.where(~is_part), unclosed=lit(False)).union(merged)
