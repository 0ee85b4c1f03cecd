"""Split a large file into records in parallel, when a delimiter's meaning depends on all preceding text.

A newline inside quotes, or a bracket inside a JSON string, does not end a record. A task that starts mid-file
cannot know whether it is inside quotes, or its nesting depth. Each fragment between two delimiters is therefore
reduced to a parser state transition (``step``): its effect when starting outside quotes, and when starting inside.
Transitions compose, so a prefix scan gives every fragment its actual state: each block of fragments is folded into
one transition, those few are scanned in file order, and each block then scans its own fragments from its start state.

Only the transitions are shuffled for the scan. The result is a bitmap of the fragments that start a record, which is
broadcast and joined to the text. Most fragments are complete records, so their text needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sitecat.errors import CorruptInputError
from sitecat.functions.columns import make_struct
from sitecat.functions.text import or_default
from sitecat.sources.storage import materialize

# A block holds at most 2**BLOCK_BITS fragments and never spans input splits.
BLOCK_BITS = 15
# Without this limit, everything after an unclosed quote or bracket would be collected in a single task.
MAX_RECORD_BYTES = 2**28
# Each bitmap word costs 12 bytes and covers 64 fragments. Above this limit, one shuffle join replaces the broadcast.
MAX_BROADCAST_WORDS = 2**22
_BLOCK_KEY = ["_file", "block"]


def location() -> list[Column]:
    """Return a row's file and position columns. One task reads each split sequentially, so generated ids ascend."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    return [F.col("_metadata.file_path").alias("_file"), position.alias("_place")]


def read_fragments(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """Read a file or directory as delimiter-separated ``text`` fragments, each with its ``location``."""
    return spark.read.text(path, lineSep=delimiter).select(
        F.col("value").alias("text"), *location()
    )


def state(quoted: Column | int, depth: Column | int = 0) -> Column:
    """Build a parser state: an in-quotes flag and the nesting depth. In a transition, the depth is a delta."""
    return make_struct(
        quoted=F.lit(quoted).cast("int"), depth=F.lit(depth).cast("bigint")
    )


def assemble_records(
    fragments: DataFrame, step: Column, delimiter: str, depth: int = 0
) -> DataFrame:
    """Assemble fragments into (_file, record_no, text) rows, numbered from 1 per file, with no trailing delimiter.

    ``step`` is an array of two ``state`` values: the state after a fragment and its delimiter when starting outside
    quotes, and when starting inside. Each fragment that starts outside quotes at ``depth`` begins a new record.
    """
    line = F.col("_place.line")
    block = F.struct(
        "_place.file_block_start", F.shiftright(line, BLOCK_BITS).alias("nth")
    )
    # Materialize the fragments to pin the split boundaries, which could differ on a second scan.
    with_transitions = fragments.select(
        "_file", block.alias("block"), line, "text", step.alias("step")
    )
    materialized = materialize(with_transitions, "pieces", compression="zstd")
    numbered = _assign_record_numbers(
        materialized, materialize(_index_record_starts(materialized, depth), "blocks")
    )
    size_bytes = F.sum(F.octet_length("text") + 1).alias("bytes")
    grouped_by_part = numbered.filter(~F.col("is_record")).groupBy(
        *_BLOCK_KEY, "record_no", "nth", "starts"
    )
    parts = materialize(
        grouped_by_part.agg(_concat_in_order("line", delimiter), size_bytes),
        "parts",
        compression="zstd",
    )
    _check_record_sizes(parts)
    is_complete = (F.col("nth") > 0) & (F.col("nth") < F.col("starts"))
    boundary_records = (
        parts.filter(~is_complete)
        .groupBy("_file", "record_no")
        .agg(_concat_in_order("block", delimiter))
    )
    single_fragment_records, in_block_records = (
        df.select(*boundary_records.columns)
        for df in (numbered.filter("is_record"), parts.filter(is_complete))
    )
    return single_fragment_records.union(in_block_records).union(boundary_records)


def _index_record_starts(fragments: DataFrame, depth: int) -> DataFrame:
    """Build a bitmap index of the record starts in each block.

    ``starts`` counts the records that start in the block, and ``first`` is the number of the first record it overlaps.
    ``words`` has one bit per fragment from ``first_line`` on, set if the fragment starts a record, and ``earlier``
    counts the bits set before each word.
    """
    line = F.col("line")
    changes_state = F.col("step") != F.array(state(0), state(1))
    transitions = F.sort_array(
        F.collect_list(F.when(changes_state, F.struct(line, "step")))
    )["step"].alias("steps")
    block_transition = F.array(
        *[F.aggregate("steps", state(quoted), _after) for quoted in (0, 1)]
    )
    blocks = (
        fragments.groupBy(*_BLOCK_KEY)
        .agg(transitions, F.min(line).alias("first_line"))
        .withColumn("step", block_transition)
    )
    file_window = Window.partitionBy("_file").orderBy("block")
    block_window = Window.partitionBy(*_BLOCK_KEY)
    file_first_line = F.when(
        F.row_number().over(file_window) == 1, F.col("first_line")
    ).alias("opening_line")
    initial_state = F.col("before").alias("entry")
    block_states = _prefix_scan_state(
        blocks.drop("steps"), file_window, state(0)
    ).select(*_BLOCK_KEY, "first_line", initial_state, file_first_line)
    is_record_start = (F.col("before") == state(0, depth)) & ~line.eqNullSafe(
        F.col("opening_line")
    )
    word_index, bit_index = _bitmap_position(line)
    set_bit_count = F.bit_count("bits")
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits", "earlier")))
    return (
        _prefix_scan_state(
            fragments.join(block_states, _BLOCK_KEY),
            block_window.orderBy(line),
            F.col("entry"),
        )
        .groupBy(*_BLOCK_KEY, "first_line", word_index.alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", is_record_start.cast("bigint"), bit_index)
            ).alias("bits")
        )
        .withColumn(
            "earlier",
            (
                F.sum(set_bit_count).over(block_window.orderBy("word")) - set_bit_count
            ).cast("int"),
        )
        .groupBy(*_BLOCK_KEY, "first_line")
        .agg(
            sorted_words["bits"].alias("words"),
            sorted_words["earlier"].alias("earlier"),
            F.sum(set_bit_count).alias("starts"),
        )
        .withColumn("first", F.sum("starts").over(file_window) - F.col("starts") + 1)
    )


def _assign_record_numbers(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each fragment's ``record_no``, and ``is_record`` to flag fragments that are a complete record.

    ``nth`` is the record's position among those that start in the block; 0 is the record already in progress.
    """

    def starts_record(line: Column) -> Column:
        word_index, bit_index = _bitmap_position(line)
        return F.bit_get(F.get("words", word_index), bit_index).eqNullSafe(1)

    line = F.col("line")
    word_index, bit_index = _bitmap_position(line)
    rank_in_block = F.get("earlier", word_index) + F.bit_count(
        F.call_function("shiftleft", F.get("words", word_index), 63 - bit_index)
    )
    is_record = (starts_record(line) & starts_record(line + 1)).alias("is_record")
    columns = [
        *_BLOCK_KEY,
        line,
        "text",
        "starts",
        rank_in_block.alias("nth"),
        (F.col("first") + rank_in_block).alias("record_no"),
        is_record,
    ]
    if (
        blocks.agg(F.sum(F.array_size("words"))).first()[0] or 0
    ) <= MAX_BROADCAST_WORDS:
        return fragments.join(F.broadcast(blocks), _BLOCK_KEY).select(*columns)
    return materialize(
        fragments.join(blocks.hint("shuffle_hash"), _BLOCK_KEY).select(*columns),
        "placed",
        compression="zstd",
    )


def _bitmap_position(line: Column) -> tuple[Column, Column]:
    offset = (line - F.col("first_line")).cast("int")
    return F.shiftright(offset, 6), offset % 64


def _after(before: Column, step: Column) -> Column:
    transition = step[before["quoted"]]
    return state(transition["quoted"], before["depth"] + transition["depth"])


def _prefix_scan_state(
    rows: DataFrame, ordered_window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the parser state ``before`` each row: ``initial_state`` with all preceding transitions applied.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The state can therefore be
    derived from the last reset and the number of toggles since.
    """
    preceding_rows = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_unquoted, from_quoted = (F.col("step")[quoted]["quoted"] for quoted in (0, 1))
    last_reset = F.last(
        F.when(from_unquoted == from_quoted, from_unquoted - F.col("swaps")),
        ignorenulls=True,
    )
    depth_change = F.sum(F.col("step")[F.col("quoted")]["depth"]).over(preceding_rows)
    return (
        rows.withColumn(
            "swaps", F.count_if(from_unquoted > from_quoted).over(preceding_rows)
        )
        .withColumn(
            "quoted",
            (
                (
                    F.coalesce(last_reset.over(preceding_rows), initial_state["quoted"])
                    + F.col("swaps")
                )
                % 2
            ).cast("int"),
        )
        .withColumn(
            "before",
            state(
                F.col("quoted"), initial_state["depth"] + or_default(depth_change, 0)
            ),
        )
    )


def _check_record_sizes(parts: DataFrame) -> None:
    sizes = (
        parts.filter(F.col("nth") == 0)
        .groupBy("_file", "record_no")
        .agg(F.sum("bytes").alias("bytes"))
    )
    if oversized := sizes.filter(F.col("bytes") > MAX_RECORD_BYTES).first():
        raise CorruptInputError(
            f"{oversized['_file']} has a record of over {MAX_RECORD_BYTES} bytes; is a quote or bracket never closed?"
        )


def _concat_in_order(order_column: str, delimiter: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_column, "text")))["text"], delimiter
    ).alias("text")
