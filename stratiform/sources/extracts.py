"""CSV records from physical lines, at any file size.

Input is one row per physical line: ``(file_name, line_no, line)``, as a
table of delivered extracts holds them or as :func:`stratiform.sources.text_files.read_raw_lines`
reads them from a folder. A record may span several lines when a quoted
field holds a line break, so a line starts a new record exactly when the
lines before it leave no quoted field open. Quotes within an unquoted field
are ordinary text.

Lines are shuffled once, by (file, block of lines), so a file holding a large
share of all lines is spread over many tasks. What a line does to an open or
closed quote is known from the line alone: it keeps the state, turns it
round, or sets it. Window passes per block (one sort) follow the state for
both cases, the block starting within a quoted field or not. A small table of
blocks, folded from their lines in order, tells which case holds and how many
records started before. With it every line knows whether it starts a record
and which record it belongs to.

A line that starts a record and leaves no quote open is a whole record. Only
the lines of multi-line records, which are rare, are gathered by (file,
record) in a second, small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratiform.functions.csv_text import keeps_quote, opens_quote, split_fields, strip_line_end
from stratiform.functions.prefix_sums import DEFAULT_BLOCK


def _with_states(rows: DataFrame, ordered: WindowSpec) -> DataFrame:
    """Add ``state0`` and ``state1``: whether a row starts within a quoted field (1) or not (0), if the
    first row starts outside or inside one. ``to0`` and ``to1`` say how a row ends in either case."""
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col("to0") > F.col("to1")).cast("bigint")).over(before), F.lit(0))
    rows = rows.withColumn("turns", turns)
    rows = rows.withColumn("fixed", F.when(F.col("to0") == F.col("to1"), F.col("to0") + F.col("turns")))
    rows = rows.withColumn("fixed", F.last("fixed", ignorenulls=True).over(before))
    state = lambda first: (F.coalesce("fixed", F.lit(first)) + F.col("turns")) % 2
    return rows.withColumns({"state0": state(0), "state1": state(1)}).drop("turns", "fixed")


def number_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str | None = "line_no",
    line_col: str = "line",
    block_size: int = DEFAULT_BLOCK,
    block_col: str | None = None,
    order_col: str | None = None,
) -> DataFrame:
    """Physical lines with ``record_no`` (1-based within the file) and ``whole``.

    Lines are ordered within a file by ``line_no_col``, blocked by
    ``line_no // block_size``. Alternatively ``block_col`` (non-decreasing
    along the file, such as a file split's byte offset) and ``order_col``
    (order within a block) give the order, and ``line_no`` is computed.
    ``whole`` marks lines that are a complete record by themselves.
    """
    order = order_col or line_no_col
    cols = [
        F.col(f"`{file_col}`").alias("file_name"),
        F.col(f"`{order}`").cast("bigint").alias("__order"),
        F.col(f"`{line_col}`").alias("text"),
    ]
    if block_col is not None:
        cols.append(F.col(f"`{block_col}`").alias("blk"))
    if line_no_col is not None and order_col is None:
        cols.append(F.col(f"`{line_no_col}`").cast("bigint").alias("given_line_no"))
    base = lines.select(*cols)
    if block_col is None:
        base = base.withColumn("blk", F.floor(F.col("__order") / F.lit(block_size)))
    base = base.withColumns(
        {"to0": opens_quote(F.col("text")).cast("bigint"), "to1": keeps_quote(F.col("text")).cast("bigint")}
    )
    in_block = Window.partitionBy("file_name", "blk").orderBy("__order")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines_w = _with_states(base, in_block).withColumns(
        {
            "run0": F.sum(1 - F.col("state0")).over(upto),
            "run1": F.sum(1 - F.col("state1")).over(upto),
            "rn": F.row_number().over(in_block),
        }
    )
    # Per block, from the lines themselves (not the window output, so the
    # windows run once per consumer, not again for this table): how the block
    # ends and how many records start in it, for both states at its start.
    first = {"to0": 0, "to1": 1, "starts0": 0, "starts1": 0}
    step = lambda state, line: F.when(state == 0, line["to0"]).otherwise(line["to1"])
    fold = F.aggregate(
        F.array_sort(F.collect_list(F.struct("__order", "to0", "to1"))),
        F.struct(*(F.lit(value).cast("bigint").alias(name) for name, value in first.items())),
        lambda acc, line: F.struct(
            step(acc["to0"], line).alias("to0"),
            step(acc["to1"], line).alias("to1"),
            (acc["starts0"] + 1 - acc["to0"]).alias("starts0"),
            (acc["starts1"] + 1 - acc["to1"]).alias("starts1"),
        ),
    )
    blocks = base.groupBy("file_name", "blk").agg(fold.alias("fold"), F.count(F.lit(1)).alias("n_lines"))
    blocks = blocks.select("file_name", "blk", "n_lines", "fold.*")
    in_file = Window.partitionBy("file_name").orderBy("blk")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _with_states(blocks, in_file).withColumnRenamed("state0", "inside")
    blocks = blocks.withColumn("starts", F.when(F.col("inside") == 0, F.col("starts0")).otherwise(F.col("starts1")))
    blocks = blocks.withColumn("starts_before", F.coalesce(F.sum("starts").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    blocks = blocks.select("file_name", "blk", "inside", "starts_before", "lines_before")
    joined = lines_w.join(blocks, ["file_name", "blk"])
    record_no = F.col("starts_before") + F.when(F.col("inside") == 0, F.col("run0")).otherwise(F.col("run1"))
    if "given_line_no" in joined.columns:
        line_no = F.col("given_line_no")
    else:
        line_no = F.col("lines_before") + F.col("rn")
    starts = F.when(F.col("inside") == 0, F.col("state0")).otherwise(F.col("state1")) == 0
    return joined.select(
        "file_name",
        line_no.alias("line_no"),
        "text",
        record_no.alias("record_no"),
        (starts & (F.col("to0") == 0)).alias("whole"),
    )


def assemble_records(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str | None = "line_no",
    line_col: str = "line",
    block_size: int = DEFAULT_BLOCK,
    block_col: str | None = None,
    order_col: str | None = None,
) -> DataFrame:
    """One row per CSV record: ``file_name``, ``record_no`` (1-based within the
    file; 1 is the header), ``line_no`` (the physical line it starts on) and
    ``record`` (its text, lines joined by ``\\n``). The CR of a CR LF that ends
    the record is removed; line breaks within quotes stay as they are.

    Blank lines outside quotes are records with empty text; callers skip them.
    Repeated identical lines stay separate records.
    """
    numbered = number_lines(lines, file_col, line_no_col, line_col, block_size, block_col, order_col)
    whole = numbered.where(F.col("whole")).select(
        "file_name", "record_no", "line_no", strip_line_end(F.col("text")).alias("record")
    )
    parts = (
        numbered.where(~F.col("whole"))
        .groupBy("file_name", "record_no")
        .agg(F.min("line_no").alias("line_no"), F.collect_list(F.struct("line_no", "text")).alias("parts"))
    )
    joined = F.array_join(F.transform(F.array_sort("parts"), lambda p: p["text"]), "\n")
    return whole.unionByName(parts.select("file_name", "record_no", "line_no", strip_line_end(joined).alias("record")))


def header_names(fields: Column) -> Column:
    """Final column names for a header's fields.

    A blank name at 0-based position ``i`` becomes ``Unnamed: i``. A name equal,
    ignoring case, to an earlier final name gets ``.k`` appended, with ``k`` the
    smallest positive integer giving a new name. Other names are kept exactly.
    """
    indexed = F.transform(
        fields,
        lambda f, i: F.when(f == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(f),
    )

    def taken(acc: Column, name: Column) -> Column:
        return F.exists(acc, lambda a: F.lower(a) == F.lower(name))

    def add(acc: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(acc) + 1), lambda k: F.concat(name, F.lit("."), k.cast("string"))
        )
        free = F.filter(candidates, lambda c: ~taken(acc, c))
        final = F.when(~taken(acc, name), name).otherwise(F.element_at(free, 1))
        return F.concat(acc, F.array(final))

    return F.aggregate(indexed, F.array().cast("array<string>"), add)


def _fields(records: DataFrame) -> Column:
    return F.col("fields") if "fields" in records.columns else split_fields(F.col("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Records with their raw fields as ``array<string>`` in ``fields``."""
    return records.withColumn("fields", _fields(records))


def file_headers(records: DataFrame) -> DataFrame:
    """Per file: ``file_name`` and ``columns``, the resolved header names."""
    return records.where(F.col("record_no") == 1).select(
        "file_name", header_names(_fields(records)).alias("columns")
    )


def data_records(records: DataFrame) -> DataFrame:
    """Non-blank records after the header, with their raw fields as ``array<string>``."""
    return records.where((F.col("record_no") > 1) & (F.col("record") != "")).withColumn(
        "fields", _fields(records)
    )


def common_header(records: DataFrame) -> list[str]:
    """The header shared by every file; a clear error when files disagree or none has one."""
    headers = file_headers(records).select("columns").distinct().limit(2).collect()
    if not headers:
        raise ValueError("no header line found: the input has no records")
    if len(headers) > 1:
        raise ValueError(
            f"files have different headers, e.g. {headers[0]['columns']} and {headers[1]['columns']}"
        )
    return list(headers[0]["columns"])


def first_line_headers(
    lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line"
) -> DataFrame:
    """Per file: ``file_name``, ``columns`` from its first line, and ``open_quote``.

    Reads only line 1 of each file (a filter the Parquet scan applies), so
    it is cheap. ``open_quote`` is true when the first line leaves a quote
    open, i.e. the header continues on the next line and needs the records.
    """
    text = strip_line_end(F.col(f"`{line_col}`"))
    return lines.where(F.col(f"`{line_no_col}`") == 1).select(
        F.col(f"`{file_col}`").alias("file_name"),
        header_names(split_fields(text)).alias("columns"),
        opens_quote(text).alias("open_quote"),
    )


def common_header_of_lines(lines: DataFrame, **cols) -> list[str] | None:
    """The header every file shares, read from first lines; None when a header spans lines."""
    heads = first_line_headers(lines, **cols)
    rows = heads.groupBy("columns").agg(F.max("open_quote").alias("open")).limit(3).collect()
    if any(r["open"] for r in rows):
        return None
    if not rows:
        raise ValueError("no header line found: the input has no records")
    if len(rows) > 1:
        raise ValueError(f"files have different headers, e.g. {rows[0]['columns']} and {rows[1]['columns']}")
    return list(rows[0]["columns"])
