"""Read CSV files that are too large for one task in parallel, with the same result as reading them whole.

Spark's CSV source cannot split a file whose quoted fields may contain line breaks. This module instead reads a file
as *chunks* of complete lines across many tasks. A chunk starts either inside or outside a quoted field, so the shared
CSV grammar computes its ending quote state for both cases. Propagating those states through the file gives each
chunk's actual starting state. Only chunks that start inside a quoted field need repair: the remainder of that record
is moved to the chunk where the record began.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    expr,
    is_valid_utf8,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from wardlens.functions import csv_text
from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import join_lines
from wardlens.runtime import run_concurrently, materialize, create_temp_dir
from wardlens.sources.storage import read_table

FILE_COLUMNS = ("file_id", "file_path", "file_name", "vintage", "arrived_at")


def materialize_by_file_type(df: DataFrame) -> DataFrame:
    """Write chunks or splits to shared storage, partitioned by `file_name` for parallel reads and per-table pruning."""
    path = create_temp_dir(df.sparkSession, "pieces")
    # Small row groups limit how much text a reader decompresses at once.
    row_group_options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 4,
    }
    df.write.options(**row_group_options).partitionBy("file_name").parquet(
        path, "append"
    )
    return read_table(df.sparkSession, path, df.schema)


def read_chunks(
    text_lines: DataFrame, metadata_columns: Mapping[str, Column]
) -> DataFrame:
    """Convert a scan of LF-delimited lines to chunks of decoded `text`, with their file's `encoding` and `length`.

    `metadata_columns` derives the other file columns from `url`. Concatenating a file's chunks in `place` order
    reproduces its text exactly. `edge` is null for chunks of complete records that can be parsed as is.
    """
    lines = text_lines.selectExpr(
        "_metadata.file_path AS url",
        "_metadata.file_modification_time AS arrived_at",
        "_metadata.file_size AS length",
        "_metadata.file_block_start AS block",
        "binary(value) AS content",
    )
    # Quotes, commas and line endings are the same bytes in UTF-8 and Latin-1.
    text = decode("content", "ISO-8859-1")
    chunk_properties = {
        "place": struct("block", monotonically_increasing_id().alias("number")),
        "size": length("content"),
        "is_utf8": is_valid_utf8(col("content").cast("string")),
        "is_filled": csv_text.first_record(text) != "",
        "opens": csv_text.ends_inside_quotes(text),
        "stays_open": csv_text.ends_inside_quotes(concat(lit('"'), text)),
        "can_end_record": length(csv_text.record_remainder(text)) < length("content"),
    }
    raw_chunks = lines.mapInArrow(join_lines, lines.schema).withColumn(
        "content", concat("content", lit(b"\n"))
    )
    chunks = materialize_by_file_type(
        raw_chunks.withColumns({**metadata_columns, **chunk_properties}).drop(
            "url", "block"
        )
    )

    boundary_chunks, file_encodings = run_concurrently(
        chunks.sparkSession,
        lambda: materialize(_find_boundary_chunks(chunks)),
        lambda: materialize(_detect_file_encodings(chunks)),
    )
    enriched_chunks = lookup_join(
        chunks.join(boundary_chunks, ["file_id", "place"], "left"),
        file_encodings,
        ["file_id"],
    )
    content = when(
        expr("edge.is_last AND lacks_line_end"), expr("substr(content, 1, size - 1)")
    )
    content = content.otherwise(col("content"))
    is_latin1 = col("encoding") == csv_text.LATIN1
    bom = when(
        is_latin1 & expr("edge.is_first AND has_mark"), lit(csv_text.BYTE_ORDER_MARK)
    ).otherwise(b"")
    decoded = when(is_latin1, decode(concat(bom, content), "ISO-8859-1")).otherwise(
        content.cast("string")
    )
    return enriched_chunks.select(
        *FILE_COLUMNS, "length", "encoding", decoded.alias("text"), "place", "edge"
    )


def _detect_file_encodings(chunks: DataFrame) -> DataFrame:
    """Detect each file's encoding.

    The line reader hides a byte order mark and a missing trailing newline, so both are inferred from the file size.
    """
    size_diff = F.max("length") - F.sum("size")
    has_bom = size_diff > 0
    utf8_encoding = when(has_bom, csv_text.UTF8_BOM).otherwise(csv_text.UTF8)
    return chunks.groupBy("file_id").agg(
        when(bool_and("is_utf8"), utf8_encoding)
        .otherwise(csv_text.LATIN1)
        .alias("encoding"),
        has_bom.alias("has_mark"),
        (pmod(size_diff, len(csv_text.BYTE_ORDER_MARK)) != 0).alias("lacks_line_end"),
    )


def _find_boundary_chunks(chunks: DataFrame) -> DataFrame:
    """Find chunks that start or end inside quotes, end their file, or may contain its header. Reads metadata only."""
    file_window = Window.partitionBy("file_id").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A chunk preserves the quote state, toggles it, or resets it to a fixed value.
    # The current state follows from the last reset and the parity of the toggles since then.
    reset_state = expr("IF(opens = stays_open, int(opens) + flips, NULL)")
    ends_inside = (
        coalesce(last(reset_state, ignorenulls=True).over(file_window), lit(0))
        + col("flips")
    ) % 2 == 1
    boundary_info = struct(
        "starts_inside",
        last(expr("IF(NOT starts_inside OR can_end_record, place, NULL)"), True)
        .over(preceding_window)
        .alias("continues"),
        isnull(lag("place").over(file_window)).alias("is_first"),
        isnull(lead("place").over(file_window)).alias("is_last"),
    )
    return (
        chunks.withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(file_window)
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumns(
            {
                "edge": boundary_info,
                "may_hold_header": count_if("is_filled").over(preceding_window) == 0,
            }
        )
        .filter("starts_inside OR ends_inside OR may_hold_header OR edge.is_last")
        .select("file_id", "place", "edge")
    )


def chunks_to_splits(chunks: DataFrame) -> DataFrame:
    """Convert chunks to splits with the file's `header`, a `body` of complete records and an `is_first` flag."""
    record_remainder = when(
        col("edge.starts_inside"), csv_text.record_remainder("text")
    ).otherwise("")
    fragments_expr = """inline(array(
        struct(coalesce(edge.continues, place) AS piece, head AS fragment),
        struct(place AS piece, substr(text, length(head) + 1) AS fragment)))"""
    realigned_chunks = materialize_by_file_type(
        chunks.filter("edge IS NOT NULL")
        .withColumn("head", record_remainder)
        .selectExpr(*FILE_COLUMNS, "place", fragments_expr)
        .groupBy(*FILE_COLUMNS, "piece")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, fragment))).fragment, '') AS body"
            )
        )
    )
    header = csv_text.first_record("body")
    header_split = F.min(
        struct((header == "").alias("is_blank"), "piece", header.alias("header"))
    )
    headers = materialize(
        realigned_chunks.groupBy("file_id").agg(header_split.alias("opening"))
    )

    splits = realigned_chunks.union(
        chunks.filter("edge IS NULL").select(*FILE_COLUMNS, "place", "text")
    )
    is_first = expr("piece = opening.piece")
    return lookup_join(splits, headers, ["file_id"]).select(
        *FILE_COLUMNS,
        "opening.header",
        when(is_first, csv_text.drop_first_record("body"))
        .otherwise(col("body"))
        .alias("body"),
        is_first.alias("is_first"),
    )
