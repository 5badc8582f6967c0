"""Split blocks of Latin-1 CSV into records and parse the records into table rows.

Records with too few fields are padded with nulls. Records with too many are rejected, because the
misaligned values cannot be identified. Values are not trimmed and rows are not deduplicated.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.lookups import decode
from firmatlas.functions.text import Text
from firmatlas.sources.archives import ORIGIN, staged_blocks
from firmatlas.sources.schemas import COLUMNS, NULL_MARKERS
from firmatlas.sources.unzip import FIELD, RECORD
from firmatlas.workspace import materialize

# Records are numbered within runs of this many blocks first, so no task sorts a whole member.
BLOCKS_PER_RUN = 4096

# Fields are ';'-delimited, quotes are escaped by doubling, and backslashes are literal.
RECORD_FORMAT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    # The default is NUL, which drops NULs from the data. This character cannot occur in Latin-1.
    "charToEscapeQuoteEscaping": "\N{SYMBOL FOR ESCAPE}",
}


@contextmanager
def staged_rows(landed: DataFrame, kind: str) -> Iterator[DataFrame]:
    """Yield the rows of one kind from the landed archives, to be read once inside the context."""
    with staged_blocks(landed, [kind]) as blocks:
        yield parse_table_rows(split_blocks(blocks), kind)


def load_rows(landed: DataFrame, kind: str) -> DataFrame:
    """Load the rows of one kind from the landed archives into a scratch table."""
    with staged_rows(landed, kind) as rows:
        return materialize(rows)


def split_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block with its ``records``, their count and the ``rejected`` subset.

    Each record holds its raw text and a ``fields`` count, which is only computed if the record
    has enough ';' characters to exceed the expected field count.
    """

    def with_field_count(record: Column) -> Column:
        up_to_last_field = F.call_function(
            "substring_index", record, F.lit(";"), expected_field_count()
        )
        has_extra_delimiters = F.octet_length(up_to_last_field) < F.octet_length(record)
        field_count = F.when(
            has_extra_delimiters, F.array_size(split_raw_fields(record))
        )
        return F.struct(record.alias("record"), field_count.alias("fields"))

    record_blocks = blocks.withColumn(
        "records", F.transform(_split_block_records(), with_field_count)
    ).drop("block")
    indexed = F.transform(
        "records", lambda record, index: record.withField("index", index)
    )
    rejected = F.filter(
        indexed, lambda record: record["fields"] > expected_field_count()
    )
    return record_blocks.withColumns(
        {"n_records": F.array_size("records"), "rejected": rejected}
    )


def parse_table_rows(
    record_blocks: DataFrame, kind: str, markers: Collection[str] = NULL_MARKERS
) -> DataFrame:
    """Parse the valid records of one kind into their table's columns, keeping ``folder``."""
    columns = COLUMNS[kind]
    # With a non-outer generator, Spark would split each block again to check whether it is empty.
    records = record_blocks.filter(F.col("kind") == kind).select(
        "folder", F.inline_outer("records")
    )
    valid_records = records.filter(
        F.isnotnull("record") & (F.zeroifnull("fields") <= len(columns))
    )
    fields = F.from_csv(
        "record", ", ".join(f"{name} string" for name in columns), RECORD_FORMAT
    )
    # The generator blocks predicate pushdown, which would otherwise parse each record twice.
    return _replace_null_markers(
        valid_records.select("folder", F.inline(F.array(fields))), columns, markers
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per raw ``record``, with its origin columns."""
    return blocks.select(*ORIGIN, F.explode(_split_block_records()).alias("record"))


def get_rejected_records(record_blocks: DataFrame) -> DataFrame:
    """Return the origin, record number, field count and text of records with too many fields.

    Numbering records within a member requires each block's offset. Offsets are computed without
    the record text and joined back by block, so even a fully rejected member stays distributed.
    """
    block_keys = ["file_id", "member_no", "block_no"]
    blocks_with_rejects = record_blocks.filter(F.array_size("rejected") > 0).join(
        _compute_record_offsets(record_blocks), block_keys
    )
    records = blocks_with_rejects.select(*ORIGIN, "earlier", F.inline("rejected"))
    record_no = (F.col("earlier") + F.col("index") + 1).alias("record_no")
    return records.select(*ORIGIN, record_no, "fields", "record")


def expected_field_count() -> Column:
    """Return the number of columns in the table for a record's kind."""
    return decode("kind", {kind: len(columns) for kind, columns in COLUMNS.items()})


def split_raw_fields(record: Text = "record") -> Column:
    """Split a record into raw fields, preserving quotes. A quoted ';' is not a delimiter."""
    # The first alternative is a fast path for the common case: a quoted field without escapes.
    field_pattern = F.lit(rf';("[^"]*"(?=;)|{FIELD})')
    return F.regexp_extract_all(F.concat(F.lit(";"), record), field_pattern, 1)


def _split_block_records() -> Column:
    """Decode a block and split it into records, dropping line terminators and empty lines."""
    text = F.decode("block", "ISO-8859-1")
    return F.regexp_extract_all(text, F.lit(rf"(?!\r?\n|\z){RECORD}"), 0)


def _replace_null_markers(
    rows: DataFrame, columns: Sequence[str], markers: Collection[str]
) -> DataFrame:
    """Replace empty strings and null markers with nulls.

    One SQL statement is much faster to build than 30 Column expressions.
    """
    params = {f"marker_{i}": marker for i, marker in enumerate(["", *markers])}
    placeholders = ", ".join(f":{param}" for param in params)
    select_list = ", ".join(
        f"IF({name} IN ({placeholders}), NULL, {name}) AS {name}" for name in columns
    )
    return rows.sparkSession.sql(
        f"SELECT folder, {select_list} FROM {{rows}}", params, rows=rows
    )


def _compute_record_offsets(record_blocks: DataFrame) -> DataFrame:
    """Count the records that precede each block within its member, as ``earlier``."""

    def count_preceding_records(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("file_id", "member_no", *partition_cols).orderBy(
            order_col
        )
        return F.sum("n_records").over(window) - F.col("n_records")

    run_keys = ["file_id", "member_no", "run"]
    blocks = record_blocks.withColumn(
        "run", F.floor(F.col("block_no") / BLOCKS_PER_RUN)
    )
    runs = blocks.groupBy(*run_keys).agg(F.sum("n_records").alias("n_records"))
    runs = runs.select(*run_keys, count_preceding_records("run").alias("before_run"))
    blocks = blocks.select(
        *run_keys,
        "block_no",
        count_preceding_records("block_no", "run").alias("in_run"),
    )
    offset = (F.col("before_run") + F.col("in_run")).alias("earlier")
    return blocks.join(runs, run_keys).select(
        "file_id", "member_no", "block_no", offset
    )
