"""A CSV reader that splits files across tasks even when quoted values contain line breaks.

Spark splits text files into line-aligned byte ranges, but a task cannot tell whether its range
starts inside a quoted value. The first pass therefore summarises each range for both start states:
whether it ends inside quotes, and how many records start in it. A prefix scan over the summaries
resolves each range's actual start state and first record number. The second pass joins lines into
records and parses them. Only fragments of records that span a range or batch boundary are shuffled.
"""

import csv
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import Any
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.reporting import observe_counts
from forecourt.shipping import distribute_package
from forecourt.sources.scratch import new_scratch_path

# A record's source file, its number within that file, and its row number across all files.
LINEAGE_COLUMNS = ("source_file", "record_no", "source_row")

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# A quote opens a quoted value only at the start of a field; anywhere else it is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*'
_FIELDS_THEN_OPEN_QUOTE_PATTERN = (
    rf'(?:(?:{_OPEN_QUOTE_PATTERN}")?(?:[^",][^,]*)?,)*{_OPEN_QUOTE_PATTERN}'
)
# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_FIELDS_THEN_OPEN_QUOTE_PATTERN}$",
    rf'^(?:[^"]|"")*(?:"(?:[^",][^,]*)?,{_FIELDS_THEN_OPEN_QUOTE_PATTERN})?$',
)
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'

_RANGE_SUMMARY_SCHEMA = "file string, start long, first_line binary, ends_quoted array<int>, begun array<long>"
_FRAGMENT_SCHEMA = "_text binary, _header long, _place long, _whole boolean, record_no long, source_row long"

Batches = Iterator[pa.RecordBatch]
ByteRange = tuple[str, int]


@dataclass(frozen=True)
class _RangeStartState:
    """Parser state at the start of a byte range. The header counts as record 0 of its file."""

    header: int
    in_quotes: bool
    last_record: int
    rows_before_file: int


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    file_order: Callable[[str], Any] = unquote,
    subfolders: bool = False,
) -> DataFrame:
    """Read CSV files or directories into a staged DataFrame of strings plus ``LINEAGE_COLUMNS``.

    Each file is parsed with its own header, and column names match case-insensitively. Missing
    columns and empty or missing fields are null. Fields beyond the header are ignored, blank lines
    are skipped, and lines may end with LF or CRLF. Rows are numbered in file path order, unless
    ``file_order`` gives another sort key. Partition directories become columns, unless
    ``subfolders`` enables recursive lookup. Raises ``FileNotFoundError`` if a path does not exist.
    """
    distribute_package(spark)
    lines_df = _read_lines(_clone_session_with_fixed_splits(spark), paths, subfolders)
    summaries_df = lines_df.select(lines_df.columns[:3]).mapInArrow(
        _summarise_ranges, _RANGE_SUMMARY_SCHEMA
    )
    headers, start_states = _scan(summaries_df.collect(), file_order)

    metadata_df = lines_df.drop("_text")
    assemble_records = partial(_assemble, spark.sparkContext.broadcast(start_states))
    assembled_df = lines_df.mapInArrow(
        assemble_records, f"{metadata_df.schema.toDDL()}, {_FRAGMENT_SCHEMA}"
    )
    passthrough_columns = [
        *metadata_df.drop("_start").columns,
        "record_no",
        "source_row",
    ]
    column_exprs = _build_column_exprs(headers, taken=assembled_df.columns)
    fragment_exprs = ["_header", "_start", "_place", "if(_whole, NULL, _text) AS _text"]
    parsed_df = assembled_df.withColumn(
        "_values", _values(F.when(F.col("_whole"), F.col("_text")))
    )
    parsed_df = parsed_df.selectExpr(
        *column_exprs, *passthrough_columns, *fragment_exprs
    )
    observed_df, observation = observe_counts(
        parsed_df, torn=F.col("_text").isNotNull()
    )
    observed_df.write.parquet(path := new_scratch_path(spark, "records"))

    if observation.get["torn"]:
        fragments_df = (
            spark.read.schema(parsed_df.schema).parquet(path).where("_text IS NOT NULL")
        )
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("_start", "_place", "_text"))
        )["_text"]
        text = F.array_join(sorted_fragments.cast("array<string>"), "\n")
        merged_df = fragments_df.groupBy(
            *map(quoted, passthrough_columns), "_header"
        ).agg(_values(text).alias("_values"))
        merged_df.selectExpr(*column_exprs, *passthrough_columns).write.parquet(
            path, mode="append"
        )
    records_df = (
        spark.read.schema(parsed_df.schema).parquet(path).where("_text IS NULL")
    )
    return records_df.drop("_header", "_start", "_place", "_text")


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so both passes get the same file splits, even if executors come or go."""
    session = spark.newSession()
    settings = {
        MIN_SPLITS_SETTING: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for name, value in settings.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # Attaching to a running session can leave configs in it that only apply at startup.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return session


def _read_lines(
    spark: SparkSession, paths: str | list[str], subfolders: bool
) -> DataFrame:
    """Read each line with its file path, byte range offset and any partition columns."""
    try:
        lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=subfolders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no CSV file at {paths}") from error
    return lines_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS _start",
        "binary(value) AS _text",
        *map(quoted, lines_df.columns[1:]),
    )


def _group_by_range(batches: Batches) -> Iterator[tuple[ByteRange, Batches]]:
    def split_at_range_boundaries() -> Batches:
        for batch in filter(len, batches):
            key_changes = (pc.not_equal(key[1:], key[:-1]) for key in batch.columns[:2])
            boundaries = np.flatnonzero(pc.or_(*key_changes)) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_at_range_boundaries(),
        lambda batch: (batch[0][0].as_py(), batch[1][0].as_py()),
    )


class _QuoteStateTransitions:
    """Per-line transitions between the two parser states: inside and outside quotes."""

    def __init__(self, texts: pa.Array) -> None:
        matches = (
            pc.match_substring_regex(texts, pattern)
            for pattern in _ENDS_IN_QUOTES_PATTERNS
        )
        self._from_outside, from_inside = map(np.asarray, matches)
        is_fixed = np.append(True, self._from_outside == from_inside)
        self._last_fixed = np.maximum.accumulate(np.arange(len(is_fixed)) * is_fixed)
        self._is_blank = np.asarray(pc.is_in(texts, pa.array([b"", b"\r"], texts.type)))

    def walk(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the state before each line and after the last, and a mask of record starts.

        A line either sets the state to a fixed value, preserves it or flips it. The state is
        therefore the last fixed value, XORed with the parity of the flips since then.
        """
        flips = np.append(in_quotes, self._from_outside)
        parity = np.logical_xor.accumulate(flips)
        states = parity ^ (parity ^ flips)[self._last_fixed]
        return states, ~states[:-1] & ~self._is_blank


def _summarise_ranges(batches: Batches) -> Batches:
    for (file, start), range_batches in _group_by_range(batches):
        in_quotes = [False, True]
        record_counts = [0, 0]
        first_line = None
        for batch in range_batches:
            transitions = _QuoteStateTransitions(batch["_text"])
            for start_state in (1, 0):
                states, is_record_start = transitions.walk(in_quotes[start_state])
                in_quotes[start_state], record_counts[start_state] = (
                    states[-1],
                    record_counts[start_state] + is_record_start.sum(),
                )
            if start == 0 and first_line is None and is_record_start.any():
                first_line = batch["_text"][is_record_start.argmax()].as_py()
        yield pa.record_batch(
            {
                "file": [file],
                "start": [start],
                "first_line": pa.array([first_line], pa.binary()),
                "ends_quoted": [np.array(in_quotes, np.int32)],
                "begun": [record_counts],
            }
        )


def _scan(
    summaries: list[Row], file_order: Callable[[str], Any]
) -> tuple[list[list[str]], dict[ByteRange, _RangeStartState]]:
    """Return the distinct headers and the start state of each byte range.

    There is one summary per range, so the list is only as long as Spark's own list of file splits.
    """
    header_ids, start_states, total_rows = {}, {}, 0
    summaries.sort(
        key=lambda summary: (file_order(summary.file), summary.file, summary.start)
    )
    for file, file_summaries in groupby(summaries, attrgetter("file")):
        header_id = None
        in_quotes = False
        last_record = -1
        for summary in file_summaries:
            if summary.first_line is not None:
                header_id = header_ids.setdefault(
                    bytes(summary.first_line), len(header_ids)
                )
            start_states[file, summary.start] = _RangeStartState(
                header_id or 0, in_quotes, last_record, total_rows
            )
            last_record += summary.begun[in_quotes]
            in_quotes = bool(summary.ends_quoted[in_quotes])
        if header_id is None and last_record >= 0:
            raise ValueError(f"{file} does not begin with a header")
        total_rows += max(last_record, 0)
    return [
        next(csv.reader([line.decode(errors="replace")])) for line in header_ids
    ], start_states


def _assemble(entries: Broadcast, batches: Batches) -> Batches:
    """Join each batch's lines into records, emitting fragments for records that span batches."""
    for byte_range, range_batches in _group_by_range(batches):
        start_state = entries.value[byte_range]
        in_quotes = start_state.in_quotes
        last_record = start_state.last_record
        for batch_index, batch in enumerate(range_batches):
            states, is_record_start = _QuoteStateTransitions(batch["_text"]).walk(
                in_quotes
            )
            record_numbers = last_record + np.cumsum(is_record_start)
            in_quotes = states[-1]
            last_record = record_numbers[-1]
            data_indices = np.flatnonzero(
                (is_record_start | states[:-1]) & (record_numbers > 0)
            )
            offsets = np.flatnonzero(
                np.diff(record_numbers[data_indices], prepend=-1, append=-2)
            )
            first_indices = data_indices[offsets[:-1]]
            last_indices = data_indices[offsets[1:] - 1]
            lines = batch["_text"].take(data_indices)
            lines_by_record = pa.ListArray.from_arrays(offsets.astype(np.int32), lines)
            metadata = batch.drop_columns("_text").take(first_indices)
            yield pa.record_batch(
                {
                    **dict(zip(metadata.schema.names, metadata.columns)),
                    "_text": pc.binary_join(
                        lines_by_record, pa.scalar(b"\n", lines.type)
                    ),
                    "_header": np.full(len(first_indices), start_state.header),
                    "_place": np.full(len(first_indices), batch_index),
                    "_whole": is_record_start[first_indices]
                    & ~states[last_indices + 1],
                    "record_no": record_numbers[first_indices],
                    "source_row": record_numbers[first_indices]
                    + start_state.rows_before_file,
                }
            )


def _values(record: Column) -> Column:
    """Split a record into unquoted fields. Partially quoted fields are left unchanged."""

    def strip_quotes(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(
            field
        )

    line = F.concat(F.lit(","), F.rtrim(record.cast("string"), F.lit("\r")))
    return F.transform(F.regexp_extract_all(line, F.lit(_FIELD_PATTERN)), strip_quotes)


def _build_column_exprs(
    headers: Sequence[Sequence[str]], taken: Sequence[str]
) -> list[str]:
    """Build a SQL expression per column that selects its field using the record's own header."""
    canonical_names, positions = {}, defaultdict(dict)
    for header_id, header in enumerate(headers):
        for position, name in enumerate(header):
            name = name or f"_c{position}"
            positions[canonical_names.setdefault(name.lower(), name)].setdefault(
                header_id, position
            )
    column_exprs = []
    for name, position_by_header in positions.items():
        positions_sql = ", ".join(
            str(position_by_header.get(header_id, -1))
            for header_id in range(len(headers))
        )
        if name.lower() not in taken:
            field_expr = f"get(_values, array({positions_sql})[int(_header)])"
            column_exprs.append(
                f"if({field_expr} = '', NULL, {field_expr}) AS {quoted(name)}"
            )
    return column_exprs
