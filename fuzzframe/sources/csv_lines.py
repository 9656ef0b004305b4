"""Raw lines of incoming CSV files: bind cells by header name, type them, quarantine bad lines.

Every file's line 0 is its header.  Headers may order the measures
differently, lack some of them or add unknown columns, so cells are bound by
name: the position of each known measure is looked up in the file's header
array.  A line is bad when its cell count differs from its header's
(``cell_count``) or when a non-empty cell of a known measure, other than NaN,
is not a decimal number (``not_numeric``).  Lines of a file whose header has
not been seen are reported as ``no_header``.

All of it is built-in string and array expressions; the only shuffle is the
join of data lines with their file's header (one row per file), which
adaptive execution broadcasts when small and splits when one file is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuzzframe.schema import LABEL, MEASURES
from fuzzframe.sources.tables import class_from_path

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INBOX_COLUMNS = MEASURES + [LABEL]


def _clean_line() -> F.Column:
    return F.regexp_replace(F.col("line"), r"\r+$", "")


def _cells(line: F.Column) -> F.Column:
    return F.transform(F.split(line, ",", -1), lambda c: F.trim(c))


def split_lines(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines): one header array per file, and each data line's cell array."""
    headers = (csv_lines.where(F.col("line_no") == 0)
               .select("file_path", _cells(_clean_line()).alias("header")))
    data = (csv_lines.where(F.col("line_no") > 0)
            .select("file_path", "line_no", "line", _cells(_clean_line()).alias("cells")))
    return headers, data


def bind_cells(lines: DataFrame, columns: Sequence[str] = INBOX_COLUMNS) -> DataFrame:
    """From ``header`` and ``cells`` arrays: a ``reason`` (NULL when good) and one double per column.

    The number check walks header and cells together with one ``zip_with``
    (cells of unknown columns are skipped), so the check is one compact
    expression however many columns there are.
    """
    header, cells = F.col("header"), F.col("cells")
    known = F.array(*[F.lit(c) for c in columns])

    def is_bad(name, cell):
        return (F.array_contains(known, name) & (cell != "") & (F.lower(cell) != "nan")
                & ~cell.rlike(NUMBER_PATTERN))

    bad_cell = F.exists(F.zip_with(header, cells, is_bad), lambda b: F.coalesce(b, F.lit(False)))
    reason = (F.when(header.isNull(), F.lit("no_header"))
              .when(F.size(cells) != F.size(header), F.lit("cell_count"))
              .when(bad_cell, F.lit("not_numeric")))
    staged = lines.withColumn("reason", reason)
    good = F.col("reason").isNull()
    values = {}
    for c in columns:
        pos = F.array_position(header, c).cast("int")
        text = F.when(pos > 0, F.try_element_at(cells, pos))
        values[c] = F.when(good & (text != "") & (F.lower(text) != "nan"), text.try_cast("double"))
    return staged.withColumns(values)


def parse_inbox(csv_lines: DataFrame, patient_files: DataFrame | None = None,
                columns: Sequence[str] = INBOX_COLUMNS) -> DataFrame:
    """Every data line with its reason (NULL when good), its typed values and, given the manifest, its patient.

    Both joins (header, manifest) run on narrow rows before the cells are
    bound, so the wide projections come last in the plan.
    """
    headers, data = split_lines(csv_lines)
    joined = data.join(headers, "file_path", "left")
    if patient_files is not None:
        joined = joined.join(patient_files.select("file_path", "patient_id"), "file_path", "left")
    return bind_cells(joined, columns)


def typed_rows(parsed: DataFrame, columns: Sequence[str] = INBOX_COLUMNS) -> DataFrame:
    """Good lines as observation rows with the folder's class (``parsed`` must carry ``patient_id``)."""
    good = parsed.where(F.col("reason").isNull())
    return good.select("file_path", "line_no", "patient_id", class_from_path("file_path").alias("class_name"),
                       *columns)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with their raw text and the reason they failed."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
