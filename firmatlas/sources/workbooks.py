"""Write Excel workbooks directly from Spark tasks.

A workbook is a ZIP file of XML parts (ECMA-376). Spark renders each row as XML, and Python only
streams that text into the file. All cells are strings, so IDs keep their leading zeros and names
are never interpreted as formulas.
"""

import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.sources.files import new_file
from firmatlas.workspace import qualify_path

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_WORKBOOK = 100_000
SHEET_NAME = "Empresas"
INDEX_SCHEMA = "file_name string, records bigint"

# Static parts of a single-sheet workbook.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{{role}}" Target="{{part}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        role="officeDocument", part="xl/workbook.xml"
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        role="worksheet", part="worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_CELL_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_CELL_END = "</t></is></c>"

# XML-unsafe characters are escaped in the form _x000D_. Literal text that resembles an escape
# sequence has its leading underscore escaped too.
_ESCAPE_PREFIX_PATTERN = re.compile(r"_(?=x[0-9A-Fa-f]{4})")
_UNSAFE_XML_CHARS = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ROWS_PER_WRITE = 1000


def write_workbooks(
    rows: DataFrame, path: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Overwrite ``path`` with a folder of workbooks and return their file names and row counts.

    Tasks write the workbooks alongside the index output, so Spark clears the folder first and
    writes ``_SUCCESS`` only after every workbook is complete. Empty input produces a single
    header-only workbook.
    """
    spark = rows.sparkSession
    rendered_df = rows.select(
        F.concat(F.lit("<row>"), *map(_build_cell_xml, rows.columns), F.lit("</row>"))
    )
    header_cells = "".join(
        f"{_CELL_START}{escape(name)}{_CELL_END}" for name in rows.columns
    )
    write_partition = partial(
        _write_partition_workbooks,
        qualify_path(spark, path),
        f"<row>{header_cells}</row>",
        rows_per_workbook,
    )

    def write_and_read_index(xml_df: DataFrame) -> DataFrame:
        xml_df.mapInArrow(write_partition, INDEX_SCHEMA).write.json(
            path, mode="overwrite"
        )
        return spark.read.json(path, INDEX_SCHEMA, pathGlobFilter="*.json")

    index_df = write_and_read_index(rendered_df)
    return (
        write_and_read_index(spark.sql("SELECT ''")) if index_df.isEmpty() else index_df
    )


def _build_cell_xml(column: str) -> Column:
    text = F.col(column).cast("string")
    for char in "&<>":
        text = F.replace(text, F.lit(char), F.lit(escape(char)))
    return F.coalesce(
        F.concat(F.lit(_CELL_START), text, F.lit(_CELL_END)), F.lit("<c/>")
    )


def _write_partition_workbooks(
    folder: str, header: str, rows_per_workbook: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's workbooks with deterministic names, so task retries overwrite them."""
    rows = (row for batch in batches for row in batch.column(0).to_pylist())
    for workbook_no, first_row in enumerate(rows):
        file_name = f"part-{TaskContext.get().partitionId():05}-{workbook_no:03}.xlsx"
        xml_rows = chain([header, first_row], islice(rows, rows_per_workbook - 1))
        record_count = _write_workbook(folder, file_name, xml_rows) - 1
        yield pa.RecordBatch.from_pydict(
            {"file_name": [file_name], "records": [record_count]}
        )


def _write_workbook(folder: str, file_name: str, xml_rows: Iterable[str]) -> int:
    rows_written = 0
    with (
        new_file(folder, file_name) as file,
        zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as workbook,
    ):
        for part, text in _STATIC_PARTS.items():
            workbook.writestr(part, text)
        with workbook.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>'.encode()
            )
            for chunk in batched(xml_rows, _ROWS_PER_WRITE):
                sheet.write(_escape_unsafe_chars("".join(chunk)).encode())
                rows_written += sum(map(bool, chunk))
            sheet.write(b"</sheetData></worksheet>")
    return rows_written


def _escape_unsafe_chars(xml: str) -> str:
    for pattern in (_ESCAPE_PREFIX_PATTERN, _UNSAFE_XML_CHARS):
        xml = pattern.sub(lambda match: f"_x{ord(match[0]):04X}_", xml)
    return xml
