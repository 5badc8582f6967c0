"""Reference implementations for the archive and page jobs, using only the standard library."""

import csv
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from firmatlas.sources.schemas import (
    COLUMNS,
    KIND_BY_NAME_SUBSTRING,
    NULL_MARKERS,
    UNKNOWN_KIND,
)


class Record(NamedTuple):
    number: int
    text: str
    fields: list[str]


class Member(NamedTuple):
    file: dict
    name: str
    kind: str
    content: bytes

    @property
    def accepted(self) -> list[Record]:
        return [
            r
            for r in parse_records(self.content)
            if len(r.fields) <= len(COLUMNS[self.kind])
        ]

    @property
    def rejected(self) -> list[Record]:
        return [
            r
            for r in parse_records(self.content)
            if len(r.fields) > len(COLUMNS[self.kind])
        ]


def is_archive(file: dict) -> bool:
    return file["file_name"].endswith(".zip") and zipfile.is_zipfile(
        io.BytesIO(file["content"])
    )


def iter_members(files: Iterable[dict]) -> Iterator[Member]:
    for file in filter(is_archive, files):
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        for name in archive.namelist():
            if base_name := name.split("/")[-1].lower():
                kinds = [
                    kind
                    for substring, kind in KIND_BY_NAME_SUBSTRING.items()
                    if substring in base_name
                ]
                yield Member(file, name, [*kinds, UNKNOWN_KIND][0], archive.read(name))


def list_known_members(files: Iterable[dict]) -> list[Member]:
    return [member for member in iter_members(files) if member.kind != UNKNOWN_KIND]


def parse_records(content: bytes) -> list[Record]:
    lines = re.findall(r"[^\n]*\n|[^\n]+", content.decode("latin-1"))
    reader = csv.reader(lines, delimiter=";")
    records = []
    start = 0
    for fields in reader:
        text = "".join(lines[start : reader.line_num])
        start = reader.line_num
        if fields:
            records.append(
                Record(len(records) + 1, re.sub(r"\r?\n\Z", "", text), fields)
            )
    return records


def load_rows(files: Iterable[dict], kind: str) -> list[dict]:
    """Return the accepted rows of the given kind, each with its source folder."""
    return [
        {"folder": member.file["folder"]}
        | dict.fromkeys(COLUMNS[kind])
        | {
            c: v
            for c, v in zip(COLUMNS[kind], record.fields)
            if v and v not in NULL_MARKERS
        }
        for member in iter_members(files)
        if member.kind == kind
        for record in member.accepted
    ]


def extract_file_links(html: str | None) -> list[str]:
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a":
                hrefs.append(dict(reversed(attributes)).get("href"))

    LinkParser().feed(html or "")
    return [href for href in hrefs if href and href != "../" and href[0] != "?"]


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]
