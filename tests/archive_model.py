"""A slow, simple reference implementation of archive parsing that shares no code with the jobs."""

import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass, field

import pyarrow.parquet as pq

NULL_MARKERS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null NaN nan -NaN -nan None <NA> #NA #N/A".split(),
}
NULL_MARKERS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
_FIELD_PATTERN = re.compile(r'"((?:[^"]|"")*+)("?)|[^;\r\n]*')
_LINE_END_PATTERN = re.compile(r"\r\n|\r|\n|\Z")
_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


@dataclass
class ReferenceMember:
    status: str
    number: int | None = None
    name: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)
    rejected: list[tuple] = field(default_factory=list)

    def total(self) -> float:
        raw_values = (record.get("VL_MERC_POS_FINAL", "") for record in self.records)
        return sum(
            (float(value) for value in raw_values if _NUMBER_PATTERN.fullmatch(value)),
            0.0,
        )


@dataclass
class ReferenceArchive:
    """A planned archive and the CSV members of each of its responses, by ascending response id."""

    source_id: int
    period: str
    dataset: str
    n_listings: int
    responses: dict[int, list[ReferenceMember]]

    @property
    def key(self) -> tuple[int, str]:
        return self.source_id, self.period

    def members(self, choose=max) -> list[ReferenceMember]:
        response_id = choose(self.responses, default=None)
        return self.responses.get(response_id, [ReferenceMember("no_response")])

    @property
    def first(self) -> ReferenceMember:
        return self.members()[0]


def build_reference_archives(data_dir: str) -> list[ReferenceArchive]:
    """Return all planned archives, sorted by feed and period."""
    response_table = pq.read_table(f"{data_dir}/archive_responses.parquet").sort_by(
        "response_id"
    )
    responses = response_table.to_pylist()
    archives = []
    for feed in pq.read_table(f"{data_dir}/fetch_sources.parquet").to_pylist():
        for period, n in Counter(
            p for p in feed["periods"] or [] if p is not None
        ).items():
            url = feed["base_url"] + feed["filename_template"].replace(
                "{period}", period
            )
            members = {
                r["response_id"]: _extract_members(r)
                for r in responses
                if r["url"] == url
            }
            archives.append(
                ReferenceArchive(feed["source_id"], period, feed["dataset"], n, members)
            )
    return sorted(archives, key=lambda archive: archive.key)


def _extract_members(response: dict) -> list[ReferenceMember]:
    if response["http_status"] != 200:
        return [ReferenceMember("http_error")]
    try:
        archive = zipfile.ZipFile(io.BytesIO(response["body"] or b""))
    except zipfile.BadZipFile:
        return [ReferenceMember("bad_zip")]
    members = []
    for member_no, name in enumerate(archive.namelist(), start=1):
        try:
            if name.lower().endswith(".csv"):
                members.append(
                    _parse_csv_member(
                        archive.read(name).decode("latin-1"), member_no, name
                    )
                )
        except zipfile.BadZipFile:
            members.append(ReferenceMember("bad_zip"))
    return members or [ReferenceMember("no_csv")]


def _parse_csv_member(text: str, member_no: int, name: str) -> ReferenceMember:
    member = ReferenceMember("loaded", member_no, name)
    start = 0
    line_no = 1
    while start < len(text):
        fields, error, stop = _record(text, start)
        end = _LINE_END_PATTERN.search(text, stop).end()
        lines = re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text[start:end])
        if not error and len(fields) > len(member.header) > 0:
            error = "too_many_fields"
        if error:
            member.rejected.append(
                (line_no, error, len(lines), lines[0].rstrip("\r\n"))
            )
        elif stop > start and not member.header:
            member.header = fields
        elif stop > start:
            member.records.append(
                {n: v for n, v in zip(member.header, fields) if v not in NULL_MARKERS}
            )
        start, line_no = end, line_no + len(lines)
    return member if member.header else ReferenceMember("empty_csv")


def _record(text: str, pos: int) -> tuple[list[str], str | None, int]:
    """Parse one record at ``pos``; return its fields, the first error if any, and the end offset."""
    fields = []
    while True:
        match = _FIELD_PATTERN.match(text, pos)
        is_quoted = match[1] is not None
        value = match[1].replace('""', '"') if is_quoted else match[0]
        if len(value) > 131072:
            n_quote_chars = 1 + value[:131072].count('"') if is_quoted else 0
            return fields, "field_too_long", pos + 131072 + n_quote_chars
        pos = match.end()
        next_char = text[match.end() : match.end() + 1]
        if is_quoted and not (match[2] and next_char in ";\r\n"):
            return fields, "bad_quote", pos
        fields.append(value)
        if next_char != ";":
            return fields, None, pos
        pos += 1
