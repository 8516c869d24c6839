"""Slow, pure-Python reference implementation of archive parsing, used to test the Spark version."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq


@dataclass
class Line:
    number: int
    text: str
    is_read: bool
    reason: str | None = None
    time: datetime | None = None
    values: tuple = ()


@dataclass
class Archive:
    archive_id: int
    file_name: str
    received_at: datetime
    figi: str | None = None
    year: int | None = None
    status: str = "misnamed"
    entries: int | None = None
    csv_bytes: int | None = None
    members: dict[tuple[int, str], list[Line]] = field(default_factory=dict)

    def lines(self):
        return [
            (member_number, line)
            for (member_number, _), lines in self.members.items()
            for line in lines
        ]

    def candles(self):
        return [
            (member_number, line)
            for member_number, line in self.lines()
            if line.reason is None
        ]


def parse_long(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def price(text):
    integer_part, _, fraction = text.strip().partition(".")
    if parse_long(integer_part) is None:
        return Decimal(0)
    value = Decimal(
        f"{integer_part}.{fraction[:9]}"
        if re.fullmatch(r"[0-9]+", fraction[:9])
        else integer_part
    )
    return value if abs(value) < 10**11 else None


def moment(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?Z", text, re.ASCII
    )
    try:
        return match and datetime(
            *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0")[:6])
        )
    except ValueError:
        return None


def read_member(content: bytes) -> list[Line]:
    raw_lines = [
        (number, text)
        for number, text in enumerate(
            re.split("\r?\n", content.decode(errors="replace")), 1
        )
        if text
    ]
    lines = []
    for number, text in raw_lines:
        fields = text.split(";")
        line = Line(
            number,
            text,
            is_read=len(fields) == len(raw_lines[0][1].split(";")),
            reason="fields",
        )
        lines.append(line)
        if line.is_read and len(fields) >= 7:
            open_price, close_price, high, low = map(price, fields[2:6])
            line.time, line.values = moment(fields[1]), (
                open_price,
                high,
                low,
                close_price,
                parse_long(fields[6]),
            )
            checks = {
                "time": line.time is None,
                "volume": line.values[4] is None,
                "price": None in line.values,
            }
            line.reason = next(
                (reason for reason, failed in checks.items() if failed), None
            )
    return lines


def read_archive(row: dict) -> Archive:
    archive = Archive(row["archive_id"], row["file_name"], row["received_at"])
    if name_match := re.fullmatch(r"(.+)_([0-9]{4})\.zip", row["file_name"], re.DOTALL):
        archive.figi, archive.year, archive.status = (
            name_match[1],
            int(name_match[2]),
            "corrupt",
        )
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
            entries = enumerate(zip_file.infolist(), 1)
            csv_contents = {
                (n, entry.filename): zip_file.read(entry)
                for n, entry in entries
                if entry.filename.endswith(".csv")
            }
        except Exception:
            return archive
        archive.status, archive.entries, archive.csv_bytes = (
            "ok",
            len(zip_file.infolist()),
            sum(map(len, csv_contents.values())),
        )
        archive.members = {
            member: read_member(content) for member, content in csv_contents.items()
        }
    return archive


def read_folder(data_dir: str) -> list[Archive]:
    return [
        read_archive(row)
        for row in pq.read_table(f"{data_dir}/candle_archives.parquet").to_pylist()
    ]


def latest_candles(archives: list[Archive]) -> dict:
    """Return the latest (open, high, low, close, volume, archive_id) for each (figi, time) key."""
    return {
        (archive.figi, line.time): (*line.values, archive.archive_id)
        for archive in sorted(
            archives, key=lambda archive: (archive.received_at, archive.archive_id)
        )
        for _, line in archive.candles()
    }


def needed(archives: list[Archive], first_years: dict[str, int]) -> list[Archive]:
    return [
        a
        for a in archives
        if a.status == "ok"
        and a.figi in first_years
        and first_years[a.figi] <= a.year <= 2025
    ]
