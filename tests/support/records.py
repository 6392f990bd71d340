"""Character-by-character CSV parser, used as a reference for the regex-based reader."""

from __future__ import annotations

import math
import re
from datetime import date


def infer_delimiter(text: str) -> str:
    """Return the most frequent delimiter in the first non-empty line."""
    lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    return max(";,\t|", key=next(filter(None, lines), "").count)


def split_file(text: str, delimiter: str) -> list[tuple[list[str], bool]]:
    """Return each record's fields and whether its quoting is valid."""
    text = text.removeprefix("\ufeff")
    records = []
    pos = 0
    while pos < len(text):
        fields = [""]
        state = "start"
        valid_quoting = True
        start = pos
        while pos < len(text) and (
            state == "quoted" or not text.startswith(("\n", "\r\n"), pos)
        ):
            char, pos = text[pos], pos + 1
            if state == "quoted":
                state = "closed" if char == '"' else "quoted"
                fields[-1] += char.strip('"')
            elif char == delimiter:
                state, fields = "start", [*fields, ""]
            elif char == '"' and state in ("start", "closed"):
                fields[-1] += '"' if state == "closed" else ""
                state = "quoted"
            else:
                valid_quoting = valid_quoting and state != "closed"
                state = "plain"
                fields[-1] += char
        if pos > start:
            records.append((fields, valid_quoting and state != "quoted"))
        pos += 2 if text.startswith("\r", pos) else 1
    return records


def parse_field(text: str | None, data_type: str):
    """Cast a field to ``data_type``, returning None if it is empty or invalid."""
    if not text or data_type == "string":
        return text or None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        if data_type == "date":
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        number = (
            float(text) if re.fullmatch(r" *[-+.\deE]+ *", text, re.ASCII) else math.nan
        )
    except ValueError:
        return None
    if data_type == "bigint":
        return int(number) if number.is_integer() and abs(number) < 2**63 else None
    return number if math.isfinite(number) else None


def parse_file(
    text: str, columns: dict[str, str], delimiter: str
) -> list[tuple[int, list | str]]:
    """Return each data record's 1-based number with its parsed values or rejection reason."""
    (header, _), *records = split_file(text, delimiter) or [([], True)]
    results = []
    for fields, valid_quoting in records:
        if not valid_quoting or len(fields) != len(header):
            results.append("field_count" if valid_quoting else "broken_quoting")
        else:
            raw_row = dict(reversed(list(zip(header, fields))))
            results.append(
                [
                    parse_field(raw_row.get(name), dtype)
                    for name, dtype in columns.items()
                ]
            )
    return list(enumerate(results, start=1))
