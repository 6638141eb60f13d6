"""Landing and staging of file texts with Python's own CSV and JSON readers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

FIELDS = {
    "source_a": ["member_id", "first_name", "last_name", "date_of_birth", "ssn_last4", "zip", "plan_code"],
    "source_b": ["id", "firstName", "lastName", "dob", "ssnLast4", "zipCode", "plan"],
    "source_c": ["memberIdentifier", "givenName", "familyName", "birthDate", "taxIdLast4", "postal_code", "planName"],
}
PLANS = {"source_b": {"GOLD": "PPO_GOLD", "SILVER": "HMO_SILVER", "BRONZE": "EPO_BRONZE"},
         "source_c": [("gold.*ppo", "PPO_GOLD"), ("silver.*hmo", "HMO_SILVER"), ("bronze.*epo", "EPO_BRONZE"), ("medicare", "MEDICARE_A")]}


class Number(str):
    """A number's text as delivered."""


def landed(files) -> list[tuple]:
    """``files``: (file_path, source_system, file_format, content) rows. Returns (file_path, record_no, source, *fields)."""
    out = []
    for path, source, kind, content in files:
        content = content.removeprefix("﻿")
        if kind == "csv":
            header, *rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r] or [[]]
            values = [dict(zip(header, r)) for r in rows]
        else:
            read = lambda t: json.loads(t, parse_int=Number, parse_float=Number)
            values = read(content) if kind == "json" else [read(t) for t in content.split("\n") if t.strip()]
        for n, value in enumerate(values, 1):
            found = [value.get(f) if isinstance(value, dict) else None for f in FIELDS[source]]
            out.append((path, n, source, *[str(v).lower() if isinstance(v, bool) else v for v in found]))
    return out


def birth_date(source: str, text: str | None) -> dt.date | None:
    if source == "source_c" and re.fullmatch("-?[0-9]+", text or ""):
        try:
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(text) // 86400)
        except OverflowError:
            return None
    for shape, form in (("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(shape, text or "") and (source != "source_c" or "-" in form):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                pass
    return None


def outcomes(rows, received) -> dict:
    """The outcome and birth date of each landed row; ``received`` has the time of each file."""
    out, first = {}, {}
    for path, n, source, member, given, family, born, ssn, _, plan in sorted(rows, key=lambda r: (received[r[0]], r[0], r[1])):
        date = birth_date(source, born)
        given, family = ((x or "").strip(" ") for x in (given, family))
        if source == "source_b":
            plan = PLANS[source].get(plan, plan)
        elif source == "source_c":
            plan = next((code for p, code in PLANS[source] if re.search(p, plan or "", re.I | re.S)), plan)
        if member is None:
            found = "missing_id"
        elif date is None:
            found = "bad_birth_date"
        elif not given or not family:
            found = "missing_name"
        elif len(member) > 50 or max(len(given), len(family)) > 100 or len((ssn or "").strip(" ")) > 4 or len(plan or "") > 20:
            found = "too_long"
        else:
            found = "repeated_source_id" if (source, member) in first else "staged"
            first.setdefault((source, member), path)
        out[path, n] = found, date
    return out
