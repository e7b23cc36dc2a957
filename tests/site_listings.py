"""The site's listings read in plain Python, as a second opinion for the tests."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from tests.html_tree_parser import tree_first_table


def _grade(text: str | None) -> float | None:
    return float(text.replace(",", ".")) if text and re.fullmatch(r"\d+(,\d+)?|,\d+|\d+,", text) else None


def _option(text: str | None) -> int | None:
    return int(float(text)) if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None


def read_listings(root: str) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """(applications, placements, published cut-offs) of a folder's ``site_responses``."""
    last: dict[tuple, dict] = {}
    for row in pq.read_table(f"{root}/site_responses.parquet").to_pylist():
        key = row["request_link"], row["form_body"]
        if row["status"] == 200 and (key not in last or last[key]["response_id"] < row["response_id"]):
            last[key] = row
    applied, placed, published = [], [], []
    for (link, form), row in last.items():
        _, _, rows = tree_first_table(row["html"])
        code = {k: re.search(f"{k}=([^&]*)", form or link) for k in ("CodEstab", "CodCurso")}
        school, course = (m and m[1] for m in code.values())
        phase = re.search(r"col(\d+)lista", link)[1] + "ª fase"
        for cells in rows:
            cells = [c.strip() or None for c in cells]
            if "listaser" in link and len(cells) >= 5:
                applied.append((phase, school, course, cells[1], cells[2], _option(cells[4]), _grade(cells[3])))
            elif "listacol" in link and len(cells) >= 2:
                placed.append((phase, school, course, cells[0], cells[1]))
            elif "listamin" in link and len(cells) >= 4:
                published.append((phase, school, cells[0], _grade(cells[3])))
    return applied, placed, published


def real(rows: list[tuple]) -> list[tuple]:
    """Complete rows that are neither headers nor footers."""
    return [r for r in rows if None not in r and r[4] not in ("Nome", "webmaster")]
