"""Brute-force reference implementations for verifying the Spark jobs that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

from ordermill.functions.text import NULL_TOKENS
from ordermill.sources.schemas import COLUMNS

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse CSV content character by character into a header and records. Return None if it is malformed."""
    rows, fields, state = [], [""], "line start"
    for token in [*re.findall(r"\r\n|.", content, re.DOTALL), "\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else "quoted"
            fields[-1] += token.strip('"')
        elif token == '"':
            if state == "plain":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token in ("\n", "\r\n"):
            rows += [fields] if state != "line start" else []
            fields, state = [""], "line start"
        elif state == "closed":
            return None
        else:
            fields[-1] += token
            state = "plain"
    if state == "quoted" or not rows or len(set(rows[0])) < max(map(len, rows)):
        return None
    return rows


def read_number(text: str | None, data_type: str) -> int | Decimal | None:
    """Parse a number with exact arithmetic, rounding half away from zero. Return None if invalid or out of range."""
    if text is None or not NUMBER.fullmatch(text):
        return None
    precision, scale = (
        (10, 0) if data_type == "int" else map(int, re.findall(r"\d+", data_type))
    )
    unscaled = int(abs(Fraction(text)) * 10**scale + Fraction(1, 2)) * (
        -1 if text.startswith("-") else 1
    )
    if data_type == "int":
        return unscaled if -(2**31) <= unscaled < 2**31 else None
    return Decimal(unscaled).scaleb(-scale) if abs(unscaled) < 10**precision else None


def validate_file(table: str, content: str) -> tuple:
    """Return a file's validation status, missing columns, extra columns and record count."""
    rows = parse_csv(content)
    if table not in ("order_items", "products", "order_reviews"):
        return "unknown_table", None, None, None
    if rows is None:
        return "malformed", None, None, None
    required = set(COLUMNS[table])
    header = set(rows[0])
    status = "ok" if required <= header else "missing_columns"
    return (
        status,
        ",".join(sorted(required - header)),
        ",".join(sorted(header - required)),
        len(rows) - 1,
    )


def text_records(files: list, table: str):
    """Yield the file ID, record number and raw column values for each record in a table's valid files."""
    for file in sorted(files, key=lambda file: file["file_id"]):
        if (
            file["source_table"] == table
            and validate_file(table, file["content"])[0] == "ok"
        ):
            header, *records = parse_csv(file["content"])
            for record_number, record in enumerate(records, start=1):
                values = {
                    name: value
                    for name, value in zip(header, record)
                    if value not in NULL_TOKENS
                }
                yield file["file_id"], record_number, {
                    column: values.get(column) for column in COLUMNS[table]
                }


def typed_values(values: dict, table: str) -> dict:
    """Cast a record's values to the table's column types."""
    types = COLUMNS[table]
    return {
        name: text if types[name] == "string" else read_number(text, types[name])
        for name, text in values.items()
    }


def ingest_lines(files: list) -> list[tuple]:
    """Deduplicate order lines across all files, keeping the first record for each non-null key and its file ID."""
    lines_by_key = {}
    for file_id, _, values in text_records(files, "order_items"):
        line = (*typed_values(values, "order_items").values(), file_id)
        if None not in line[:2]:
            lines_by_key.setdefault(line[:2], line)
    return [lines_by_key[key] for key in sorted(lines_by_key)]


def count_type_evidence(files: list) -> dict[tuple, Counter]:
    """Count the files and the values of each inferred type, per table and column."""
    counts_by_column = defaultdict(Counter)
    for file in files:
        header, *records = parse_csv(file["content"]) or [[]]
        for index, name in enumerate(header):
            counts = counts_by_column[file["source_table"], name]
            counts["files"] += 1
            for value in (
                record[index] if index < len(record) else "" for record in records
            ):
                if value in NULL_TOKENS:
                    counts["null_values"] += 1
                elif not NUMBER.fullmatch(value):
                    counts["text_values"] += 1
                else:
                    counts[
                        (
                            "decimal_values"
                            if "." in value or len(value.lstrip("-")) > 18
                            else "integer_values"
                        )
                    ] += 1
    return counts_by_column


def insert_sequentially(rows: list[tuple]) -> dict[int, int | None]:
    """Simulate inserting (position, key, key) rows in order, with a unique constraint on each key.

    Map each position to that of the earliest inserted row it conflicts with, or to None if there is no conflict.
    """
    inserted, conflict_by_position = [], {}
    for position, *keys in sorted(rows):
        conflicts = [
            pos
            for pos, existing in inserted
            if any(a is not None and a == b for a, b in zip(keys, existing))
        ]
        conflict_by_position[position] = min(conflicts, default=None)
        if not conflicts:
            inserted.append((position, keys))
    return conflict_by_position


def component_roots(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, propagating labels until convergence."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def export_profiles(files: list) -> list[tuple]:
    """Profile each table column: whether it is in the schema, plus row, null, distinct and duplicate row counts."""
    columns = defaultdict(set)
    records = defaultdict(list)
    for file in files:
        header, *rows = parse_csv(file["content"]) or [[]]
        columns[file["source_table"]].update(header)
        for row in rows:
            non_null_values = {
                name: text for name, text in zip(header, row) if text not in NULL_TOKENS
            }
            records[file["source_table"]].append(non_null_values)
    profiles = []
    for table in sorted(columns):
        duplicate_count = len(records[table]) - len(
            {frozenset(record.items()) for record in records[table]}
        )
        for name in sorted(columns[table]):
            values = [record.get(name) for record in records[table]]
            in_schema = (
                table in ("order_items", "products", "order_reviews")
                and name in COLUMNS[table]
            )
            profiles.append(
                (
                    table,
                    name,
                    in_schema,
                    len(values),
                    values.count(None),
                    len(set(values)),
                    duplicate_count,
                )
            )
    return profiles
