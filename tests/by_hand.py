"""Naive reference implementations for verifying jobs that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import zipfile
from collections import defaultdict

import numpy as np

from tests.awkward import HEADER


def members(content: bytes | None) -> list[tuple[str, bytes]] | None:
    """Return each archived file's name and bytes, or ``None`` if the archive cannot be fully read."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            files = [entry for entry in archive.infolist() if not entry.is_dir()]
            return [(entry.filename, archive.read(entry)) for entry in files]
    except zipfile.BadZipFile:
        return None


def rating_lines(content: bytes | None) -> list[str]:
    """Return the non-empty data lines of an archive's rating files, ordered by member name."""
    data_lines = []
    for name, data in sorted(members(content) or []):
        header, *lines = re.split(r"\r?\n", data.decode(errors="replace"))
        if name.split("/")[-1] == "ratings.csv" and header == HEADER:
            data_lines += filter(None, lines)
    return data_lines


def parse_rating(line: str) -> tuple:
    """Parse a CSV line into ``(user_id, movie_id, rating, timestamp)``."""
    user_id, movie_id, rating, timestamp = [*line.split(","), "", "", ""][:4]

    def parse_int(cell: str, bits: int) -> int | None:
        is_valid_int = re.fullmatch(r"-?[0-9]+", cell) and -(2 ** (bits - 1)) <= int(
            cell
        ) < 2 ** (bits - 1)
        return int(cell) if is_valid_int else None

    rating_value = (
        float(np.float32(rating))
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", rating)
        else None
    )
    return (
        parse_int(user_id, 64),
        parse_int(movie_id, 64),
        rating_value,
        parse_int(timestamp, 32),
    )


def archived_ratings(archives: list[tuple]) -> list[tuple]:
    """Parse all ratings in the archives, ordered by archive id, member name and line."""
    return [
        parse_rating(line)
        for _, _, content in sorted(archives)
        for line in rating_lines(content)
    ]


def ledger(archives: list[tuple]) -> list[tuple]:
    """Build the expected ingestion ledger, with one entry per distinct archive, sorted by content hash."""
    ids_by_content = defaultdict(list)
    for archive_id, _, content in archives:
        ids_by_content[content or b""].append(archive_id)
    entries = []
    for content, ids in ids_by_content.items():
        n_lines = len(rating_lines(content))
        outcome = (
            "unreadable"
            if members(content) is None
            else "loaded" if n_lines else "no_ratings"
        )
        entries.append(
            (hashlib.sha256(content).hexdigest(), min(ids), len(ids), outcome, n_lines)
        )
    return sorted(entries)


def is_valid(user_id: int | None, movie_id: int | None, rating: float | None) -> bool:
    """Return whether both ids are non-null and the rating is between 0.5 and 5."""
    return None not in (user_id, movie_id, rating) and 0.5 <= rating <= 5


def vectors(factors: list[tuple], rank: int = 10) -> dict[int, np.ndarray]:
    """Return the finite factor vectors of length ``rank``, keyed by id."""
    arrays = {key: np.array(features, dtype=float) for key, features in factors}
    return {
        key: array
        for key, array in arrays.items()
        if len(array) == rank and np.isfinite(array).all()
    }


def solve_nonnegative_qp(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax - 2b'x`` subject to ``x >= 0`` by enumerating all active sets."""
    free_masks = np.array(list(itertools.product([False, True], repeat=len(rhs))))
    reduced_matrices = np.where(
        free_masks[:, :, None] & free_masks[:, None, :], matrix, np.eye(len(rhs))
    )
    candidates = np.linalg.solve(reduced_matrices, (rhs * free_masks)[:, :, None])[
        :, :, 0
    ]
    candidates = candidates[(candidates >= 0).all(axis=1)]
    return min(candidates, key=lambda x: x @ matrix @ x - 2 * rhs @ x)


def solve_factors(
    ratings: list[tuple], fixed_factors: dict, reg_param: float = 0.1
) -> dict[int, np.ndarray]:
    """Solve one non-negative ALS half-step for ``(id, other_id, rating)`` rows, returning factors by id."""
    ratings_by_id = defaultdict(list)
    for key, other_id, rating in ratings:
        ratings_by_id[key].append((fixed_factors[other_id], rating))
    factors = {}
    for key, rows in ratings_by_id.items():
        features, targets = map(np.array, zip(*rows))
        penalty = reg_param * len(rows) * np.eye(features.shape[1])
        factors[key] = solve_nonnegative_qp(
            features.T @ features + penalty, features.T @ targets
        )
    return factors


def csv_records(content: bytes) -> list[list[str]] | None:
    """Parse CSV records sequentially. Return ``None`` on malformed quoting or invalid UTF-8."""
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return None
    cell_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*?))(,|\r?\n|\Z)')
    records, record, offset = [], [], 0
    while cell_match := cell_pattern.match(text, offset):
        (quoted, unquoted, delimiter), offset = cell_match.groups(), cell_match.end()
        if record or unquoted != "" or delimiter == ",":
            record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if record and delimiter != ",":
            records.append(record)
            record = []
        if not delimiter:
            return records
    return None


def typed_cells(records: list[list[str]] | None) -> list[tuple]:
    """Return ``(record_no, column_no, column_name, int_value, real_value, text_value)`` for each non-header cell."""
    header, *rows = records or [[]]
    values = []
    for column_index, column_name in enumerate(header):
        cells = [row[column_index] if column_index < len(row) else "" for row in rows]
        non_empty_cells = list(filter(None, cells))
        is_real = all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell) for cell in non_empty_cells
        )
        is_int = is_real and all(
            "." not in cell and -(2**63) <= int(cell) < 2**63
            for cell in non_empty_cells
        )
        inferred_type = int if is_int else float if is_real else str
        for record_no, cell in enumerate(cells, start=1):
            typed_values = (
                inferred_type(cell) if cell and inferred_type is dtype else None
                for dtype in (int, float, str)
            )
            values.append((record_no, column_index + 1, column_name, *typed_values))
    return sorted(values)


def archived_values(archives: list[tuple]) -> list[tuple]:
    """Return the ``typed_cells`` of every archived CSV file, prefixed with archive id and file number."""
    values = []
    for archive_id, _, content in sorted(archives):
        csv_files = [
            data for name, data in members(content) or [] if name.endswith(".csv")
        ]
        for file_no, data in enumerate(csv_files, start=1):
            values += [
                (archive_id, file_no, *value)
                for value in typed_cells(csv_records(data))
            ]
    return values
