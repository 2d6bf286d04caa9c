"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

import numpy as np

from orderloom.schema import EXPORT_COLUMNS, PAYLOAD_COPIES, REQUIRED_EXPORT_COLUMNS

INVALID_JSON = object()


def parse_export_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse a file into its header and records using Python's csv module."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content, newline=""), delimiter="~")
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def read_export(
    path: str, content: str, required_columns: Sequence[str] = REQUIRED_EXPORT_COLUMNS
) -> list[dict]:
    header, rows = parse_export_csv(content)
    names = [name.lower() for name in header]
    records = []
    for row in rows:
        values = (
            dict.fromkeys(required_columns, "")
            | dict.fromkeys(names)
            | {n: v or None for n, v in zip(names, row)}
        )
        record = {name: values.get(name) for name in EXPORT_COLUMNS} | {"filenm": path}
        records.append(
            record
            | {
                copy_name: normalize_json_text(name, record[name])
                for name, copy_name in PAYLOAD_COPIES.items()
            }
        )
    return records


def read_exports(files: Iterable[Mapping]) -> list[tuple]:
    return [
        tuple(record.values())
        for file in files
        for record in read_export(file["path"], file["content"])
    ]


def normalize_json_text(column: str, text: str | None) -> str | None:
    if text is None:
        return None
    text = (text.replace('"', "") if column in ("items", "payment") else text).replace(
        "'", '"'
    )
    return (
        text.replace("Gift from rule:", "Gift from rule") if column == "items" else text
    )


def load_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_value(text: str | None, dtype: str) -> object:
    if text is None or dtype == "string":
        return text
    if dtype == "timestamp_ntz":
        try:
            return (
                datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
                if len(text) == 19
                else None
            )
        except ValueError:
            return None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    if dtype == "double":
        return float(text)
    return int(Decimal(text)) if Decimal(text) % 1 == 0 else None


def squared_distances(
    points: np.ndarray, centers: Sequence[Sequence[float]]
) -> np.ndarray:
    return sum(
        (points[:, [axis]] - np.asarray(centers)[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def equal_width_binning_cost(points: np.ndarray, k: int) -> float:
    """Return the within-cluster sum of squares for k equal-width bins of the first coordinate."""
    bin_ids = np.minimum((points[:, 0] * k).astype(int), k - 1)
    return sum(
        (
            (points[bin_ids == bin_id] - points[bin_ids == bin_id].mean(axis=0)) ** 2
        ).sum()
        for bin_id in set(bin_ids)
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    scores, clusters = [], set(labels)
    for point, label in zip(points, labels):
        distances, same_cluster = (
            squared_distances(points, [point])[:, 0],
            labels == label,
        )
        b = min(distances[labels == other].mean() for other in clusters - {label})
        a = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        scores.append(
            0.0 if same_cluster.sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b)
        )
    return np.array(scores)


def run_lloyd_kmeans(
    points: np.ndarray, initial_centers: Sequence[Sequence[float]], n_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    centers = np.array(initial_centers, dtype=float)
    for _ in range(n_iterations):
        labels = squared_distances(points, centers).argmin(axis=1)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers, np.bincount(labels, minlength=len(centers))
