"""Small input tables with edge-case rows. All IDs and malformed lines are synthetic.

The data is skewed: one account has a third of the reviews and one cluster a third of the pickups.
"""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from asterism.sources.tables import SCHEMAS

EDGE_CASE_IDS = [
    *[
        "",
        " ",
        " padded ",
        "a",
        "A",
        "\u00e9",
        "e\u0301",
        "\uff21",
        "\U0001d538",
        "x" * 2000,
    ],
    *[
        "a,b",
        '"',
        'say "hi"',
        "back\\slash\\",
        "tab\there",
        "#hash",
        "null",
        "\\N",
        '""',
    ],
    *[
        "line\nbreak",
        "line\r\nbreak",
        "line\rbreak",
        "end\r",
        "\n",
        "nul\x00",
        "\ufeffmark",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    4_102_444_799,
    4_102_444_800,
    1_700_000_000_000,
    -(2**63),
    2**63 - 1,
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "-1e999",
        "1e-999",
        "0x1p2",
        "4d",
        "4f",
        "1_0",
    ],
    *[
        "4.",
        ".4e1",
        "+4.00",
        "40E-1",
        " 4\t",
        "4 4",
        "-",
        ".",
        "e4",
        "4e",
        "--4",
        "-0",
        "\u0664",
    ],
    *["4\x0b", "4\u2028", "4\u00a0", '"4"', "3.5", "004", "9" * 30],
]

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def build_tables() -> dict[str, list[tuple]]:
    """Return the test rows for each table, keyed by table name."""
    rng = np.random.default_rng(7)
    pickups = _make_labelled_points(
        rng, [-43.6, 118.4], 0.02, {0: 250, 1: 150, 3: 150, 4: 130, 8: 60, 9: 1}
    )
    pickups += [(pickups[0][0], label) for label in (0, 0, 1, None, -1, 10)]
    wide_points = _make_labelled_points(
        rng, [1000.1] * 48, 1.0, {-5: 60, 7: 30, 4000: 12, 2**31 - 1: 1}
    )
    wide_points += [([1000.1] * 48, label) for label in [11] * 7 + [12] * 3 + [None]]
    feature_points = _make_labelled_points(
        rng, [0.0] * 8, 9.0, dict(enumerate([120, 80, 50, 30, 20, 10])), 0.15
    )
    embeddings = _make_labelled_points(
        rng, [0.0] * 64, 0.1, {0: 40, 1: 25, 2: 1, None: 2}
    )
    return {
        "reviews": _make_reviews(rng),
        "review_lines": _make_review_lines(rng),
        "clustered_lines": _make_lines(
            [",".join(map(str, [*point, label])) for point, label in pickups if point],
            [f"{value},1,2" for value in EDGE_CASE_NUMBERS]
            + [f"1,1,{value}" for value in EDGE_CASE_NUMBERS],
        ),
        "point_lines": _make_lines(
            [" ".join(map(str, point)) for point, _ in feature_points if point],
            [f"\t1  2 3 4 5 6 7\t{value} " for value in EDGE_CASE_NUMBERS]
            + ["1 " * 9000],
        ),
        "pickups": [
            (
                _make_id(i),
                point,
                label,
                _make_coarse_id(label, i),
                i % 5 * 2 if i else 11,
            )
            for i, (point, label) in enumerate(pickups)
        ],
        "wide_points": [(_make_id(i), *row) for i, row in enumerate(wide_points)],
        "feature_points": [
            (_make_id(i), point, i % 4)
            for i, (point, _) in enumerate(feature_points * 2)
        ],
        "start_centers": _make_start_centers(
            rng, [point for point, _ in feature_points[:310]]
        ),
        "embeddings": [(_make_id(i), *row) for i, row in enumerate(embeddings)],
    }


def write(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema([(field, _TYPES[type_name]) for field, type_name in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_id(row_index: int) -> int:
    return (row_index - 3) * 2**40 + 1


def _make_coarse_id(label: int | None, row_index: int) -> int | None:
    return None if row_index % 50 == 1 else abs(label or 0) % 3 + (row_index % 70 == 2)


def _make_labelled_points(
    rng, origin: list, scale: float, cluster_sizes: dict, spread: float = 0.6
) -> list[tuple]:
    """Generate Gaussian clusters, followed by invalid vectors with a valid label."""
    dimension, rows = len(origin), []
    for label, size in cluster_sizes.items():
        center = rng.normal(origin, scale)
        points = rng.normal(center, scale * spread, (size, dimension)).round(4)
        rows += [(point, label) for point in points.tolist()]
    prefix = [1.0] * (dimension - 1)
    invalid_vectors = [None, [], prefix, [*prefix, 1.0, 1.0]]
    invalid_vectors += [
        [*prefix, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return rows + [(vector, next(iter(cluster_sizes))) for vector in invalid_vectors]


def _make_reviews(rng) -> list[tuple]:
    products = [f"P{number}" for number in range(130)] + EDGE_CASE_IDS
    users = ["guest"] * 45 + [f"U{number}" for number in range(64)] + EDGE_CASE_IDS
    rows = [
        (
            products[rng.integers(len(products))],
            users[rng.integers(len(users))],
            float(rng.integers(1, 6)),
            1_672_531_200 + int(rng.integers(-2, 40)) * 259_200 - int(rng.integers(2)),
            int(rng.choice([-1, 0, 3, 4, 9])),
        )
        for _ in range(500)
    ]
    rows += [
        ("P1", user, 2.0, ts, 3)
        for ts in EDGE_CASE_TIMESTAMPS
        for user in ("guest", "U1")
    ]
    rows += [
        ("P2", "U2", rating, 0, 9)
        for rating in (None, 0.0, 3.5, 6.0, math.nan, math.inf)
    ]
    rows += [(None, "U3", 5.0, 0, 4), ("P3", None, 5.0, 0, 7)]
    return rows + rows[:20] + [("P4", "guest", 5.0, 1_675_209_600, 4)] * 30


def _make_review_lines(rng) -> list[tuple]:
    regular_lines = [
        f"P{rng.integers(40)},U{max(0, rng.integers(-15, 30))},{rng.integers(1, 6)}.0,7"
        for _ in range(200)
    ]
    edge_case_lines = [f"P1,U1,{value},7" for value in EDGE_CASE_NUMBERS] + [
        f"P2,U2,1,{ts}" for ts in EDGE_CASE_NUMBERS
    ]
    edge_case_lines += ["P1,U1,5", "P1,U1,5,6,7", "P1,U1", ",U1,5", "P1,,5"]
    edge_case_lines += [" , ,5", '"P,1",U1,5', "\u00e9,\u00df,2"]
    return _make_lines(regular_lines, edge_case_lines)


def _make_lines(regular_lines: list[str], edge_case_lines: list[str]) -> list[tuple]:
    files = ["a.txt", "b.txt.gz", "_hidden", "dir/c [1]*%41.gz", ""]
    lines = [
        *regular_lines,
        *edge_case_lines,
        *regular_lines[:5],
        "",
        " \t ",
        ",",
        ",,,",
        "x,y,cluster",
        "junk " * 4000,
    ]
    return [(_make_id(i), files[i % len(files)], line) for i, line in enumerate(lines)]


def _make_start_centers(rng, points: list[list[float]]) -> list[tuple]:
    centers = {
        (k, cluster_id): rng.normal(points[rng.integers(len(points))], 2.0).tolist()
        for k in (2, 4, 5, 6, 7, 8, 12, 64)
        for cluster_id in range(k)
    }
    centers |= {(8, 5): centers[8, 1], (64, 9): centers[64, 30], (8, 7): [400.0] * 8}
    centers |= {(2, 1): [1.0] * 7, (12, 0): [math.nan] * 8, (3, 0): []}
    return [(*key, center) for key, center in reversed(centers.items())]
