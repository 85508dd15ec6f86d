"""Small input tables for tests. All data, including the malformed files, is synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from perivox.sources.tables import SCHEMAS
from perivox.sources.uploads import BOX_UPLOAD, embedding_upload_spec

LABELS = ["axon", "dendrite", "glia", "perivascular", "soma", "thick/myelin"]
WIDTH = 64
# IDs above 2^53, which lose precision if cast to double.
ROOT, NODE, LEVEL4, LEVEL6 = (digit * 10**17 + 1 for digit in (8, 2, 4, 6))
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def add_rows(folder: Path | str, name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = pa.schema(
        (n, _TYPES[t]) for n, t in map(str.split, SCHEMAS[name].split(","))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=float(hours))


def make_model_tables() -> dict[str, list[tuple]]:
    """Build models that tend to predict class `i` for a large feature `i` and tie on all zeros."""
    rng = np.random.default_rng(1)

    def make_weights(index: int, width: int) -> list[float]:
        return (np.eye(width)[index] + rng.normal(0, 0.05, width)).tolist()

    class_orders = {
        "base": range(6),
        "revised": [1, 0, 4, 2, 5, 3],
        "layered": range(6),
    }
    classes = [
        (
            name,
            idx,
            LABELS[c],
            0.5 if c < 2 else 0.0,
            make_weights(c, 8 if name == "layered" else WIDTH),
        )
        for name, order in class_orders.items()
        for idx, c in enumerate(order)
    ]
    units = [("layered", unit, -0.1, make_weights(unit, WIDTH)) for unit in range(8)]
    return {"classifiers": classes, "hidden_units": units}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with ties, duplicates, nulls and hot keys on a coarse grid around the origin."""
    rng = np.random.default_rng(7)
    nodes = _make_nodes(rng)
    points = _make_points(rng, nodes)
    annotations = [
        (
            n,
            int(rng.integers(len(points) + 9)),
            label,
            None,
            hours_after_start(rng.integers(3)),
        )
        for n, label in enumerate([*LABELS, *LABELS, "unsure", "Axon", None] * 20)
    ]
    requests = [
        (n, box_id, hours_after_start(n / 3), hours_after_start(n / 3 + delay))
        for n, box_id in enumerate([0, 2, 2, None, 99, 5, 2, 11, 2, 21, 2, 2])
        for delay in [0, 3, 3, 3.01, 200][: 1 + n % 5]
    ]
    return {
        **make_model_tables(),
        "boxes": _make_boxes(rng),
        "box_targets": _make_targets(rng),
        "embedding_points": points,
        "level2_nodes": nodes,
        "node_ancestors": [
            (
                NODE + n,
                LEVEL4 + n // 3 if n % 17 else None,
                LEVEL6 + n // 8 if n % 19 else None,
            )
            for n in range(600)
            if n % 23
        ],
        "box_requests": requests,
        "point_labels": annotations + annotations[:9],
        "root_edits": _make_edits(),
        "inbox_files": _make_inbox_files(),
    }


def _make_boxes(rng) -> list[tuple]:
    boxes = [
        (0, "trunk", -20_003.5, -20_003.5, -20_039.0, 20_007.9, 20_007.9, 20_039.0),
        (1, "NA", 1.0, 0.0, 0.0, 7.0, 9_000.0, 9_000.0),
        (2, None, -4_000.0, -4_000.0, -4_000.0, 4_000.0, 4_000.0, 4_000.0),
        (3, "twin", 0.0, 0.0, 0.0, 9_000.0, 9_000.0, 9_000.0),
        (4, "twin", 0.0, 0.0, 0.0, 9_000.0, 9_000.0, 9_000.0),
        (5, "inverted", 9_000.0, 9_000.0, 0.0, 0.0, 0.0, 9_000.0),
        (6, "no end", 0.0, 0.0, 0.0, INF, 9_000.0, 9_000.0),
        (7, "not a number", 0.0, 0.0, 0.0, 9_000.0, NAN, 9_000.0),
        (8, "no start", None, 0.0, 0.0, 9_000.0, 9_000.0, 9_000.0),
        (9, ' Twin/"é",', 9_000.0, 0.0, 0.0, 12_000.0, 9_000.0, 9_000.0),
        (2**62, "everything", -1e9, -1e9, -1e9, 1e9, 1e9, 1e9),
    ]
    for box_id in range(10, 34):
        corner_min = rng.integers(-14, 6, 3) * 1_000 + rng.uniform(0, 7, 3)
        corner_max = corner_min + rng.integers(3, 18, 3) * 1_000
        boxes.append(
            (box_id, f"branch_{box_id % 4}", *corner_min.tolist(), *corner_max.tolist())
        )
    return boxes


def _make_targets(rng) -> list[tuple]:
    pairs = [(ROOT, box_id) for box_id in [*range(33), 2**62]] + [
        (ROOT + r, 0) for r in range(70)
    ]
    pairs += [(ROOT + int(r), int(b)) for r, b in rng.integers(0, [50, 36], (300, 2))]
    pairs += [(None, 0), (ROOT, None), (None, None), (ROOT + 41, 2**62)]
    return [
        (line_no, *pairs[index])
        for line_no, index in enumerate(rng.permutation(len(pairs)))
    ]


def _make_nodes(rng) -> list[tuple]:
    rows = []
    for n in range(600):
        root_id = ROOT if n < 300 else ROOT + 1 + (n - 300) // 8
        xyz = (rng.integers(-12, 13, 3) * [2_000.0, 1_000.0, 1_000.0]).tolist()
        if n % 7 == 0:
            xyz = [-0.0 if n % 2 else 0.0, 1_000.0, 2_000.0]
        if n % 53 == 1:
            xyz[n % 3] = [None, NAN, INF, -INF][n % 4]
        size = None if n % 11 == 0 or n >= 592 else int(rng.integers(4)) * 100
        measures = (size, None if n % 13 == 0 else n)
        if n % 29:
            rows += [(NODE + n, 1078, root_id, *xyz, *measures)] * (
                3 if n % 31 == 0 else 1
            )
        if n % 37:
            old_xyz = xyz if n % 5 else [xyz[0], None if n % 2 else 3_000.0, xyz[2]]
            old_measures = measures if n % 9 else (7, measures[1])
            rows.append(
                (NODE + n, 943, root_id + (n % 41 == 0), *old_xyz, *old_measures)
            )
    return [*rows, (NODE + 1, 5, ROOT, 0.0, 0.0, 0.0, 1, 1)]


def _make_points(rng, nodes: list[tuple]) -> list[tuple]:
    invalid_embeddings = [None, [], [1.0] * 63, [1.0] * 65] + [
        [1.0] * 63 + [v] for v in (None, NAN, INF, -INF)
    ]
    source_nodes = [
        row for row in nodes if row[1] == 1078 and row[0] % 3 and None not in row[3:6]
    ]
    rows = []
    for n in range(1_200):
        _, _, root_id, *xyz = source_nodes[rng.integers(len(source_nodes))][:6]
        xyz = (
            xyz + rng.integers(-1, 2, 3) * rng.choice([500.0, 1_000.0, 5_000.0])
        ).tolist()
        embedding = (rng.normal(0, 0.3, WIDTH) + 3 * np.eye(WIDTH)[n % 9 % 6]).tolist()
        if n % 25 == 0:
            root_id = ROOT + int(rng.choice([41, 42, 43, 44, 100, 120, 200]))
        if n % 61 == 0:
            xyz[n % 3] = [None, NAN, INF, 9e8, -9e5][n % 5]
        if n % 43 == 0:
            embedding = invalid_embeddings[n % len(invalid_embeddings)]
        if n % 47 == 0:
            embedding = [0.0] * WIDTH
        rows.append((943, root_id, *xyz, embedding))
        if n % 30 == 0:
            rows.append(
                (943, root_id, *xyz, embedding if n % 60 else rows[-2 if n else -1][-1])
            )
        if n % 10 == 0:
            rows.append((1078, root_id, *xyz, rng.normal(0, 1, WIDTH).tolist()))
    rows += [(943, ROOT + 3, zero, 17.0, zero, [zero] * WIDTH) for zero in (0.0, -0.0)]
    return [(point_id, *row) for point_id, row in enumerate(rows)]


def _make_edits() -> list[tuple]:
    chain = [(r, r + 1) for r in range(100, 140)] + [(140, 0), (100, 130)]
    splits = [
        (41, 1),
        (41, 2),
        (41, 45),
        (45, 3),
        (45, 1),
        (42, 300),
        (43, 44),
        (44, 43),
        (44, 5),
    ]
    closed_cycle = [(200, 201), (201, 200)]
    edges = chain + splits + closed_cycle
    rows = [
        (n, ROOT + a, ROOT + b, "split", hours_after_start(n % 5))
        for n, (a, b) in enumerate(edges)
    ]
    return rows + rows[::6]


def _make_inbox_files() -> list[tuple]:
    box_header, point_header = (
        ",".join(spec.header) for spec in (BOX_UPLOAD, embedding_upload_spec(WIDTH))
    )
    values = ",".join(["0.25"] * 63)
    box_lines = [
        '3,"a ""quoted"", name",-5000,0,0,"9e3",+9000.,.9E4',
        "4,twin,0,0,0,9000,9000,9000",
        "40, NA ,0,0,0,1e300,8000,8000",
        '41,"",0,0,0,8000,8000,8000',
        "",
        "-007,,1,1,1,0,0,0",
        "2,moved away,900000,0,0,910000,8000,8000",
        '42,stray"quote,0,0,0,1,1,1',
        '42,"unclosed,0,0,0,1,1,1',
        '42,"tail"x,0,0,0,1,1,1',
        "42,padded, 0,0,0,1,1,1",
        "+42,plus,0,0,0,1,1,1",
        "42,overflow,1e999,0,0,1,1,1",
        "42,words,nan,Infinity,0,1,1,1",
        "42,suffix,1d,0x10,0,1,1,1",
        "٤٢,other digits,0,0,0,1,1,1",
        "42,short,0,0,0,1,1",
        "42,long,0,0,0,1,1,1,",
        "43,lone\rreturn\u2028,0,0,0,1,1,1",
        '44,"' + 'a long name, ""again"" ' * 5_000 + '",0,0,0,1,1,1',
        "45,return at the end,0,0,0,1,1,1\r",
    ]
    target_lines = [
        f"{ROOT},40",
        f'"{ROOT + 2}","41"',
        f"{ROOT},0",
        f"{ROOT + 9},2",
        "8e17,1",
    ]
    target_lines += [
        f"{2**63},1",
        f"{-(2**63)},{2**63 - 1}",
        ",1",
        "1",
        " ",
        "1,2,3",
        f"{ROOT},40",
    ]
    point_lines = [
        f"{ROOT},1,-2.5,3e2,{v},{values}" for v in ("0.1", "1e39", "1e-60", "", '"7"')
    ]
    files = {
        "box_params/a.csv.gz": "\r\n".join([box_header, *box_lines]),
        "box_params/b.csv": f"{box_header}\n41,first,0,0,0,9,9,99\n41,second,0,0,0,7000,7000,7000\n",
        "box_params/header_only.csv": box_header,
        "box_params/padded_header.csv": f"{box_header} \n1,a,0,0,0,1,1,1",
        "box_params/failed.csv": None,
        "Box_params/elsewhere.csv": f"{box_header}\n1,a,0,0,0,1,1,1",
        "targets/a.csv": "\n".join(["root_id,box_id", *target_lines, ""]),
        "targets/B.csv": f"root_id,box_id\n{ROOT},40",
        "targets/empty.csv": "",
        "targets/error.csv": "<html>503</html>",
        "embeddings/a.csv": "\n".join(
            [point_header, *point_lines, f"{ROOT},1,2,3,{values}"]
        ),
        "notes/é.txt": "né",
    }
    return [(path, START_TIME, text) for path, text in files.items()]
