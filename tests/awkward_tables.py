"""Small synthetic test tables covering edge cases, including intentionally malformed rows."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from hextrail.functions.tokens import SPECIAL_TOKENS
from tests.support import write_table

# The area crosses both axes, so cell names with and without a minus sign are adjacent.
AREA_CELLS = [(q, r) for q in range(-3, 4) for r in range(-1, 2)]
UNKNOWN_CELLS = [(3, 0), (3, 1)]
# Just before a DST transition: in the tests' time zone, clocks skip from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 55)

EDGE_CASE_POLYLINES = [
    *(
        None,
        "",
        "[]",
        "[[]]",
        "][",
        "[ ]",
        "[1,2]",
        "1,2",
        "[[1]]",
        "[[a,b]]",
        "[[null,2]]",
        "[[NaN,2]]",
    ),
    *(
        "[[1,2],[3,4",
        "[[1,2]]]",
        "[[1,2]] x",
        "[[1,2],]",
        "[,[1,2]]",
        "[[1,2][3,4]]",
        "[[1,2,null]]",
        '[["1",2]]',
    ),
    *(
        "[[.5,2]]",
        "[[+1,2]]",
        "[[01,2]]",
        "[[1.,2]]",
        "[[1,2,[3]]]",
        "[[−1,2]]",
        "[[181,0]]",
        "[[0,-90.1]]",
    ),
    *(
        "[[1e999,0]]",
        "[[1,2],[]]",
        "[[0,0]]",
        "[[-0,-0.0]]",
        "[[180,90],[-180,-90]]",
        " [ [1e-3,\t2E-3,87.5]\n] ",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "9_0_0",
    "9_0_0  9_1_0 ",
    "9_0_0\t9_1_0 9_1_0",
    "[UNK] 9_0_0 [PAD] 9_−1_0",
    '"a,b"',
]


def cell_name(cell: tuple[int, int]) -> str:
    return f"9_{cell[0]}_{cell[1]}"


def sample_point_in_cell(cell: tuple[int, int], rng: random.Random) -> list[float]:
    x = 201 * math.sqrt(3) * (cell[0] + cell[1] / 2)
    y = 301.5 * cell[1]
    return [
        round((x + rng.uniform(-90, 90)) / (111320 * 0.753), 6),
        round((y + rng.uniform(-90, 90)) / 111320, 6),
    ]


def _generate_random_walk(rng: random.Random, length: int) -> list[tuple[int, int]]:
    cells = [rng.choice(AREA_CELLS)]
    while len(cells) < length:
        delta_q, delta_r = rng.choice(
            [(0, 0), (0, 0), (1, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (-1, 1), (-2, 0)]
        )
        next_cell = (cells[-1][0] + delta_q, cells[-1][1] + delta_r)
        cells.append(next_cell if next_cell in AREA_CELLS else cells[-1])
    return cells


def _make_polyline(rng: random.Random, cells: list[tuple[int, int]]) -> str:
    return json.dumps(
        [sample_point_in_cell(cell, rng) for cell in cells], separators=(",", ":")
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 5
    rng.shuffle(rows)
    return rows


def _trips(rng: random.Random) -> list[tuple]:
    walks = [
        _generate_random_walk(rng, rng.choice([1, 2, 3, 9, 17, 30])) for _ in range(45)
    ] + [_generate_random_walk(rng, 140)]
    walks += [[(0, 0)] * 13 + [(1, 0)] + [(0, 0)] * 12, [(1, 0)] * 14 + [(0, 0)] * 13]
    walks += [[(0, 0), (40, 9), (0, 0)], [(0, 0), (9, 0)], [(50, 0), (51, 0), (51, 1)]]
    polylines = [_make_polyline(rng, walk) for walk in walks] + EDGE_CASE_POLYLINES
    return [
        (
            index - 20,
            rng.randrange(3),
            (
                None
                if index % 9 == 4
                else BASE_TIMESTAMP + timedelta(minutes=20 + 173 * index)
            ),
            rng.choice([True, False, None]),
            polyline,
        )
        for index, polyline in enumerate(polylines)
    ]


def _make_revisions(rng: random.Random) -> list[tuple]:
    return [
        (
            revision_id,
            rng.choice([*range(-20, -5), 31, 32, 900, 901, 902]),
            BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
            rng.random() < 0.25,
            rng.choice(
                [
                    None,
                    "[]",
                    "[[1]]",
                    *(
                        _make_polyline(rng, _generate_random_walk(rng, 6))
                        for _ in range(7)
                    ),
                ]
            ),
        )
        for revision_id in range(50)
    ] + [(50, 30, BASE_TIMESTAMP, True, None)]


def _make_csv_lines() -> list[tuple]:
    lines_by_file = {
        "plain.csv": [
            "trip_id,Note,POLYLINE",
            '1,"two bags, one dog","[[1,2],[3,4]]"',
            '1,"two bags, one dog","[[1,2],[3,4]]"',
            '2,"said ""left""",[]',
            '3,a\\,"[[1,2]]"',
            "",
            "trip_id,Note,POLYLINE",
            *(
                '4,,""',
                "5,,",
                '6,x"y,[]',
                '7,"x"y,[]',
                '8,,"[[1,2',
                "9,[]",
                "10,,[],more",
                " ",
                ",,",
            ),
            *(
                "n/a,,[]",
                "-1,,[]",
                "007,,[]",
                "1234567890123456789,,[]",
                "１,雨,[[]]",
                '11,,"[[1,2],[3]]"',
            ),
        ],
        "quoted.csv": [
            '"TAXI_ID","TIMESTAMP","MISSING_DATA","POLYLINE"',
            '"7","1741487400","True","[[1,2]]"',
            '"x","soon","maybe","[[1,2]]"',
        ],
        "no_polyline.csv": ["TRIP_ID", "12"],
        "header_only.csv": ["POLYLINE"],
        "plain.csv.tmp": ["POLYLINE", "[]"],
    }
    return [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_pings(rng: random.Random) -> list[tuple]:
    interval_seconds = [15] * 12 + [
        0,
        0,
        30,
        30.000001,
        31,
        45,
        45.5,
        120,
        300,
        300.5,
        600,
        601,
        7300,
    ]
    bad_points = [[None, 0.0], [0.0, None], [math.nan, 0.0], [999.0, 0.0], [0.5, 0.5]]
    pings = []
    for trip_id in [*range(-2, 10), None, None]:
        ts = (
            datetime(1969, 12, 31, 23, 58)
            if trip_id == 9
            else BASE_TIMESTAMP + timedelta(seconds=rng.randrange(600))
        )
        for cell in _generate_random_walk(rng, 1 if trip_id == 8 else 45):
            ts += timedelta(seconds=rng.choice(interval_seconds))
            point = (
                rng.choice(bad_points)
                if rng.random() < 0.08
                else sample_point_in_cell(cell, rng)
            )
            pings.append(
                (
                    rng.choice([(trip_id or 0) % 4] * 9 + [4]),
                    trip_id,
                    ts,
                    BASE_TIMESTAMP,
                    *point,
                )
            )
    rng.shuffle(pings)
    return [(ping_id, *ping) for ping_id, ping in enumerate(pings, -50)]


def _make_sequences(rng: random.Random) -> list[tuple]:
    lengths = [rng.choice([1, 2, 4, 5, 12, 40]) for _ in range(85)] + [
        64,
        127,
        128,
        129,
        500,
        501,
    ]
    texts = [
        " ".join(map(cell_name, _generate_random_walk(rng, length)))
        for length in lengths
    ]
    texts += [
        " ".join(["9_0_0"] * 520 + ["9_8_8"]),
        *[" ".join(map(cell_name, _generate_random_walk(rng, 60)))] * 2,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -40))


def _make_requests(rng: random.Random) -> list[tuple]:
    def make_masked_text(length: int, mask_prob: float) -> str:
        return " ".join(
            "[MASK]" if rng.random() < mask_prob else cell_name(cell)
            for cell in _generate_random_walk(rng, length)
        )

    texts = [make_masked_text(rng.choice([3, 6, 9]), 0.3) for _ in range(40)] + [
        make_masked_text(40, 0.15),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "[MASK]",
        "[MASK] [MASK] [MASK] [MASK]",
        "9_0_0 [mask] 9_1_0",
        " [MASK] ",
        "9_0_0\t[MASK] x[MASK]",
    ]
    texts += [
        make_masked_text(499, 0) + " [MASK] [MASK] 9_0_0",
        "9_-3_0 [MASK] 9_2_1",
        "9_7_7 [MASK] 9_7_7",
    ]
    return [
        (request_id, BASE_TIMESTAMP, text) for request_id, text in enumerate(texts, -3)
    ]


def _make_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for example_id in range(150):
        label_id = rng.choice([1, 999, *range(5, 14)])
        mask_pos = rng.choice([-1, 0, 31, 32, 127, 128, 499])
        for model_name in rng.sample(["B", "a", "é"], rng.randint(1, 3)):
            pred_id = rng.choice([label_id] * 9 + [None, 0, -7, 999, *range(5, 12)])
            score = rng.choice(
                [None, math.nan, -0.1, 0.0, 0.3, 1.0, 1.5, rng.random(), rng.random()]
            )
            logged_at = BASE_TIMESTAMP + timedelta(minutes=5 * rng.randrange(200))
            rows.append(
                (example_id, model_name, logged_at, mask_pos, label_id, pred_id, score)
            )
    return [*rows, (900, "broken", BASE_TIMESTAMP, 200, 5, None, None)]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    cells = [
        cell_name(cell)
        for cell in [*AREA_CELLS, (7, 7), (8, 8)]
        if cell not in UNKNOWN_CELLS
    ]
    rng.shuffle(cells)
    vocabulary = list(enumerate([*SPECIAL_TOKENS, *cells]))

    def sample_weights() -> list[float]:
        return [rng.gauss(0, 0.3) for _ in range(32)]

    matrix_rows = {"P": 512, "Q": 32, "K": 32, "V": 32}
    tables = {
        "trips": _add_duplicates(rng, _trips(rng)),
        "trip_revisions": _add_duplicates(rng, _make_revisions(rng)),
        "trip_csv_lines": _make_csv_lines(),
        "gps_pings": _add_duplicates(rng, _make_pings(rng)),
        "cell_sequences": _make_sequences(rng),
        "mask_requests": _add_duplicates(rng, _make_requests(rng)),
        "prediction_log": _add_duplicates(rng, _make_predictions(rng)),
        "saved_vocab": vocabulary,
        "encoder_tokens": [
            (token_id, sample_weights(), rng.gauss(0, 1))
            for token_id, _ in reversed(vocabulary)
        ],
        "encoder_matrices": [
            (name, row, sample_weights())
            for name, n in matrix_rows.items()
            for row in reversed(range(n))
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
