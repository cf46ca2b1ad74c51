"""Small input tables covering edge cases. All data is synthetic, including the corrupted text."""

import math
import random

from tests.helpers import make_line_rows, prediction, make_reading
from wearcast.schema import CHANNELS

FLEETS = [
    "metro",
    "Metro",
    " metro ",
    'fjörd, "north"',
    "",
    "two\nlines",
    "back\\slash",
    "#1\r\n",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        "failure_readings": _readings(rng, service=False),
        "service_readings": _readings(rng, service=True),
        "unit_outcomes": [
            {"unit_id": unit, "true_rul": true_rul}
            for unit, true_rul in [
                (1, 30),
                (2, 30),
                (3, None),
                (4, -4),
                (5, 0),
                (7, 900),
                (8, 12),
                (99, 5),
            ]
        ],
        "prediction_log": _generate_predictions(rng),
        "train_lines": make_line_rows(
            a=_generate_reading_file(rng, units=4),
            A=_generate_reading_file(rng, units=1),
            blank=["", " \t"],
            apart=["1 1 5", "1 2 6"],
        ),
        "test_lines": make_line_rows(
            a=_generate_reading_file(rng, units=3),
            A=["1 1 5"],
            only_test=["2 1 4"],
            apart=["1 1 3", "1 1  5"],
        ),
        "rul_lines": make_line_rows(
            a=[
                "12 ",
                "",
                "NA",
                " \t",
                "\t7.9 ",
                "12 ",
                "1e2",
                "-3.5",
                "1e30",
                "3,5",
                *map(str, range(20)),
            ],
            A=["5"],
            flat=["10", "10"],
            perfect=["10", "10"],
            only_blank=[" "],
            unheaded=["4"],
        ),
        "prediction_lines": _generate_prediction_files(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_channel_values(rng: random.Random, service: bool) -> dict:
    invalid_values = [None, None, math.nan, math.inf, -math.inf]
    values = {
        name: (
            rng.choice(invalid_values)
            if rng.random() < 0.15
            else round(rng.gauss(50, 9), 2)
        )
        for name in CHANNELS
    }
    values["c3"] = rng.choice([0.0, -0.0, 1.0, 2.0])
    values["c4"] = 14.62
    values["c5"] = None
    values["c6"] = rng.random() if service else 0.07
    values["c7"] = 3.0 if service else None
    # c8 varies only in rows where c9 is null.
    values["c8"], values["c9"] = rng.choice([(0.1, rng.random()), (rng.random(), None)])
    return values


def _readings(rng: random.Random, service: bool) -> list[dict]:
    cycles_by_unit = {
        1: range(1, 9),
        2: [1, 2, 10],
        3: [5],
        4: [-2, -1, 0],
        5: [*range(1, 40), 700, 701, 950],
        6: range(3, 36, 2),
        7: [1, 2, 3, 2000 if service else 4],
        -8: range(1, 6),
    }
    keys = [
        (unit, cycle) for unit, cycles in cycles_by_unit.items() for cycle in cycles
    ]
    keys += [
        *rng.sample(keys, 12),
        *[(6, 9)] * 15,
        (None, 3),
        (1, None),
        (None, None),
        (9, None),
    ]
    rng.shuffle(keys)
    rows = [
        make_reading(
            reading_id,
            unit,
            cycle,
            rng.choice(FLEETS),
            **_generate_channel_values(rng, service),
        )
        for reading_id, (unit, cycle) in enumerate(keys)
    ]
    rows += [
        make_reading(500, 1, 8),
        make_reading(501, 10, 1, "lonely", c2=1.0),
        make_reading(502, None, 1, "keyless", c2=1.0),
    ]
    return rows + rng.sample(rows, 10) + [rows[0]] * 60


def _generate_predictions(rng: random.Random) -> list[dict]:
    estimates = [
        None,
        math.nan,
        math.inf,
        -3.0,
        10.0,
        10.0,
        25.0,
        1 / 3,
        1e-7,
        123456.789,
    ]
    entries = [
        (
            rng.choice(["m", "M", ' a,"b" ', ""]),
            rng.choice([1, 2, 3, 4, 5, 5, 5, 6, 7, None]),
        )
        + (
            rng.choice([1, 2, 3, 40, 5000, None]),
            rng.choice(estimates),
            rng.choice(FLEETS),
        )
        for _ in range(160)
    ]
    entries += [
        ("exact", 1, 1, 30.0),
        ("exact", 2, 1, 30.0),
        ("twin", 1, 1, 30.0),
        ("twin", 2, 1, 30.0),
    ]
    entries += [
        ("off", 1, 1, 29.9),
        ("off", 2, 1, 29.9),
        ("single", 8, 1, 0.3),
        ("silent", 1, 1, None),
    ]
    entries += [
        ("edges", unit, 1, estimate)
        for unit, estimate in [(1, 30.0), (2, 25.0), (5, -100.0), (8, -23.0)]
    ]
    entries += [("busy", unit, 1, float(unit % 3)) for unit in range(100, 125)]
    rows = [
        prediction(prediction_id, *entry) for prediction_id, entry in enumerate(entries)
    ]
    return rows + rng.sample(rows, 20)


def _generate_reading_file(rng: random.Random, units: int) -> list[str]:
    edge_case_tokens = [
        "",
        "NaN",
        "inf",
        "ERR",
        "3,5",
        "1d",
        "0x10",
        "1e999",
        "٣",
        "1\t",
        ".",
        "-",
        "1e",
        "5.",
        ".5",
        "+1.2e+03",
    ]

    def make_line(unit: object, cycle: object, n_channels: int = 24) -> str:
        values = [
            (
                rng.choice(edge_case_tokens)
                if rng.random() < 0.2
                else f"{rng.gauss(5, 2):.1f}"
            )
            for _ in range(n_channels)
        ]
        return " ".join([str(unit), str(cycle), *values]) + "  "

    lines = [
        make_line(unit, cycle)
        for unit in range(1, units + 1)
        for cycle in range(1, 5 * unit)
    ]
    lines += [
        make_line("1.7", "002"),
        make_line("-0.5", "1e1"),
        make_line("U1", 1),
        make_line(1, "?"),
        make_line("1e19", 1),
        make_line(40, 1, 3),
    ]
    lines += [
        make_line(1, 7, 30),
        make_line(1, 3).replace(" ", "\t"),
        " " + make_line(1, 2),
        "7",
        "",
        "\t",
        "# Δt " + "9" * 5000 + "x",
    ]
    return lines + [lines[0]] * 15


def _generate_prediction_files() -> list[dict]:
    header = "unit,cycle,RUL, Predicted_RUL\t,Predicted_RUL"
    valid_lines = [
        f"{unit},{cycle},0,{unit * 2.5 + cycle},9"
        for unit in range(1, 13)
        for cycle in (2, 1)
    ]
    edge_case_lines = [
        "1,9,0,nan,9",
        " 3.7 ,5,0,-2",
        "unit-4,1,0,8,9",
        ",1,0,8",
        "5,2,0,77,9",
        "6",
        "",
        header + " ",
    ]
    return make_line_rows(
        a=[" ", header, *valid_lines, header, *edge_case_lines],
        A=["u,c,Predicted_RUL", "1,1,4"],
        flat=["u,c,Predicted_RUL", "1,1,9", "2,1,10"],
        perfect=["u,c,Predicted_RUL", "1,1,10", "2,1,10", "3,1,10"],
        unheaded=["u,c,predicted_rul,RUL", "1,1,4,4"],
        narrow=["Predicted_RUL", "4"],
        only_header=["u,c,Predicted_RUL"],
    )
