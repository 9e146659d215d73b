"""A small fleet dataset covering the edge cases the schemas allow. All data, including corrupted text, is synthetic.

Keys are skewed: one truck, depot, check and labelled readout each account for a third of their table. Keys and times
include duplicates and nulls, scores lie exactly on thresholds, and sensors are constant, empty, copied, offset or overflowing.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

import numpy as np
import pyarrow as pa

from tests.support import SENSORS

_CLASSES = ["neg"] * 12 + ["pos"] * 4 + [None, "", "na", "NA", "POS", "pos ", "N/A"]
_VALID_NUMBERS = [
    "7",
    ".5",
    "8.",
    "1.5e+3",
    "+5",
    "-0",
    " 2 ",
    "\t3\n",
    "\x0b4\x0c",
    "inf",
    "-Infinity",
    "+INF",
    "0",
    "1",
]
_INVALID_NUMBERS = [
    "nan",
    "12,500",
    "1_000",
    "0x10",
    "2d",
    "2.0f",
    "900 kg",
    "True",
    "٣",
    "\u00a02",
    ".",
    "1e",
    "+",
    "ınf",
    "1\n2",
]
_NULL_VALUES = [None, "", "na", "NA"]
_EDGE_CASE_STRINGS = [
    "Na",
    " na",
    "N/A",
    "Missing",
    "é",
    "é",
    "～",
    "😀",
    "it's",
    "back\\slash",
    "${spark.app.name}",
]


class _RandomDataGenerator:
    def __init__(self, seed: int, n: int):
        self.random = np.random.default_rng(seed)
        self.n = n

    def pick(self, values: list, dtype: pa.DataType | None = None) -> pa.Array:
        return pa.array(
            [values[index] for index in self.random.integers(len(values), size=self.n)],
            dtype,
        )

    def keys(self, cardinality: int, first: int = 1) -> pa.Array:
        return self.pick(
            [first] * (cardinality // 2) + [*range(first, first + cardinality), None],
            pa.int64(),
        )

    def times(self, first_year: int, days: int) -> pa.Array:
        start = datetime(first_year, 1, 1)
        timestamps = [
            start + timedelta(days=day, microseconds=offset)
            for day in range(0, days, 15)
            for offset in (0, -1)
        ]
        return self.pick([*timestamps, None, datetime(2000, 1, 1)], pa.timestamp("us"))

    def with_copies(self, table: pa.Table) -> pa.Table:
        return table.take(
            self.random.permutation(
                [*range(self.n), *self.random.integers(self.n, size=self.n // 5)]
            )
        )


def _generate_readouts(
    generator: _RandomDataGenerator, first_id: int, first_year: int, days: int
) -> pa.Table:
    rng, n = generator.random, generator.n
    classes = generator.pick(_CLASSES)
    wear = rng.normal(size=n) + 2.5 * (np.array(classes.to_pylist()) == "pos")
    values = np.exp(
        wear[:, None] * np.cos(np.arange(170)) + rng.normal(size=(n, 170)) * 0.7
    ).round(1)
    values[rng.random((n, 170)) < np.linspace(0, 0.4, 170)] = np.nan
    values[:, 0] = 7200.1
    values[:, 1] = 1e9 + wear.round(2)
    values[:, 3] = values[:, 2]
    values[:, 4] = -3 * values[:, 2]
    values[:, 5] = rng.choice([0.0, -0.0, 0.0, 3.0, 4294967295.0], n)
    values[:, 6] = np.where(values[:, 5] > 3, np.inf, values[:, 6])
    values[:, 7] = np.where(values[:, 5] == 3, wear, -np.inf)
    values[:, 8] = rng.choice([0.0, 1.0, np.nan], n)
    values[:, 9:13] = np.nan
    values[0, 10], values[:2, 11], values[:2, 12] = 5.0, (2.0, 9.0), (0.0, 1.0)
    values[:, 13] = np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n))
    values[::50, 14] = -4294967295.0
    null_mask = np.isnan(values) & (rng.random((n, 170)) < 0.7)
    return pa.table(
        {
            "readout_id": np.arange(first_id, first_id + n),
            "truck_id": generator.keys(20 + first_id // 20),
            "depot_id": generator.keys(8),
            "read_at": generator.times(first_year, days),
            "class": classes,
            **{
                name: pa.array(values[:, index], mask=null_mask[:, index])
                for index, name in enumerate(SENSORS)
            },
        }
    )


def _generate_upload_lines(generator: _RandomDataGenerator) -> pa.Table:
    fields = [
        field
        for field in _VALID_NUMBERS * 3
        + _INVALID_NUMBERS
        + ["", "na", "NULL", "#N/A N/A", "-1.#IND"]
        if "," not in field
    ]
    labels = ["pos", "neg", "neg ", "", "na", "<NA>", "class", "Class", "😀"]
    complete_lines = [
        ",".join([label, *generator.random.choice(fields, 170)]) for label in labels * 4
    ]
    invalid_lines = [
        None,
        "",
        " ",
        "class",
        "," * 170,
        "," * 171,
        "pos,1,2",
        complete_lines[0] + complete_lines[1],
        "pos" + ",9" * 169,
    ]
    return pa.table(
        {
            "line_id": np.arange(generator.n),
            "file_name": generator.pick(["a.csv", "b.csv", "dépôt 17.csv"]),
            "line_no": np.arange(generator.n, dtype=np.int32) + 1,
            "received_at": pa.array([datetime(2025, 1, 1)] * generator.n),
            "line_text": generator.pick(complete_lines + invalid_lines),
        }
    )


def _generate_trucks(generator: _RandomDataGenerator) -> pa.Table:
    choices = {
        "maker": _EDGE_CASE_STRINGS,
        "fuel": _EDGE_CASE_STRINGS + ["${spark.app.name} it's \\"] * 30,
        "variant_code": [f"v{number}" for number in range(400)],
        "body_style": ["Missing"] * 20 + ["box"],
        "duty": ["long", "Long", "long "],
        "home_town": _EDGE_CASE_STRINGS,
        "dryer_type": ["a", "b"],
        "leased": ["yes"],
        "chassis_no": [str(number) for number in range(1000)],
        "remarks": ['line\nbreak, "quoted"', "word " * 3000],
        "payload_kg": _VALID_NUMBERS + _INVALID_NUMBERS,
        "axle_count": _INVALID_NUMBERS,
        "build_year": [str(year) for year in range(2000, 2020)],
        "odometer_km": _VALID_NUMBERS,
        "tank_bar": ["8.5", "inf"],
        "has_trailer": ["0", "1", "0.0", "1.0", "inf"],
        "in_service": ["1"],
        "legacy_code": [],
    }
    attributes = {
        name: generator.pick(values + _NULL_VALUES, pa.string())
        for name, values in choices.items()
    }
    attributes["dryer_type"] = pa.array(["a", "b", None] * (generator.n // 3))
    return pa.table(
        {
            "truck_id": np.arange(generator.n) + 3,
            "depot_id": generator.keys(8),
            **attributes,
        }
    )


def _generate_score_log(generator: _RandomDataGenerator) -> pa.Table:
    grid_thresholds = [0.001 + idx * 0.0005 for idx in (0, 1, 39, 40, 41, 196, 197)]
    scores = [
        *grid_thresholds,
        *np.nextafter(grid_thresholds, 0),
        *generator.random.random(30) ** 4,
        0.0,
        -0.0,
        0.021,
        0.5,
        1.0,
    ]
    models = generator.pick(["a", "B", "～", "😀"]).to_pylist()
    labels = generator.pick([0] * 12 + [1, 1, None, -1]).to_pylist()
    models[:6], labels[:6] = ["only sound"] * 3 + ["only faults"] * 3, [0] * 3 + [1] * 3
    columns = {
        "score_id": np.arange(generator.n),
        "check_id": generator.keys(300).fill_null(0),
        "truck_id": generator.keys(20),
        "depot_id": generator.keys(8),
        "model_name": models,
        "score": generator.pick(
            [*scores, None, np.nan, -1.0, 100.0, np.inf], pa.float64()
        ),
        "label": pa.array(labels, pa.int32()),
        "scored_at": generator.times(2025, 200),
        "logged_at": generator.pick(
            [datetime(2025, 1, 2) + timedelta(days=day) for day in range(0, 200, 15)]
        ),
    }
    return generator.with_copies(pa.table(columns))


def _generate_repair_invoices(generator: _RandomDataGenerator) -> pa.Table:
    amounts = [
        Decimal(int(cents)) / 100
        for cents in generator.random.integers(-300_000, 900_000, 200)
    ]
    columns = {
        "invoice_id": np.arange(generator.n),
        "truck_id": generator.keys(40),
        "depot_id": generator.keys(30),
        "work_kind": generator.pick(["repair", "credit", None]),
        "amount": generator.pick(
            [*amounts, *[Decimal(0), None] * 10], pa.decimal128(12, 2)
        ),
        "repaired_at": generator.times(2022, 1500),
        "booked_at": pa.array([datetime(2026, 1, 1)] * generator.n),
        "note": pa.nulls(generator.n, pa.string()),
    }
    return generator.with_copies(pa.table(columns))


def _generate_workshop_findings(generator: _RandomDataGenerator) -> pa.Table:
    columns = {
        "finding_id": np.arange(generator.n),
        "readout_id": generator.keys(240, first=301),
        "class": generator.pick(_CLASSES),
        "found_at": generator.times(2025, 300),
        "received_at": generator.times(2025, 360).fill_null(datetime(2025, 7, 1)),
        "note": pa.nulls(generator.n, pa.string()),
    }
    return generator.with_copies(pa.table(columns))


def _generate_csv_files() -> pa.Table:
    contents = {
        (
            "orders",
            "a.csv",
        ): 'no,air.bar,"note, free"\r\n1, 8. ,"two\r\nlines"\r\n\r\n2,+INF,"say ""hi"" \\"\r\n3,4',
        (
            "orders",
            "sub/B 1+2.CSV",
        ): '\ufeff"air.bar","no",No,file_id\n"na","4",x,\n#N/A,5,"",NULL\n6,6,6,6,6\n',
        ("orders", "twice.txt"): "no,no\n1,2\n",
        ("orders", "unnamed.csv"): "no,\n",
        ("orders", "empty.csv"): "",
        ("orders", "lost.csv"): None,
        ("leaks", "a.csv"): '\nno\n"12,500"\n""\n7\n7',
        ("unused", "header.csv"): "only,names",
    }
    rows = [
        (file_id, *path_parts, content)
        for file_id, (path_parts, content) in enumerate(contents.items())
    ]
    return pa.table(
        list(map(list, zip(*rows, strict=True))),
        ["file_id", "folder", "file_name", "content"],
    )


@cache
def awkward_tables() -> dict[str, pa.Table]:
    """Return all edge-case input tables by name. Some readout ids occur in both readout sets."""
    costs = {
        "tp_cost": [25, 0, 600, 0],
        "fp_cost": [10, 0, 1, 2_000_000_000],
        "fn_cost": [500, 0, 500, 2_000_000_000],
    }
    return {
        "readouts_previous": _generate_readouts(
            _RandomDataGenerator(1, 360), first_id=1, first_year=2022, days=1100
        ),
        "readouts_present": _generate_readouts(
            _RandomDataGenerator(2, 210), first_id=301, first_year=2025, days=360
        ),
        "upload_lines": _generate_upload_lines(_RandomDataGenerator(3, 150)),
        "csv_files": _generate_csv_files(),
        "trucks": _generate_trucks(_RandomDataGenerator(4, 300)),
        "score_log": _generate_score_log(_RandomDataGenerator(5, 1500)),
        "repair_invoices": _generate_repair_invoices(_RandomDataGenerator(6, 500)),
        "workshop_findings": _generate_workshop_findings(_RandomDataGenerator(7, 900)),
        "depots": pa.table(
            {
                "depot_id": [1, 2, 3, 4, 5, 99],
                "depot_name": ["Nord", "Nord", "Süd", "Est", "Ouest", "Unused"],
                "district": ["north", "North", None, "north", "", "far"],
            }
        ),
        "cost_plans": pa.table(
            {
                "plan_id": [1, 2, 3, 4],
                "plan_name": ["standard", "free", "dear repair", "ruinous"],
                **{
                    name: pa.array(values, pa.int32()) for name, values in costs.items()
                },
            }
        ),
    }
