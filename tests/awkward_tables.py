"""Small synthetic test tables with far more edge cases than real data.

Values fall on bin edges and cut thresholds or are null, NaN or infinite. Keys are skewed: a third
of the events share a dataset, a file and a collision, and a third of the records share a chunk.
Names contain characters that are unsafe in file paths, and the manifests are deliberately corrupted.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventloom.schema import ANALYSIS_COLUMNS

NAN, INF = math.nan, math.inf
DATASETS = [
    "jetstream_era_d",
    "Jetstream_Era_D",
    "007",
    "",
    "a b/µ=5%",
    "x" * 300,
    "😀",
    "ﬁ",
    "_x",
]
EDGE_CASE_INTEGERS = [0, 1, -1, 5, 2**53 + 1, 2**63 - 1, -(2**63), 2**31]
FRAGMENT_VECTORS = {
    "ak4puppijet1_dphi08": "float32",
    "npholoose": "int32",
    "ak8puppijet0_pt": "float32",
    "triggerbits": "int64",
    "passjson": "bool",
    "derived": "float32",
}

_TYPES = {"float": pa.float32(), "int": pa.int32(), "bigint": pa.int64()}
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")

# Each entry is (column name suffix, typical range, boundary values).
_COLUMN_RANGES = [
    ("ak8puppijet0_pt", (250, 1300), [300, 450, 500, 600, 800, 1200, 1500]),
    ("loose0_pt", (0, 600), [25, 55, 500]),
    ("genvpt", (150, 1300), [200, 400, 1000]),
    ("_pt", (0, 1200), [30, 50, 1000]),
    ("msd", (0, 300), [10, 40, 110, 140, 240, 400]),
    ("pfmet", (0, 220), [10, 140, 144, 200]),
    ("npu", (0, 90), [2, 5, 10, 20, 80]),
    ("n2sdb1", (0, 0.55), [0.0625, 0.25, 0.5]),
    ("eta", (-3, 3), [0.5, 2.5, -2.5]),
    (("phi", "phi08"), (-7, 7), [-4, 0.5, 6]),
    (("pt_jesup", "pt_jesdown", "pt_jerup", "pt_jerdown"), (250, 1300), [450, 1200]),
    ("", (0, 1), [0.0625, 0.75, 1]),
]


class _Maker:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.08) else value

    def number(self, name: str) -> float:
        if self.chance(0.1):
            return self.pick([NAN, INF, -INF, -1.0, 0.0, -0.0, -999.0])
        if name == "scale1fb":
            return self.pick([-0.5, 0.25, 0.5, 1.0, 2.0, 64.0])
        _, value_range, edges = next(
            entry for entry in _COLUMN_RANGES if name.endswith(entry[0])
        )
        if self.chance(0.25):
            edge = float(self.pick(edges))
            return self.pick([edge, math.nextafter(edge, -INF)])
        return self.random.uniform(*value_range)

    def moment(self) -> datetime | None:
        start = self.pick(
            [datetime(2024, 5, 1), datetime(2024, 3, 10, 2), datetime(2024, 6, 1)]
        )
        return self.maybe(
            start + timedelta(microseconds=self.pick([0, -1, 1, 1800e6, -7200e6]))
        )

    def chunk(self) -> tuple[str, int, int]:
        is_hot_key = self.chance(1 / 3)
        key = (
            (DATASETS[0], 2)
            if is_hot_key
            else (self.pick(DATASETS), self.pick([-1, 0, 1, 4, 2**40]))
        )
        return *key, (
            150
            if is_hot_key
            else random.Random(str(key)).choice([0, 1, 3, 7, 128, 140])
        )

    def length(self, expected_length: int) -> int:
        return (
            self.pick([0, expected_length + 1])
            if self.chance(0.04)
            else expected_length
        )

    def collisions(self) -> pa.Table:
        columns = {
            "file_id": _LONG,
            "entry": _LONG,
            "dataset": _TEXT,
            "recorded_at": _TIME,
            "lumisec": _INT,
            "evtnum": _LONG,
            "npholoose": _INT,
            **{name: _TYPES[dtype] for name, dtype in ANALYSIS_COLUMNS.items()},
            "photon_pt": pa.list_(pa.float32()),
            "theory_weights": pa.list_(pa.float32()),
        }
        rows = []
        for row_index in range(900):
            row = {
                name: self.maybe(
                    self.number(name) if dtype == "float" else self.pick([0, 0, 0, 1])
                )
                for name, dtype in ANALYSIS_COLUMNS.items()
            }
            random_key = {
                "runnum": self.maybe(self.pick([1, 2, 3, 4, -1])),
                "lumisec": self.maybe(self.pick([*range(-1, 14), 2**31 - 1])),
                "evtnum": self.maybe(self.pick([1, 2])),
            }
            row |= (
                {"runnum": 2, "lumisec": 5, "evtnum": 1}
                if self.chance(1 / 3)
                else random_key
            )
            row |= {
                "file_id": (
                    3 if self.chance(1 / 3) else self.pick([-2, 0, 1, 2, 4, 5, 99])
                ),
                "entry": (row_index - 20) * self.pick([1, 1, 1009, 1_000_003]),
                "dataset": DATASETS[0] if self.chance(1 / 3) else self.pick(DATASETS),
                "recorded_at": self.moment(),
                "passjson": self.maybe(self.pick([1, 1, 1, 0, 2])),
                "ak8puppijet0_istightvjet": self.maybe(1),
                "triggerbits": self.maybe(self.pick(EDGE_CASE_INTEGERS)),
                "npholoose": self.maybe(self.pick([-1, 0, 1, 4, 9])),
                "photon_pt": self.maybe(self.pick([[], [NAN]])),
            }
            if row["file_id"] == 4:
                row |= {"npholoose": None, "genvpt": None}
            rows.append(row)
        return pa.Table.from_pylist(rows, pa.schema(columns))

    def column_records(self) -> pa.Table:
        names = [
            "ak8puppijet0_pt",
            "ak8puppijet0_msd",
            "pfmet",
            "scale1fb",
            "npu",
            "npholoose",
        ]
        rows = []
        for record_id in self.random.sample(range(-50, 5000), 700):
            dataset, chunk_index, chunk_size = self.chunk()
            name = self.pick([*names, *names, "triggerbits", "PFMET", "pfmet "])
            length = self.length(chunk_size)
            data = {"size": self.length(length)}
            if (name in ("npholoose", "triggerbits")) != self.chance(0.2):
                choices = (
                    [2, 3] if name == "scale1fb" else [*EDGE_CASE_INTEGERS, 450, 700]
                )
                data |= {
                    "dtype": "int64",
                    "ints": self.random.choices(choices, k=length),
                }
            elif name in ("npholoose", "triggerbits"):
                choices = [2.0, 2.5, NAN, INF, 2.0**31, -(2.0**31), 2.0**63, -(2.0**63)]
                data |= {
                    "dtype": "float32",
                    "floats": self.random.choices(choices, k=length),
                }
            else:
                data |= {
                    "dtype": "float64",
                    "floats": [self.number(name) for _ in range(length)],
                }
            rows.append((record_id, dataset, chunk_index, name, data, self.moment()))
        data_fields = {
            "size": _INT,
            "dtype": _TEXT,
            "ints": pa.list_(_LONG),
            "floats": pa.list_(_DOUBLE),
        }
        return _build_chunk_table(
            rows,
            "record_id",
            column_name=_TEXT,
            data=pa.struct(data_fields),
            written_at=_TIME,
        )

    def chunk_fragments(self) -> pa.Table:
        choices = {
            "int32": [0, 1, 2**31 - 1],
            "int64": EDGE_CASE_INTEGERS,
            "bool": [True, False],
        }

        def make_vector(name: str, dtype: str, length: int) -> dict:
            data = [
                self.pick(choices.get(dtype) or [self.number(name)])
                for _ in range(length)
            ]
            return {"size": self.length(length), "dtype": dtype, "data": data}

        rows = []
        for fragment_id in self.random.sample(range(-50, 5000), 170):
            dataset, chunk_index, chunk_size = self.chunk()
            vectors = {
                name: make_vector(name, dtype, self.length(chunk_size))
                for name, dtype in FRAGMENT_VECTORS.items()
                if self.chance(0.4)
            }
            rows.append(
                (fragment_id, dataset, chunk_index, self.maybe(vectors), self.moment())
            )
        vector_fields = {
            name: pa.struct(
                {"size": _INT, "dtype": _TEXT, "data": pa.list_(pa.type_for_alias(t))}
            )
            for name, t in FRAGMENT_VECTORS.items()
        }
        return _build_chunk_table(
            rows, "fragment_id", columns=pa.struct(vector_fields), written_at=_TIME
        )

    def vector_blobs(self) -> pa.Table:
        dtypes = ["bool", "float32", "float64", "object", "Float32"]
        dtypes += [f"{sign}int{bits}" for sign in ("", "u") for bits in (8, 16, 32, 64)]
        rows = [
            (blob_id, *self.chunk()[:2], "x", self.pick([0, 1, 2, 4, 8, -1, 2**31 - 1]))
            + (self.pick(dtypes), self.random.randbytes(self.pick([0, 8, 8, 8, 7])))
            for blob_id in range(600)
        ]
        return _build_chunk_table(
            rows, "blob_id", column_name=_TEXT, size=_INT, dtype=_TEXT, data=pa.binary()
        )

    def partial_results(self) -> pa.Table:
        def make_list(factory) -> list:
            return [factory() for _ in range(self.pick([0, 1, 9]))]

        def make_cell() -> tuple:
            bins = self.pick([0, 1, 4, 5, 21, 22]), self.pick([1, 2, 7, 8])
            return (
                self.pick(["mass_pt", "met", "MET"]),
                *bins,
                self.pick([-1.5, 0.0, 1.5]),
                2.25,
            )

        rows = []
        for result_id in self.random.sample(range(-50, 5000), 150):
            payload = {
                "cutflow": make_list(
                    lambda: (self.pick(["all", "All", "😀é", ""]), self.pick([0, 7]))
                ),
                "cells": make_list(make_cell),
                "runs": make_list(lambda: self.pick([-3, 1, 2**62])),
            }
            status = self.pick(["ok", "ok", "failed", "OK"])
            row = (
                result_id,
                *self.chunk()[:2],
                status,
                self.moment(),
                self.maybe(payload),
            )
            rows += [row] * self.pick([1, 1, 3])
        cell_fields = {
            "hist": _TEXT,
            "xbin": _INT,
            "ybin": _INT,
            "sumw": _DOUBLE,
            "sumw2": _DOUBLE,
        }
        payload_fields = {
            "cutflow": pa.list_(pa.struct({"cut": _TEXT, "n": _LONG})),
            "cells": pa.list_(pa.struct(cell_fields)),
            "runs": pa.list_(_LONG),
        }
        return _build_chunk_table(
            rows,
            "result_id",
            status=_TEXT,
            finished_at=_TIME,
            payload=pa.struct(payload_fields),
        )

    def corrections(self) -> pa.Table:
        edges = {
            "pileup": [-0.0, 10, 20, 80],
            "boson_pt": [200, 400, 1000],
            "trigger": [40, 110],
        }
        rows = []
        for correction_id in self.random.sample(range(-5, 100), 40):
            name = self.pick([*edges, "Pileup"])
            x_bounds = self.random.choices([None, *edges[name.lower()]], k=2)
            y_bounds = self.random.choices([None, 450, 600, 800], k=2)
            factors = (
                self.pick([0.5, 1.25]),
                self.pick([None, 1.5]),
                self.pick([None, 0.25]),
            )
            rows.append((correction_id, name, *x_bounds, *y_bounds, *factors))
        numeric_cols = (
            "x_low",
            "x_high",
            "y_low",
            "y_high",
            "factor",
            "factor_up",
            "factor_down",
        )
        types = dict.fromkeys(numeric_cols, _DOUBLE)
        return _build_table(rows, correction_id=_LONG, correction=_TEXT, **types)


_PATHS = {
    -2: "a b/one.parquet",
    0: "a%20b/one.parquet",
    1: "é/[2]*{x}.parquet",
    2: "c/#3?+.parquet",
    3: "c/hot.parquet",
    4: "c/Hot.parquet",
    5: "c/unlisted.parquet",
    6: "c/empty.parquet",
}


def _manifests() -> pa.Table:
    with_space, url_encoded, glob_chars, url_chars, hot, narrow, unlisted, empty = (
        _PATHS.values()
    )
    first = {
        "test_skim": {
            DATASETS[0]: [narrow, None, empty, hot, narrow, "gone"],
            "": [glob_chars],
            "no": [],
        },
        "muon_control": {
            "007": [url_encoded, url_encoded],
            DATASETS[5]: [url_encoded],
            "": [empty],
        },
        "hollow": {},
    }
    second = {
        "test_skim": {
            DATASETS[0]: [with_space, hot],
            "007": [hot, url_chars],
            DATASETS[4]: [url_encoded],
        },
        "signal_scan": {"007": [with_space], "new": [glob_chars]},
        "Test_Skim": {"007": [unlisted]},
    }
    ignored = json.dumps({"test_skim": {"wrong": [unlisted]}})
    malformed = [
        ignored[:-1],
        ignored + "x",
        ignored * 2,
        f"[{ignored}]",
        ignored.replace('"', "'"),
    ]
    bodies = [
        json.dumps(first),
        None,
        "",
        "null",
        *malformed,
        json.dumps(second),
        json.dumps(first),
    ]
    return _build_table(
        list(enumerate(bodies, -2))[::-1], manifest_id=_LONG, body=_TEXT
    )


def _build_fixed_tables(generator: _Maker) -> dict[str, pa.Table]:
    files = [
        (file_id, path, generator.pick([None, 0, 5]), generator.moment())
        for file_id, path in _PATHS.items()
    ]
    catalog = zip(
        [*DATASETS[:-1], "unused"],
        [
            "data",
            "data",
            "background",
            "signal",
            None,
            "background",
            "data",
            "Data",
            "signal",
        ],
        [
            "jets",
            "jets",
            "multijet",
            None,
            "multijet",
            "Multijet",
            None,
            "unknown",
            "other",
        ],
        [None, 1.0, 2.5, NAN, 3.0, None, None, 4.0, 1.0],
    )
    lumi_ranges = [
        (1, 0, 3),
        (1, 2, 5),
        (1, 2, 5),
        (1, 9, 7),
        (2, 5, 5),
        (2, 11, None),
        (-1, 0, 2),
    ]
    trigger_menu = [
        (run, name, bit)
        for run in (1, 2, -1)
        for name, bit in [
            ("muon_pt50", 0),
            ("muon_pt50", 63),
            ("widejet_pt500", 2),
            ("Muon", 31),
        ]
    ] + [(1, "twin", 2), (1, "twin", 2), (3, "widejet_pt500", 0)]
    return {
        "manifests": _manifests(),
        "source_files": _build_table(
            files, file_id=_LONG, path=_TEXT, declared_entries=_LONG, arrived_at=_TIME
        ),
        "dataset_catalog": _build_table(
            catalog, dataset=_TEXT, kind=_TEXT, process=_TEXT, xsec_pb=_DOUBLE
        ),
        "certified_lumis": _build_table(
            lumi_ranges, runnum=_LONG, first_lumisec=_INT, last_lumisec=_INT
        ),
        "trigger_menu": _build_table(
            trigger_menu, runnum=_LONG, trigger_name=_TEXT, bit_index=_INT
        ),
    }


def _build_table(rows, **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _build_chunk_table(rows, id_column: str, **types: pa.DataType) -> pa.Table:
    return _build_table(
        rows, **{id_column: _LONG}, dataset=_TEXT, chunkindex=_LONG, **types
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all eleven tables to ``output_dir`` as Parquet files."""
    generator = _Maker(seed)
    factories = (
        generator.collisions,
        generator.column_records,
        generator.chunk_fragments,
        generator.vector_blobs,
        generator.partial_results,
        generator.corrections,
    )
    tables = {
        factory.__name__: factory() for factory in factories
    } | _build_fixed_tables(generator)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
