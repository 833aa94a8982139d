"""Example user-defined processors and a derivation to pass to jobs in tests."""

import numpy as np
from pyspark.sql.functions import when

from eventloom.functions.axes import RegularAxis
from eventloom.jobs.derive import Derivation
from eventloom.operators.histograms import fill_from_arrays
from eventloom.operators.processors import Processor

AXIS = RegularAxis(2, 0, 4)
HALF_WEIGHT = Derivation("scale1fb", ["pfmet"], lambda met: when(met.isNotNull(), 0.5))


class Spectrum(Processor):
    columns = {"x": "double", "w": "double"}
    required = ("x",)
    schema = "bin int, n bigint, sumw double, sumw2 double"
    keys = ("dataset", "bin")

    def process(self, chunk):
        return fill_from_arrays(
            AXIS, chunk["x"], np.nan_to_num(chunk.get("w"), nan=1.0)
        )


class AboveCut(Processor):
    columns = ("pfmet",)
    side_inputs = ("cut",)
    schema = "n bigint"

    def process(self, chunk):
        return {
            "n": [np.sum(chunk["pfmet"] > chunk.side_input["cut"]["id"][0].as_py())]
        }
