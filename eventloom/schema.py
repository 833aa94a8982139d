"""Column names and schemas shared by the event tables and the stores derived from them."""

CHUNK_KEY = ("dataset", "chunkindex")
EVENT_KEY = (*CHUNK_KEY, "pos")
RECORD_KEY = (*CHUNK_KEY, "column_name")
SOURCE_KEY = ("file_id", "entry")
COLLISION_ID = ("runnum", "lumisec", "evtnum")

DEFAULT_CHUNK_SIZE = 500_000

# Sentinel for an object missing from an event, used in vectors written without nulls.
MISSING_VALUE = -999.0

JET_PT = "ak8puppijet0_pt"
JET_ETA = "ak8puppijet0_eta"
JET_PHI = "ak8puppijet0_phi"
JET_MASS = "ak8puppijet0_msd"
JET_N2 = "ak8puppijet0_n2sdb1"
JET_BB_SCORE = "ak8puppijet0_deepdoubleb"
JET_CC_SCORE = "ak8puppijet0_deepdoublec"
JET_CC_VS_BB_SCORE = "ak8puppijet0_deepdoublecvb"
MET = "pfmet"
PILEUP = "npu"
WEIGHT = "scale1fb"

NARROW_JET_INDICES = range(4)
ENERGY_SHIFTS = ("jesup", "jesdown", "jerup", "jerdown")

# The 64 columns that the wide-jet analysis reads, with their types in the event files.
ANALYSIS_COLUMNS = {
    **{
        f"ak4puppijet{jet}_{quantity}": "float"
        for jet in NARROW_JET_INDICES
        for quantity in ("pt", "dr08", "dphi08", "deepcsvb", "deepcsvbb")
    },
    **dict.fromkeys((JET_PT, JET_ETA, JET_PHI, JET_MASS, JET_N2), "float"),
    **dict.fromkeys((JET_BB_SCORE, JET_CC_SCORE, JET_CC_VS_BB_SCORE), "float"),
    **{f"{JET_PT}_{shift}": "float" for shift in ENERGY_SHIFTS},
    **dict.fromkeys(("ak8puppijet0_ishadronicv", "ak8puppijet0_istightvjet"), "int"),
    **{
        f"ak8puppijet1_{quantity}": "float"
        for quantity in ("phi", "msd", "tau32", "e3_v1_sdb1", "e4_v2_sdb1")
    },
    **dict.fromkeys((MET, "pfmetphi"), "float"),
    **{f"met{axis}corr{shift}": "float" for axis in "xy" for shift in ENERGY_SHIFTS},
    **dict.fromkeys(("vmuoloose0_pt", "vmuoloose0_eta", "vmuoloose0_phi"), "float"),
    **dict.fromkeys(("genvpt", "genvphi", "genvmass"), "float"),
    **dict.fromkeys(("neleloose", "nmuloose", "ntau", "nak4puppijetspt30"), "int"),
    **dict.fromkeys((PILEUP, WEIGHT), "float"),
    **dict.fromkeys(("runnum", "passjson", "triggerbits"), "bigint"),
}

# Maps each Spark element type to the NumPy name stored in a vector's ``dtype`` field.
DTYPE_NAMES = {
    "boolean": "bool",
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "float": "float32",
    "double": "float64",
}

# Streaming reads cannot infer schemas, so the streamed tables declare theirs explicitly.
COLLISIONS_SCHEMA = ", ".join(
    [
        "file_id bigint, entry bigint, dataset string, recorded_at timestamp_ntz",
        "lumisec int, evtnum bigint, npholoose int",
        *(f"{name} {dtype}" for name, dtype in ANALYSIS_COLUMNS.items()),
        "photon_pt array<float>, theory_weights array<float>",
    ]
)
LONG_RECORDS_SCHEMA = """
    record_id bigint, dataset string, chunkindex bigint, column_name string,
    data struct<size: int, dtype: string, ints: array<bigint>, floats: array<double>>,
    written_at timestamp_ntz
"""
PARTIAL_RESULTS_SCHEMA = """
    result_id bigint, dataset string, chunkindex bigint, status string, finished_at timestamp_ntz,
    payload struct<
        cutflow: array<struct<cut: string, n: bigint>>,
        cells: array<struct<hist: string, xbin: int, ybin: int, sumw: double, sumw2: double>>,
        runs: array<bigint>>
"""


def build_fragments_schema(element_types: dict[str, str]) -> str:
    """Build the DDL schema for fragments containing the given vector columns."""
    vector_fields = ", ".join(
        f"`{name}`: struct<size: int, dtype: string, data: array<{element_type}>>"
        for name, element_type in element_types.items()
    )
    return (
        "fragment_id bigint, dataset string, chunkindex bigint, "
        f"columns struct<{vector_fields}>, written_at timestamp_ntz"
    )


FRAGMENTS_SCHEMA = build_fragments_schema(
    {
        "ak4puppijet1_dphi08": "float",
        "npholoose": "int",
        JET_PT: "float",
        "triggerbits": "bigint",
        "passjson": "boolean",
        "derived": "float",
    }
)
