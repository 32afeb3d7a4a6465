"""Table definitions for the five raw sources, the star schema and the persisted classifier."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

# Measure columns of a reading, in the classifier's feature order.
MEASURES = (
    "rsrp_proxy",
    "sinr_proxy",
    "prb_utilization",
    "handover_rate",
    "distance_to_tower",
    "call_duration",
    "attenuation",
)

# Measures that describe radio behaviour, mapped to the short names used in derived columns.
CLUSTERING_MEASURES = {
    "rsrp_proxy": "rsrp",
    "sinr_proxy": "sinr",
    "prb_utilization": "prb",
    "handover_rate": "handover",
}
CLUSTERING_MEANS = {
    f"avg_{short_name}": measure for measure, short_name in CLUSTERING_MEASURES.items()
}

CAUSE_COLUMN = "degradation_cause"

# Maps call file headers to column names.
CALL_HEADERS = {
    "Timestamp": "ts_text",
    "User ID": "user_id",
    "Tower ID": "source_tower_id",
    "Signal Strength (dBm)": "signal_dbm",
    "SNR": "snr",
    "Call Duration (s)": "call_duration",
    "Distance to Tower (km)": "distance_to_tower",
    "Attenuation": "attenuation",
    "Environment": "environment_type",
    "Call Type": "call_type",
    "Incoming/Outgoing": "call_direction",
}

# Maps the headers of all raw files to column names, where the two differ.
RAW_HEADERS = {
    **CALL_HEADERS,
    "long": "lon",
    "range": "range_m",
    "operator": "operator_name",
    "Bandwidth": "bandwidth",
    "Interference Type": "interference_type",
}


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``optional`` columns may be missing from the stored data. ``other_name`` is a fallback name
    used when resolving the table's path. In the CSV files of a ``raw`` table, markers such as NA
    are read as null.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    other_name: str | None = None
    raw: bool = False


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_CELL_FIELDS = {"radio": TEXT, "mcc": LONG, "mnc": LONG, "lac": LONG, "cid": LONG}
_LISTING_FIELDS = {
    "src_ord": LONG,
    **_CELL_FIELDS,
    "lon": DOUBLE,
    "lat": DOUBLE,
    "range_m": LONG,
}

CALLS = Table(
    "calls",
    _build_schema(
        src_ord=LONG,
        ts_text=TEXT,
        user_id=LONG,
        source_tower_id=LONG,
        signal_dbm=DOUBLE,
        snr=DOUBLE,
        call_duration=DOUBLE,
        distance_to_tower=DOUBLE,
        attenuation=DOUBLE,
        environment_type=TEXT,
        call_type=TEXT,
        call_direction=TEXT,
    ),
    raw=True,
)

# Fields that network probes capture for some calls. For other calls the values are sampled.
TRACE_FIELDS = {"tower_id": LONG, "bandwidth": DOUBLE, "interference_type": TEXT}

TRACED_CALLS = Table(
    "traced_calls",
    StructType([*CALLS.schema, *_build_schema(**TRACE_FIELDS)]),
    raw=True,
)
CALLS_WITH_TRACES = replace(TRACED_CALLS, name=CALLS.name, optional=tuple(TRACE_FIELDS))
TOWERS_404 = Table(
    "towers_404",
    _build_schema(**_LISTING_FIELDS, samples=LONG, updated_at=TIME),
    optional=("samples", "updated_at"),
    raw=True,
)
TOWERS_405 = Table(
    "towers_405",
    _build_schema(**_LISTING_FIELDS, avg_signal=LONG, updated_at=TIME),
    optional=("avg_signal", "updated_at"),
    raw=True,
)
OPERATOR_CODES = Table(
    "operator_codes",
    _build_schema(src_ord=LONG, mcc=LONG, mnc=LONG, operator_name=TEXT, circle=TEXT),
    raw=True,
)
RF_SIGNALS = Table(
    "rf_signals",
    _build_schema(
        ts_text=TEXT,
        frequency_hz=DOUBLE,
        modulation=TEXT,
        bandwidth=DOUBLE,
        interference_type=TEXT,
        iq_text=TEXT,
    ),
    optional=("ts_text", "frequency_hz", "modulation", "iq_text"),
    raw=True,
)
CALL_LINES = Table(
    "call_file_lines", _build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
)
TOWER_FILES = (TOWERS_404, TOWERS_405)
RAW_SOURCES = (CALLS, *TOWER_FILES, OPERATOR_CODES, RF_SIGNALS)

READINGS = Table(
    "fact_rf_readings",
    _build_schema(
        reading_id=LONG,
        ts=TIME,
        tower_id=LONG,
        operator_id=LONG,
        date_id=LONG,
        env_id=LONG,
        **dict.fromkeys(MEASURES, DOUBLE),
        interference_type=TEXT,
        degradation_cause=TEXT,
        call_type=TEXT,
        call_direction=TEXT,
    ),
    other_name="wh_readings",
)
TOWERS = Table(
    "dim_tower",
    _build_schema(
        tower_id=LONG,
        **_CELL_FIELDS,
        longitude=DOUBLE,
        latitude=DOUBLE,
        range_m=LONG,
        operator_name=TEXT,
        circle=TEXT,
    ),
    other_name="wh_towers",
)
OPERATORS = Table(
    "dim_operator",
    _build_schema(operator_id=LONG, operator_name=TEXT, circle=TEXT),
    other_name="wh_operators",
)
DATES = Table(
    "dim_date",
    _build_schema(
        date_id=LONG, full_date=DateType(), hour_of_day=LONG, day_of_week=TEXT
    ),
    other_name="wh_dates",
)
ENVIRONMENTS = Table(
    "dim_environment",
    _build_schema(env_id=LONG, environment_type=TEXT),
    other_name="wh_environments",
)
DIMENSIONS = {
    "tower_id": TOWERS,
    "operator_id": OPERATORS,
    "date_id": DATES,
    "env_id": ENVIRONMENTS,
}
STAR_TABLES = (*DIMENSIONS.values(), READINGS)

TREE_NODE_SCHEMA = _build_schema(
    feature=TEXT,
    threshold=DOUBLE,
    left_node=IntegerType(),
    right_node=IntegerType(),
    null_goes_left=BooleanType(),
    gain=DOUBLE,
    cover=DOUBLE,
    leaf_value=DOUBLE,
)
CAUSE_MODEL = Table(
    "cause_model",
    _build_schema(tree_id=LONG, cause=TEXT, nodes=ArrayType(TREE_NODE_SCHEMA)),
)
