"""Business rules. The first matching rule applies, and a condition on a null metric is not met."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellkpi.functions.literals import texts
from cellkpi.functions.numeric import clip

NO_INTERFERENCE = "None"

# Degradation cause for each rule number (1 to 6) returned by ``cause_rule``.
RULE_CAUSES = (
    "distance",
    "interference",
    "congestion",
    "hardware_fault",
    "congestion",
    "distance",
)

# Weights of load and poor SINR in the call-drop score.
DROP_LOAD_WEIGHT = 0.6
DROP_NOISE_WEIGHT = 0.4


@dataclass(frozen=True)
class Thresholds:
    """Thresholds at which a metric indicates a problem."""

    far_km: float = 6
    near_km: float = 4
    weak_rsrp_dbm: float = -100
    low_sinr_db: float = 15
    high_load: float = 60
    raised_load: float = 50
    long_call_s: float = 800
    high_attenuation_db: float = 12
    medium_handover_rate: float = 0.3
    high_handover_rate: float = 0.6


THRESHOLDS = Thresholds()


def _first_match(cases: Iterable[tuple[object, Column]], default: object) -> Column:
    return F.coalesce(
        *[F.when(condition, value) for value, condition in cases], F.lit(default)
    )


def cause_rule(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return the number of the first rule that matches a reading. Rule 6 is the fallback."""
    distance = F.col("distance_to_tower")
    load = F.col("prb_utilization")
    has_interference = F.col("interference_type") != NO_INTERFERENCE
    conditions = [
        (distance > thresholds.far_km)
        & (F.col("rsrp_proxy") < thresholds.weak_rsrp_dbm),
        has_interference & (F.col("sinr_proxy") < thresholds.low_sinr_db),
        (load > thresholds.high_load)
        & (F.col("call_duration") > thresholds.long_call_s),
        (F.col("attenuation") > thresholds.high_attenuation_db)
        & (distance < thresholds.near_km),
        load > thresholds.raised_load,
    ]
    return _first_match(enumerate(conditions, start=1), len(RULE_CAUSES))


def degradation_cause(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return a reading's likely cause of degradation. There is no healthy class."""
    return F.element_at(texts(RULE_CAUSES), cause_rule(thresholds))


def health_label(
    rsrp: Column,
    sinr: Column,
    load: Column,
    handover_rate: Column,
    thresholds: Thresholds = THRESHOLDS,
) -> Column:
    """Classify the health of a tower or cluster from its mean metrics."""
    cases = {
        "Poor coverage zone": (rsrp < thresholds.weak_rsrp_dbm)
        & (sinr < thresholds.low_sinr_db),
        "Congested tower": load > thresholds.high_load,
        "High mobility zone": handover_rate > thresholds.high_handover_rate,
    }
    return _first_match(cases.items(), "Healthy tower")


def handover_bucket(rate: Column) -> Column:
    """Bucket a handover rate as low, medium or high. Boundary values go to the higher bucket."""
    cases = {
        "Low (<30%)": rate < THRESHOLDS.medium_handover_rate,
        "Medium (30-60%)": rate < THRESHOLDS.high_handover_rate,
    }
    return _first_match(cases.items(), "High (>60%)")


def call_drop_score(load: Column, scaled_sinr: Column) -> Column:
    """Score the risk of dropped calls from load (0 to 100) and SINR scaled to 0..1."""
    return clip(
        DROP_LOAD_WEIGHT * load / 100 + DROP_NOISE_WEIGHT * (1 - scaled_sinr), 0, 1
    )
