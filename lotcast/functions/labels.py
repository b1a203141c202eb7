"""Threshold-based classification of climate phases and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.functions.numeric import ColumnLike, column

# Absolute climate anomaly above which a phase is classified as warm or cool.
PHASE_THRESHOLD = 0.5
# Minimum bear probabilities for the MODERATE and HIGH regime labels.
MODERATE_FROM, HIGH_FROM = 0.3, 0.6


def climate_phase(anomaly: ColumnLike, threshold: float = PHASE_THRESHOLD) -> Column:
    """Classify an anomaly as 1 (warm), -1 (cool) or 0 (neutral or null)."""
    anomaly = column(anomaly)
    return F.when(anomaly > threshold, 1).when(anomaly < -threshold, -1).otherwise(0)


def phase_name(phase: ColumnLike) -> Column:
    """Map a :func:`climate_phase` value to WARM, COOL or NEUTRAL."""
    phase = column(phase)
    return F.when(phase > 0, "WARM").when(phase < 0, "COOL").otherwise("NEUTRAL")


def regime_label(probability: ColumnLike) -> Column:
    """Classify a bear probability as LOW, MODERATE or HIGH. A value equal to a threshold gets the higher level."""
    probability = column(probability)
    return (
        F.when(probability >= HIGH_FROM, "HIGH")
        .when(probability >= MODERATE_FROM, "MODERATE")
        .when(probability.isNotNull(), "LOW")
    )


def classify_level(
    value: ColumnLike, moderate_threshold: float, high_threshold: float
) -> Column:
    """Classify a value as LOW, MODERATE or HIGH. A value equal to a threshold gets the lower level."""
    value = column(value)
    return (
        F.when(value > high_threshold, "HIGH")
        .when(value > moderate_threshold, "MODERATE")
        .when(value.isNotNull(), "LOW")
    )
