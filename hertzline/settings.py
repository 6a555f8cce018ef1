"""Job thresholds and tuning parameters, with their defaults."""

from dataclasses import dataclass

NOMINAL_HZ = 50.0


@dataclass(frozen=True)
class IngestSettings:
    """Name and nominal frequency of the grid that the ingest job polls."""

    grid: str = "continental_europe"
    nominal_hz: float = NOMINAL_HZ


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds of the rule detector, also used to classify readings in reports."""

    nominal_hz: float = NOMINAL_HZ
    freq_low: float = 49.9
    freq_high: float = 50.1
    dev_warn: float = 0.02
    dev_crit: float = 0.05
    hard_min: float = 45.0
    hard_max: float = 55.0
    stale_sec: int = 60
    cooldown_sec: int = 120


@dataclass(frozen=True)
class DeviationSettings:
    """Thresholds of the stateless deviation detector."""

    warn_hz: float = 0.02
    crit_hz: float = 0.05


@dataclass(frozen=True)
class TrainingSettings:
    """Labelling thresholds, test fraction and hyperparameters of the anomaly classifier.

    Training uses at most roughly ``max_training_rows`` labelled rows, sampled by a hash of station
    and timestamp. Label counts, the station index, evaluation and scoring use all rows.
    """

    warn_hz: float = 0.02
    dt_abs_stale: float = 120.0
    test_fraction: float = 0.2
    seed: int = 42
    trees: int = 100
    max_depth: int = 5
    max_training_rows: int = 5_000_000


@dataclass(frozen=True)
class ScoringSettings:
    """Minimum anomaly probability for a critical model alert."""

    prob_crit: float = 0.85
