"""Test detector rules at their thresholds. The invalid records are synthetic."""

import json
import math

from hertzline.operators import detectors
from hertzline.settings import DeviationSettings
from tests.support import at, log, rows, telemetry, values

MISSING = ("DATA_MISSING_FIELD", 4)
BAD_TYPE = ("DATA_BAD_TYPE", 4)
HARD = ("FREQ_OUTLIER_HARD", 5)
STALE = ("STALE_EVENT", 3)
CRITICAL = ("FREQ_DEVIATION_CRIT", 4)
WARNING = ("FREQ_DEVIATION_WARN", 2)
OUT_OF_BAND = "FREQ_OUT_OF_BAND"
STALE_TIMESTAMP = at(-61).isoformat()

CASES = [
    ({"@timestamp": STALE_TIMESTAMP}, [MISSING]),
    ({"frequency_hz": None}, [MISSING]),
    ({"frequency_hz": "n/a", "@timestamp": STALE_TIMESTAMP}, [BAD_TYPE]),
    ({"frequency_hz": [50]}, [BAD_TYPE]),
    ({"frequency_hz": "50d"}, [BAD_TYPE]),
    ({"frequency_hz": 44.9, "@timestamp": STALE_TIMESTAMP}, [HARD]),
    ({"frequency_hz": 55.1}, [HARD]),
    ({"frequency_hz": 45}, [CRITICAL, (OUT_OF_BAND, 4)]),
    ({"frequency_hz": 55}, [CRITICAL, (OUT_OF_BAND, 4)]),
    ({"frequency_hz": 49.9}, [CRITICAL]),
    ({"frequency_hz": " 50.1 "}, [CRITICAL]),
    ({"frequency_hz": 50.2, "deviation_hz": 0}, [(OUT_OF_BAND, 3)]),
    ({"frequency_hz": 50.2, "deviation_hz": "NaN"}, [(OUT_OF_BAND, 3)]),
    ({"frequency_hz": 50.03, "deviation_hz": "n/a"}, [WARNING]),
    ({"frequency_hz": 50, "deviation_hz": -0.05}, [CRITICAL]),
    ({"frequency_hz": 50, "deviation_hz": 0.02}, [WARNING]),
    ({"frequency_hz": 50, "deviation_hz": 0.0199}, []),
    (
        {"frequency_hz": 50.2, "@timestamp": STALE_TIMESTAMP},
        [CRITICAL, (OUT_OF_BAND, 4), STALE],
    ),
    ({"frequency_hz": 50, "@timestamp": at(-60).isoformat()}, []),
    ({"frequency_hz": 50, "@timestamp": "", "ts": STALE_TIMESTAMP}, [STALE]),
    ({"frequency_hz": 50, "@timestamp": "n/a", "ts": STALE_TIMESTAMP}, []),
    ({"frequency_hz": "NaN", "@timestamp": STALE_TIMESTAMP}, [STALE]),
]


def test_deviation_alerts_include_nested_raw_reading(spark):
    events = [telemetry(frequency=frequency) for frequency in (50.05, 49.875, 1_050.5)]
    events.append(telemetry(deviation_hz="1"))
    records_df = log(spark, [(0, event) for event in events])
    alerts_df = detectors.detect_deviation_alerts(
        records_df, DeviationSettings(warn_hz=0.125, crit_hz=2)
    )
    assert values(alerts_df, "severity", "reason") == [
        (2, "Deviazione alta: -0.125000 Hz"),
        (3, "Deviazione alta: 1,000.500000 Hz"),
    ]
    message = json.loads(rows(alerts_df)[0]["payload"])
    assert tuple(message["raw"]) == detectors.DEVIATION_READING_COLUMNS
    assert message["@timestamp"] == "2024-03-01T12:00:00.000000Z"
    assert message["alert_generated_at"] > message["@timestamp"]
