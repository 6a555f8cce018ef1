"""A small test dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed XML and JSON. It is skewed so that one
station has a third of the rows, and time intervals fall on the thresholds used by the queries.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import product
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hertzline import names
from hertzline.sources.dataset import TABLES, table_path

STATIONS = ["HOT"] * 4 + ["E1", "e1", "E1 ", "", 'Q"&ü', "测站", "unknown", None]
GRIDS = ["west"] * 6 + ["east", "unknown", None]
TIME_STEPS_SEC = [0] * 14 + [1, 2, 5] * 5 + [0.000001, 0.5, 10, 30, 60, 60.000001, 120]
TIME_GAPS_SEC = [300, 300.000001, 600, 1_700, 3_600, 90_000]
FREQUENCIES = [50.0] * 5 + [
    50.004,
    49.9995,
    49.99,
    50.02,
    49.97,
    50.05,
    50.06,
    49.94,
    49.9,
    50.1,
]
RARE_FREQUENCIES = [
    50.2,
    49.7,
    45.0,
    55.0,
    44.9,
    55.1,
    0.0,
    5001.2,
    math.nan,
    math.inf,
    None,
]
MALFORMED_NUMBERS = [
    "50.1",
    " 4.987e1 ",
    "NaN",
    "50d",
    "",
    "50,1",
    [50],
    {"hz": 50},
    True,
    None,
    50,
]
MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30T00:00:00Z",
    "2024-03-01",
    "2024-03-01 10:00:00",
    17,
    None,
]
MALFORMED_XML_VALUES = [
    "",
    " ",
    " 50.01 ",
    "50,01",
    "+1",
    ".5",
    "5e1",
    "-3,5 s",
    "n/a",
    "12.",
    "0",
]
DETECTORS = dict(zip(names.ALERT_TOPICS, ["python_rules", "spark_rules", "spark_ml"]))
ALERT_TYPES = [names.WARNING_DEVIATION] * 3 + [
    names.CRITICAL_DEVIATION,
    names.OUT_OF_BAND,
    names.STALE_EVENT,
    None,
]
REASONS = [
    "Critical deviation of 0.06 Hz",
    "DEVIATION/CRITICAL",
    "Noncritical deviation",
    "critical_deviation",
    "crítical deviation",
    "critical deviation2",
    None,
]


class DatasetGenerator:
    """Generates the test tables from a single seeded random number generator."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, default, alternatives, probability=0.06):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def times(self, start, count):
        for _ in range(count):
            start += timedelta(
                seconds=self.rarely(self.pick(TIME_STEPS_SEC), TIME_GAPS_SEC, 0.012)
            )
            yield start

    def frequencies(self):
        while True:
            baseline = self.pick(FREQUENCIES)
            noise_rate = self.pick([0, 0.3, 0.9])
            for _ in range(40):
                yield self.rarely(
                    self.rarely(baseline, FREQUENCIES, noise_rate), RARE_FREQUENCIES
                )

    def iso(self, time):
        zoned = time.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
        naive = time.replace(tzinfo=None)
        with_nanos = f"{naive.isoformat(timespec='microseconds')}999Z"
        return self.rarely(
            time.isoformat(), [zoned.isoformat(), naive.isoformat(), with_nanos], 0.3
        )

    def clock(self, time):
        malformed = [
            "",
            "31.02.2024 10:00:00",
            "1.3.2024 10:00:00",
            " 01.03.2024 10:00:00",
        ]
        return self.rarely(time.strftime("%d.%m.%Y %H:%M:%S"), malformed)

    def payload(self, record):
        sampled_fields = {
            name: value for name, value in record.items() if self.random.random() > 0.02
        }
        text = json.dumps(sampled_fields, ensure_ascii=self.pick([True, False]))
        malformed = [
            None,
            "",
            text[:40],
            text[:-1],
            f"[{text}]",
            f"{text} x",
            text * 2,
            "17",
            "null",
        ]
        return self.rarely(text, [*malformed, f" {text}\n", "{}", "{'n': 'HOT'}"])

    def history(self):
        rows = []
        start = datetime(2024, 2, 27, 23, 40, tzinfo=UTC)
        for time, frequency in zip(self.times(start, 3_000), self.frequencies()):
            deviation = self.rarely(
                (frequency or 50.0) - 50, [0.02, -0.05, 0.0, math.nan]
            )
            ingest_time = time + timedelta(
                seconds=self.rarely(1, [60, 60.001, -60, -61, 900], 0.2)
            )
            row = {
                "event_ts": self.rarely(time, [None], 0.02),
                "event_date": self.rarely(time.date(), [None, start.date()], 0.02),
                "grid": self.pick(GRIDS),
                "source": self.pick(["oak", "elm", None]),
                "station": self.pick(STATIONS),
                "d": self.pick(["7", 'a"\\\n', None]),
                "frequency_hz": frequency,
                "deviation_hz": deviation,
                "dev_abs_hz": abs(deviation),
                "abs_deviation_mhz": abs(deviation) * 1000,
                "phase_deg": self.rarely(
                    self.random.randrange(3600) / 10, [None, math.nan, -0.0]
                ),
                "dt": self.rarely(
                    self.random.randrange(-99, 99) / 10, [120.0, -130.0, None]
                ),
                "source_ts_raw": self.clock(time),
                "ingest_ts": self.rarely(self.iso(ingest_time), ["unset", None]),
            }
            rows += [row] * self.rarely(1, [2, 3])
        return rows

    def telemetry_record(self, time, frequency):
        frequency = (
            frequency if frequency is not None and math.isfinite(frequency) else 50.03
        )
        delay = timedelta(
            seconds=self.rarely(0, [60, 60.000001, 108_000, -3_600], 0.15)
        )
        return {
            self.rarely("@timestamp", ["ts"]): self.rarely(
                self.iso(time - delay), MALFORMED_TIMESTAMPS
            ),
            "ingest_ts": self.iso(time),
            "stream": self.rarely("telemetry", ["Telemetry", "raw", None]),
            "grid": self.pick(GRIDS),
            "source": "oak",
            self.rarely("n", ["station", "N"]): self.rarely(
                self.pick(STATIONS), [["E1"], 7]
            ),
            "d": self.pick(["7", 'a"\\\n', {"z": 1, "a": [True]}]),
            "phase_deg": self.rarely(
                self.random.randrange(3600) / 10, MALFORMED_NUMBERS
            ),
            "dt": self.rarely(self.pick([-1.5, 0.0, 3.25, 500.0]), MALFORMED_NUMBERS),
            "frequency_hz": self.rarely(frequency, MALFORMED_NUMBERS, 0.12),
            "deviation_hz": self.rarely(
                frequency - 50, [0.02, -0.05, "0.03", *MALFORMED_NUMBERS], 0.15
            ),
        }

    def log(self, messages):
        next_offsets = {}
        for topic, time, payload in messages:
            topic_partition = topic, self.random.randrange(3)
            offset = next_offsets.get(topic_partition, 32_700) + self.rarely(
                0, [1, 5, 70_000], 0.03
            )
            next_offsets[topic_partition] = offset + 1
            yield dict(
                zip(
                    TABLES["alert_topic"].names,
                    (*topic_partition, offset, time, payload),
                )
            )

    def telemetry_topic(self, history):
        times = list(self.times(datetime(2024, 3, 6, 22, 50, tzinfo=UTC), 1_500))
        records = list(map(self.telemetry_record, times, self.frequencies()))
        for record, row in zip(records[:60], history):
            timestamp = row["event_ts"] and row["event_ts"].isoformat()
            record |= {
                "@timestamp": timestamp,
                "n": row["station"],
                "ingest_ts": row["ingest_ts"],
            }
        payloads = list(map(self.payload, records))
        payloads = [self.rarely(payload, payloads[:300]) for payload in payloads]
        return list(
            self.log(
                (names.TELEMETRY_TOPIC, *message) for message in zip(times, payloads)
            )
        )

    def message(self, time, frequency):
        frequency_text = f"{frequency:.3f}" if frequency is not None else "--.---"
        elements = [(self.pick(["f_864", "f_0517"]), frequency_text)] * self.pick(
            [0, 1, 1, 1]
        )
        elements += [
            (name, frequency_text)
            for name in ("f2", "f1", "f0")
            if self.random.random() < 0.5
        ]
        elements += [("p", "37.5"), ("dt", "-3,5"), ("d", "7")]
        elements = [
            (name, self.rarely(text, MALFORMED_XML_VALUES, 0.2))
            for name, text in elements
        ]
        elements += [("n", escape(self.pick(STATIONS) or "")), ("z", self.clock(time))]
        body = self.pick(["", "\n", "\r\n"]).join(
            f"<{tag}>{text}</{tag}>" for tag, text in elements
        )
        extras = [
            "<n>1st</n>",
            "<N>x</N>",
            "<n/>",
            '<d k="v">a\r\nb</d>',
            "<!-- c -->",
            "<d>&</d>",
        ]
        body = (
            self.rarely(
                "", [*extras, "<n><![CDATA[<x>]]></n>", "<x><n>y</n></x>"], 0.15
            )
            + body
        )
        text = self.rarely(
            f"<r>{body}</r>", [f"<r>{body}</r>".replace("<f_", "<f<f_")], 0.3
        )
        marker = "__CURL_FAIL__"
        fetch_failures = [
            None,
            "",
            marker,
            f"{text[:-9]}\n{marker}\n",
            text[:-9] + marker,
            marker.lower(),
        ]
        malformed = [
            text[:-3],
            text * 2,
            f"{text}x",
            f"<q>{body}</q>",
            "<html><hr></html>",
            " ",
        ]
        with_prolog = [
            f'<?xml version="1.0"?>\n{text}\n',
            f' <?xml version="1.0"?>{text}',
        ]
        return self.rarely(
            text,
            [*fetch_failures * 2, *malformed, *with_prolog, f"<!DOCTYPE r>{text}"],
            0.35,
        )

    def poll_messages(self):
        times = self.times(datetime(2024, 3, 9, 23, 20, tzinfo=UTC), 900)
        poll_ids = self.random.sample(range(5_000), 900)
        polls = [
            {
                "poll_id": poll_id,
                "polled_at": time + timedelta(seconds=self.rarely(0.1239, [61, 200])),
                "poller": self.pick(["p1", "p1", "p2"]),
                "source": self.pick(["oak", "elm"]),
                "message": self.message(time, frequency),
            }
            for poll_id, time, frequency in zip(poll_ids, times, self.frequencies())
        ]
        duplicates = product(polls[::30], (timedelta(0), timedelta(seconds=10)))
        return polls + [
            poll | {"poll_id": poll_id, "polled_at": poll["polled_at"] + delay}
            for poll_id, (poll, delay) in enumerate(duplicates, start=5_000)
        ]

    def collector_lines(self, history):
        lines = []
        for line_no, row in enumerate(self.random.choices(history, k=500), start=1):
            shift = timedelta(seconds=self.pick([0, 2, 5, -5, 6, 10, -10, 11, 40]))
            time = (row["event_ts"] or datetime(2024, 3, 1, tzinfo=UTC)) + shift
            record = {
                "ts_utc": self.iso(time),
                "z": self.clock(time),
                "n": row["station"],
                "d": "",
            }
            for name in ("f_864", "f2", "f1", "phase_deg", "dt"):
                record[name] = self.rarely(
                    self.pick(FREQUENCIES), MALFORMED_NUMBERS, 0.4
                )
            text = self.payload(record) or "fetch failed"
            lines.append(
                {"file_name": self.pick("aB"), "line_no": line_no, "line_text": text}
            )
        return lines

    def alert_record(self, topic, row):
        timestamp = self.iso(row["event_ts"]) if row["event_ts"] else None
        raw = {
            "frequency_hz": 50.03,
            "deviation_hz": 0.03,
            "p_anom": self.random.random(),
        }
        type_mismatches = [
            {"p_anom": "0.9", "frequency_hz": ""},
            raw | {"frequency_hz": [{"hz": 1}]},
        ]
        return {
            "@timestamp": self.rarely(timestamp, MALFORMED_TIMESTAMPS),
            "alert_generated_at": self.rarely(timestamp, MALFORMED_TIMESTAMPS),
            "event_type": "grid_alert",
            "detector": self.rarely(DETECTORS[topic], ["other", None]),
            "alert_type": self.pick(ALERT_TYPES),
            "reason": self.rarely(REASONS[0], REASONS),
            "severity": self.rarely(
                2, [5, "3", 2.0, 2**31, {"level": 3}, None, True], 0.2
            ),
            "grid": row["grid"],
            "station": row["station"],
            "frequency_hz": self.pick([49.9, *MALFORMED_NUMBERS]),
            "age_sec": self.pick([None, 61.5]),
            "raw": self.rarely(raw, [None, "", [1], *type_mismatches], 0.1),
        }

    def alert_topic(self, history):
        source_rows = [self.rarely(row, history) for row in history[::4]]
        times = self.times(datetime(2024, 3, 2, tzinfo=UTC), len(source_rows))
        topics = self.random.choices(names.ALERT_TOPICS, k=len(source_rows))
        payloads = map(self.payload, map(self.alert_record, topics, source_rows))
        records = list(self.log(zip(topics, times, payloads)))
        return records + self.random.sample(records, 60), source_rows

    def alert_index(self, history, alert_topic, source_rows):
        model_alerts = [
            (
                f"{record['topic']}-{record['partition_no']}-{record['offset_no']}",
                "spark_ml",
                row,
            )
            for record, row in zip(alert_topic[:400], source_rows)
            if record["topic"] == names.MODEL_ALERT_TOPIC and self.random.random() < 0.8
        ]
        rule_alerts = [
            (f"{self.pick('aZé')}{index}", self.rarely("python_rules", [None]), row)
            for index, row in enumerate(self.random.choices(history, k=500))
        ]
        return [
            {
                "doc_id": doc_id,
                "event_ts": row["event_ts"],
                "alert_generated_at": self.pick(history[:40])["event_ts"],
                "detector": detector,
                "alert_type": self.pick(ALERT_TYPES),
                "reason": self.rarely(REASONS[0], REASONS, 0.4),
                "severity": self.rarely(2, [1, 3, 4, 5, None], 0.5),
                "grid": row["grid"],
                "station": row["station"],
                "raw": self.rarely(row, [None]),
            }
            for doc_id, detector, row in model_alerts + rule_alerts
        ]

    def offset_commits(self, records):
        groups = [names.RULE_DETECTOR_GROUP, names.INDEXER_GROUP, "trial"]
        return [
            {
                "group_id": self.pick(groups),
                "topic": record["topic"],
                "partition_no": self.rarely(record["partition_no"], [9]),
                "next_offset": record["offset_no"] + self.pick([0, 1, -1]),
                "committed_at": datetime(
                    2024, 3, self.random.randint(1, 3), tzinfo=UTC
                ),
            }
            for record in self.random.sample(records, 90)
            if record["partition_no"] != 2
        ]

    def tables(self):
        history = self.history()
        telemetry_topic = self.telemetry_topic(history)
        alert_topic, source_rows = self.alert_topic(history)
        return {
            "telemetry_history": history,
            "telemetry_topic": telemetry_topic,
            "poll_messages": self.poll_messages(),
            "collector_lines": self.collector_lines(history),
            "alert_topic": alert_topic,
            "alert_index": self.alert_index(history, alert_topic, source_rows),
            "offset_commits": self.offset_commits(telemetry_topic + alert_topic),
            "rule_settings": [
                {"profile": "unset"},
                {"profile": "eager", "cooldown_sec": 0, "stale_sec": 0},
                {"profile": "negative", "cooldown_sec": -5, "nominal_hz": 50.03},
                {"profile": "daily", "cooldown_sec": 86_400, "dev_crit": math.nan},
                {
                    "profile": "crossed",
                    "cooldown_sec": 1,
                    "dev_warn": 0.06,
                    "hard_min": 49.95,
                },
            ],
        }


def write_dataset(folder, seed=7, empty=False, extra_rows=(), row_group_size=None):
    """Write all tables to ``folder`` as Parquet, with their rows in random order.

    Each entry in ``extra_rows`` maps table names to one additional row for that table.
    """
    generator = DatasetGenerator(seed)
    for name, generated_rows in generator.tables().items():
        rows = generated_rows + [entry[name] for entry in extra_rows if name in entry]
        shuffled = [] if empty else generator.random.sample(rows, len(rows))
        table = pa.Table.from_pylist(shuffled, to_arrow_schema(TABLES[name]))
        pq.write_table(table, table_path(str(folder), name), row_group_size)
