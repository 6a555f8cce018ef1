"""Naive row-by-row reference implementations of logic that SQL cannot express."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

DECIMAL_PATTERN = r"\s*[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\s*"
DYNAMIC_TAG_PATTERN = r"<f_(\d+)>\s*(\d+(?:\.\d+)?)\s*</f_\1>"


def group_rows(rows, *keys):
    """Group rows by the given key columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def leaves(text):
    """Map each child tag of root ``r`` to its first text value. Return None for malformed XML."""
    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return None
    text_by_tag = defaultdict(str)
    for child in reversed(root.childNodes if root.tagName == "r" else []):
        text_by_tag[child.nodeName] = _extract_text(child)
    return text_by_tag


def _extract_text(node):
    if isinstance(node, minidom.Text):
        return node.data
    return "".join(map(_extract_text, node.childNodes))


def parse_decimal(text):
    return float(text) if re.fullmatch(DECIMAL_PATTERN, text) else None


def clock(text):
    try:
        time = datetime.strptime(text, "%d.%m.%Y %H:%M:%S")
    except ValueError:
        return None
    return time.replace(tzinfo=UTC) if f"{time:%d.%m.%Y %H:%M:%S}" == text else None


def has_failure_marker(message):
    return any(line.startswith("__CURL_FAIL__") for line in message.split("\n"))


def parse_poll(poll):
    """Return the poll with all fields that the ingest job derives from it."""
    message = poll["message"]
    repaired_xml = message and re.sub(r"<f(<f_\d+>)", r"\1", message)
    parsed = poll | {"original": repaired_xml, "event_ts": poll["polled_at"]}
    if not message or has_failure_marker(message):
        return parsed | {"dlq_reason": "fetch_fail"}
    if (fields := leaves(repaired_xml)) is None:
        return parsed | {"dlq_reason": "xml_parse_fail"}

    dynamic_match = re.search(DYNAMIC_TAG_PATTERN, repaired_xml)
    candidates = (
        {f"f_{dynamic_match[1]}": float(dynamic_match[2])} if dynamic_match else {}
    )
    candidates |= {name: parse_decimal(fields[name]) for name in ("f2", "f1", "f0")}
    element = next(
        (name for name, value in candidates.items() if value is not None), None
    )
    parsed["event_ts"] = clock(fields["z"]) or poll["polled_at"]
    if element is None:
        return parsed | {"dlq_reason": "missing_frequency"}

    dt_match = re.match(DECIMAL_PATTERN, fields["dt"].replace(",", "."))
    deviation = candidates[element] - 50
    reading = {
        "dlq_reason": None,
        "element": element,
        "f_dyn_code": dynamic_match and dynamic_match[1],
        "f_dyn": dynamic_match and float(dynamic_match[2]),
        "frequency_hz": candidates[element],
        "deviation_hz": deviation,
        "abs_deviation_mhz": abs(deviation) * 1000,
        "source_ts_raw": fields["z"] or None,
        "station": fields["n"] or None,
        "d": fields["d"] or None,
        "phase_deg": parse_decimal(fields["p"]),
        "dt": (float(dt_match[0]) if dt_match else 0.0) if fields["dt"] else None,
    }
    return parsed | candidates | reading


def cooldown(times, cooldown_sec):
    """Sort timestamps and split them into cooldown windows, each starting with an emitted one."""
    windows = []
    for time in sorted(times):
        if not windows or time - windows[-1][0] >= timedelta(seconds=cooldown_sec):
            windows.append([])
        windows[-1].append(time)
    return windows


def components(vertices, edges):
    """Map each vertex to its connected component."""
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in component_by_vertex[a]:
            merged = component_by_vertex[a] | component_by_vertex[b]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def area_under_roc(rows, score_col):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    negatives = sorted(row[score_col] for row in rows if row["label"] == 0)
    positives = [row[score_col] for row in rows if row["label"] == 1]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))
