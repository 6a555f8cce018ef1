"""Fuzz tests comparing the parsers with Python's on randomly corrupted synthetic messages."""

import json
import math
import random
from collections import Counter

from hertzline.functions import payloads
from hertzline.functions.markup import with_xml_leaves
from hertzline.schemas import STRING, build_schema, create_local_df
from tests import brute_force
from tests.support import rows, values

VALID_JSON = r'{"n":"A\u00e9\"","x":[1,{"f":2},"]"],"f":-50.25e0,"t":true,"d":null}'
JSON_FRAGMENTS = [
    *'{}[]",:\\ \n\t\x00019.-+eE/é',
    "null",
    "NaN",
    '"f":7,',
    '"n":"B",',
    "}]",
    "\\u12",
]
VALID_XML = '<?xml version="1.0"?><r><f1>50.0</f1>\n<n>A b</n><d></d></r>'
XML_FRAGMENTS = [
    *'<>/&; \r\n\x01\ufffe"né',
    "<n>",
    "</n>",
    "<n>B</n>",
    "<n/>",
    "&amp;",
    "]]>",
]
JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def generate_corrupted_texts(valid_text, fragments, count=20_000):
    """Generate distinct variants with one or two random deletions, replacements or insertions."""
    rng, texts = random.Random(1), set()
    for _ in range(count):
        text = valid_text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *fragments])
                + text[start + rng.randrange(3) :]
            )
        texts.add(text)
    return sorted(texts)


def make_text_df(spark, texts):
    return create_local_df(spark, zip(texts), build_schema(text=STRING))


def json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_corrupted_json_is_parsed_or_rejected(spark):
    fields = {"n": payloads.text_field("n"), "f": payloads.number_field("f")}
    text_df = make_text_df(spark, generate_corrupted_texts(VALID_JSON, JSON_FRAGMENTS))
    for row in rows(payloads.parse_json_fields(text_df, "text", fields)):
        expected = json_object(row["text"])
        assert row["is_object"] == (expected is not None), row
        number, name = ((expected or {}).get(field) for field in "fn")
        is_number = type(number) is float and math.isfinite(number)
        assert row["f"] == (number if is_number else None), row
        if name is None or (type(name) is str and name.isprintable()):
            assert row["n"] == name, row


def test_corrupted_json_field_types_match_reference(spark):
    texts = generate_corrupted_texts(VALID_JSON, JSON_FRAGMENTS)
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "null"))
        for text in texts
        for name, value in (json_object(text) or {}).items()
    )
    field_types_df = payloads.explode_field_types(make_text_df(spark, texts), "text")
    assert Counter(values(field_types_df, "field_name", "json_type")) == expected


def test_corrupted_xml_is_parsed_or_rejected(spark):
    text_df = make_text_df(spark, generate_corrupted_texts(VALID_XML, XML_FRAGMENTS))
    for row in rows(with_xml_leaves(text_df, "text", "r", ["n", "d"])):
        leaves = brute_force.leaves(row["text"])
        expected = None if leaves is None else {name: leaves[name] for name in "nd"}
        assert row["leaves"] == expected, row
