"""Extract leaf values from small XML documents.

Nearly every message is flat: a root with plain-text children. A single regex validates that such a
message is well-formed, and string functions extract its leaves in the JVM. Only the rest (entities,
attributes, error pages, truncated text) fall back to a full XML parser. ``from_xml`` is too lenient
for this: it accepts any root element, ignores case and allows trailing content.
"""

from collections.abc import Callable, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import with_columns_once

_SPACE = r"[ \t\r\n]*"
_XML_DECLARATION = r'(?:<\?xml version="1\.0"(?: encoding="UTF-8")?\?>)?'
# Printable characters other than &, < and >. Ranges match several times faster than a negation.
_PLAIN_TEXT = r"[ -%'-;=?-\uD7FF]*"
_PLAIN_CHILD = rf"<([a-zA-Z_]\w*)>{_PLAIN_TEXT}</\1>"

# The five predefined XML entities. The ampersand comes last to avoid double decoding.
NAMED_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def decode_entities(text: Column) -> Column:
    """Unescape the predefined XML entities."""
    for entity, character in NAMED_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _is_flat_xml(text: Column, root_tag: str) -> Column:
    children = f"{_SPACE}(?:{_PLAIN_CHILD}{_SPACE})*+"
    return text.rlike(
        rf"\A{_XML_DECLARATION}{_SPACE}<{root_tag}>{children}</{root_tag}>{_SPACE}\z"
    )


def _extract_flat_leaf(text: Column, tag: str) -> Column:
    closing_tag = f"</{tag}>"
    content = F.substring_index(F.substring_index(text, closing_tag, 1), ">", -1)
    return F.when(text.contains(closing_tag), content).otherwise("")


def _make_xml_parser(root_tag: str, tags: Sequence[str]) -> Callable[[Column], Column]:
    def extract_leaves(text: str) -> list[str] | None:
        try:
            document = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        children = (
            document.find(tag) if document.tag == root_tag else None for tag in tags
        )
        return [
            "" if child is None else "".join(child.itertext()) for child in children
        ]

    @F.arrow_udf("array<string>")
    def parse_xml(texts: pa.Array) -> pa.Array:
        leaves = [
            None if text is None else extract_leaves(text) for text in texts.to_pylist()
        ]
        return pa.array(leaves, pa.list_(pa.string()))

    return parse_xml


def with_xml_leaves(
    df: DataFrame, text: str, root_tag: str, tags: Sequence[str]
) -> DataFrame:
    """Add a ``leaves`` struct with the untrimmed text of the root's first child for each tag.

    A field is an empty string if the child is missing or the root tag does not match. The whole
    struct is null if the text is not well-formed XML.
    """
    document, is_flat = F.col(text), F.col("_flat")
    parsed = _make_xml_parser(root_tag, tags)(
        F.when(~is_flat, F.make_valid_utf8(document))
    )
    flat_leaves = F.array(*(_extract_flat_leaf(document, tag) for tag in tags))
    df = with_columns_once(df, {"_flat": _is_flat_xml(document, root_tag)})
    df = with_columns_once(
        df, {"leaves": F.when(is_flat, flat_leaves).otherwise(parsed)}
    )
    leaf_struct = F.struct(
        *(F.get("leaves", i).alias(tag) for i, tag in enumerate(tags))
    )
    return df.withColumn(
        "leaves", F.when(F.col("leaves").isNotNull(), leaf_struct)
    ).drop("_flat")
