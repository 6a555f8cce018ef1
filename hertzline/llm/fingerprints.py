"""Document fingerprints from closed syncmers (Edgar 2021), in built-in functions only.

A k-mer is a run of k units, by default words. It is a closed syncmer if, of the s-mers inside it,
one with the least hash comes first or last. That depends on the k-mer alone, so a passage has the
same anchors in every document that holds it. About 2 in k - s + 1 k-mers are anchors, and every
run of 2k - s - 1 units holds one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.llm.frames import select_id_and_text, let

# Thai and Lao, kana, and Han.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"

# Scripts written without blanks count by the character, and endless words by 32 characters.
ANY_WORD = rf"[^\s{_UNSPACED_SCRIPTS}]{{1,32}}|[{_UNSPACED_SCRIPTS}]"
# The same matches. The JVM tests one range of characters many times faster than a composed class,
# so blanks and the usual words between them are settled first.
WORDS = rf"(?! )(?:[!-\x{{0DFF}}]{{1,32}}+(?= )|{ANY_WORD})"
CHARACTERS = r"(?s)."


def anchors(text: Column, k: int = 10, s: int = 2, unit: str = WORDS) -> Column:
    """The closed syncmers of a whole text, as an array of (``position``, ``hash``) in text order.

    Positions count the matches of the pattern ``unit`` from 0. A text that is too short to hold a
    syncmer, even an empty or null one, has one anchor that stands for all its units.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")
    last = k - s

    def anchor(position: Column, *units: Column) -> Column:
        return F.struct(position.alias("position"), F.xxhash64(*units).alias("hash"))

    def closed(smers: Column) -> Column:
        def least_at_edge(at: Column) -> Column:
            inner = _run(smers, at, last + 1)
            return F.least(inner[0], inner[-1]) == F.least(*inner)

        return F.filter(_starts(smers, last + 1), least_at_edge)

    def of_units(units: Column) -> Column:
        smers = F.transform(
            _starts(units, s), lambda at: F.xxhash64(*_run(units, at, s))
        )

        def at_positions(positions: Column) -> Column:
            found = F.transform(positions, lambda at: anchor(at, *_run(units, at, k)))
            return F.when(F.size(positions) > 0, found).otherwise(
                F.array(anchor(F.lit(0), units))
            )

        return let(let(smers, closed), at_positions)

    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(unit), 0)
    return let(F.transform(units, lambda found: F.xxhash64(found)), of_units)


def _run(items: Column, at: Column, width: int) -> list[Column]:
    """So many items from a position on. Unlike a slice, this builds no array per position."""
    return [items[at], *(items[at + ahead] for ahead in range(1, width))]


def _starts(items: Column, width: int) -> Column:
    """Where a run of ``width`` items can begin."""
    every = F.sequence(F.lit(0), F.size(items) - width)
    return F.when(F.size(items) >= width, every).otherwise(F.array().cast("array<int>"))


def fingerprint(found: Column) -> Column:
    """Anchors as text to store: ``position:hash`` in decimal and hex, joined by blanks."""
    return F.array_join(
        F.transform(
            found, lambda one: F.concat_ws(":", one["position"], F.hex(one["hash"]))
        ),
        " ",
    )


def anchor_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two documents' anchors, wherever in the texts these lie."""
    ours, theirs = left["hash"], right["hash"]
    return F.size(F.array_intersect(ours, theirs)) / F.size(F.array_union(ours, theirs))


def with_fingerprints(
    docs: DataFrame, k: int = 10, s: int = 2, unit: str = WORDS
) -> DataFrame:
    """Add the ``anchors`` of each row's ``text`` and their ``fingerprint``, without a shuffle."""
    anchored = docs.withColumn("anchors", anchors(F.col("text"), k, s, unit))
    return anchored.withColumn("fingerprint", fingerprint(F.col("anchors")))


def find_matching_spans(
    docs: DataFrame, pairs: DataFrame, k: int = 10, s: int = 2, unit: str = WORDS
) -> DataFrame:
    """Where the documents of given pairs (``doc_id``, ``other_id``) share text.

    Anchors of a shared passage all have the same ``shift``, which is the position in the other
    document less the own one. There is a row per pair and shift, with the number of ``anchors``
    and the units from ``start`` to before ``end`` that they span in the first document. An anchor
    that repeats under one id counts at its first position. Null and unknown ids match nothing.
    """
    placed = (
        select_id_and_text(docs)
        .select("doc_id", F.inline(anchors(F.col("text"), k, s, unit)))
        .groupBy("doc_id", "hash")
        .agg(F.min("position").alias("position"))
    )
    others = placed.withColumnsRenamed(
        {"doc_id": "other_id", "position": "other_position"}
    )
    return (
        pairs.select("doc_id", "other_id")
        .distinct()
        .join(placed, "doc_id")
        .join(others, ["other_id", "hash"])
        .groupBy(
            "doc_id",
            "other_id",
            (F.col("other_position") - F.col("position")).alias("shift"),
        )
        .agg(
            F.count("*").alias("anchors"),
            F.min("position").alias("start"),
            (F.max("position") + k).alias("end"),
        )
    )
