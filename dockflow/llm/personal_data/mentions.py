"""Extracts identifiers and candidate identifiers from text, along with their context words.

The regexes use possessive quantifiers and only start matching at the beginning of a run of their
characters. They match the same text as their backtracking equivalents, but in linear time and
without recursion, however long a run is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.llm.documents import DOC_KEY

_TWO_WORDS_PATTERN = r"\A(?:\s*+\S++){0,2}"


@dataclass(frozen=True)
class IdentifierKind:
    """A kind of identifier, defined by a regex and a validator for its leftmost non-overlapping matches."""

    name: str
    pattern: str
    passes: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(f"^{octet}$"))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_candidate_identifier(value: Column) -> Column:
    return (F.length(value) >= 6) & (
        (F.length(_extract_digits(value)) >= 3) | value.contains("@")
    )


RULES = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    IdentifierKind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    IdentifierKind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number),
    IdentifierKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

# A token containing a digit or an @, such as a handle, an account or a number written in groups.
# Only its context determines whether it is personal data.
CANDIDATE_KIND = IdentifierKind(
    "identifier",
    r"(?<![\p{L}\p{N}._+@/-])(?=[A-Za-z._+/-]*+[0-9@])"
    r"[+@]?[A-Za-z0-9]++(?:(?:[._+@/-]|(?<=[0-9])\x20(?=[0-9]))[A-Za-z0-9]++)*+",
    _is_candidate_identifier,
)

IDENTIFIER_KINDS = (*RULES, CANDIDATE_KIND)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return all valid rule matches, plus every other match that does not overlap one.

    Returns:
        The document key, ``kind`` (an index into `IDENTIFIER_KINDS`), ``valid`` (whether it passes
        its kind's validator), ``by_rule``, ``start`` and ``end`` in code points, ``value``, and up
        to two whole words of normalised ``left`` and ``right`` context.
    """
    matches = (
        _extract_matches(texts)
        .repartition(*DOC_KEY)
        .dropDuplicates([*DOC_KEY, "kind", "number"])
    )
    cumulative_window = Window.partitionBy(*DOC_KEY, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
    checks = [
        F.when(F.col("kind") == i, kind.passes(F.col("value")))
        for i, kind in enumerate(IDENTIFIER_KINDS)
    ]
    spans = (
        matches.withColumn("end", end)
        .withColumn("valid", F.coalesce(*checks))
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("by_rule", F.col("valid") & (F.col("kind") < len(RULES)))
    )

    is_rule_match = F.col("by_rule")
    doc_window = Window.partitionBy(*DOC_KEY)
    prev_rule_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_rule_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (prev_rule_end > F.col("start")) | (next_rule_start < F.col("end"))
    mentions = spans.withColumn("overlaps", overlaps).where(
        "by_rule OR overlaps IS NOT TRUE"
    )
    contexts = (
        _normalise_context(F.col(side)).alias(side) for side in ("left", "right")
    )
    return mentions.select(
        *DOC_KEY, "kind", "valid", "by_rule", "start", "end", "value", *contexts
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return each match with the length of the preceding ``gap``, found by splitting on the regex."""

    def build_match_columns(kind_index: int, kind: IdentifierKind) -> dict[str, Column]:
        values = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        return {
            "kind": F.lit(kind_index),
            "values": values,
            "gaps": F.split("text", kind.pattern),
        }

    kind_rows = explode_rows(
        *(build_match_columns(i, kind) for i, kind in enumerate(IDENTIFIER_KINDS))
    )
    matches_by_kind = texts.where(F.col("text").rlike("[0-9@]")).select(
        *DOC_KEY, kind_rows
    )
    adjacent_gaps = (
        F.slice("gaps", start, F.size("values")).alias(f"gap{start}")
        for start in (1, 2)
    )
    exploded_matches = F.posexplode(F.arrays_zip("values", *adjacent_gaps)).alias(
        "number", "match"
    )
    return matches_by_kind.select(*DOC_KEY, "kind", exploded_matches).select(
        *DOC_KEY,
        "kind",
        "number",
        F.col("match.values").alias("value"),
        F.length("match.gap1").alias("gap"),
        F.reverse(
            F.regexp_extract(F.reverse("match.gap1"), _TWO_WORDS_PATTERN, 0)
        ).alias("left"),
        F.regexp_extract("match.gap2", _TWO_WORDS_PATTERN, 0).alias("right"),
    )


def _normalise_context(context: Column) -> Column:
    cleaned = F.trim(F.regexp_replace(F.lower(context), r"\s+", " "))
    return F.regexp_replace(cleaned, "[0-9]+", "0")
