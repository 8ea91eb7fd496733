"""Find secrets in texts, and link weak parts of multi-part credentials.

Some matches are secrets by their form alone.  Others, such as a user name, a short
password or a service address, mean little on their own and turn up in any text; they are
reported only where parts that complement each other stand within the same scope.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IS = r"""["']?\x20*[:=]\x20*["']?"""
#: Secrets by their form: pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # shorter runs would be dropped, so they aren't matched at all
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Weak parts of a credential: who, with what secret, and where.
WEAK = {
    "identifier": r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    # the name may end a longer one, as in db_password or SecretKey; what ``assign`` reports is left to it
    "secret_part": r"(?i)(?:\b|(?<=_)|(?-i:(?<=[A-Za-z0-9])(?=[A-Z][a-z])))"
                   r"(?!(?:password|passwd|secret|token|api_?key|(?<=api_?)key)" + _IS + r"[A-Za-z0-9+/_.=-]{8})"
                   r"(?:pass(?:word|wd|phrase)?|pwd|credential|auth|secret|token|(?:api_?)?key)" + _IS
                   + r"""[^\s"',;]{4,}""",
    "endpoint": r"""(?i)\b(?:https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
}
KINDS = [*STRONG, *WEAK]
#: Texts without any of these have no match of the kind; looking for plain characters costs much less than a pattern.
SIGNS = {"access": ["AKIA"], "endpoint": ["://"], "hex": [""]}
#: The kinds that complete a weak part.
COMPLEMENTS = {
    "identifier": ["secret_part", "assign", "hex"],
    "secret_part": ["identifier", "access", "endpoint"],
    "endpoint": ["secret_part", "assign", "access"],
}
#: Characters between the starts of two parts of one credential.
SCOPE = 300


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind without overlaps, in order: (kind, place, gap, length, valid).

    ``gap`` is the number of characters since the last match: splitting and extracting go by the same pattern.
    """
    pattern, group, least = STRONG.get(kind) or (WEAK[kind], 0, 0)
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(between) - 1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def one(match: Column, place: Column) -> Column:
        counted = F.regexp_extract(match["found"], pattern, group) if group else match["found"]
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), place.alias("place"), F.length(match["gap"]).alias("gap"),
                        F.length(match["found"]).alias("length"), (F.length(counted) >= least).alias("valid"))

    signs = [text.contains(sign) for sign in SIGNS.get(kind, [":", "="])]
    return F.when(reduce(Column.__or__, signs) & text.rlike(pattern), F.transform(pairs, one)).otherwise(F.array())


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, doc_id, kind, start, end) of all valid matches, in characters and end exclusive.

    ``row`` tells apart rows with the same or no id. A text without any match has one row without a kind.
    """
    order = Window.partitionBy("row", "kind").orderBy("place")
    found = F.flatten(F.array(*(_matches(F.col("text"), kind) for kind in KINDS)))
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"),
                        F.coalesce(text, F.lit("")).alias("text"))
            .select("row", "doc_id", F.explode_outer(found).alias("m"))
            .select("row", "doc_id", "m.*").repartition("row")
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
            .withColumn("start", F.col("end") - F.col("length"))
            .select("row", "doc_id", F.when(F.col("valid"), F.col("kind")).alias("kind"), "start", "end"))


def link_parts(spans: DataFrame) -> DataFrame:
    """Drop the weak parts without a complement within ``SCOPE`` characters.

    This is an interval join of a text's parts with themselves in which the nearest complement before and after a part
    decides, so a text with many parts costs their number and not their pairs.
    """
    order = Window.partitionBy("row").orderBy("start", "kind")
    earlier, later = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing))
    linked = F.col("kind").isNull() | (F.col("kind") < len(STRONG))
    for kind, others in COMPLEMENTS.items():
        start = F.when(F.col("kind").isin([KINDS.index(o) for o in others]), F.col("start"))
        near = F.least(F.col("start") - F.max(start).over(earlier), F.min(start).over(later) - F.col("start"))
        linked = linked | ((F.col("kind") == KINDS.index(kind)) & F.coalesce(near <= SCOPE, F.lit(False)))
    # a part inside an assigned secret is reported with it
    assigned = F.max(F.when(F.col("kind") == KINDS.index("assign"), F.col("end"))).over(earlier)
    linked = linked & ~F.coalesce((F.col("kind") == KINDS.index("secret_part")) & (assigned >= F.col("end")), F.lit(False))
    return spans.withColumn("linked", linked).withColumn("kind", F.when(F.col("linked"), F.col("kind"))).drop("linked")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id and spans, an array of (start, kind, end) in order; ``kind`` is a place in KINDS.

    NULL and empty texts have no spans; ids may repeat or be NULL. Nothing but the spans is shuffled.
    """
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    return (link_parts(find_spans(docs, key, text)).groupBy("row")
            .agg(F.any_value("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
