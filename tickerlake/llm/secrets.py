"""Find secrets in texts and link the parts of multipart credentials.

Some secrets are plain by their form.  Others, such as 40 characters of
base64, are common in harmless text; such a weak candidate counts only when
the parts it is used with lie near: an access key identifier, or a user name
and an endpoint.

Everything is a DataFrame expression over one row, without joins or Python in
the tasks: positions come from running sums over the pieces around the
matches, and the nearest other parts of each candidate from running
extremes over the text's sorted parts, so work grows almost linearly with the
number of matches in a text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_LEAST = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
WEAK_SECRET = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""\b(?:https?|ftp|s3|jdbc:[a-z]+)://[^\s"'<>]+"""

# Kinds of reported spans, in the order used between spans with the same start.
KINDS = ["assign", "access", "hex", "linked"]
SPAN = "struct<start:int,rank:int,end:int>"


def running(values: Column, combine: Callable[[Column, Column], Column], pad: Column) -> Column:
    """Running totals of an array under ``combine``, by steps of doubling width.

    ``pad`` is the neutral element.
    """
    widths = F.transform(
        F.sequence(F.lit(0), F.length(F.bin(F.size(values)))), lambda power: F.pow(F.lit(2), power).cast("int")
    )

    def widen(totals: Column, width: Column) -> Column:
        earlier = F.slice(F.concat(F.array_repeat(pad, width), totals), 1, F.size(totals))
        return F.zip_with(totals, earlier, lambda total, other: combine(total, other))

    return F.aggregate(widths, values, widen)


def _spans(text: Column, found: Column, pattern: str, rank: int) -> Column:
    """Spans of the matches ``found`` of ``pattern``, in characters from 0, ends exclusive."""
    sizes = F.zip_with(
        F.split(text, pattern, -1), found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))
    )
    located = F.zip_with(
        running(sizes, lambda a, b: a + b, F.lit(0)),
        found,
        lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end")
        ),
    )
    return F.when(F.size(found) > 0, F.slice(located, 1, F.size(found))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _assigned(text: Column, found: Column) -> Column:
    """Spans of assignments whose value is long enough; shorter ones still use up their text."""
    values = F.transform(found, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGN_VALUE_LEAST)
    spans = F.zip_with(_spans(text, found, ASSIGN, 0), values, lambda span, kept: F.when(kept, span))
    return F.filter(spans, lambda span: span.isNotNull())


def _near(parts: Column, code: int, scope: int) -> Column:
    """For each of the sorted parts, whether a part with this code lies within ``scope`` characters."""
    far = F.lit(1 << 30)
    before = running(
        F.transform(parts, lambda part: F.when(part["rank"] == code, part["end"]).otherwise(-far)), F.greatest, -far
    )
    after = F.reverse(
        running(
            F.transform(F.reverse(parts), lambda part: F.when(part["rank"] == code, part["start"]).otherwise(far)),
            F.least,
            far,
        )
    )
    reach = F.zip_with(before, after, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
    return F.zip_with(
        parts,
        reach,
        lambda part, near: (part["start"] - near["end"] <= scope) | (near["start"] - part["end"] <= scope),
    )


def _linked(weak: Column, access: Column, users: Column, endpoints: Column, scope: int) -> Column:
    """Weak secrets with an access key identifier, or both a user name and an endpoint, in their scope."""
    parts = F.array_sort(F.concat(weak, access, users, endpoints))
    login = F.zip_with(_near(parts, 5, scope), _near(parts, 6, scope), lambda user, endpoint: user & endpoint)
    near = F.zip_with(_near(parts, 4, scope), login, lambda one, other: one | other)
    linked = F.zip_with(parts, near, lambda part, found: F.when(found & (part["rank"] == 3), part))
    complete = (F.size(weak) > 0) & (
        (F.size(access) > 0) | ((F.size(users) > 0) & (F.size(endpoints) > 0))
    )
    return F.when(complete, F.filter(linked, lambda part: part.isNotNull())).otherwise(
        F.array().cast(f"array<{SPAN}>")
    )


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans", scope: int = 300) -> DataFrame:
    """``docs`` with an array of (start, rank, end) spans, sorted; ``rank`` counts into ``KINDS``.

    Positions count characters from 0, ends exclusive.  ``linked`` spans are
    weak secrets with an access key identifier, or both a user name and an
    endpoint, within ``scope`` characters.  Null and empty texts have no spans.  Rows and other columns
    stay as they are, repeated rows included; a column named ``spans_col`` is
    replaced.
    """
    kept = [name for name in docs.columns if name != spans_col]
    text = F.col("text")
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "user": IDENTIFIER, "weak": WEAK_SECRET, "url": ENDPOINT}
    found = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    ).withColumns({name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()})
    spans = found.select(
        "row",
        _assigned(text, F.col("assign")).alias("assign"),
        _spans(text, F.col("access"), ACCESS, 1).alias("access"),
        _spans(text, F.col("hex"), HEX, 2).alias("hex"),
        _spans(text, F.col("weak"), WEAK_SECRET, 3).alias("weak"),
        _spans(text, F.col("access"), ACCESS, 4).alias("key_id"),
        _spans(text, F.col("user"), IDENTIFIER, 5).alias("user"),
        _spans(text, F.col("url"), ENDPOINT, 6).alias("url"),
    )
    linked = _linked(F.col("weak"), F.col("key_id"), F.col("user"), F.col("url"), scope)
    return spans.select("row.*", F.array_sort(F.concat("assign", "access", "hex", linked)).alias(spans_col))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    reached = running(F.transform(spans, lambda span: span["end"]), F.greatest, F.lit(0))
    before = F.slice(F.concat(F.array(F.lit(0)), reached), 1, F.size(spans))
    pieces = F.zip_with(
        spans,
        before,
        lambda span, end: F.when(
            span["start"] >= end, F.concat(text.substr(end + 1, span["start"] - end), F.lit(mark))
        ).otherwise(""),
    )
    tail = text.substr(F.array_max(reached) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), tail)).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = 300) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by a mark; null texts stay null."""
    spans_col = f"{text_col}_secret_spans"
    found = find_secrets(docs, text_col, spans_col, scope)
    clean = redact(F.col(f"`{text_col}`"), F.col(f"`{spans_col}`"))
    return found.withColumn(text_col, clean).select(*(F.col(f"`{name}`") for name in docs.columns))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", F.get(kinds, span["rank"]), span["start"], span["end"])
        ),
        ",",
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those plain by their form."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    count = lambda rank: F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")
    plain = F.filter(spans, lambda span: span["rank"] < KINDS.index("linked"))
    return find_secrets(docs).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_text(plain), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
