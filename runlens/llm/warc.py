"""A content-addressed store of WARC records (ISO 28500).

Each record is split into a *head* (the raw WARC and HTTP headers) and a *payload*. Payloads are deduplicated by
SHA-256 digest, and records are reconstructed by joining heads to payloads.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.support.columns import pick
from runlens.llm.support.keys import KeyList
from runlens.operators.joins import join_lookup
from runlens.session import pin
from runlens.sources.table import Table, new_write_label

# WARC extension fields that link records to their source rows.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class ContentArchive:
    """An append-only crawl archive backed by two tables in one directory, ``heads`` and ``payloads``.

    Payloads are committed before the heads that reference them, so a failed write leaves no dangling references.
    Writes are idempotent per ``label``: a retry completes a partial write without adding duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        write_options = {"compression": "zstd"}
        heads_schema = {"key": "binary", "head": "binary", "holds_payload": "boolean"}
        self.heads = Table(spark, f"{path}/heads", heads_schema, options=write_options)
        self.payloads = Table(
            spark,
            f"{path}/payloads",
            {"key": "binary", "payload": "binary"},
            options=write_options,
        )

    def add_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        min_revisit_bytes: int = 0,
        label: str | None = None,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> None:
        """Store one record per page, with the UTF-8 encoded HTML as its payload. ``fetched_at`` is in UTC.

        Among pages in this batch with identical payloads of at least ``min_revisit_bytes``, the one with the largest
        ID becomes the ``response`` and the others become ``revisit`` records that refer to it. Ties are broken by
        URL, null IDs sort lowest, and only one of a set of duplicate rows becomes the response.

        Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces, tabs and line breaks in URLs
        are percent-encoded. Payloads are never truncated. Empty input adds no records; other columns are ignored.
        """
        pages = pick(pages, page_id=id_col, url=url_col, html=html_col)
        payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
        pages = _with_payload_key(
            pages.select(
                F.col("page_id").cast("bigint"),
                _format_uri("url"),
                payload.alias("payload"),
            )
        )
        captures = pin(
            _replace_payload_with_digest(pages).withColumn(
                "record_id", _generate_record_id(fetched_at)
            )
        )

        originals = captures.groupBy("key").agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original")
        )
        is_revisit = (F.col("record_id") != F.col("original.record_id")) & (
            F.col("length") >= min_revisit_bytes
        )
        heads = join_lookup(captures, originals, ["key"], "inner").withColumn(
            "holds_payload", ~is_revisit
        )
        self._add(
            heads.withColumn("head", _build_record_head(fetched_at)),
            captures,
            pages,
            label,
        )

    def add_records(
        self, records: DataFrame, label: str | None = None, record_col: str = "record"
    ) -> None:
        """Store complete records of any type unmodified, such as those from ``read_warc_files``. Nulls are skipped."""
        non_null_records = pick(records, record=record_col).dropna()
        warc_header_length = _slice_through_blank_line(F.col("record"), F.lit(0))
        is_http = extract_header_field(
            F.substring("record", 1, warc_header_length), "Content-Type"
        ).ilike("application/http%")
        head_length = F.when(
            is_http, _slice_through_blank_line(F.col("record"), warc_header_length)
        ).otherwise(warc_header_length)
        split_records = non_null_records.withColumn("cut", head_length).select(
            F.substring("record", 1, "cut").alias("head"),
            F.substring("record", F.col("cut") + 1, F.length("record")).alias(
                "payload"
            ),
        )
        captures = pin(_replace_payload_with_digest(_with_payload_key(split_records)))
        self._add(
            captures.withColumn("holds_payload", F.lit(True)),
            captures,
            _with_payload_key(split_records),
            label,
        )

    def records(self) -> DataFrame:
        """Return each ``record`` byte for byte, with its ``head`` and full ``payload`` (which revisit records omit).

        The read fails if a payload is missing or doesn't match its digest. Adaptive query execution handles the
        join skew from payloads shared by many records.
        """
        joined = self.heads.read().join(self.payloads.read(), "key", "left")
        error_message = F.concat(
            F.lit("A payload is missing or damaged: sha256:"), F.hex("key")
        )
        verified_payload = F.when(
            _sha256("payload") == F.col("key"), F.col("payload")
        ).otherwise(F.raise_error(error_message))
        record = F.when(F.col("holds_payload"), F.concat("head", "payload")).otherwise(
            F.col("head")
        )
        return joined.withColumn("payload", verified_payload).select(
            record.alias("record"), "head", "payload"
        )

    def _add(
        self,
        heads: DataFrame,
        captures: DataFrame,
        payloads: DataFrame,
        label: str | None,
    ) -> None:
        duplicate_keys = KeyList.repeated_in(captures)
        variant_counts = (
            duplicate_keys.only(captures)
            .groupBy("key")
            .agg(F.count_distinct("sha1", "length").alias("variants"))
        )
        if not variant_counts.where(F.col("variants") > 1).isEmpty():
            raise ValueError("Payloads that differ have the same SHA-256 digest.")
        if any(self.payloads.commits()):
            payloads = KeyList(
                self.payloads.read().join(captures, "key", "left_semi")
            ).without(payloads)
        label = label or new_write_label()
        self.payloads.append(
            duplicate_keys.once_each(payloads.select("key", "payload")), label
        )
        self.heads.append(heads, label)


def extract_header_field(head: Column | str, name: str) -> Column:
    """Return the value of the first header field with this name (case-insensitive), or null if absent or empty."""
    text = (F.col(head) if isinstance(head, str) else head).cast("string")
    return F.nullif(
        F.regexp_extract(text, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def base32_sha1(payload: Column | str) -> Column:
    """Return the conventional WARC payload digest, SHA-1 in base 32. Every ten hex digits map to eight base-32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _sha256(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))


def _with_payload_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", _sha256("payload"))


def _replace_payload_with_digest(df: DataFrame) -> DataFrame:
    """Replace the ``payload`` column with its length and SHA-1 digest."""
    return df.withColumns(
        {"length": F.length("payload"), "sha1": base32_sha1("payload")}
    ).drop("payload")


def _format_uri(url_col: str) -> Column:
    uri = F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri.alias(url_col)


def _generate_record_id(fetched_at: datetime) -> Column:
    """Generate a version 8 UUID from the capture and its input position, so duplicate rows get distinct IDs."""
    hash_input = F.concat_ws(
        " ",
        F.lit(fetched_at.isoformat()),
        "page_id",
        "url",
        "sha1",
        F.monotonically_increasing_id(),
    )
    return F.regexp_replace(
        F.md5(hash_input),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def _build_record_head(fetched_at: datetime) -> Column:
    is_revisit = ~F.col("holds_payload")
    warc_date = F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("length"),
    }
    http_header = _build_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE_ID: F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("bigint")
        + F.when(is_revisit, 0).otherwise(F.col("length")),
    }
    return F.concat(_build_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )


def _build_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the start line, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))


def _slice_through_blank_line(record: Column, offset: Column) -> Column:
    """Return the byte offset of the end of the first blank line after ``offset``, or ``offset`` if there is none."""
    latin1_text = F.decode(record, "ISO-8859-1")
    position = F.position(F.lit(_BLANK_LINE.decode()), latin1_text, offset + 1)
    return F.when(position > 0, position + len(_BLANK_LINE) - 1).otherwise(offset)
