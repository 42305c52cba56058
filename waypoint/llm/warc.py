"""Derivatives of archived web responses: metadata and plain-text records.

Each WARC ``response`` record yields a ``metadata`` record with what its
HTTP header and page head say, and a ``conversion`` record with the page's
text.  Both name the response they come from (WARC-Refers-To with its URI
and date) and carry its payload digest, so they can be traced and checked
without the original files.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_HEAD = re.compile(r"<head\b.*?(?:</head\s*>|(?=<body\b))", re.S | re.I)
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer"
                    r"|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_BLANKS, _LINES = re.compile(r"[^\S\n]+"), re.compile(r"\s*\n\s*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=", re.I)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    page = _HEAD.sub("\n", _HIDDEN.sub(" ", page), 1)
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", page.replace("\n", " "))))
    return _LINES.sub("\n", _BLANKS.sub(" ", text)).strip()


def digest(data: bytes) -> str:
    """A digest in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_page(page: str) -> dict:
    title, lang = _TITLE.search(page), _LANG.search(page)
    text = plain_text(page)
    return {"text": text, "text_digest": digest(text.encode()), "payload_digest": digest(page.encode()),
            "title": _BLANKS.sub(" ", html.unescape(title[1]).replace("\n", " ")).strip() if title else None,
            "lang": lang[1] if lang else None, "links": len(_LINK.findall(page))}


def _page(body: Column) -> Column:
    @F.arrow_udf("text string, text_digest string, payload_digest string, title string, lang string, links int")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.string()), ("text_digest", pa.string()), ("payload_digest", pa.string()),
                          ("title", pa.string()), ("lang", pa.string()), ("links", pa.int32())])
        for pages in batches:
            yield pa.array([_read_page(p.as_py() or "") for p in pages], kind)

    return read(body)


def _digests(blocks: Column) -> Column:
    @F.arrow_udf("string")
    def make(texts: pa.Array) -> pa.Array:
        return pa.array([digest((t.as_py() or "").encode()) for t in texts], pa.string())

    return make(blocks)


def record_id(*parts: Column | str) -> Column:
    """A repeatable ``<urn:uuid:...>`` from the values of some columns; null is a value of its own."""
    h = F.md5(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Response records of WARC files with UTF-8 pages, plain or gzipped.

    Returns record_id, target_uri, date, payload_digest (as the archive gives
    it, or null), http_header and body.  The body is cut by the record's
    Content-Length; without one, line ends after the page are left out.
    """
    raw = spark.read.text(path, lineSep="\r\n\r\nWARC/").select(F.split("value", "\r\n\r\n", 3).alias("part"))

    def field(name: str) -> Column:
        found = F.regexp_extract(F.col("part")[0], rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
        return F.when(found != "", found)

    header = F.coalesce(F.get("part", F.lit(1)), F.lit(""))
    rest = F.coalesce(F.get("part", F.lit(2)), F.lit(""))
    # The length counts the bytes of the HTTP header, an empty line and the page.
    size = field("Content-Length").try_cast("int") - F.octet_length(header) - 4
    body = F.when(size.isNull(), F.regexp_replace(rest, "(\r\n)+$", "")).otherwise(
        F.substring(rest.cast("binary"), 1, F.greatest(size, F.lit(0))).cast("string"))
    return (raw.filter(F.lower(field("WARC-Type")) == "response")
            .select(field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
                    field("WARC-Date").alias("date"), field("WARC-Payload-Digest").alias("payload_digest"),
                    F.get("part", F.lit(1)).alias("http_header"), body.alias("body")))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response: its metadata and its plain text.

    Takes the columns of :func:`read_responses`; returns record_id, type,
    refers_to, target_uri, date, content_type, source_header,
    source_payload_digest, block_digest, length (bytes) and block.  The source
    digest is the archive's own; it is computed from the body where
    ``payload_digest`` is null or no column.  A null body is an empty page,
    whose conversion has an empty block.  Responses that are repeated as a
    whole give repeated records with equal ids.  Other columns are ignored.
    """
    archived = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    read = responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", "date", archived.alias("archived"),
        F.coalesce("http_header", F.lit("")).alias("source_header"), _page(F.col("body")).alias("page"),
    ).withColumn("source_payload_digest", F.coalesce("archived", "page.payload_digest"))
    about = F.concat_ws("\r\n", F.concat(F.lit("title: "), F.col("page.title")),
                        F.concat(F.lit("language: "), F.col("page.lang")),
                        F.concat(F.lit("outlinks: "), F.col("page.links").cast("string")),
                        F.concat(F.lit("payload-digest: "), F.col("source_payload_digest")),
                        F.regexp_replace("source_header", r"(?m)^(?=[\w-]+:)", "http-"))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("content_type"),
                 about.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 F.col("page.text").alias("block")))
    made = read.select("refers_to", "target_uri", "date", "source_header", "source_payload_digest",
                       F.explode(kinds).alias("r"))
    return made.select(record_id("r.type", "refers_to").alias("record_id"), "r.type", "refers_to", "target_uri",
                       "date", "r.content_type", "source_header", "source_payload_digest",
                       _digests(F.col("r.block")).alias("block_digest"),
                       F.octet_length("r.block").cast("long").alias("length"), "r.block")


def _source_fields(header: Column) -> Column:
    """An HTTP header as WARC fields of a derived record; lines that are no field continue the one before."""
    lines = F.filter(F.split(header, r"[\r\n]+"), lambda line: F.trim(line) != "")
    return F.transform(lines, lambda line, i: F.when(line.rlike(r"^[\w-]+:"), F.concat(F.lit("WARC-Source-"), line))
                       .when(i == 0, F.concat(F.lit("WARC-Source-Status: "), line))
                       .otherwise(F.concat(F.lit(" "), line)))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC/1.1 files below ``path``, which must not exist yet.

    Every record names its source's payload digest (WARC-Source-Payload-Digest)
    and HTTP header (WARC-Source-Status and one WARC-Source- field for each of
    its fields).
    """
    def line(name: str, value: str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.col(value).cast("string"))

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", "type"), line("WARC-Record-ID", "record_id"),
        line("WARC-Date", "date"), line("WARC-Target-URI", "target_uri"), line("WARC-Refers-To", "refers_to"),
        line("WARC-Refers-To-Target-URI", "target_uri"), line("WARC-Refers-To-Date", "date"),
        line("WARC-Source-Payload-Digest", "source_payload_digest"), _source_fields(F.col("source_header")),
        line("WARC-Block-Digest", "block_digest"), line("Content-Type", "content_type"),
        line("Content-Length", "length"))
    (records.select(F.concat(header, F.lit("\r\n\r\n"), "block").alias("value"))
     .write.option("compression", compression).option("lineSep", "\r\n\r\n").text(path))
