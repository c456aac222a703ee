"""Archive web pages as WARC files with deduplicated payloads."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.frames import broadcast_if_small, evaluate_once
from roadledger.llm.inputs import read_table, compute_tables_signature
from roadledger.llm.warc_source import read_warc, write_warc
from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.session import materialize
from roadledger.sources.output import Changes, Output

PAGE_ID_FIELD = "Page-ID"

# Values defined by the WARC standard, and the two base32 alphabets from RFC 4648.
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_bytes: int = 0
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and list the pages read back.

    Files are written to a new directory under ``<out_dir>/warc``. The listing is committed as
    ``archived_pages``, with that directory in its ``folder`` column. Rerunning on the same pages
    writes nothing.
    """
    output = Output(spark, out_dir)

    def write_archive() -> Changes:
        warc_dir = (output.folder / f"warc/{uuid.uuid4().hex}").uri
        write_warc(
            build_page_records(read_table(spark, data_dir, "pages"), min_bytes),
            warc_dir,
        )
        archived_df = list_pages(spark, warc_dir).withColumn("folder", F.lit(warc_dir))
        return Changes(replace={"archived_pages": archived_df})

    output.commit_once(
        write_archive,
        f"{compute_tables_signature(spark, data_dir, 'pages')} from {min_bytes} bytes",
    )
    return output.read("archived_pages").drop("folder")


def build_page_records(
    pages_df: DataFrame, min_bytes: int = 0, fetched_at: datetime | None = None
) -> DataFrame:
    """Build a `write_warc` record, dated ``fetched_at``, per (``page_id``, ``url``, ``html``) row.

    Among identical payloads of at least ``min_bytes``, the page with the highest ID becomes the
    response record and the others become revisit records. Null HTML becomes an empty payload, long
    HTML is not truncated, and a null URL becomes ``about:blank``. A page with a null ID becomes a
    response that no revisit references. Duplicate rows produce duplicate records, empty input
    produces no records, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    eligible_df = payloads_df.filter(F.length("payload") >= min_bytes)
    digest_groups_df = summarize(
        eligible_df, ["sha1"], original="max(page_id)", earliest="min(page_id)"
    )
    duplicates_df = materialize(
        digest_groups_df.filter("earliest < original").drop("earliest")
    )

    is_revisit = F.col("page_id") < F.col("original")
    fetched_at = (fetched_at or datetime.now()).astimezone(timezone.utc)
    extra_headers = {
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": F.coalesce("url", F.lit("about:blank")),
        "payload_digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "refers_to": F.when(is_revisit, _record_id("original")),
        "content_type": F.lit(_HTTP_RESPONSE),
        "headers": F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ),
        "http_head": F.concat(F.lit(_HTTP_HEAD), F.length("payload")),
        "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
    }
    joined_df = payloads_df.join(broadcast_if_small(duplicates_df), "sha1", "left")
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return each archived page's ID, payload size and digest, record type and revisit target.

    Sizes and digests are recomputed from the stored payloads; a revisit uses those of the response
    it references. The archives are scanned once.
    """
    page_id = F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    records_df = materialize(
        read_warc(spark, path, "record_type IN ('response', 'revisit')").select(
            "record_id",
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )
    responses_df = records_df.filter("record_type = 'response'").drop("refers_to")
    revisits_df = records_df.filter("record_type = 'revisit'")
    revisits_df = revisits_df.selectExpr(
        "refers_to AS record_id", "page_id", "record_type"
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = skew_safe_join(revisits_df, originals_df, ["record_id"])
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, stable across task retries."""
    md5_hex = F.md5(F.concat_ws(":", page_id_col, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to base32, in chunks of 10 that fit in a long and yield 8 digits each."""

    def to_base32hex(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(evaluate_once(sha1, to_base32hex), _BASE32_HEX, _BASE32)
