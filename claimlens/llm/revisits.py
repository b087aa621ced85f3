"""Resolving not-modified records of a web archive.

A crawler that revisits an unchanged page stores only a short record. It is
resolved by an as-of join: the latest earlier full response of the same
canonical URL, provided the validators agree. Headers that a not-modified
answer may update are merged over the stored ones.

A front page may hold a large share of all records. Records are therefore dealt
by ranges of (URL, time): a busy URL spans several slices, each slice is
resolved on its own, and the last response of earlier slices is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.frames import settled

# Header fields that a 304 answer carries for the stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Host (lower case, without ``www.`` and default port), path and sorted query; no scheme, fragment or tracking parameters."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+$", "")
    fields = F.filter(F.split(F.regexp_extract(url, parts, 3), "&"), lambda q: (q != "") & ~q.rlike(r"^(utm_\w+|ref|fbclid|gclid)="))
    return F.when(url.rlike(parts), F.concat_ws("?", F.concat(host, path), F.nullif(F.array_join(F.array_sort(fields), "&"), F.lit("")))).otherwise(F.trim(url))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every not-modified record with the response it stands for.

    ``records`` has ``record_id`` (integer), ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``), ``etag``, ``last_modified`` and ``headers``
    (a map with lower-case names). Returns, per revisit, ``record_id``,
    ``url_key``, ``captured_at``, ``refers_to`` (null if unresolved), ``outcome``
    (``resolved``, ``changed`` when validators disagree, ``missing`` without an
    earlier response) and ``headers``.

    At equal times the lower id counts as earlier. A revisit with an entity tag
    is checked by it (weak tags compare by value), otherwise by its modification
    date; without either it is accepted. Records without URL or time have no
    earlier response. Repeated rows are resolved each; other columns are ignored.
    """
    response = F.struct("record_id", "etag", "last_modified", "headers")
    keyed = records.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", "etag", "last_modified", "headers",
        F.when((F.col("kind") == "response") & F.col("url").isNotNull() & F.col("captured_at").isNotNull(), response).alias("response"),
    )
    dealt = keyed.repartitionByRange("url_key", "captured_at", "record_id").withColumn("slice", F.spark_partition_id())
    dealt = settled(dealt, "capture-slices")

    order = ["captured_at", "record_id"]
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    near = F.last("response", ignorenulls=True).over(earlier(Window.partitionBy("slice", "url_key").orderBy(*order)))
    spread = dealt.groupBy("url_key").agg(F.min("slice").alias("low"), F.max("slice").alias("high")).where("low < high").select("url_key")
    newest = F.max_by("response", F.when(F.col("response").isNotNull(), F.struct(*order))).alias("newest")
    # Only a URL at the edge of a slice lies in several, so these rows are at most twice the slices.
    edges = dealt.join(F.broadcast(spread), "url_key").groupBy("url_key", "slice").agg(newest)
    carried = F.last("newest", ignorenulls=True).over(earlier(Window.partitionBy("url_key").orderBy("slice")))
    edges = edges.select("url_key", "slice", carried.alias("carried")).where("carried is not null")

    found = dealt.withColumn("near", near).where("kind = 'revisit'").join(F.broadcast(edges), ["url_key", "slice"], "left")
    found = found.withColumn("base", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried")))
    tag = lambda c: F.regexp_replace(c, "^W/", "")
    by_date = F.col("last_modified").isNull() | F.col("last_modified").eqNullSafe(F.col("base.last_modified"))
    same = F.when(F.col("etag").isNotNull(), F.coalesce(tag(F.col("etag")) == tag(F.col("base.etag")), F.lit(False))).otherwise(by_date)
    outcome = F.when(F.col("base").isNull(), "missing").when(same, "resolved").otherwise("changed")
    none = F.create_map().cast("map<string,string>")
    own, stored = F.coalesce("headers", none), F.coalesce("base.headers", none)
    news = F.map_filter(own, lambda k, v: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.array_contains(F.map_keys(news), k)), news)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.when(F.col("outcome") == "resolved", F.col("base.record_id")).alias("refers_to"),
        "outcome", F.when(F.col("outcome") == "resolved", merged).otherwise(own).alias("headers"),
    )
