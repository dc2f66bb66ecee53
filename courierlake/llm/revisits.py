"""Crawl records that say "not modified", resolved to the page they mean.

A revisit record (status 304) has headers but no body. It stands for the
latest earlier full response of the same canonical URL, if the validators
agree: equal ETags (weak comparison) where both have one, else a Last-Modified
time of the response that is not later than the revisit's. The headers of the
two are merged: a 304 response may update freshness and validators, and all
that describes the body stays as it was.

The search is an as-of join without gathering a URL in one task: within a URL
and minute a window finds the last full response before each record. Records
with none take the last one of the day's earlier minutes, or else of the URL's
earlier days, from tables with one row for each URL and minute or day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may replace in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning", "set-cookie")
DEFAULT_PORT = r"^(http://[^/?]*):80(?=[/?]|$)|^(https://[^/?]*):443(?=[/?]|$)"
HTTP_TIME = "dd MMM yyyy HH:mm:ss"  # after the day's name


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no user, default port or fragment, no "www.",
    query parameters sorted, and "/" for an empty path. NULL stays NULL."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"://[^/@]*@", "://"), r"://www\.", "://")
    site = F.regexp_replace(site, DEFAULT_PORT, "$1$2")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), "")), "&")
    return F.concat(site, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _http_time(value: Column) -> Column:
    return F.try_to_timestamp(F.substring(value, 6, 20), F.lit(HTTP_TIME))


def _by_lower_name(headers: Column) -> Column:
    """Headers with lower-case names; of equal names the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(lowered, lambda e, i: ~F.exists(F.slice(lowered, i + 2, F.size(lowered)), lambda x: x["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records``: record_id, url, fetched_at, status (int), headers (map) ->
    one row per 304 record: record_id, url_key, fetched_at, outcome,
    body_record_id and headers.

    outcome is "resolved", "validators differ" (an earlier response exists, but
    it is another version) or "no earlier response"; only resolved records have
    a body_record_id and merged headers, others keep their own. Full responses
    are those with status 200; at equal times the one with the larger record_id
    counts, and a response fetched at the revisit's own time is not earlier.
    Records without a URL or time find nothing. Bodies are not copied: join
    them by body_record_id. Repeated rows give repeated rows."""
    full = F.col("status") == 200
    r = records.select(
        "record_id",
        canonical_url(F.col("url")).alias("url_key"),
        "fetched_at",
        F.to_date("fetched_at").alias("day"),
        F.date_trunc("minute", "fetched_at").alias("minute"),
        "status",
        _by_lower_name(F.col("headers")).alias("headers"),
    ).filter(full | (F.col("status") == 304))
    r = r.withColumn("stored", F.when(full, F.struct("fetched_at", "record_id", "headers")))
    # max_by rather than max: maps have no order. Rows that are not full count as none.
    latest = F.max_by("stored", F.when(full, F.struct("fetched_at", "record_id")))
    placed = F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull()
    known = r.filter(placed)
    minutes = known.groupBy("url_key", "day", "minute").agg(latest.alias("stored"))
    days = minutes.groupBy("url_key", "day").agg(F.max_by("stored", F.when(F.col("stored").isNotNull(), F.col("minute"))).alias("stored"))

    def earlier(part: str, *group: str) -> Column:
        past = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("stored", ignorenulls=True).over(past)

    carried = (
        minutes.select("url_key", "day", "minute", earlier("minute", "url_key", "day").alias("same_day"))
        .join(days.select("url_key", "day", earlier("day", "url_key").alias("other_day")), ["url_key", "day"])
        .select("url_key", "minute", F.coalesce("same_day", "other_day").alias("carried"))
    )
    before = Window.partitionBy("url_key", "minute").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    columns = ["record_id", "url_key", "fetched_at", "headers", "stored"]
    found = (
        known.withColumn("same_minute", latest.over(before))
        .filter("status = 304")
        .join(carried, ["url_key", "minute"])
        .withColumn("stored", F.coalesce("same_minute", "carried"))
        .select(*columns)
        .union(r.filter(~placed & (F.col("status") == 304)).select(*columns))
    )
    old, new = F.col("stored.headers"), F.col("headers")
    tags = [F.regexp_replace(_header(h, "etag"), r"^W/", "") for h in (old, new)]
    times = [_http_time(_header(h, "last-modified")) for h in (old, new)]
    agree = (
        F.when(tags[0].isNotNull() & tags[1].isNotNull(), tags[0] == tags[1])
        .when(times[0].isNotNull() & times[1].isNotNull(), times[0] <= times[1])
        .otherwise(True)
    )
    updates = F.map_filter(new, lambda k, v: k.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    outcome = F.when(F.col("stored").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "fetched_at",
        "outcome",
        F.when(resolved, F.col("stored.record_id")).alias("body_record_id"),
        F.when(resolved, merged).otherwise(new).alias("headers"),
    )
