"""Resolve "not modified" records of a web archive to the response they stand for.

A crawler that gets status 304 stores no body.  Its record stands for the latest earlier full
response to the same address, provided that the validators agree; the fresher headers then
replace the stored ones, except those that describe the body.

The search runs within slices of time.  What a slice ends with is carried on from slice to
slice, as one row each, so an address that is fetched all the time never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import storage_root

# Headers that describe the stored body or the connection; a later record can't replace them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "transfer-encoding",
)
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment and last slash, query in order."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    bare = F.regexp_replace(bare, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "^www\\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def header(headers: Column, name: str) -> Column:
    """The first value of one header; null if it is absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _agree(headers: Column, stored: Column) -> Column:
    """By entity tag if the record has one, else by date of change; one without either passes."""
    tag, date = header(headers, "etag"), header(headers, "last-modified")

    def strong(value: Column) -> Column:
        return F.regexp_replace(value, "^W/", "")

    return F.when(tag.isNotNull(), F.coalesce(strong(tag) == strong(header(stored, "etag")), F.lit(False))).otherwise(
        date.isNull() | F.coalesce(date == header(stored, "last-modified"), F.lit(False))
    )


def _merged(headers: Column, stored: Column) -> Column:
    fresh = F.filter(headers, lambda h: ~F.coalesce(F.lower(h["name"]).isin(*FIXED_HEADERS), F.lit(False)))
    names = F.transform(fresh, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), fresh)


def resolve_revisits(records: DataFrame, slice_unit: str = "day") -> DataFrame:
    """One row per "not modified" record in ``records``.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status`` and ``headers``
    (name and value pairs).  Status 304 marks the records to resolve, 200 full responses.
    Returns ``record_id``, ``url``, ``fetched_at``, ``outcome``, ``response_id`` and
    ``headers``.  The outcome is ``resolved``, ``changed`` if the validators of the latest
    earlier response differ, or ``missing`` without one; only ``resolved`` rows name a
    response and have merged headers.  Of responses at one time the highest id counts.  Rows
    with a null address or time stay ``missing``.  Repeated records give repeated rows.
    """
    storage_root(records.sparkSession)
    empty = F.array().cast(HEADERS)
    slim = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "fetched_at", (F.col("status") == 200).alias("full"), F.coalesce("headers", empty).alias("headers"),
        canonical_url(F.col("url")).alias("place"), F.date_trunc(slice_unit, "fetched_at").alias("slice"),
    )
    response = F.struct("record_id", "headers")
    located = F.col("place").isNotNull() & F.col("fetched_at").isNotNull()
    # Revisits come before responses of the same moment: only earlier ones count.
    within = Window.partitionBy("place", "slice").orderBy("fetched_at", "full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    usable = slim.where(located)
    own = usable.withColumn("stored", F.last(F.when(F.col("full"), response), ignorenulls=True).over(within)).where(~F.col("full"))
    ends = usable.groupBy("place", "slice").agg(
        F.max_by(F.when(F.col("full"), response), F.when(F.col("full"), F.struct("fetched_at", "record_id"))).alias("end")
    )
    across = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("place", "slice", F.last("end", ignorenulls=True).over(across).alias("carried")).where("carried is not null").checkpoint()
    found = own.join(carried, ["place", "slice"], "left").withColumn("stored", F.coalesce("stored", "carried"))
    columns = ["record_id", "url", "fetched_at", "headers", "stored"]
    lost = slim.where(~located & ~F.col("full")).withColumn("stored", F.lit(None).cast(found.schema["stored"].dataType))
    stored = F.col("stored.headers")
    outcome = F.when(F.col("stored").isNull(), "missing").when(_agree(F.col("headers"), stored), "resolved").otherwise("changed")
    judged = found.select(columns).union(lost.select(columns)).withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return judged.select(
        "record_id", "url", "fetched_at", "outcome", F.when(resolved, F.col("stored.record_id")).alias("response_id"),
        F.when(resolved, _merged(F.col("headers"), stored)).alias("headers"),
    )
