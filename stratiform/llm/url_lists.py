"""URL filters as of the time of each capture.

Lists change: entries are added and removed on certain dates. They become intervals of validity, and every
capture is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list, pattern, valid_from, valid_until) from dated entries (list, pattern, listed, dated).

    ``listed`` tells whether the entry adds the pattern to the list or takes it off. An interval lasts
    until the pattern's next entry on that list, or has no end (null). Of several entries at one time an
    addition prevails. Case doesn't matter. Entries with a null in any column are ignored.
    """
    entries = entries.dropna(subset=["list", "pattern", "listed", "dated"]).withColumn("pattern", F.lower("pattern"))
    one = entries.groupBy("list", "pattern", "dated").agg(F.bool_or("listed").alias("listed"))
    order = Window.partitionBy("list", "pattern").orderBy("dated")
    return (
        one.withColumn("valid_until", F.lead("dated").over(order))
        .where("listed")
        .select("list", "pattern", F.col("dated").alias("valid_from"), "valid_until")
    )


def url_patterns(url: Column) -> Column:
    """The patterns that cover a URL: its host and every parent domain, and the host with every path prefix.

    ``http://a.b.org/x/y?q`` is covered by ``org``, ``b.org``, ``a.b.org``, ``a.b.org/x`` and ``a.b.org/x/y``.
    Scheme, user, port, query and fragment don't count, nor does case. A null URL has no patterns.
    """
    place = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(place, r"^([^/]*)", 1), r"^.*@|:[0-9]*$|\.+$", "")
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(place, r"^[^/]*/(.*)$", 1), "/"), lambda step: step != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.filter(F.concat(domains, paths), lambda pattern: pattern != ""))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id") -> DataFrame:
    """For every capture (id, url, fetched_at) the lists that named it then: (id, url, fetched_at, lists).

    ``lists`` is sorted and empty if no entry was active. An entry counts from its date on, up to but
    excluding the date of the next one. A null URL or time is on no list. Rows that repeat an id, URL and
    time give one row. Captures are joined by pattern; a host with very many of them is counted once for
    each time of capture and can be split between tasks.
    """
    rows = captures.select(F.col(id_column), "url", "fetched_at").distinct()
    wanted = rows.where("fetched_at is not null").select(id_column, "url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    found = (
        wanted.join(validity_intervals(entries), "pattern")
        .where(active)
        .groupBy(id_column, "url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"))
    )
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in (id_column, "url", "fetched_at")]
    return rows.alias("c").join(found.alias("f"), same, "left").select(
        "c.*", F.coalesce("f.lists", F.array().cast("array<string>")).alias("lists")
    )
