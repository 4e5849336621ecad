"""Removal of lines that a web site repeats on many of its pages.

A line is boilerplate if the pages that contain it are more than a given part
of the pages of its host: menus, notices and advertisements, but not a line
that many sites share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.skew import look_up
from topicforge.runtime import store

HIDDEN = r"(?is)<(script|style|head|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|table|tr|td|th|nav|header|footer|main|section|article|aside|form|pre|blockquote|body|html)\b[^>]*>"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def html_lines(html: Column) -> Column:
    """The text lines of a page: what stands between block elements, without tags and blank lines."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, "\n"), BREAKS, "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    for entity, sign in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.btrim(line, F.lit(" \t\f\v")))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; an empty string if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def without_boilerplate(pages: DataFrame, most_share: float = 0.1, least_pages: int = 3) -> DataFrame:
    """The lines of every page that its site does not repeat.

    ``pages`` has page_id, url and html.  A line is dropped if over
    ``most_share`` of its host's pages, and ``least_pages`` pages or more,
    contain it.  Returns page_id, host, text (the lines that
    stay), n_lines and n_dropped, one row per page.  Pages without a host count
    as one site; null or empty pages have an empty text.  Lines are compared by
    a 64-bit hash within their host.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines"))
    lines = store(parsed, "page-lines")
    hosts = lines.groupBy("host").agg(F.count("*").alias("pages"))
    total = lines.count()
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counted = lines.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    # A host has at most (lines per page) / most_share such lines.
    repeated = (
        counted.where(F.col("n") >= least_pages).join(hosts, "host")
        .where(F.col("n") > most_share * F.col("pages"))
        .groupBy("host").agg(F.first("pages").alias("pages"), F.collect_list("line").alias("repeated"))
    )
    found = look_up(lines, repeated, "host", "pages", total)
    none = F.array().cast("array<bigint>")
    stay = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("repeated", none), F.xxhash64(line)))
    return found.withColumn("stay", stay).select(
        "page_id", "host", F.array_join("stay", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"),
    )
