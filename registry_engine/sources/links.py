"""Download-site index pages: links, file links and the fetch manifest.

Pages are parsed on executors (one Python task per partition of pages);
filtering, file-name extraction, the presence check against archives already
held and de-duplication are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_engine.sources import html_anchors

LINK_SCHEMA = "page_url string, href string"


def page_links(index_pages: DataFrame) -> DataFrame:
    """``(page_url, href)``: every anchor's ``href`` on every page, repeats kept."""
    return index_pages.select("page_url", "html").mapInPandas(html_anchors.page_anchor_rows,
                                                              LINK_SCHEMA)


def _resolve(base: Column, ref: Column) -> Column:
    udf = F.pandas_udf(html_anchors.resolve_series, T.StringType())
    return udf(base, ref)


def keep_file_links(links: DataFrame) -> DataFrame:
    """Drop links that cannot name a file: missing, empty, ``?`` sorting links, ``../``."""
    href = F.col("href")
    return links.where(href.isNotNull() & (href != "") & ~href.startswith("?")
                       & (href != "../"))


def file_links(index_pages: DataFrame) -> DataFrame:
    """``(page_url, href, file_url)``: kept links resolved against their page's address."""
    kept = keep_file_links(page_links(index_pages))
    return kept.select("page_url", "href",
                       _resolve(F.col("page_url"), F.col("href")).alias("file_url"))


def file_name_of(url: Column | str) -> Column:
    """Last path segment of a URL, with query and fragment removed."""
    c = F.col(url) if isinstance(url, str) else url
    no_fragment = F.regexp_replace(c, r"#.*\z", "")
    no_query = F.regexp_replace(no_fragment, r"\?.*\z", "")
    return F.substring_index(no_query, "/", -1)


def fetch_manifest(index_pages: DataFrame, archives: DataFrame) -> DataFrame:
    """``(file_url, file_name)``: linked files whose name no held archive has yet.

    Presence is judged by file name alone (case-sensitive), against archives
    of any month.  Run again after downloads, it lists only what is missing.
    """
    links = file_links(index_pages).select(
        "file_url", file_name_of("file_url").alias("file_name"))
    links = links.where(F.col("file_name") != "")
    held = archives.select(F.substring_index("path", "/", -1).alias("file_name")).distinct()
    return links.join(held, "file_name", "left_anti").select("file_url", "file_name").distinct()
