"""Executor-side helpers for index pages: anchor extraction and URL resolution.

Runs in Python workers; uses only the standard library and pandas and is
pickled by value.  Pages are parsed with the standard ``html.parser``, which
lower-cases tag and attribute names, accepts double, single or no quotes,
decodes character references in attribute values and reports comments
separately, so anchors inside comments are not seen.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                self.hrefs.append("" if value is None else value)
                return


def anchors_of(html: str) -> list[str]:
    """``href`` values of all anchors of a page, in document order, repeats kept."""
    parser = _AnchorCollector()
    parser.feed(html or "")
    parser.close()
    return parser.hrefs


def page_anchor_rows(batches):
    """``(page_url, href)`` for every anchor with an ``href`` in each page."""
    for pdf in batches:
        urls, hrefs = [], []
        for url, html in zip(pdf["page_url"], pdf["html"]):
            for href in anchors_of(html):
                urls.append(url)
                hrefs.append(href)
        yield pd.DataFrame({"page_url": urls, "href": hrefs}, columns=["page_url", "href"])


def resolve_series(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Each reference resolved against its base URL by the standard rules (RFC 3986).

    A reference that is no valid URL, such as ``http://[x/``, gives null.
    """
    def resolved(b, r):
        try:
            return None if b is None or r is None else urljoin(b, r)
        except ValueError:
            return None

    return pd.Series([resolved(b, r) for b, r in zip(base, ref)], dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
