"""Index-page links, file links and the fetch manifest on a made-up listing page."""

from __future__ import annotations

from registry_engine.sources import links

PAGE = "https://example.com/dados/2025-11/"
HTML = """<html><body>
<a name="top">no href</a>
<a href="">empty</a>
<a href="?C=N;O=D">sort</a>
<a href="../">parent</a>
<a href="Empresas0.zip">one</a>
<A HREF='Empresas0.zip'>again</A>
<a class=x href=Cnaes.zip>held</a>
<a href="/dados/">root</a>
<a href="a&amp;b.zip">entity</a>
<!-- <a href="Antigo.zip">hidden</a> -->
<a title="t" href="https://mirror.example.org/x/Socios1.zip?dl=1#top">mirror</a>
<a href="sub/./../Motivos.zip">dots</a>
</body></html>"""


def pages(spark):
    return spark.createDataFrame([(PAGE, HTML)], "page_url string, html string")


def test_page_links(spark):
    got = sorted(r.href for r in links.page_links(pages(spark)).collect())
    assert got == sorted(["", "?C=N;O=D", "../", "Empresas0.zip", "Empresas0.zip", "Cnaes.zip",
                          "/dados/", "a&b.zip",
                          "https://mirror.example.org/x/Socios1.zip?dl=1#top",
                          "sub/./../Motivos.zip"])


def test_file_links(spark):
    got = sorted((r.href, r.file_url) for r in links.file_links(pages(spark)).collect())
    assert got == sorted([
        ("Empresas0.zip", PAGE + "Empresas0.zip"),
        ("Empresas0.zip", PAGE + "Empresas0.zip"),
        ("Cnaes.zip", PAGE + "Cnaes.zip"),
        ("/dados/", "https://example.com/dados/"),
        ("a&b.zip", PAGE + "a&b.zip"),
        ("https://mirror.example.org/x/Socios1.zip?dl=1#top",
         "https://mirror.example.org/x/Socios1.zip?dl=1#top"),
        ("sub/./../Motivos.zip", PAGE + "Motivos.zip"),
    ])


def test_fetch_manifest(spark):
    held = spark.createDataFrame([("2025-10/Cnaes.zip",)], "path string")
    got = sorted(tuple(r) for r in links.fetch_manifest(pages(spark), held).collect())
    assert got == sorted([
        (PAGE + "Empresas0.zip", "Empresas0.zip"),
        (PAGE + "a&b.zip", "a&b.zip"),
        ("https://mirror.example.org/x/Socios1.zip?dl=1#top", "Socios1.zip"),
        (PAGE + "Motivos.zip", "Motivos.zip"),
    ])
    # After some files arrive, only the rest are listed.
    held2 = spark.createDataFrame([("2025-10/Cnaes.zip",), ("2025-11/Empresas0.zip",),
                                   ("2025-11/Socios1.zip",)], "path string")
    again = sorted(r.file_name for r in links.fetch_manifest(pages(spark), held2).collect())
    assert again == ["Motivos.zip", "a&b.zip"]


def test_snapshot_links(spark, small_dir):
    from registry_engine import jobs
    all_links = jobs.page_links(spark, small_dir).count()
    kept = jobs.file_links(spark, small_dir).count()
    assert 0 < kept < all_links
    manifest = jobs.fetch_manifest(spark, small_dir)
    names = {r.file_name for r in manifest.collect()}
    held = {r.path.rsplit("/", 1)[-1] for r in jobs.Snapshot(spark, small_dir).archives
            .select("path").collect()}
    assert names and not names & held
    assert manifest.count() == manifest.select("file_url").distinct().count()


def _regex_links(rows):
    """An independent extraction: comments removed, any-case tags, three quoting styles."""
    import html
    import re
    from collections import Counter
    found = Counter()
    for page_url, doc in rows:
        doc = re.sub(r"<!--.*?-->", "", doc, flags=re.S)
        for tag in re.findall(r"<a\b([^>]*)>", doc, flags=re.I):
            m = re.search(r"""(?:^|\s)href\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""",
                          tag, flags=re.I)
            if m:
                v = next((g for g in m.groups() if g is not None), "")
                found[(page_url, html.unescape(v))] += 1
    return found


def test_page_links_match_independent_extraction(spark, small_dir):
    from collections import Counter

    from registry_engine import jobs
    pages = jobs.Snapshot(spark, small_dir).index_pages.select("page_url", "html").collect()
    got = Counter((r.page_url, r.href) for r in jobs.page_links(spark, small_dir).collect())
    assert got == _regex_links([(p.page_url, p.html) for p in pages])
