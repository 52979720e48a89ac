from geotrends.llm import urls


def test_links_over_several_lines_and_relative_ones(spark):
    # Made-up pages for the test.
    page = "http://a.org/x/y/index.html?p=1"
    cases = {
        '<link rel="canonical"\n  href="http://b.org/z">': "http://b.org/z",
        '<meta http-equiv="refresh"\n content="0;\n url=page2.html">': "http://a.org/x/y/page2.html",
        '<link rel="canonical" href="?id=5">': "http://a.org/x/y/index.html?id=5",
        '<link rel="canonical" href="../w/./v?u=http://c.org/">': "http://a.org/x/w/v?u=http://c.org/",
        '<link rel="canonical" href="../../../..">': "http://a.org/",
        '<link rel="canonical" href="/top">': "http://a.org/top",
        '<link rel="canonical" href="//d.org/e">': "https://d.org/e",
    }
    for html, target in cases.items():
        assert [tuple(r) for r in urls.page_links(spark.createDataFrame([(page, html)], "url string, html string")).collect()] == [(page, target)]
    bare = spark.createDataFrame([("http://a.org", '<link rel=canonical href="b.html">')], "url string, html string")
    assert urls.page_links(bare).first().target == "http://a.org/b.html"
