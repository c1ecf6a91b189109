from trailstar.llm.url_rules import DEFAULT_RULES, judge_urls, rules_table

URLS = [None, "", "no scheme/en", "http://example.org/es/1", "http://www.Example.ORG/en/12#x",
        "https://a.b.example.org/en/2?x=/en/1", "http://example.com/fr/", "http://x.com/fr",
        "http://com/de/9", "http://org", "http://org?x", "http://notexample.org/es/",
        "http://example.net/es/://example.org/es/", "http://a..org/x", "://org/", "http:///fr/",
        "http://example.org.evil.net/es/", "http://Ä.ORG/p\nq", "http://x.org/" + "y" * 50000,
        "http://example.org/es/1"]


def brute(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:]
        path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), h + p, a) for h, p, a in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_equals_brute_force(spark):
    rules = DEFAULT_RULES + [("", "/fr/", "block"), ("b.example.org", "", "block")]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)],
                                  "page_id long, url string, host string, rule string")
    rows = judge_urls(pages, rules_table(spark, rules)).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        assert tuple(row)[1:] == brute(URLS[row.page_id], rules)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://org/"), (1, "http://org/"), (None, None)],
                                  "page_id long, url string")
    assert judge_urls(pages.filter("false"), rules_table(spark, DEFAULT_RULES)).count() == 0
    rows = judge_urls(pages, rules_table(spark, DEFAULT_RULES).filter("false")).collect()
    assert [r.verdict for r in rows] == ["allow"] * 3
