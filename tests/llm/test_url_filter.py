"""Parsing of addresses, precedence of rules and rejected templates."""

from sensorlake.llm.url_filter import judge_urls

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "bad.com", "/x/"))


def test_verdicts(spark):
    urls = {  # url: host, path, rule, verdict
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "://": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?q=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1#x": ("example.net", "/de/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"), "http://ÉX.org?x/y": ("Éx.org", "", None, "allow"),
        "x://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://internet/a": ("internet", "/a", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "http://bad.com/x": ("bad.com", "/x", None, "block"),  # like its labelled neighbours
        "http://bad.com/y/5": ("bad.com", "/y/5", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://bad.com/x/") for i in range(30)]
    rows += [(200 + i, f"http://new.org/{chr(97 + i)}{chr(98 + i)}/1/2/3/4/5/6") for i in range(24)] + [(3, rows[3][1])]
    got = judge_urls(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, host int"), RULES).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert {u: by_id[i] for i, u in enumerate(urls)} == urls
    assert {r.template for r in got if r.page_id >= 200} == {"/*/*/*/*/*/*/*"}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), ()).count() == 0


def test_sections_beside_a_blocked_one_stay(spark):
    sections = ["about", "news", *(f"section{chr(97 + i)}" for i in range(16))]
    urls = [f"http://site.com/{s}/{i}" for s in sections for i in range(2)]
    urls += [f"http://site.com/x/{i}" for i in range(3)] + [f"http://site.com/a/b/c/d/{e}/{i}" for e in "xy" for i in range(9)]
    rules = (("block", "site.com", "/x/"), ("block", "site.com", "/a/b/c/d/x/"))
    got = {r.path: r.verdict for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert {p for p, verdict in got.items() if verdict == "block"} == {
        p for p in got if p.startswith(("/x/", "/a/b/c/d/x/"))}
