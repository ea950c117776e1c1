"""URL rules against a loop over all rules."""

import random

from starboard.llm.url_rules import judge_urls


def parse(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
    path = rest[len(host):]
    path = next((path[:i] for i, c in enumerate(path) if c in "?#"), path)
    return "".join(c.lower() if c.isascii() else c for c in host), path


def plain_verdict(url, rules):
    host, path = parse(url)
    fits = [(len(h + p), h, h + p, v) for h, p, v in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_rules_match_a_loop(spark):
    rnd = random.Random(3)
    names = ["com", "org", "a.com", "b.a.com", "xa.com", "c.org", "d.c.org", "É.org", "a.b.c.org"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab", "/é", "/é/x"]
    rules = list({(rnd.choice(names), rnd.choice(paths)): 0 for _ in range(45)})
    rules = [(h, p, rnd.choice(["allow", "block"])) for h, p in rules]
    urls = [None, "", "a.com/a", "http://", "HTTP://A.COM/a?x=/b", "x://a.com#/a", "x://.com/a",
            "x://com./a", "x://a.com", "x://y://a.com/a", "x://" + "a." * 3000 + "com/a",
            "x://a.com/" + "a" * 50_000, "x://a.com/a\nb"]
    for _ in range(600):
        host = rnd.choice(["", "w.", "x.w.", "W"]) + rnd.choice(names)
        urls.append(f"http://{host}{rnd.choice(paths)}{rnd.choice(['', 'b', '/1', '?a=/a', '#t'])}")
    urls += ["http://a.com/a/b"] * 500
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages.repartition(6), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[2:] for r in got.collect()} == {
        i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert judge_urls(pages, rules, default="block").first().verdict == "block"
    assert judge_urls(pages.where("false"), rules).count() == 0
