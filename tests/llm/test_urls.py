import random
import re

from obitus.llm.urls import judge_urls


def plain_verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_urls_match_plain_rules(spark):
    rng = random.Random(1)
    labels, steps = ["a", "b", "com", "net", "www"], ["/", "/en", "/en/", "/e", "/fr/x", ""]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), rng.choice(steps)) for _ in range(120))}.values())
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{host()}{rng.choice(steps)}{rng.choice(['', '?q=/en/', '#x', '1.html'])}" for _ in range(800)]
    urls += [None, "", "a.com/en/", "http://", "x://A.COM/En/", "http://É.com/", "a://b://c/", "http://a..com/", "http://a\n.com/\n/", urls[0]]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, key string")
    frame = spark.createDataFrame([*rules, ("", "/", "block"), (None, "/", "block"), ("com", None, "block"), ("co", "m/", "block"), ("b.com/e", "", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, frame).collect()}
    assert got == {k: plain_verdict(u, rules) for k, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), frame).count() == 0
    assert {r.verdict for r in judge_urls(pages, frame.limit(0)).collect()} == {"allow"}


def test_many_rules_and_very_long_urls(spark):
    rules = spark.range(300_000).selectExpr("concat('h', id, '.com') host", "if(id % 3 = 0, '/', concat('/', id % 50)) path", "'block' verdict")
    long_host, long_path = "a." * 16_000 + "h3.com", "/" + "x/" * 50_000
    urls = [f"http://{long_host}/", f"http://h3.com{long_path}", "http://h4.com/4/x", "http://h4.com/5", "http://h300001.com/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert got == {0: "h3.com/", 1: "h3.com/", 2: "h4.com/4", 3: None, 4: None}
