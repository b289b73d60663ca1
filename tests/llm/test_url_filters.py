import random

from cohortflow.llm.url_filters import Propagation, UrlRule, host_links, judge_urls, propagated, with_url_parts

RULES = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow")]
SCHEMA = "page_id long, url string, html string, verdict int"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, 0) for i, (url, html) in enumerate(rows)], SCHEMA)


def link(*hosts):
    return "".join(f"<p><a class=x href='http://{h}/p?q#f'>x</a>" for h in hosts)


def test_hosts_paths_and_the_longest_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1#top": ("example.net", "/de/1", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.example.com/de": ("m.example.com", "/de", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://x.org/fr/É?": ("x.org", "/fr/É", "org/fr/", "allow"),
        "http://y.org?u=http://z.net/": ("y.org", "", None, "allow"),
        "ftp://É.org\n/a": ("É.org\n", "/a", None, "allow"),
        "x.net/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = pages(spark, [(url, None) for url in cases] * 2)
    found = judge_urls(table, RULES)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == dict(enumerate([*cases.values()] * 2))
    assert judge_urls(table.limit(0), RULES).isEmpty()


def test_scores_follow_links_both_ways(spark):
    table = pages(spark, [
        ("http://bad.net/a", None),
        ("http://farm.xyz/1", link("bad.net", "bad.net")),  # links to nothing but a blocked host
        ("http://mill.xyz/1", link("farm.xyz")),  # and to the host that does
        ("http://good.org/fr/1", link("blog.xyz")),
        ("http://blog.xyz/1", link("BAD.net") + '<a href="//alone.xyz">x</a> <a href="/local">x</a>'),
        ("http://alone.xyz/1", "<p>" + "long text " * 50_000),
    ])
    rows = {r.host: r for r in judge_urls(table, RULES, Propagation(damping=0.9, limit=0.2)).collect()}
    assert {h: r.verdict for h, r in rows.items()} == {
        "bad.net": "block", "farm.xyz": "block", "mill.xyz": "block", "good.org": "allow", "blog.xyz": "allow", "alone.xyz": "allow",
    }
    assert rows["alone.xyz"].trust > 0 == rows["alone.xyz"].distrust


def test_scores_equal_a_plain_power_iteration(spark):
    rng = random.Random(4)
    hosts = [f"h{i}.xyz" for i in range(12)]
    table = pages(spark, [(f"http://{rng.choice(hosts)}/", link(*rng.choices(hosts, k=3))) for _ in range(60)])
    links = host_links(with_url_parts(table))
    weights = {(r.source, r.target): r.weight for r in links.collect()}
    assert not any(a == b for a, b in weights)
    seed = {h: rng.random() for h in hosts[:5]}
    score = dict(seed)
    for _ in range(300):
        score = {
            h: seed.get(h, 0) + 0.85 * sum(
                score.get(a, 0) * w / sum(v for (c, _), v in weights.items() if c == a) for (a, b), w in weights.items() if b == h
            )
            for h in hosts
        }
    seeds = spark.createDataFrame(list(seed.items()), "host string, seed double")
    found = {r.host: r.score for r in propagated(seeds, links, Propagation(tolerance=1e-9, max_steps=200)).collect()}
    assert all(abs(found.get(h, 0) - score[h]) < 1e-5 for h in hosts)
