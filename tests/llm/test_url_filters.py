"""Address rules and their spread to aliases against a plain version.

All addresses, pages and redirects are made up for the tests.
"""

import re

import numpy as np

from shelfcast.llm import url_filters


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    name, way = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), name), way


def _rule(url, rules):
    name, way = _parts(url)
    fitting = []
    for rule, verdict in rules:
        suffix, start = rule.split("/", 1)
        if f".{name}".endswith(f".{suffix}") and way.startswith(f"/{start}"):
            fitting.append((len(rule), rule, verdict))
    return max(fitting)[1:] if fitting else (None, None)


def _judge(urls, links, rules):
    group = {u: {u} for u in {*urls, *[x for link in links for x in link]} if u is not None}
    for a, b in links:
        if a is not None and b is not None:
            joint = group[a] | group[b]
            for u in joint:
                group[u] = joint
    out = []
    for url in urls:
        rule, verdict = _rule(url, rules)
        others = {_rule(u, rules)[1] for u in group.get(url, ())}
        out.append((*_parts(url), rule, verdict or ("block" if "block" in others and "allow" not in others else "allow")))
    return out


def test_verdicts_match_a_plain_version(spark):
    rng = np.random.default_rng(4)
    hosts = ["a.example.net", "EXAMPLE.com", "b.example.com", "c.example.org", "example.net", "notexample.com", "d.test"]
    made = [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{k % 40}" for k in range(200)]
    odd = [
        None, "", "no scheme", "http://", "http://example.net", "http://example.net?x=/", "HTTP://É.NET/É?q#f", "x://a://b.net/c",
        "http://example.com:80/de/", "http://u@example.com/de/", "http://.net/", "http://net/#x", "http://example.org/fr\n/x",
        "http://" + "a." * 5000 + "net/", "http://" + "a" * 5000 + ".example.com/de/", "http://" + "b" * 250 + "net/",
    ]
    urls = made + odd + made[:20]
    links = [(made[int(a)], made[int(b)]) for a, b in rng.integers(0, 200, (60, 2))]
    # A chain, a hub, and ends that are no pages.
    links += list(zip(made[:30], made[1:31])) + [(u, "http://hub.test/") for u in made[100:140]]
    links += [("http://hub.test/", "http://old.example.org/x"), (None, made[3]), (made[3], None), (made[4], made[4])]
    pages = spark.createDataFrame([(k, u, "mine", 5) for k, u in enumerate(urls)], "page_id long, url string, rule string, size int")
    table = spark.createDataFrame(links, "url string, target string")
    for some in (table, table.where("false")):
        known = links if some is table else []
        found = url_filters.judged(pages, some, url_filters.rule_table(spark)).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule, r.verdict) for r in found] == _judge(urls, known, url_filters.RULES)
        assert found[0].size == 5 and len(found) == len(urls)
    assert url_filters.judged(pages.where("false"), table, url_filters.rule_table(spark)).count() == 0


def test_links_in_pages(spark):
    rows = [
        ("http://a.test/x?q=1", '<LINK href="http://a.test/x" rel="canonical"><a href="/no">'),
        ("http://a.test/y", "<link rel=canonical href=/z><link rel=stylesheet href=/css>"),
        ("http://b.test", '<meta http-equiv="refresh" content="0; url=//c.test/new">'),
        ("http://b.test/none", "plain"),
        (None, '<link rel="canonical" href="http://a.test/">'),
        ("http://d.test", None),
    ]
    found = url_filters.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {
        ("http://a.test/x?q=1", "http://a.test/x"), ("http://a.test/y", "http://a.test/z"), ("http://b.test", "http://c.test/new"),
    }
