"""URL rules on hand-written addresses, and reputations on made-up hosts."""

import pytest

from statloom.llm.url_filter import drawn_to_prior, filtered, with_domain

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/", "block")]
# address, host, path, rule, verdict; no page is judged, so the rest is allowed
CASES = [
    ("HTTP://WWW.Example.NET/en/a?x=/b", "www.example.net", "/en/a", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?u=http://b.org/fr/", "a.net", "", None, "allow"),
    ("//x://b.org/fr/#top", "b.org", "/fr/", "org/fr/", "allow"),
    ("http://example.com/de/\n1", "example.com", "/de/\n1", "example.com/de/", "block"),
    ("http://" + "a." * 3000 + "org/fr/", "a." * 3000 + "org", "/fr/", "org/fr/", "allow"),
    ("http://exampleÉ.com/de/", "exampleÉ.com", "/de/", None, "allow"),
    ("example.com/de/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, x[0], "p", "h") for i, x in enumerate(CASES)] + [(0, CASES[0][0], "p", "h")], "page_id long, url string, path string, host string")
    judged = spark.createDataFrame([("http://other.com/", None)], "url string, bad boolean")
    found = sorted(filtered(pages, rules, judged).collect())
    assert [tuple(r)[:5] for r in found] == [(0, *CASES[0][1:]), *((i, *x[1:]) for i, x in enumerate(CASES))]
    assert filtered(pages.limit(0), rules, judged).count() == 0 and filtered(pages, rules.limit(0), judged.limit(0)).count() == len(CASES) + 1


def test_reputation_comes_from_host_then_domain(spark, rules):
    hosts = {"spam.a.com": (40, 40), "good.a.com": (40, 1), "one.b.com": (1, 1), "x.bad.co.uk": (30, 30), "y.bad.co.uk": (30, 29), "z.bad.co.uk": (0, 0)}
    hosts |= {f"h{i}.site{i}.com": (20, i % 2) for i in range(20)}
    outcomes = [(f"http://{h}/{k}", k < bad) for h, (n, bad) in hosts.items() for k in range(n)]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    found = {r.host: r for r in filtered(pages, rules, spark.createDataFrame(outcomes, "url string, bad boolean")).collect()}
    assert {h for h, r in found.items() if r.verdict == "block"} >= {"spam.a.com", "x.bad.co.uk", "y.bad.co.uk"}
    assert all(found[h].verdict == "allow" for h in hosts if h.startswith(("h", "good")))
    # a host without judged pages follows its domain, and one page says less than forty
    assert found["z.bad.co.uk"].bad_share > 0.5 and found["one.b.com"].bad_share < found["spam.a.com"].bad_share


def test_domains_and_suffixes(spark):
    names = {"a.b.example.com": ("example.com", "com"), "me@b.co.uk:80": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "uk"), "10.0.0.1:8080": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", "")}
    found = with_domain(spark.createDataFrame([(x,) for x in names], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in found} == names


def test_prior_weighs_little_when_units_differ(spark):
    far = drawn_to_prior(spark.createDataFrame([(50, 50, 0.5), (50, 0, 0.5), (2, 2, 0.5)], "judged long, bad long, prior double")).collect()
    near = drawn_to_prior(spark.createDataFrame([(50, 25, 0.5), (50, 26, 0.5), (2, 2, 0.5)], "judged long, bad long, prior double")).collect()
    assert far[2].share > 0.95 and near[2].share < 0.55
    assert all(r.bound < r.share for r in far + near)
