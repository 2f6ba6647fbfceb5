"""URL filter: parts and rules against plain string code, the model on hosts it hasn't seen."""

import pytest

from seawake.llm.url_examples import labelled_urls
from seawake.llm.url_filter import RULES, judge_urls, train_url_model


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(spark.createDataFrame(labelled_urls(), "url string, label int"))


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def rule_for(host, path):
    fitting = [d + p for _, d, p in RULES if (host == d or host.endswith("." + d)) and path.startswith(p)]
    return max(fitting, key=len, default=None)


# Made-up addresses.
URLS = [None, "", "no scheme/x", "http://", "HTTP://A.Example.NET/en/x?q=/de/#a", "http://net/", "http://notnet/", "ftp://x.net",
        "http://É.Example.com/de/1", "http://example.com?x=/de/", "http://a.org/fr/", "http://b://c/d", "http://a.net\n/x\ny",
        "http://x.example.net/de/", "http://h/" + "long/" * 20_000]


def test_parts_and_rules(spark, model):
    table = spark.createDataFrame([(i, u, 1) for i, u in enumerate(URLS)], "page_id long, url string, host int")
    found = {r.page.page_id: r for r in judge_urls(table, model).collect()}
    verdicts = {d + p: v for v, d, p in RULES}
    for i, url in enumerate(URLS):
        assert (found[i].host, found[i].path) == parts(url), url
        assert found[i].rule == rule_for(*parts(url)), url
        assert found[i].verdict == verdicts.get(found[i].rule, "block" if found[i].score >= 0.5 else "allow")
    assert judge_urls(table.limit(0), model).count() == 0


def test_model_on_unseen_hosts(spark, model):
    bad = ["mega-casino-online", "pills4less", "best-casino", "ads-network", "spam-links", "cheap-viagra"]
    good = ["geography", "novels", "thendering", "woodwork", "ringhoren", "botany-society"]
    table = spark.createDataFrame([(f"http://www.{h}.example.org/en/1",) for h in bad + good], "url string")
    blocked = {r.host.split(".")[1] for r in judge_urls(table, model).collect() if r.verdict == "block"}
    assert blocked == set(bad)
