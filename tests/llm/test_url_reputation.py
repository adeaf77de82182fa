import pytest

from opsledger.llm.url_reputation import RULES, _levels, host_reputation, judge


def test_host_path_and_longest_rule(spark):
    urls = {"https://WWW.Example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "x://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"), "x://a.com?/de/": ("a.com", "", None, "allow"),
            "x://notexample.org#/": ("notexample.org", "", None, "allow"), "nothing": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, none, RULES).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge(pages.limit(0), none).count() == 0


def test_domains_and_suffixes(spark):
    hosts = {"a.b.bad.co.uk": ("bad.co.uk", "co.uk"), "bad.com.br": ("bad.com.br", "com.br"), "co.uk": ("co.uk", "co.uk"),
             "a.bad.net": ("bad.net", "net"), "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"),
             "a.b.unlisted": ("b.unlisted", "unlisted"), "": ("", "")}
    found = _levels(spark.createDataFrame([(host,) for host in hosts], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in found} == hosts and len(found) == len(hosts)


@pytest.mark.parametrize("suffix", ["net", "co.uk"])
def test_reputation_follows_labels_and_domains(spark, suffix):
    bad = [(f"http://h{i % 5}.bad.{suffix}/{i}", True) for i in range(200)]
    good = [(f"http://h{i % 5}.good.{suffix}/{i}", False) for i in range(200)]
    unlabelled = [(f"http://new.bad.{suffix}/", None), (f"http://new.good.{suffix}/", None), ("http://unknown.info/", None)]
    rows = [(i, url, label) for i, (url, label) in enumerate(bad + good + unlabelled)]
    pages = spark.createDataFrame([(i, url) for i, url, _ in rows], "page_id long, url string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] * 2, "page_id long, bad boolean")
    found = {r.page_id: r.verdict for r in judge(pages, labels, []).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in (0, 199, 200, 399, 400, 401, 402)] == ["block", "block", "allow", "allow", "block", "allow", "allow"]


def test_shares_equal_brute_force(spark):
    """Every level's shares and prior weights worked out host by host; repeated pages count once."""
    outcomes = {"a.x.net": [1, 1, 1], "b.x.net": [0, 1], "y.net": [0] * 6, "z.org": [1, 0, 0], "new.x.net": []}
    rows, labels = [], []
    for host, bad in outcomes.items():
        for value in bad or [None]:
            labels += [(len(rows), bool(value))] if value is not None else []
            rows.append((len(rows), host))
    pages = spark.createDataFrame(rows + rows[:1] * 5, "page_id long, host string")
    found = {r.host: (r.share, r.labels) for r in host_reputation(pages, spark.createDataFrame(labels, "page_id long, bad boolean")).collect()}

    every = [x for bad in outcomes.values() for x in bad]
    share = dict.fromkeys(outcomes, (sum(every) + 1) / (len(every) + 2))
    for parts in (1, 2, 9):  # suffix, domain, host
        groups = {}
        for host in outcomes:
            groups.setdefault(".".join(host.split(".")[-parts:]), []).append(host)
        members = [(hosts, [x for host in hosts for x in outcomes[host]], share[hosts[0]]) for hosts in groups.values()]
        counted = [(len(bad), sum(bad) / len(bad), parent) for _, bad, parent in members if bad]
        spread = sum(n * (own - parent) ** 2 for n, own, parent in counted)
        noise = sum(parent * (1 - parent) for _, _, parent in counted)
        room = sum(parent * (1 - parent) * (n - 1) for n, _, parent in counted)
        overlap = min(max((spread - noise) / room, 0.001), 0.5)
        weight = (1 - overlap) / overlap
        weights = {host: len(bad) + weight for hosts, bad, _ in members for host in hosts}
        share = {host: (sum(bad) + weight * parent) / (len(bad) + weight) for hosts, bad, parent in members for host in hosts}
    assert found == {host: (pytest.approx(share[host]), pytest.approx(weights[host])) for host in outcomes}
