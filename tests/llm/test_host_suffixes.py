"""Reputation of hosts under suffixes of two labels."""

from sharesync.llm import hosts


def test_hosts_under_a_shared_suffix_are_strangers(spark):
    outcomes = spark.createDataFrame([("http://a.bad.co.uk/", 1)] * 80 + [("http://good.co.uk/", 0)] * 80, "url string, bad int")
    pages = spark.createDataFrame([("http://new.bad.co.uk/",), ("http://new.good.co.uk/",), ("http://co.uk/",), (None,)], "url string")
    rate = {r.host: r.bad / (r.bad + r.good) for r in hosts.host_reputation(pages, outcomes).collect()}
    assert rate["new.bad.co.uk"] > 0.8 > 0.2 > rate["new.good.co.uk"]
    assert 0.2 < rate["co.uk"] < 0.8 and "" in rate
