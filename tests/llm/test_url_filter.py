"""URL rules."""

from ledgerlens.llm.queries import SITES
from ledgerlens.llm.url_filter import UNWANTED, UrlRule, judge_urls


def test_longest_site_rule_wins_and_patterns_decide_the_rest(spark):
    cases = [
        ("https://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://EXAMPLE.org/en/12?x#y", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/2", "notexample.org", "/es/2", "org/", "allow"),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://org", "org", "", None, "allow"), ("http://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        ("http://b.com/de", "b.com", "/de", None, "allow"), ("http://b.com?/de/", "b.com", "", None, "allow"),
        ("http://b.com/fr/casino", "b.com", "/fr/casino", "com/fr/", "allow"),
        ("http://b.net/Casino/x", "b.net", "/Casino/x", None, "block"), ("http://b.net/casinos", "b.net", "/casinos", None, "allow"),
        ("http://a.net/x://org/", "a.net", "/x://org/", None, "allow"),
        ("no url", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://", "", "", None, "allow"),
        ("http://b.com/de/" + "x" * 100_000, "b.com", "/de/" + "x" * 100_000, "com/de/", "block"),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, SITES + UNWANTED).collect()}
    assert got == {k: c[1:] for k, c in enumerate(cases)}


def test_rules_without_words_run_on_every_url(spark):
    pages = spark.createDataFrame([(1, "http://10.0.0.1/a"), (2, "http://a.b/")], "page_id long, url string")
    rule = UrlRule("address", "block", r"[\d.]+(/|$)", ())
    assert {r.page_id: r.verdict for r in judge_urls(pages, [rule]).collect()} == {1: "block", 2: "allow"}
    assert judge_urls(pages.limit(0), [rule]).count() == 0


def test_unwanted_hosts_are_known_by_compound_names(spark):
    # made-up hosts
    blocked = ["onlinecasino.net", "freeporn.net", "www.bestbet24.net", "buy-pills-online.net", "cheapcialis.net", "ads.b.net",
               "livesexchat.net", "adserver7.b.net", "click.tracker.net", "a.spam.net", "luckyslots.net"]
    allowed = ["specialist.net", "alphabet.net", "essex.net", "sussex-news.net", "socialist.net", "uploads.net", "loads.b.net",
               "pillar.net", "timeslot.net", "madrid.net", "titsey.net", "adapter.net", "news.net", "betty.net",
               "milford.net", "roadservice.net", "learnmoney.net", "govern.ad"]
    rows = [(h, f"http://{h}/a") for h in blocked + allowed] + [("path", "http://b.net/onlinecasino")]
    got = judge_urls(spark.createDataFrame(rows, "page_id string, url string"), SITES + UNWANTED).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(blocked)
