"""Allow or block URLs by rules that are found through their rarest word.

A rule is a regular expression with the literal words that any matching URL
must contain.  Spark counts those words over all URLs, and each rule is filed
under its rarest one.  The words of a URL then fetch the few rules that can
match it, and only their expressions run.  Rules for compound names, such as
``onlinecasino``, are filed under the rarest run of four letters in their literal
part, and fetched by the runs that a host is made of.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORDS = re.compile(r"[A-Za-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched from the start of host and path; ``words`` are in every URL that it matches.

    Without ``words`` a rule is tried on every URL.  ``part`` is found inside
    words too, and takes the place of ``words``.  Rules for a ``site`` come before
    all others, the longest first.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False
    part: str = ""


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, all its subdomains and the paths that begin as in ``site``, such as ``example.org/en/``."""
    host, slash, path = site.partition("/")
    words = _WORDS.findall(site)
    if path and _WORDS.fullmatch(path[-1]):
        words.pop()  # the URL's word may go on
    return UrlRule(site, verdict, r"(?:[^/]*\.)?" + re.escape(host + slash + path), tuple(w.lower() for w in words), True)


def path_rule(word: str) -> UrlRule:
    """Blocks URLs with ``word`` between separators anywhere in host or path."""
    return UrlRule(word, "block", rf"(?i:.*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9]))", (word,))


#: What names of unwanted sites join to a short word, as in ``bestbet24`` or ``buy-pills-online``.
_JOINED = (
    "online|free|best|buy|cheap|live|hot|top|win|play|club|world|shop|store|hub|zone|king|royal|vip|lucky|mega|super|"
    "real|cash|money|bonus|sport|sports|discount|order|generic|girls|video|videos|movies|chat|tube|dating|site|app|server|"
    "network|media|track|click|serve|[0-9]"
)


#: Public bodies write about what other hosts sell.
_PRIVATE = r"(?![^/]*\.(?:gov|edu|mil|ac|nhs)(?:\.[a-z]{2})?(?:[:/]|$))"


def host_rule(category: str, part: str) -> UrlRule:
    """Blocks hosts with ``part`` anywhere in their names."""
    return UrlRule(f"{category}: {part}", "block", rf"{_PRIVATE}[^/]*{part}", (), part=part)


def joined_rule(category: str, word: str) -> UrlRule:
    """Blocks hosts with ``word`` by itself or joined to words of such sites; it may be part of harmless words."""
    pattern = rf"{_PRIVATE}[^/]*(?<![a-z0-9])(?:{_JOINED}){{0,3}}{word}(?:{_JOINED}){{0,3}}(?![a-z0-9])"
    return UrlRule(f"{category}: {word}", "block", pattern, (), part=word)


def company_rule(category: str, word: str) -> UrlRule:
    """Blocks hosts with ``word`` joined to words of such sites, or as a subdomain; by itself it may name any site."""
    joined = rf"(?:{_JOINED}){{1,3}}[.-]?{word}|{word}-?(?:{_JOINED}){{1,3}}"
    pattern = rf"{_PRIVATE}(?:{word}\.[^/.]+\.|[^/]*(?<![a-z0-9])(?:{joined})(?![a-z0-9]))"
    return UrlRule(f"{category}: {word}", "block", pattern, (), part=word)


def runs(text: str) -> list[str]:
    """All runs of four characters, or what there is of fewer."""
    return [text[k:k + 4] for k in range(max(1, len(text) - 3))]


#: Names of unwanted sites by category: those that hardly occur in other words, those that do, and those that harmless sites have too.
HOSTS = {
    "gambling": (
        "casino poker jackpot roulette blackjack baccarat sportsbook bookmaker gambling betting slotmachine freespins",
        "bet bets bingo slot slots lotto lottery wager wagers craps keno", ""),
    "adult": (
        "porn hentai camgirl camsex sexcam xvideo sexvideo blowjob bdsm hotsex freesex sexchat hookup stripclub",
        "xxx milf sex sexy adult adults nude nudes naked escort escorts erotic erotica fetish cams webcams tits", ""),
    "medicines": (
        "viagra levitra kamagra tadalafil sildenafil vardenafil tramadol xanax oxycontin hydrocodone phentermine modafinil",
        "cialis pill pills meds valium ambien steroid steroids painkiller painkillers drugstore", "rx"),
    "spam": (
        "getrichquick makemoneyfast easymoney freemoney payday clickbait linkfarm buybacklinks buyfollowers freeiphone "
        "replicawatch fakewatch keygen",
        "warez earnmoney torrent torrents spam spammer spammy replica replicas backlinks giveaway crack cracks crackz serialz", ""),
    "advertising": (
        "doubleclick adnxs popunder popads bannerads googlesyndication clicktrack trackingpixel webtracker",
        "adserver adservice adsystem adtrack adclick adnetwork adexchange ads advert adverts",
        "banner banners tracker trackers tracking pixel telemetry affiliate affiliates"),
}

#: Pages that hold no text to learn from, or that nobody wants to learn from.
UNWANTED = [path_rule(w) for w in (
    "login", "signin", "signup", "logout", "cart", "checkout", "unsubscribe", "captcha",
    "casino", "poker", "porn", "xxx", "escort", "viagra", "torrent", "warez",
)] + [
    rule(category, name) for category, tables in HOSTS.items()
    for rule, names in zip((host_rule, joined_rule, company_rule), tables) for name in names.split()
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``rule`` is the longest site rule that fits, and decides; without one the
    first other rule that fits does, named in ``pattern``, and else ``default``.
    Repeated rows are judged alike; a null URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path"))
    # the number of rules bounds what is gathered here
    wanted = {w for r in rules for w in (r.words or runs(r.part))}
    literals = pages.sparkSession.createDataFrame([(w,) for w in wanted] or [("",)], "word string")
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("host") - 3))
    words = F.array_union(F.split(F.translate(F.concat("host", "path"), _UPPER, _LOWER), "[^a-z0-9]+"),
                          F.transform(places, lambda k: F.substring(F.col("host"), k, F.lit(4))))
    seen = parts.select(F.explode(words).alias("word")).join(F.broadcast(literals), "word").groupBy("word").count()
    common = {r["word"]: r["count"] for r in seen.collect()}
    filed: defaultdict[str | None, list[tuple[int, UrlRule]]] = defaultdict(list)
    ranked = sorted(rules, key=lambda r: (not r.site, -len(r.name) if r.site else 0))
    for rank, rule in enumerate(ranked):
        filed[min(rule.words or (runs(rule.part) if rule.part else ()), key=lambda w: (common.get(w, 0), w), default=None)].append((rank, rule))
    # parts of fewer than four letters are looked up by runs of their own length
    short = sorted({len(r.part) for r in rules if 0 < len(r.part) < 4})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {w: [(rank, re.compile(r.pattern, re.DOTALL), r) for rank, r in rs] for w, rs in filed.items()}
        always = index.pop(None, [])
        for batch in batches:
            found = []
            for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = host + path
                tokens = {*(w.lower() for w in _WORDS.findall(text)), *runs(host), *(host[k:k + n] for n in short for k in range(len(host)))}
                candidates = always + [c for w in tokens & index.keys() for c in index[w]]
                found.append(next((r for _, pattern, r in sorted(candidates, key=lambda c: c[0]) if pattern.match(text)), None))
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([r.name if r and r.site else None for r in found], pa.string()),
                pa.array([r.verdict if r else default for r in found], pa.string()),
                pa.array([r.name if r and not r.site else None for r in found], pa.string())],
                ["id", "host", "path", "rule", "verdict", "pattern"])

    kind = dict(pages.dtypes)[id]
    judged = parts.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string, pattern string")
    return judged.withColumnRenamed("id", id)
