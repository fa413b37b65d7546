"""Synthetic training data for the URL classifier: sites that a crawl should keep or block.

Both classes sample hyphens, subdomains, hosting domains, paths, ordinary query parameters, and common and invented
words from the same distributions, so none of these features alone separates them.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from areascore.distributed.summaries import create_local_df

# Hostname keywords of gambling, adult, drug spam, advertising, piracy and scam sites.
_BLOCKED_WORDS = """
    bet bets betting bingo blackjack casino casinos gambling jackpot lotto poker roulette slots
    adult camgirls erotic escort escorts fetish hookup nude porn sex xxx
    cialis pills steroids viagra
    ads adserver adtrack clickbait popunder spam tracker
    keygen nulled torrent warez
    giveaway payday replica
""".split()
# Common words that appear in the hostnames of both classes.
_BENIGN_WORDS = """
    archive art best books cheap church city club college county daily data design docs energy family farm film food
    forum free garden green guide health history home hotel journal lab law learn library live local maps market media
    museum music nature news north online open photo press radio recipes research review school science shop sport
    studio tech theatre times top town track travel university weather wiki win world
""".split()
_SYLLABLES = [
    onset + rime
    for onset in "b ch d f g k l m n p r s st t th v".split()
    for rime in (*"aeiou", "en", "or")
]

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "shop.")
_TOP_LEVEL_DOMAINS = (
    "com",
    "com",
    "com",
    "org",
    "net",
    "info",
    "io",
    "de",
    "fr",
    "se",
    "co.uk",
)
_EXTENSIONS = ("", "", "/", "/", ".html", ".php", ".pdf")
_QUERY_PARAMS = ("page", "id", "q", "lang", "ref", "sort", "utm_source", "utm_medium")
# Sampling weight for each kind of site.
_SITE_KIND_WEIGHTS = {
    "harmless": 60,
    "telling name": 28,
    "generated host": 4,
    "click tracker": 5,
    "download trap": 3,
}


def generate_example_urls(
    spark: SparkSession, sites: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate two rows of ``url`` and ``blocked`` per site. The output is deterministic for a given seed."""
    rng, rows = random.Random(seed), []
    for site_kind in rng.choices(
        list(_SITE_KIND_WEIGHTS), _SITE_KIND_WEIGHTS.values(), k=sites
    ):
        origin = f"{rng.choice(('http', 'https'))}://{_random_host(site_kind, rng)}"
        rows += [
            {
                "url": origin + _random_path(site_kind, rng),
                "blocked": site_kind != "harmless",
            }
            for _ in range(2)
        ]
    return create_local_df(spark, rows, "url string, blocked boolean")


def _random_word(rng: random.Random) -> str:
    pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
    return rng.choice((pseudoword, rng.choice(_BENIGN_WORDS)))


def _random_host(site_kind: str, rng: random.Random) -> str:
    words = [_random_word(rng) for _ in range(rng.choice((1, 1, 2, 2, 3)))]
    if site_kind == "telling name":
        words[rng.randrange(len(words))] = rng.choice(_BLOCKED_WORDS)
    name = "-".join(words) + (str(rng.randint(1, 365)) if rng.random() < 0.1 else "")
    if site_kind == "generated host":
        name = f"{rng.getrandbits(rng.choice((48, 64, 96))):x}"
    hosting_domain = f"{_random_word(rng)}." if rng.random() < 0.3 else ""
    return f"{rng.choice(_SUBDOMAINS)}{name}.{hosting_domain}{rng.choice(_TOP_LEVEL_DOMAINS)}"


def _random_path(site_kind: str, rng: random.Random) -> str:
    def random_token() -> str:
        return rng.choice(
            (_random_word(rng), str(rng.randrange(10 ** rng.randint(1, 12))))
        )

    path = "/".join(random_token() for _ in range(rng.randint(0, 4)))
    if site_kind == "download trap":
        return f"/{path}{_random_word(rng)}{rng.choice(('.exe', '.scr', '.apk'))}"
    num_params = (
        rng.randint(6, 12)
        if site_kind == "click tracker"
        else rng.choice((0, 0, 0, 1, 2, 3, 4))
    )
    query = "&".join(
        f"{rng.choice(_QUERY_PARAMS)}={random_token()}" for _ in range(num_params)
    )
    return (
        f"/{path}{rng.choice(_EXTENSIONS) if path else ''}{'?' if query else ''}{query}"
    )
