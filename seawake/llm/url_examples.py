"""A small labelled URL table to train the URL filter on. All hosts are invented."""

# Host names and whether a page under them should be blocked (1) or allowed (0).
HOSTS = {
    1: ("casino", "online-casino", "casino-bonus", "bet-win", "poker-win", "lotto-jackpot", "free-spins", "slots4u",
        "cheap-pills", "pills-online", "cheap-meds", "viagra-shop", "buy-pills", "diet-pills", "cheap-replica",
        "spam", "spam-farm", "link-farm", "seo-links", "backlinks", "content-farm", "ads", "ads-server", "adserver",
        "ad-track", "track-ads", "tracker", "clicktrack", "popup-ads", "banner-ads", "xxx-video", "adult-cams",
        "porn-tube", "hot-dates", "sexchat", "free-money", "get-rich", "payday-loan", "crypto-giveaway", "warez",
        "crack-keygen", "malware-download", "phish-login", "free-iphone-win"),
    0: ("news", "daily-herald", "weather", "wiki", "encyclopedia", "library", "university", "physics-dept", "school",
        "museum", "history", "recipes", "kitchen", "garden", "travel", "railway", "harbour", "sailing", "football",
        "chess-club", "orchestra", "theatre", "books", "poetry", "science", "nature", "astronomy", "medicine",
        "hospital", "health", "city-council", "parliament", "justice", "statistics", "bank", "post", "market",
        "software", "docs", "opensource", "forum", "photo", "tinhoren", "mertoland", "erandis", "schonheit",
        "lavoirie", "casadela", "thorenth", "onderhan", "restanti", "heringson"),
}
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = (".example.com/en/12", ".example.org/article/7.html", ".example.net/de/index", ".test/fr/page")


def labelled_urls() -> list[tuple[str, int]]:
    """Every host once with each ending, its prefix in turn; both labels get the same prefixes and paths."""
    return [(f"https://{PREFIXES[(i + j) % len(PREFIXES)]}{host}{ending}", label)
            for label, hosts in HOSTS.items() for i, host in enumerate(hosts) for j, ending in enumerate(ENDINGS)]
