"""A small labelled seed dataset for bootstrapping a URL filter until you have labels of your own.

The sites are fictional and hand-labelled by the content their names suggest. All use reserved example domains.
Prefixes, TLDs and paths are distributed evenly across sites, so they do not leak the label.
"""

from itertools import cycle, islice, product

from pyspark.sql import DataFrame, SparkSession

# Gambling, adult content, rogue pharmacies, advertising and tracking, spam, scams and piracy.
BLOCKED_SITES = """
    lucky-casino royalcasino casino-bonus24 vegas-casino-slots mega-slots slots-jackpot jackpot-spins freespins
    poker-cash pokerbonus texas-poker-win roulette-jackpot live-roulette sports-betting betting-odds best-bets
    bets-bonus sure-bets-win lotto-winner lotto-cash
    adult-cams adultvideos adult-dating hot-adult-chat xxx-videos xxx-tube free-xxx-cams porn-tube pornclips
    hot-porn sexy-cams sex-dating sexchat escort-girls vip-escorts nude-girls nudecams
    diet-pills pills-online cheap-meds rx-pills discount-pills-rx cheap-rx-meds miracle-diet-cure miracle-pills
    potency-meds potency-boost cheap-replica replica-watches
    ads-server popup-ads banner-ads click-ads adclick-tracker pixel-tracker click-track popunder-traffic
    buy-traffic buy-backlinks buy-followers affiliate-clicks affiliate-banner
    spam-mailer bulk-spam spambot bulk-mailer link-farm content-farm click-farm seo-backlinks seo-link-spam
    free-prize win-a-prize claim-your-prize free-giftcard claim-giftcard easy-money fast-money-loans payday-loans
    payday-cash crypto-doubler crypto-giveaway warez-crack keygen-crack free-keygen warez-torrents free-torrents
    casino-spins roulette-casino lucky-slots vegas-poker lotto-jackpot betting-bonus odds-and-bets vegas-bets
    porn-cams nude-tube xxx-dating escort-sex adult-porn-clips sexy-nudes
    potency-pills diet-meds replica-bags rx-discount-meds miracle-potency
    popup-banners tracker-ads affiliate-traffic followers-bot pixel-ads spam-links backlink-farm
    giftcard-giveaway prize-winner money-doubler crypto-cash loans-fast crack-torrents warez-keygens
    casino-poker poker-slots jackpot-casino betting-jackpot roulette-bonus lotto-bonus spins-bonus adult-escorts
    xxx-porn sex-cams nude-dating replica-discount diet-miracle popup-tracker banner-traffic click-followers
    bulk-backlinks spam-farms prize-giveaway payday-money crypto-prize torrents-keygen
    vegas-jackpot vegas-roulette lucky-lotto lucky-spins slots-bonus poker-odds casino-betting winner-bets
    sexy-escorts porn-xxx adult-sex-tube nude-sexy-dating potency-rx pills-and-meds discount-replica
    popunder-ads affiliate-ads pixel-popup seo-traffic followers-for-cash bulk-followers spam-backlinks
    claim-bonus giftcard-winner cash-loans payday-loans24 cash-doubler crypto-casino warez-cracks keygen-torrents
""".split()
# News, education, public services, hobbies, commerce, neutral names, and benign uses of words from the blocked list.
ALLOWED_SITES = """
    daily-herald morning-post city-gazette world-report weather-watch science-weekly tech-review local-radio
    open-library public-archive state-university math-notes physics-lab history-museum language-school study-guide
    poetry-journal book-club dictionary encyclopedia research-papers astronomy-society
    town-council health-service transit-authority national-parks tax-office court-records water-board statistics
    family-clinic animal-shelter food-bank fire-brigade
    garden-diary bread-recipes vegan-kitchen hiking-trails bird-watchers chess-openings model-railway knitting
    photo-gallery jazz-festival film-critics cycling-routes football-results winter-sports travel-stories
    python-docs developer-forum source-code database-manual free-software kernel-news cloud-status help-desk
    hardware-store furniture-makers organic-market bike-repair law-partners architects shipping-lines job-board
    belora quindle tavix morrowin zephra nolanda kestin arvelo dunmere felsted orinth haldren wyverly ostara
    pemberly ilvane corvane thessaly brindon eskerin lumara yarrow novella ardent meridian juniper sorrel
    anna-writes peters-blog the-millers maria-lopez chen-family stadtwerke zeitung le-journal ecole biblioteca
    team-chat support-chat nature-clips lecture-videos online-atlas time-server live-scores royal-society
    sports-academy fast-trains easy-recipes money-advice hot-springs girls-school content-strategy link-library
    farm-supplies dairy-farmers traffic-office best-books mailing-lists bulk-grains texas-history catering-guild
    ceramics-studio cinema-listings classical-scores coastal-ferries community-centre drama-workshop energy-council
    forestry-service geology-survey harbour-pilots island-guides justice-watch lakeside-hotel marine-biology
    mountain-rescue nursing-college opera-house parent-network pottery-classes printing-press rowing-league
    sailing-lessons solar-panels teachers-union textile-mill veterinary-notes wildlife-trust woodwork-plans
""".split()

_PREFIXES = ("https://", "https://www.", "http://m.", "http://blog.")
_TLDS = ("com", "net", "org")
_PATHS = (
    "/",
    "/index.html",
    "/en/about",
    "/de/2041",
    "/fr/page/7/",
    "/es/inicio.html",
    "/articles/315",
)
_URLS_PER_SITE = len(_PREFIXES) * len(_TLDS)


def generate_training_urls(spark: SparkSession) -> DataFrame:
    """Return training data for ``UrlModel.fit``: ``url``, ``blocked`` and the ``site`` each URL belongs to."""
    paths, rows = cycle(_PATHS), []
    for site in (*BLOCKED_SITES, *ALLOWED_SITES):
        variants = zip(
            product(_PREFIXES, _TLDS), islice(paths, _URLS_PER_SITE), strict=True
        )
        rows += [
            (f"{prefix}{site}.example.{tld}{path}", site in BLOCKED_SITES, site)
            for (prefix, tld), path in variants
        ]
    return spark.createDataFrame(rows, "url string, blocked boolean, site string")
