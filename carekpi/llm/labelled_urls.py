"""A small table of URLs labelled allow or block, for the model that judges pages without a rule.

The hosts are invented; each was labelled by what its name announces.  Every host occurs below .com, .net and .org and
with all languages in its paths, so that the model learns from the name and not from the domain or the path.
"""

from __future__ import annotations

ALLOW = """
library museum university school college academy research science physics history archive gallery theatre orchestra
garden kitchen recipes weather news times journal gazette herald magazine books poetry writers grammar dictionary
encyclopedia wiki docs manual handbook developer software compiler kernel python linux forum community council city
town parliament ministry health hospital clinic nursing charity church railway transport airport travel hotel hiking
mountain river forest ocean birds animals farmers market bakery coffee football tennis chess cycling running music
guitar photo camera design fashion furniture bank insurance energy solar engineering bridges housing law court jobs
""".split()
BLOCK = """
adult xxx porn sex nude escort casino poker slots betting jackpot spam linkfarm pills viagra crack keygen warez malware
phishing payday replica
""".split()
AFFIXES = ["{}", "free-{}", "{}-online", "best{}", "{}24"]  # occur with both verdicts, so that they tell nothing


def labelled_urls() -> list[tuple[str, str]]:
    """Rows of (url, verdict): words to allow alone and with one affix, words to block with every affix."""
    hosts = [(f.format(w), "allow") for i, w in enumerate(ALLOW) for f in (AFFIXES[0], AFFIXES[1 + i % 4])]
    hosts += [(f.format(w), "block") for w in BLOCK for f in AFFIXES]
    places = [("https://www.", "com", "en/1204"), ("http://", "net", "de/377.html"), ("https://blog.", "org", "fr/5821/"), ("http://m.", "com", "es/96"), ("https://", "org", "en/4410"), ("http://www.", "net", "en/8053")]
    return [(f"{start}{host}.example.{domain}/{path}", verdict) for host, verdict in hosts for start, domain, path in places]
