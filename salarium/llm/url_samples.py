"""Made-up labelled URLs that teach the URL filter which pages to block. No host is
meant to be a real one."""

from __future__ import annotations

import random

BLOCKED_WORDS = """
adult bet bets betting bingo bonus camgirls casino cheap clickbait crack diet dating escort farm fake forex free gamble
gambling hentai hookup jackpot keygen lingerie loan loans lottery lucky nude payday pharmacy pills pirate poker porn
prize profits replica roulette sex slots spam steroids sweepstakes torrent viagra warez weightloss win winner xxx
""".split()
ORDINARY_WORDS = """
academy archive art atlas bakery blog books bridge bureau cafe chemistry city clinic club college community cooking
council culture daily design engineering events family field films forum garden gazette geography guide harbour health
history hotel institute journal kitchen lab law library magazine maps medicine meteo museum music nature news observatory
orchestra parish park photo physics press radio recipes research review river school science society sports station
studio theatre times town travel university valley village weather wiki zoo
""".split()
SYLLABLES = "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te th st nd er on ing".split()


def labelled_urls(count: int, seed: int, blocked_share: float = 0.3) -> list[tuple[str, int]]:
    """``count`` URLs with 1 for those to block and 0 for the others. Both kinds share
    schemes, endings, paths and parameters; many ordinary hosts have names of their own."""
    rng = random.Random(seed)
    name = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
    found = []
    for _ in range(count):
        block = rng.random() < blocked_share
        words = [rng.choice(BLOCKED_WORDS)] if block else [rng.choice((name, name, lambda: rng.choice(ORDINARY_WORDS)))()]
        if rng.random() < 0.5:
            words.insert(rng.randint(0, 1), rng.choice((name(), rng.choice(BLOCKED_WORDS if block else ORDINARY_WORDS), str(rng.randint(1, 999)))))
        host = rng.choice(("", "", "www.", "m.", "blog.")) + "-".join(words) + rng.choice((".com", ".org", ".net", ".info", ".example"))
        path = "/".join(rng.choices(("en", "de", "fr", "es", name(), str(rng.randint(1, 9999)), "page.html"), k=rng.randint(0, 4)))
        found.append((f"http{rng.choice(('', 's'))}://{host}/{path}{rng.choice(('', '', '?page=2', '?utm_source=feed&id=7', '#top'))}", int(block)))
    return found
