"""Made-up labelled strings that teach the secret scan what random keys and ordinary
identifiers look like. None of them is or was a real credential."""

from __future__ import annotations

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

WORDS = """
account action active address admin agent alert amount api app archive array article asset async attribute author
backup balance base batch binary block board body branch browser buffer build bundle button cache calendar call
campaign cancel card category change channel chart check child class client cloud code collection color column
comment commit common company component config connection contact container content context control count country
course create customer dashboard data database date debug default delete deploy description design detail device
directory display document domain download driver edit editor element email enable engine entity entry error event
example execute export extension factory feature field file filter find folder font form format function gallery
gateway get global graph group guide handler hash header health height help history home host icon image import
index info init input install instance integer interface internal invoice item java job json key label language
layout level library license line link list local location lock log login logo machine main manager map market
member memory menu message meta method metric mobile model module month name network news node note notification
number object offer office option order output owner package page panel parent parser partner password path payment
people performance permission phone photo platform player plugin point policy port position post price print
private process product profile program project property provider proxy public python query queue random range
rate read record redirect region register release remote remove report repository request resource response result
review role root route rule sample schedule schema screen script search section security select server service
session set setting share shop simple site size sort source space spring start state static status storage store
stream string style submit summary support switch system table target task team template test text theme thread
ticket time title token tool total track trade traffic transaction transfer tree trigger type update upload url
user utility validation value vector version video view virtual wallet web week widget width window word worker
world write year zone state-of-the-art up-to-date well-known long-term end-to-end
""".split()

KEY_ALPHABETS = (ascii_letters + digits, ascii_letters + digits + "+/", ascii_letters + digits + "-_", ascii_lowercase + digits,
                 ascii_uppercase + digits)


def random_key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.choice((20, 24, 32, 40, 48, 64)))) + "=" * rng.choice((0, 0, 0, 1, 2))


def identifier(rng: random.Random) -> str:
    """A compound name, path, address, date, number or separator line of 12 characters or more."""
    words = rng.choices(WORDS, k=rng.randint(2, 5))
    number = lambda size: "".join(rng.choices(digits, k=size))
    made = rng.choice((
        lambda: "_".join(words), lambda: "-".join(words), lambda: "/" + "/".join(words), lambda: "_".join(words).upper(),
        lambda: words[0] + "".join(w.capitalize() for w in words[1:]), lambda: "".join(w.capitalize() for w in words),
        lambda: "".join(words), lambda: f"/usr/{words[0]}/{words[1]}{rng.randint(1, 99)}/lib", lambda: "-".join(words) + f"-{number(rng.randint(1, 4))}",
        lambda: f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randint(0, 23):02}",
        lambda: f"+{number(3)}-{number(2)}-{number(3)}-{number(2)}-{number(2)}", lambda: f"{number(4)}-{number(4)}-{number(4)}-{number(4)}",
        lambda: number(rng.randint(12, 20)), lambda: rng.choice("-=_+/") * rng.randint(12, 80),
        lambda: f"{words[0]}{rng.randint(1, 99)}_{words[1]}{rng.randint(1, 99)}", lambda: "+".join(words)))()
    return made if len(made) >= 12 else identifier(rng)


def labelled_samples(count: int, seed: int) -> list[tuple[str, bool]]:
    """``count`` strings of each class, with whether they are random."""
    rng = random.Random(seed)
    return [(random_key(rng), True) for _ in range(count)] + [(identifier(rng), False) for _ in range(count)]
