"""Made-up secrets of many kinds, placed into real texts to train and test the tagger.

None of them is or was in use: each is drawn at random.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterable

from starloom.llm.spans import Span

_LOWER, _UPPER, _DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
_BASE64 = _LOWER + _UPPER + _DIGITS + "+/"


def _drawn(draw: random.Random, letters: str, shortest: int, longest: int) -> str:
    return "".join(draw.choice(letters) for _ in range(draw.randint(shortest, longest)))


def _word(draw: random.Random) -> str:
    return "".join(draw.choice("bcdfglmnprstv") + draw.choice("aeiou") for _ in range(draw.randint(2, 4)))


def _password(draw: random.Random) -> str:
    parts = [_word(draw).capitalize(), _drawn(draw, _DIGITS, 1, 4), draw.choice("!@#$%^&*-_")]
    draw.shuffle(parts)
    return "".join(parts)


def _key_block(draw: random.Random) -> str:
    name = draw.choice(["RSA PRIVATE KEY", "EC PRIVATE KEY", "PRIVATE KEY", "OPENSSH PRIVATE KEY"])
    lines = [_drawn(draw, _BASE64, 64, 64) for _ in range(draw.randint(2, 12))]
    return "\n".join([f"-----BEGIN {name}-----", *lines, _drawn(draw, _BASE64, 10, 60) + "==", f"-----END {name}-----"])


#: How a secret of each kind is drawn.
KINDS: dict[str, Callable[[random.Random], str]] = {
    "mixed": lambda d: _drawn(d, _LOWER + _UPPER + _DIGITS, 16, 48),
    "letters": lambda d: _drawn(d, _LOWER + _UPPER, 20, 40),
    "lower": lambda d: _drawn(d, _LOWER + _DIGITS, 16, 40),
    "upper": lambda d: _drawn(d, _UPPER + _DIGITS, 16, 32),
    "base64": lambda d: _drawn(d, _BASE64, 24, 88) + d.choice(["", "=", "=="]),
    "prefixed": lambda d: f"{_drawn(d, _LOWER, 2, 4)}{d.choice('_-')}{_drawn(d, _LOWER + _UPPER + _DIGITS, 20, 40)}",
    "dotted": lambda d: ".".join(_drawn(d, _BASE64[:-2] + "-_", 20, 60) for _ in range(3)),
    "password": _password,
    "symbols": lambda d: _drawn(d, _LOWER + _UPPER + _DIGITS + "!@#$%^&*", 10, 20),
    "phrase": lambda d: " ".join(_word(d) for _ in range(d.randint(3, 6))),
    "block": _key_block,
}

_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth", "credential", "client_secret", "passphrase")


def in_context(draw: random.Random, kind: str, secret: str) -> tuple[str, str]:
    """What stands before and after a secret; short and spoken ones only show by it."""
    name = draw.choice(_NAMES)
    name = draw.choice([name, name.upper(), name.capitalize(), f"{_word(draw)}_{name}"])
    if kind == "block":
        return "\n", "\n"
    if kind == "phrase":
        return draw.choice([f'{name} = "', f'{name}: "', f'the {name} is "', f'"{name}": "']), '"'
    telling = [(f"{name} = ", ""), (f"{name}: ", ""), (f"{name} is ", ""), (f'{name} = "', '"'), (f"{name} ", ""), (f'"{name}": "', '",')]
    return draw.choice(telling if kind in ("password", "symbols") else [*telling, ("", ""), ("Bearer ", ""), ("key ", ""), ('"', '"')])


def with_secrets(texts: Iterable[str], kinds: Iterable[str], seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Each text with one secret between two of its words, and where that is."""
    draw, kinds, placed = random.Random(seed), list(kinds), []
    for text in texts:
        kind = draw.choice(kinds)
        secret = KINDS[kind](draw)
        before, after = in_context(draw, kind, secret)
        gaps = [i for i, c in enumerate(text) if c == " "] or [0]
        at = draw.choice(gaps)
        start = at + 1 + len(before)
        placed.append((f"{text[:at]} {before}{secret}{after} {text[at:].lstrip()}", [(kind, start, start + len(secret))]))
    return placed
