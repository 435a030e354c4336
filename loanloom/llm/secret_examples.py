"""Training examples for the secret tagger: synthetic secrets and hard negatives inserted in real text.

A corpus has no labels for the secrets that fixed patterns miss, and real secrets shouldn't be stored
in a model. Every value here is randomly generated.
"""

import random
import string
from collections.abc import Sequence

_ALNUM = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Context that precedes a secret, or a harmless value that can resemble one.
_SECRET_NAMES = (
    """password passwd pwd passphrase secret token api_key apikey access_key auth
    client_secret private_key credential session_key DB_PASSWORD SECRET_KEY""".split()
)
_SECRET_FORMATS = (
    "{}=",
    "{} = ",
    '{} = "',
    "{}: ",
    '"{}": "',
    "{}='",
    "the {} is ",
    "--{} ",
    "{} ",
)
_AUTH_HEADER_PREFIXES = (
    "Authorization: Bearer ",
    "Bearer ",
    "Authorization: Basic ",
    "X-Api-Key: ",
)
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "glpat-",
    "hf_",
    "npm_",
)
_NON_SECRET_NAMES = (
    "id name user version color width page lang order file host port mode date".split()
)


def planted(lines: Sequence[str], count: int, seed: int) -> list[tuple[str, str, str]]:
    """Generate `count` examples as (text before, secret, text after) tuples.

    A third contain a secret. The rest have an empty secret, and half of those contain a hard negative.
    """
    rng, examples = random.Random(seed), []
    for i in range(count):
        words = lines[i % len(lines)].split(" ") if lines else []
        insert_at = rng.randint(0, len(words))
        before = " ".join([*words[:insert_at], ""])
        after = " ".join(["", *words[insert_at:]])
        if i % 3 == 0:
            prefix, secret, suffix = _generate_secret(rng)
            suffix += rng.choice(("", "", ".", ","))
            examples.append((before + prefix, secret, suffix + after))
        elif i % 3 == 1:
            examples.append(
                (before + _generate_hard_negative(rng, words) + after, "", "")
            )
        else:
            examples.append((" ".join(words), "", ""))
    return examples


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a secret with its surrounding context, as (prefix, secret, suffix)."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    standalone_secrets = (
        rng.choice(_KEY_PREFIXES) + random_string(_ALNUM, 20, 48),
        rng.choice(("AKIA", "ASIA"))
        + random_string(string.ascii_uppercase + string.digits, 16, 16),
        "eyJ" + ".".join(random_string(_ALNUM + "-_", 18, 44) for _ in range(3)),
        random_string(_ALNUM + "+/", 32, 64) + rng.choice(("", "=", "==")),
        random_string(_HEX, 32, 64),
    )
    weak_password = random_string(string.ascii_lowercase, 5, 9) + random_string(
        string.digits, 2, 4
    )
    short_secrets = (
        random_string(_ALNUM, 10, 24),
        random_string(_HEX, 12, 22),
        weak_password,
    )
    roll = rng.random()
    if roll < 0.35:
        return "", rng.choice(standalone_secrets), ""
    secret = rng.choice(standalone_secrets + short_secrets)
    if roll < 0.45:
        return rng.choice(_AUTH_HEADER_PREFIXES), secret, ""
    if roll < 0.52:
        scheme = rng.choice(("postgres", "mysql", "https", "redis"))
        user = random_string(string.ascii_lowercase, 3, 8)
        return f"{scheme}://{user}:", rng.choice(short_secrets), "@db.example.com/main"
    prefix = rng.choice(_SECRET_FORMATS).format(rng.choice(_SECRET_NAMES))
    return prefix, secret, prefix[-1] if prefix[-1] in "\"'" else ""


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a harmless string that resembles a secret in its digits, punctuation or context."""

    def word() -> str:
        sampled_word = "".join(filter(str.isalpha, rng.choice(words))) if words else ""
        return sampled_word or "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 12))
        )

    def groups(alphabet: str, separator: str, *sizes: int) -> str:
        return separator.join("".join(rng.choices(alphabet, k=size)) for size in sizes)

    def digits(separator: str, *sizes: int) -> str:
        return groups(string.digits, separator, *sizes)

    value = rng.choice((word(), digits("", rng.randint(1, 10)), word() + digits("", 2)))
    return rng.choice(
        (
            rng.choice(_SECRET_FORMATS).format(rng.choice(_NON_SECRET_NAMES)) + value,
            f"{rng.choice(_SECRET_NAMES)} {word()}",
            f"the {rng.choice(_SECRET_NAMES)} is {word()}",
            f"{word()}.{digits('', 2)}@{word()}{digits('', 1)}.example.com",
            f"https://{word()}.example.org/{word()}/{digits('', 5)}?page={digits('', 1)}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            rng.choice(("", "+1-", "+44 "))
            + digits(rng.choice("- ."), 3, rng.randint(2, 3), 4),
            digits(rng.choice(("-", " ", "")), 4, 4, 4, 4),
            f"{digits('-', 4, 2, 2)}T{digits(':', 2, 2, 2)}Z",
            rng.choice(("v", "Version ", f"{word().upper()} ")) + digits(".", 1, 1),
            groups(_HEX, "-", 8, 4, 4, 4, 12),
            rng.choice(("#", "0x", "commit ")) + groups(_HEX, "", rng.randint(6, 8)),
            rng.choice(("_", "-", "/", "")).join(
                word() for _ in range(rng.randint(2, 5))
            ),
            "".join(word().title() for _ in range(3)),
            "".join(word().upper() for _ in range(rng.randint(1, 4)))
            + rng.choice("!#$%") * 2,
        )
    )
