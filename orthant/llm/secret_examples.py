"""Synthetic secret tagger training data: real text with random credentials and hard negatives.

Corpora do not come with labelled secrets, so the tagger learns ordinary text from the corpus and
secrets from the values generated here.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

# Common key names for secret and non-secret values, and common assignment syntaxes.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key secret_key private_key "
    "client_secret auth_token access_token credential db_password session_key signature"
).split()
_PLAIN_NAMES = (
    "name user host port url path id version date email phone mode level title format timeout "
    "request_id token_type password_hint key_size language"
).split()
_ASSIGNMENTS = ("{}=", "{} = ", '{} = "', "{}='", "{}: ", '"{}": "', "--{} ", "{} is ")
_SECRET_HEADER_PREFIXES = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "X-Api-Key: ",
    "",
)
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "hf_",
    "AIza",
    "npm_",
)
_PLAIN_WORDS = (
    "true false none required reset default admin localhost production utf8".split()
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

Example = tuple[str, list[tuple[int, int]]]


def generate_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield ``count`` texts, each with the spans of its injected secrets."""
    rng = random.Random(seed)
    for i in range(count):
        words = passages[i % len(passages)].split(" ") if passages else []
        if rng.random() < 0.15 or not words:
            entries = [_random_entry(rng) for _ in range(rng.randint(1, 6))]
            separator = "\n"
        else:
            entries = [(word, "", "") for word in words]
            separator = " "
            for _ in range(rng.randint(0, 3)):
                entries.insert(rng.randint(0, len(entries)), _random_entry(rng))
        text, spans = "", []
        for prefix, secret, suffix in entries:
            if secret:
                spans.append((len(text + prefix), len(text + prefix + secret)))
            text += prefix + secret + suffix + separator
        yield text, spans


def _random_entry(rng: random.Random) -> tuple[str, str, str]:
    """Return a random ``(prefix, secret, suffix)``. The secret is empty for negative examples."""
    is_secret = rng.random() < 0.45
    name = rng.choice(_SECRET_NAMES if is_secret else _PLAIN_NAMES)
    prefix = rng.choice(_ASSIGNMENTS).format(
        name.upper() if rng.random() < 0.3 else name
    )
    quote = prefix[-1] if prefix[-1] in "\"'" else ""
    if not is_secret:
        mention = f"{rng.choice(_SECRET_NAMES)} {rng.choice(('', 'is '))}{rng.choice(_PLAIN_WORDS)}"
        return (
            rng.choice(
                (
                    prefix + _random_hard_negative(rng) + quote,
                    _random_hard_negative(rng),
                    mention,
                )
            ),
            "",
            "",
        )
    if rng.random() < 0.3:
        return rng.choice(_SECRET_HEADER_PREFIXES), _random_key(rng), ""
    return (
        prefix,
        _random_key(rng) if rng.random() < 0.7 else _random_password(rng),
        quote,
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: random.Random) -> str:
    return rng.choice(
        (
            _random_string(rng, _ALPHANUMERIC, 20, 48),
            _random_string(rng, rng.choice((_HEX, _HEX.upper())), 24, 64),
            _random_string(rng, _ALPHANUMERIC + "+/", 32, 64),
            rng.choice(("AKIA", "ASIA"))
            + _random_string(rng, _ALPHANUMERIC, 16, 16).upper(),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 40),
            "eyJ"
            + ".".join(
                _random_string(rng, _ALPHANUMERIC + "-_", 16, 44) for _ in range(3)
            ),
        )
    )


def _random_password(rng: random.Random) -> str:
    parts = [
        _random_string(rng, _ALPHANUMERIC + string.digits, 5, 12)
        for _ in range(rng.randint(1, 2))
    ]
    return rng.choice("!#$%&*").join(parts)


def _random_hard_negative(rng: random.Random) -> str:
    def random_word() -> str:
        return _random_string(rng, string.ascii_lowercase, 3, 9)

    def random_digits(min_length: int, max_length: int) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    return rng.choice(
        (
            rng.choice(_PLAIN_WORDS),
            random_digits(2, 16),
            random_word() + random_digits(1, 4),
            random_word()
            + "".join(random_word().title() for _ in range(rng.randint(1, 4))),
            "_".join(random_word().upper() for _ in range(rng.randint(1, 3))),
            rng.choice(".-:").join(
                random_digits(1, 4) for _ in range(rng.randint(3, 4))
            ),
            f"{random_word()}.{random_word()}@example.org",
            f"https://example.org/{random_word()}/{random_digits(1, 6)}?{random_word()}={random_word()}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        )
    )
