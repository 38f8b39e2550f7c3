"""Synthetic examples for training the secret tagger on an unlabelled corpus.

Real credentials must not be stored as training data. Instead, random secrets in well-known formats and contexts are
injected into corpus passages, along with hard negatives. Anything the regex patterns match is also labelled a secret.
"""

import base64
import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa

from hearthlift.llm.secret_patterns import find_pattern_spans

Example = tuple[str, Sequence[tuple[int, int]]]

# A word and its trailing whitespace character. Very long words keep only their suffix, which bounds the example size.
_WORD_PATTERN = r"\S{1,64}\s"

_ALPHANUMERIC = string.ascii_letters + string.digits

# In the templates below, {alphabet:min-max} expands to between min and max random characters from that alphabet.
_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "code": string.ascii_uppercase + string.digits,
    "alnum": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "urlsafe": _ALPHANUMERIC + "-_",
    "typed": _ALPHANUMERIC + string.digits + "!#$%*",
}

_JWT_PREFIX = base64.b64encode(b'{"a').decode()[:3]

# Token formats that are recognisable as credentials in any context.
_PROVIDER_TOKEN_TEMPLATES = (
    "ghp_{alnum:36-36}",
    "glpat-{urlsafe:20-20}",
    "sk-{alnum:32-48}",
    "sk_live_{alnum:24-32}",
    "xoxb-{digits:11-13}-{digits:11-13}-{alnum:24-24}",
    "AIza{urlsafe:35-35}",
    "AKIA{code:16-16}",
    "ASIA{code:16-16}",
    _JWT_PREFIX + "{alnum:17-40}." + _JWT_PREFIX + "{alnum:30-90}.{urlsafe:43-43}",
)

# Values that count as secrets when they fill the <> placeholder in one of the assignment templates below.
_GENERIC_SECRET_TEMPLATES = (
    "{alnum:12-40}",
    "{hex:16-40}",
    "{base64:22-42}==",
    "{base64:40-40}",
    "{urlsafe:20-44}",
    "{typed:10-18}",
)
_SECRET_KEY_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "access_key",
    "private_key",
    "auth",
)
_ASSIGNMENT_TEMPLATES = (
    "{name}=<>",
    "{name}: <>",
    '{name} = "<>"',
    "{name} = '<>'",
    '"{name}": "<>",',
    "export {NAME}=<>",
    "--{name} <>",
    "the {name} is <>",
    "Authorization: Bearer <>",
    "{lower:4-8}://{word}:<>@{word}.example.com",
)

_NON_SECRET_TEMPLATES = (
    "{lower:3-9}.{digits:1-3}@{lower:3-6}{digits:0-1}.example.com",
    "+{digits:1-2} ({digits:3-3}) {digits:3-3}-{digits:4-4}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{digits:1-19}",
    "{digits:12-19}",
    "20{digits:2-2}-{digits:2-2}-{digits:2-2}T{digits:2-2}:{digits:2-2}",
    "Version {digits:1-1}.{digits:1-2}.",
    "{upper:2-3} {upper:2-4}-{upper:2-3} {digits:1-1}.{digits:1-1}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "#{hex:6-6}",
    "https://{word}.example.org/{word}/{digits:1-5}?{word}={word}",
    "/{word}/{word}_{word}.{lower:2-4}",
    "{word}{Word}{Word}({word}, {digits:1-2});",
    "{Word}{Word}{Word}{Word}",
    "{word}{digits:1-4}",
    "{WORD}{WORD}{WORD}{mark}",
    "{word}{word}{word}{mark}",
    '<{word} {word}="{word}">',
    "{WORD}_{WORD}={digits:1-5}",
    '{word} = "{word}"',
    "{word}: {word}",
    '"{word}": "{Word} {word}",',
    "the {name} is {word}",
    "{word} {name} {word}",
    "{name} = None",
    "{name}=${WORD}",
)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> list[Example]:
    """Generate texts with (start, end) secret spans, ranging from prose with one secret to config-only files."""
    generator = _ExampleGenerator(texts, random.Random(seed))
    examples = [generator.example() for _ in range(count)]
    pattern_spans = find_pattern_spans(
        pa.array([text for text, _ in examples], pa.string())
    )
    return [
        (text, [*spans, *(span[1:] for span in matches)])
        for (text, spans), matches in zip(examples, pattern_spans)
    ]


class _ExampleGenerator:
    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._chance = rng
        self._texts = [
            words for text in texts if (words := re.findall(_WORD_PATTERN, f"{text}\n"))
        ] or [["text "]]

    def example(self) -> Example:
        rng = self._chance
        words = rng.choice(self._texts)
        num_words = rng.choice((0, 10, 40, 160))
        start = rng.randrange(max(len(words) - num_words, 0) + 1)
        parts = [(word, "", "") for word in words[start : start + num_words]]
        for _ in range(rng.randint(1, 6)):
            parts.insert(
                rng.randint(0, len(parts)),
                self._item(rng.choice("  \n") if num_words else "\n"),
            )
        text, spans = "", []
        for prefix, secret, suffix in parts:
            text += prefix
            spans += [(len(text), len(text) + len(secret))] if secret else []
            text += secret + suffix
        return text, spans

    def _item(self, separator: str) -> tuple[str, str, str]:
        """Return a random (prefix, secret, suffix) tuple. The secret is empty for a hard negative."""
        choose = self._chance.choice
        draw = self._chance.random()
        if draw < 0.6:
            return self._fill(choose(_NON_SECRET_TEMPLATES)), "", separator
        if draw < 0.75:
            return (
                "",
                self._fill(choose(_PROVIDER_TOKEN_TEMPLATES)),
                choose(("", "", ",", ".")) + separator,
            )
        prefix, _, suffix = choose(_ASSIGNMENT_TEMPLATES).partition("<>")
        return (
            self._fill(prefix),
            self._fill(
                choose(3 * _GENERIC_SECRET_TEMPLATES + _PROVIDER_TOKEN_TEMPLATES)
            ),
            self._fill(suffix) + separator,
        )

    def _fill(self, template: str) -> str:
        return re.sub(
            r"\{(\w+)(?::(\d+)-(\d+))?\}",
            lambda match: self._field(*match.groups()),
            template,
        )

    def _field(
        self, placeholder: str, min_length: str | None, max_length: str | None
    ) -> str:
        rng = self._chance
        if min_length:
            return "".join(
                rng.choices(
                    _ALPHABETS[placeholder],
                    k=rng.randint(int(min_length), int(max_length)),
                )
            )
        if placeholder == "mark":
            return rng.choice(string.punctuation) * rng.randint(0, 3)
        word = rng.choice(
            _SECRET_KEY_NAMES
            if placeholder.lower() == "name"
            else rng.choice(self._texts)
        )
        word = re.sub(r"[\W\d]", "", word[:20]) or "x"
        return (
            word.upper()
            if placeholder.isupper()
            else word.title() if placeholder.istitle() else word.lower()
        )
