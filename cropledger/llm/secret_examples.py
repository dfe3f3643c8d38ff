"""Synthetic findings to bootstrap the secret scanner's random forest until real labels exist.

Each snippet is built from a template and a value. Candidates are extracted with the scanner's own
pattern, so their context resembles that of a real scan. All credentials here are generated from
random characters or words in a well-known format. None is or ever was valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from cropledger.llm.frames import create_literal_table
from cropledger.llm.secret_scan import COMMON_WORDS, KEY_PREFIXES, find_candidates

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits

_KEY_NAMES = (
    "token",
    "api_key",
    "secret",
    "AUTH_TOKEN",
    "clientSecret",
    "access-key",
    "apiKey",
)
_PASSWORD_NAMES = (
    "password",
    "db.passwd",
    "DB_PASSWORD",
    "pwd",
    "passphrase",
    "adminPassword",
)
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "digest",
    "publicKey",
)
_OTHER_NAMES = (
    "name",
    "title",
    "handler",
    "total",
    "date",
    "url",
    "class",
    "label",
    "user",
    "host",
)

# Assignment syntax used in source code, config files and command lines.
_QUOTED_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    '{}  =  "{}"',
    '"{}": "{}",',
    "'{}' => '{}'",
    '{} := "{}"',
)
_UNQUOTED_TEMPLATES = "{}={}", "{} = {}", "{}: {}", "--{}={}", "--{} {}"

_NEUTRAL_PATHS = (
    "",
    "",
    "web",
    "forum",
    "src/app/client.py",
    "scripts/run.sh",
    "config/prod.yaml",
)
_SECRET_PATHS = *_NEUTRAL_PATHS, ".env", "deploy/settings.py", "tests/test_live.py"
_BENIGN_PATHS = (
    *_NEUTRAL_PATHS,
    "docs/setup.md",
    "tests/fixtures/user.json",
    "package-lock.json",
)

# Marks where the value is substituted into a template.
_VALUE_PLACEHOLDER = "\0"


class _SnippetGenerator(Random):
    """Generates random templates containing ``_VALUE_PLACEHOLDER`` and values to fill them."""

    def drawn(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def word(self) -> str:
        syllables = (
            self.drawn("bdghlnrst", 1, 2) + self.choice("aeiou") for _ in range(3)
        )
        return self.choice(["".join(syllables), self.choice(COMMON_WORDS)])

    def words(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self.word() for _ in range(self.randint(min_words, max_words))
        )

    def assigned(self, names: tuple[str, ...], templates: tuple[str, ...] = ()) -> str:
        return self.choice(templates or _QUOTED_TEMPLATES + _UNQUOTED_TEMPLATES).format(
            self.choice(names), _VALUE_PLACEHOLDER
        )

    def site(self) -> str:
        return f"https://{self.word()}.example/{self.words('/', 0, 3)}"

    def digest(self) -> str:
        if self.random() < 0.25:
            return str(uuid.UUID(int=self.getrandbits(128)))
        return self.drawn(self.choice([_HEX, _HEX, _HEX.upper()]), 32, 40, 64)

    def random_key(self) -> str:
        return self.drawn(
            _BASE62 + self.choice(["", "", "+/", "-_"]), 20, 24, 32, 40, 43, 86
        )

    def password(self) -> str:
        word_based = self.choice([str, str.title])(self.words("", 1, 2)) + self.drawn(
            digits, 1, 2, 4
        )
        generated = self.drawn(_BASE62 + "!#%*", 8, 10, 12, 16, 20)
        return self.choice([generated, word_based, word_based + "!"])

    def credential(self) -> tuple[str, str]:
        key_template = self.assigned(_KEY_NAMES)
        bearer_template = f"Authorization: Bearer {_VALUE_PLACEHOLDER}"
        any_template = self.choice(
            [
                key_template,
                bearer_template,
                _VALUE_PLACEHOLDER,
                self.assigned(_OTHER_NAMES),
            ]
        )
        jwt = "eyJ" + ".".join(self.drawn(_BASE62, n) for n in (33, 60, 43))
        aws_key_id = "AKIA" + self.drawn(ascii_uppercase + digits, 16)
        passphrase = self.words(self.choice(" -"), 4, 6)
        scheme = self.choice(["postgres", "mysql", "amqp", "https", "ftp"])
        return self.choice(
            [
                (
                    any_template,
                    self.choice(KEY_PREFIXES) + self.drawn(_BASE62, 24, 32, 36, 48),
                ),
                (any_template, self.choice([jwt, aws_key_id])),
                (
                    self.choice([key_template, key_template, bearer_template]),
                    self.random_key(),
                ),
                (
                    self.choice([key_template, key_template, bearer_template]),
                    self.digest(),
                ),
                (key_template, self.choice([self.digest(), self.password()])),
                (
                    f"{self.site()}?{self.choice(_KEY_NAMES)}={_VALUE_PLACEHOLDER}",
                    self.digest(),
                ),
                (
                    f"{self.site()}?a=1&{self.choice(_KEY_NAMES)}={_VALUE_PLACEHOLDER}",
                    self.random_key(),
                ),
                (self.assigned(_PASSWORD_NAMES), self.password()),
                (self.assigned(_PASSWORD_NAMES, _UNQUOTED_TEMPLATES), self.password()),
                (self.assigned(_PASSWORD_NAMES, _QUOTED_TEMPLATES), passphrase),
                (
                    f"{scheme}://{self.word()}:{_VALUE_PLACEHOLDER}@{self.word()}.example/db",
                    self.password(),
                ),
            ]
        )

    def look_alike(self) -> tuple[str, str]:
        words = self.sample(COMMON_WORDS, self.randint(2, 5))
        plain_template = self.choice([_VALUE_PLACEHOLDER, self.assigned(_OTHER_NAMES)])
        secret_template = self.assigned(_KEY_NAMES + _PASSWORD_NAMES)
        digest_template = self.assigned(
            _DIGEST_NAMES, (*_QUOTED_TEMPLATES, *_UNQUOTED_TEMPLATES, "{} {}", "{} {}")
        )
        variable_format = self.choice(
            ["{}", "${{{}}}", "${}", "<{}>", "{{{{{}}}}}", "%{}%"]
        )
        code = self.choice(["{}.{}", "{}.{}()", "{}[{}]", "{}({})"]).format(
            self.word(), words[0]
        )
        blob = self.drawn(_BASE62 + "+/", 43, 64, 86, 200) + self.choice(
            ["", "=", "=="]
        )
        integrity_hash = f"sha{self.choice([256, 384, 512])}-{blob}"
        url_template = (
            self.site() + self.choice(["/", "?v=", "?id=", "/d/"]) + _VALUE_PLACEHOLDER
        )
        login_template = f"https://user:{_VALUE_PLACEHOLDER}@{self.word()}.example"
        return self.choice(
            [
                (
                    self.choice([digest_template, digest_template, plain_template]),
                    self.digest(),
                ),
                (digest_template, self.random_key()),
                (
                    url_template,
                    self.choice(
                        [self.drawn(_BASE62 + "-_", 11, 22, 44), self.digest()]
                    ),
                ),
                (
                    f'<img src="data:image/{self.choice(["png", "gif"])};base64,{_VALUE_PLACEHOLDER}">',
                    blob,
                ),
                (
                    self.choice([f'integrity="{_VALUE_PLACEHOLDER}"', plain_template]),
                    integrity_hash,
                ),
                (
                    plain_template,
                    self.choice([self.drawn(digits, 8, 16, 19), self.password()]),
                ),
                (
                    self.choice([plain_template, secret_template]),
                    words[0] + "".join(map(str.title, words[1:])),
                ),
                (
                    self.choice([plain_template, secret_template]),
                    self.choice("_-/ ").join(words),
                ),
                (
                    self.choice([secret_template, secret_template, login_template]),
                    variable_format.format("_".join(words).upper()),
                ),
                (
                    self.choice([secret_template, login_template]),
                    self.choice([words[0], self.choice("xX*0") * 12]),
                ),
                (
                    self.assigned(_KEY_NAMES + _PASSWORD_NAMES, _UNQUOTED_TEMPLATES),
                    code,
                ),
                (
                    self.assigned(_KEY_NAMES + _PASSWORD_NAMES, _UNQUOTED_TEMPLATES),
                    self.word(),
                ),
                (
                    plain_template,
                    self.choice([self.words("", 3, 4).upper(), self.words("-", 2, 4)]),
                ),
            ]
        )


def generate_synthetic_snippets(
    count: int, seed: int
) -> Iterator[tuple[dict[str, int], str, str]]:
    """Yield (secret span, text, path). Every other snippet is a negative with an empty span."""
    generator = _SnippetGenerator(seed)
    for index in range(count):
        is_secret = index % 2 == 0
        template, value = (
            generator.credential() if is_secret else generator.look_alike()
        )
        prefix, suffix = (generator.words(" ", 0, 3) for _ in range(2))
        template = generator.choice(" \n").join([prefix, template, suffix])
        span = {
            "start": template.index(_VALUE_PLACEHOLDER),
            "stop": template.index(_VALUE_PLACEHOLDER) + is_secret * len(value),
        }
        path = generator.choice(_SECRET_PATHS if is_secret else _BENIGN_PATHS)
        yield span, template.replace(_VALUE_PLACEHOLDER, value), path


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Return candidates in ``count`` snippets, labelled ``is_secret`` for ``train_secret_model``."""
    schema = "secret struct<start: int, stop: int>, text string, path string"
    snippets = create_literal_table(
        spark, generate_synthetic_snippets(count, seed), schema
    )
    return find_candidates(snippets, id_col="secret", path_col="path").selectExpr(
        *("candidate", "before", "after", "path"),
        "start >= doc_id.start AND start < doc_id.stop AS is_secret",
    )
