"""Synthetic labelled findings to bootstrap the secret model until human-reviewed corpus findings are available.

All values are generated from hashes of row numbers. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.columns import switch
from chatterlake.llm.secret_scan import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    HARMLESS_WORDS,
    KEY_PREFIXES,
)

_ORDINARY_PATHS = (
    "",
    "",
    "crawl",
    "blog/post.html",
    "src/app/client.py",
    "deploy/.env",
    "config/settings.yml",
)
_SAMPLE_PATHS = ("tests/test_client.py", "docs/setup.md", "examples/quickstart.py")
_GENERATED_PATHS = ("yarn.lock", "static/logo.svg")


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 8_000
) -> DataFrame:
    """Generate random combinations of value type, context and path in the input schema of `train_secret_model`."""
    values, prefixes = _values(), _context_prefixes()
    df = spark.range(num_rows, numPartitions=1).select(
        "id",
        _random_choice("kind", list(values)).alias("kind"),
        _random_choice("setting", ["credential", *prefixes]).alias("setting"),
        _random_choice(
            "path", [*_ORDINARY_PATHS, *_SAMPLE_PATHS, *_GENERATED_PATHS]
        ).alias("path"),
    )
    kind = F.col("kind")
    context = F.col("setting")
    path = F.col("path")
    in_credential_context = context.isin("credential", "login")
    is_secret = switch(
        kind,
        {
            "service_key": F.lit(True),
            "random": in_credential_context
            | ((context == "prose") & ~path.isin(*_GENERATED_PATHS)),
            "hexadecimal": in_credential_context,
            "password": in_credential_context & ~path.isin(*_SAMPLE_PATHS),
        },
    )
    after = F.concat(
        _random_choice("closing", ['" ', " ", "\n"]),
        _random_word("next"),
        F.lit(" "),
        _random_word("after next"),
    )
    return df.select(
        switch(kind, values).alias("value"),
        F.concat(_random_word("previous"), F.lit(" "), switch(context, prefixes)).alias(
            "before"
        ),
        F.when(context == "login", "@db.example.org/").otherwise(after).alias("after"),
        "path",
        F.coalesce(is_secret, F.lit(False)).alias("is_secret"),
    )


def _values() -> dict[str, Column]:
    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(64))
    base62 = F.translate(base64, "+/", "")
    size = 20 + _random_index("size", 30)
    hexadecimal = F.left(digest, _random_choice("digits", [16, 24, 32, 40, 40, 64]))
    uuid = F.regexp_replace(
        F.left(digest, F.lit(32)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    words = F.slice(
        F.array(*[_random_word(f"word {number}") for number in range(5)]),
        1,
        1 + _random_index("words", 5),
    )
    name = F.concat_ws("_", words)
    number = _random_index("number", 3000).cast("string")
    label = "PRIVATE KEY"
    return {
        "service_key": _random_choice(
            "service",
            [
                F.concat(_random_choice("prefix", KEY_PREFIXES), F.left(base62, size)),
                F.concat(
                    _random_choice("prefix", KEY_PREFIXES),
                    F.upper(F.left(base62, F.lit(16))),
                ),
                F.concat(
                    F.lit("eyJ"),
                    F.concat_ws(".", F.left(base62, size), base62, F.reverse(base62)),
                ),
                F.concat_ws(
                    "\n",
                    F.lit(f"-----BEGIN {label}-----"),
                    base64,
                    base64,
                    F.lit(f"-----END {label}-----"),
                ),
            ],
        ),
        "random": F.left(_random_choice("alphabet", [base62, base62, base64]), size),
        "hexadecimal": _random_choice(
            "spelling", [hexadecimal, hexadecimal, F.upper(hexadecimal), uuid]
        ),
        "password": _random_choice(
            "strength",
            [
                F.left(F.translate(base64, "+/", "!#"), 8 + _random_index("length", 9)),
                F.left(
                    _random_choice("case", [F.lower(base62), F.upper(base62)]), size
                ),
                F.concat(
                    F.initcap(_random_pseudoword(3)),
                    number,
                    _random_choice("mark", ["", "!", "$"]),
                ),
                F.concat(_random_pseudoword(3), number),
            ],
        ),
        "placeholder": _random_choice(
            "style",
            [
                F.concat(
                    _random_choice("prefix", ["", *KEY_PREFIXES]),
                    F.repeat(_random_choice("filler", ["x", "X", "0"]), size),
                ),
                F.repeat(
                    _random_choice("filler", ["x", "*"]),
                    6 + _random_index("length", 20),
                ),
                F.format_string("${%s}", F.upper(name)),
                F.format_string("[%s]", F.upper(name)),
                F.format_string("<%s>", name),
            ],
        ),
        "name": F.concat(
            _random_choice(
                "case",
                [
                    name,
                    F.upper(name),
                    F.array_join(F.transform(words, lambda word: F.initcap(word)), ""),
                ],
            ),
            _random_choice("ending", ["", "", "()", "_v2"]),
        ),
        "address": F.concat(
            _random_choice("joint", [F.concat_ws("/", words), F.concat_ws("-", words)]),
            F.lit("/"),
            number,
        ),
        "long_word": _random_choice(
            "case",
            [
                _random_pseudoword(10),
                F.initcap(_random_pseudoword(12)),
                F.upper(_random_pseudoword(10)),
            ],
        ),
        "number": F.left(
            F.regexp_replace(digest, "[a-f]", ""), 16 + _random_index("length", 8)
        ),
    }


def _context_prefixes() -> dict[str, Column]:
    """Return the text that precedes a value, keyed by context type."""

    def build_assignment(names: Sequence[str]) -> Column:
        name = F.concat(
            _random_choice("owner", ["", "api_", "db_"]),
            _random_choice("name", names),
            _random_choice("end", ["", "", "_id"]),
        )
        separator = _random_choice("sign", ['="', ' = "', "=", ": ", '": "', " "])
        return F.concat(_random_choice("shout", [name, F.upper(name)]), separator)

    return {
        "credential": build_assignment(CREDENTIAL_WORDS),
        "login": _random_choice("scheme", ["postgres://app:", "https://deploy:"]),
        "checksum": build_assignment([*HARMLESS_WORDS, "public_key"]),
        "link": _random_choice(
            "site", ["https://example.org/watch?v=", "https://cdn.example."]
        ),
        "prose": F.concat(
            _random_pseudoword(2),
            _random_choice("pause", [" ", ". ", ", ", "\n", ": "]),
        ),
    }


def _random_index(salt: str, num_options: int) -> Column:
    """Return a deterministic index in [0, `num_options`) by hashing the row ID with `salt`."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_options)).cast("int")


def _random_choice(salt: str, options: Sequence[Column | str | int]) -> Column:
    return F.get(
        F.array(*[F.lit(option) for option in options]),
        _random_index(salt, len(options)),
    )


def _random_word(salt: str) -> Column:
    return F.get(
        F.split(F.lit(" ".join(DICTIONARY)), " "), _random_index(salt, len(DICTIONARY))
    )


def _random_pseudoword(num_syllables: int) -> Column:
    """Generate a non-dictionary word with two letters per syllable."""
    return F.translate(
        F.left(F.md5(F.col("id").cast("string")), F.lit(2 * num_syllables)),
        "0123456789",
        "ghilnorstu",
    )
