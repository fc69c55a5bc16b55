"""Normalize JSON records into canonical turns, selecting each record's layout by its schema fingerprint.

A path names a nested field, as in `messages[].content`, where `[]` stands for each element of a list.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chatterlake.llm.tasks import map_texts

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_FIELDS = "fingerprint string, paths array<string>, layout string, turns array<struct<role string, text string>>"
_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PATHS = pa.list_(pa.string())
_RESULT = pa.struct(
    {
        "fingerprint": pa.string(),
        "paths": _PATHS,
        "layout": pa.string(),
        "turns": _TURNS,
    }
)


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts one turn with a fixed `role` if any `text` field is set. Multiple values are joined by blank lines."""

    role: str
    text: Sequence[str]

    def reads(self, paths: set[str]) -> set[str]:
        return paths.intersection(self.text)

    def turns(self, record: dict) -> list[tuple[str, str]]:
        parts = _extract_texts(record, self.text)
        return [(self.role, "\n\n".join(filter(None, parts)))] if parts else []


@dataclass(frozen=True)
class MessageList:
    """Extracts one turn per object at the path `each`, from its `role` and `text` fields. `aliases` renames roles."""

    each: str
    role: str
    text: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def reads(self, paths: set[str]) -> set[str]:
        role, *texts = (
            f"{self.each}.{name}".removeprefix(".") for name in (self.role, *self.text)
        )
        return (
            paths.intersection([role, *texts])
            if role in paths and paths.intersection(texts)
            else set()
        )

    def turns(self, record: dict) -> list[tuple[str, str]]:
        messages = [
            message
            for message in values_at(record, self.each)
            if isinstance(message, dict)
        ]
        roles = ("".join(_extract_texts(message, [self.role])) for message in messages)
        texts = (
            "\n\n".join(filter(None, _extract_texts(message, self.text)))
            for message in messages
        )
        return [
            (self.aliases.get(role, role), text) for role, text in zip(roles, texts)
        ]


Layout = Sequence[FixedRoleTurn | MessageList]

_SYSTEM_FIELD = FixedRoleTurn(SYSTEM, ["system", "system_prompt"])

# Common layouts of public instruction and chat datasets.
LAYOUTS: Mapping[str, Layout] = {
    "messages": [
        _SYSTEM_FIELD,
        MessageList("messages[]", "role", ["content", "content[].text"]),
    ],
    "conversations": [
        _SYSTEM_FIELD,
        MessageList(
            "conversations[]",
            "from",
            ["value"],
            aliases={"human": USER, "gpt": ASSISTANT},
        ),
    ],
    "message": [MessageList("", "role", ["content", "text"])],
    "prompt": [
        _SYSTEM_FIELD,
        FixedRoleTurn(USER, ["prompt"]),
        FixedRoleTurn(ASSISTANT, ["completion", "response", "chosen"]),
    ],
    "instruction": [
        _SYSTEM_FIELD,
        FixedRoleTurn(USER, ["instruction", "input", "context"]),
        FixedRoleTurn(ASSISTANT, ["output", "response"]),
    ],
    "question": [
        _SYSTEM_FIELD,
        FixedRoleTurn(USER, ["context", "question"]),
        FixedRoleTurn(ASSISTANT, ["answer", "response"]),
    ],
}


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
    *,
    record: str = "record",
) -> DataFrame:
    """Add each JSON record's field `paths`, schema `fingerprint`, selected `layout` and extracted `turns`.

    `pinned` maps fingerprints to layout names. Any other fingerprint uses the layout that matches the most of its
    paths, with ties going to the first. Group the result by `fingerprint` to see which schemas a corpus contains
    and which of them still lack a layout.

    Records that are null, empty, not JSON objects or match no layout are kept, with a null layout and null turns.
    A null role or text in a message becomes an empty string, and duplicate JSON keys use the last value. All rows,
    including duplicates, keep their other columns; the four new columns overwrite any with the same name. Empty
    input returns an empty result.
    """
    if unknown := set((pinned or {}).values()) - set(layouts):
        raise ValueError(f"There is no layout named {', '.join(sorted(unknown))}.")

    def normalize_batch(texts: pa.Array) -> pa.StructArray:
        layout_by_fingerprint = dict(pinned or {})
        rows = []
        for document, paths in map(_parse_record, texts.to_pylist()):
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(paths).encode())
            if fingerprint not in layout_by_fingerprint:
                layout_by_fingerprint[fingerprint] = _select_best_layout(
                    set(paths), layouts
                )
            name = layout_by_fingerprint[fingerprint]
            turns = (
                [
                    turn
                    for extractor in layouts[name]
                    for turn in extractor.turns(document)
                ]
                if name
                else None
            )
            rows.append((fingerprint, paths, name, turns))
        return pa.array(rows, _RESULT)

    return map_texts(records, record, normalize_batch, _FIELDS)


def iter_field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field (neither an object nor a list)."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{path}[]")
    else:
        yield path


def values_at(document: dict, path: str) -> list:
    """Return the non-null values at `path`. An empty path selects the document itself."""
    values = [document]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return [value for value in values if value is not None]


def _parse_record(record: str) -> tuple[dict, list[str]]:
    try:
        document = json.loads(
            record, parse_int=str, parse_float=str, parse_constant=str
        )
        if isinstance(document, dict):
            return document, sorted(
                map(_replace_lone_surrogates, set(iter_field_paths(document)))
            )
    except (ValueError, RecursionError):
        pass
    return {}, []


def _select_best_layout(paths: set[str], layouts: Mapping[str, Layout]) -> str | None:
    match_counts = {
        name: sum(len(extractor.reads(paths)) for extractor in layout)
        for name, layout in layouts.items()
    }
    return max(
        filter(match_counts.get, match_counts), key=match_counts.get, default=None
    )


def _extract_texts(document: dict, paths: Sequence[str]) -> list[str]:
    return [
        _replace_lone_surrogates(value)
        for path in paths
        for value in values_at(document, path)
        if isinstance(value, str)
    ]


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with question marks. JSON can represent them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
