"""Link tool calls of conversations to their results and format them for training.

Calls and results meet by identifier in hash joins.  A call may build on another one; its
depth, the number of calls below it, orders a conversation so that every call comes after
what it needs.  Depths come from pointer jumping, which halves the way to the first call in
each round, however long the chain is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialize

_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}
#: Keywords of a JSON schema that say nothing about which values are valid.
_REMARKS = {
    "$comment", "$defs", "$id", "$schema", "default", "definitions", "deprecated",
    "description", "examples", "format", "readOnly", "title", "writeOnly",
}
#: Keywords that hold or not for one value alone; each applies to values of one type only.
_LIMITS = {
    "const": (object, lambda v, x: canonical_json(v) == canonical_json(x)),
    "enum": (object, lambda v, x: canonical_json(v) in map(canonical_json, x)),
    "minimum": ((int, float), lambda v, x: v >= x),
    "maximum": ((int, float), lambda v, x: v <= x),
    "exclusiveMinimum": ((int, float), lambda v, x: v > x),
    "exclusiveMaximum": ((int, float), lambda v, x: v < x),
    "minLength": (str, lambda v, x: len(v) >= x),
    "maxLength": (str, lambda v, x: len(v) <= x),
    "pattern": (str, lambda v, x: re.search(x, v)),
    "minItems": (list, lambda v, x: len(v) >= x),
    "maxItems": (list, lambda v, x: len(v) <= x),
    "uniqueItems": (list, lambda v, x: not x or len(set(map(canonical_json, v))) == len(v)),
    "minProperties": (dict, lambda v, x: len(v) >= x),
    "maxProperties": (dict, lambda v, x: len(v) <= x),
}
#: Keywords that ask how many schemas of a list a value fits.
_CHOICES = {"allOf": lambda fits: all(fits), "anyOf": lambda fits: any(fits), "oneOf": lambda fits: sum(fits) == 1}
_PARTS = {"$ref", "additionalProperties", "items", "not", "properties", "required", "type"}


class SchemaError(ValueError):
    """A schema that can't be applied."""


def _plain(value):
    """The value with whole numbers as integers, so that 1 and 1.0 are the same."""
    if isinstance(value, float) and value.is_integer() and abs(value) < 1e21:
        return int(value)
    if isinstance(value, list):
        return [_plain(x) for x in value]
    return {k: _plain(x) for k, x in value.items()} if isinstance(value, dict) else value


def _escape_surrogates(text: str) -> str:
    """Half characters, which JSON can name but UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_json(value) -> str:
    """One spelling for equal values: sorted keys, no spaces, whole numbers without a point, characters as they are."""
    text = json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _escape_surrogates(text)


def _is_type(value, kind: str) -> bool:
    if kind not in _TYPES:
        raise SchemaError(f"tool schema has the unknown type {kind}")
    return isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def _referred(root, reference: str):
    """The part of a schema that a reference such as #/$defs/name means."""
    if not reference.startswith("#"):
        raise SchemaError("tool schema refers to another document")
    for step in reference[1:].split("/")[1:]:
        root = root[step.replace("~1", "/").replace("~0", "~")]
    return root


def schema_fault(value, schema, at: str = "arguments", root=None) -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Raises SchemaError for a keyword that is not among those above, so that no rule is passed over.
    """
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None if schema else f"{at} is not allowed"
    if unknown := sorted(set(schema) - _REMARKS - _PARTS - set(_LIMITS) - set(_CHOICES)):
        raise SchemaError(f"tool schema has the unknown keyword {unknown[0]}")
    if "$ref" in schema and (fault := schema_fault(value, _referred(root, schema["$ref"]), at, root)):
        return fault
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any([_is_type(value, kind) for kind in kinds]):
        return f"{at} is not of type {' or '.join(kinds)}"
    for keyword, (kind, holds) in _LIMITS.items():
        applies = isinstance(value, kind) and (kind is object or not isinstance(value, bool))
        if keyword in schema and applies and not holds(value, schema[keyword]):
            return f"{at} breaks {keyword}"
    for keyword, enough in _CHOICES.items():
        if keyword in schema and not enough([schema_fault(value, x, at, root) is None for x in schema[keyword]]):
            return f"{at} breaks {keyword}"
    if "not" in schema and schema_fault(value, schema["not"], at, root) is None:
        return f"{at} breaks not"
    if isinstance(value, dict):
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        properties, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in sorted(value):
            if name not in properties and others is False:
                return f"{at}.{name} is not known"
            if fault := schema_fault(value[name], properties.get(name, others), f"{at}.{name}", root):
                return fault
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if fault := schema_fault(item, schema["items"], f"{at}[{i}]", root):
                return fault
    return None


_schema = lru_cache(maxsize=1024)(json.loads)


def _format(call_id, name, arguments, schema, result) -> tuple[str | None, str | None]:
    """What is wrong with a call, and the call with its result as canonical JSON."""
    try:
        parsed = _plain(json.loads(arguments or ""))
        text = {k: canonical_json(v) for k, v in (("arguments", parsed), ("id", call_id), ("name", name), ("result", result))}
    except (ValueError, RecursionError):
        return "arguments are not JSON", None
    record = "{" + ",".join(f'"{k}":{v}' for k, v in text.items()) + "}"
    if schema is None:
        return "tool is not known", record
    try:
        fault = schema_fault(parsed, _schema(schema))
    except SchemaError as error:
        fault = str(error)
    except (ValueError, TypeError, AttributeError, LookupError, re.error, RecursionError):
        fault = "tool schema is not valid"
    return fault and _escape_surrogates(fault), record


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and depth: how many calls come before each one that it builds on.

    ``calls`` has unique (conv_id, call_id) and a parent_id.  A parent that doesn't exist
    counts as none.  Calls that build on themselves in a circle have a NULL depth.
    """
    own = calls.select("conv_id", "call_id", "parent_id")
    ends = own.select(F.col("conv_id").alias("c"), F.col("call_id").alias("p"))
    state = own.join(ends, (own["conv_id"] == F.col("c")) & (own["parent_id"] == F.col("p")), "left").select(
        "conv_id", "call_id", F.col("p").alias("next"), F.col("p").isNotNull().cast("long").alias("depth")
    )
    state = materialize(state)
    longest, reach = state.count(), 1
    while reach <= longest and state.where("next IS NOT NULL").limit(1).count():
        ahead = state.select(F.col("conv_id").alias("c"), F.col("call_id").alias("p"), F.col("next").alias("n"), F.col("depth").alias("d"))
        met = (state["conv_id"] == F.col("c")) & (state["next"] == F.col("p"))
        state = materialize(
            state.join(ahead, met, "left").select(
                "conv_id", "call_id", F.col("n").alias("next"), (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth")
            )
        )
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("next").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result, its depth and its record; and every result without a call.

    ``calls`` has conv_id, call_id, parent_id (the call it builds on, or NULL), name and
    arguments (JSON); ``results`` conv_id, call_id and content; ``tools`` name and schema (a
    JSON schema of the arguments).  Other columns are ignored.

    Returns conv_id, call_id, depth, fault and record.  Sorting a conversation by depth puts
    every call after what it needs.  ``record`` is canonical JSON with the keys arguments,
    id, name and result.  ``fault`` says what is wrong: no id, no call, no result, a circle,
    arguments that are no JSON or break the schema, an unknown tool, a schema that is not valid
    or has keywords unknown here; NULL if nothing is.
    Calls that repeat an id give one row, as do results; the least text by order is taken.
    """
    calls = calls.select("conv_id", "call_id", "parent_id", "name", "arguments")
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    rest = ["parent_id", "name", "arguments"]
    key = ["conv_id", "call_id"]
    unique = calls.where(identified).groupBy(*key).agg(F.min(F.struct(*rest)).alias("c")).select(*key, "c.*")
    unique = materialize(unique)
    answers = results.where(identified).groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    schemas = tools.dropna().groupBy("name").agg(F.min("schema").alias("schema"))
    linked = unique.join(call_depths(unique), key).join(answers, key, "left").join(schemas, "name", "left")
    columns = [*key, "depth", "name", "arguments", "schema", "content", "answered"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, call_id, depth, name, arguments, schema, content, answered in batch[columns].itertuples(index=False):
                fault, record = _format(call_id, name, arguments, schema, content)
                missing = "call has no result" if not answered else None
                circle = "call builds on itself" if pd.isna(depth) else None
                rows.append((conv_id, call_id, None if circle else int(depth), fault or circle or missing, record))
            yield pd.DataFrame(rows, columns=[*key, "depth", "fault", "record"]).astype({"depth": "Int64"})

    types = dict(calls.dtypes)
    schema = f"conv_id {types['conv_id']}, call_id {types['call_id']}, depth long, fault string, record string"
    empty = [F.lit(None).cast("long").alias("depth"), F.lit(None).cast("string").alias("record")]
    nameless = calls.where(~identified).select(*key, empty[0], F.lit("call has no id").alias("fault"), empty[1])
    unasked = answers.join(unique, key, "left_anti").select(*key, empty[0], F.lit("result has no call").alias("fault"), empty[1])
    return linked.select(*columns).mapInPandas(write, schema).union(nameless).union(unasked)
