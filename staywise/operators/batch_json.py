"""Parse a JSON batch body into per-element fields, isolating each element from errors in the others.

Spark's JSON readers accept or reject a document as a whole: one overlong number, one deeply nested field or a large
body invalidates it, and ``from_json`` silently casts numbers to strings. This parser preserves the original digits.
"""

import json
import re
from decimal import ROUND_05UP, Context, Decimal, InvalidOperation
from typing import Any

from staywise.schema import REQUEST_TYPES

NUMBER_TYPE = "decimal(38,28)"

# ROUND_05UP prevents a number with excess decimal places from rounding to an integer, zero or a validation limit.
_NUMBER_QUANTIZATION = Context(prec=38, rounding=ROUND_05UP), Decimal("1e-28")
_PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"|(?P<opening>[\[{])|(?P<closing>[\]}])'
)
_MAX_PARSE_DEPTH = 100


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def read_elements(body: str | None) -> list[dict] | None:
    """Parse the body's "customers" array. Return an empty list if there is none, or None for invalid JSON.

    Each element holds its JSON in ``raw``. Objects also have ``fields``, as strings in ``REQUEST_TYPES`` order,
    and ``mistyped``, the names of fields that failed type coercion and were set to null.
    """
    try:
        document = _decode(body or "")
    except ValueError:
        return None
    customers = document.get("customers") if isinstance(document, dict) else None
    return list(map(_parse_element, customers)) if isinstance(customers, list) else []


def _parse_element(value: Any) -> dict:
    if not isinstance(value, dict):
        return {"raw": _encode(value)}
    fields = [
        _coerce_field(value.get(name), data_type)
        for name, data_type in REQUEST_TYPES.items()
    ]
    mistyped = [
        name
        for name, field in zip(REQUEST_TYPES, fields)
        if field is None and value.get(name) is not None
    ]
    return {"raw": _encode(value), "fields": fields, "mistyped": mistyped}


def _coerce_field(value: Any, data_type: str) -> str | None:
    if data_type == "string":
        return value.encode(errors="replace").decode() if type(value) is str else None
    if not (
        isinstance(value, _RawNumber)
        or isinstance(value, str)
        and _PLAIN_DECIMAL.fullmatch(value)
    ):
        return None
    context, quantum = _NUMBER_QUANTIZATION
    try:
        return f"{context.quantize(Decimal(value), quantum):f}"
    except InvalidOperation:
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _loads(text: str) -> Any:
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )


def _decode(text: str) -> Any:
    """Parse strict JSON of any depth. Values nested too deeply are validated in chunks and replaced with ``[]``."""
    try:
        return _loads(text)
    except RecursionError:
        chunk_stack, depth, position = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += token.lastgroup == "opening"
        if token.lastgroup == "opening" and depth % _MAX_PARSE_DEPTH == 0:
            chunk_stack[-1].append(text[position : token.start()])
            chunk_stack.append([])
            position = token.start()
        elif (
            token.lastgroup == "closing"
            and depth % _MAX_PARSE_DEPTH == 0
            and len(chunk_stack) > 1
        ):
            _loads("".join(chunk_stack.pop()) + text[position : token.end()])
            chunk_stack[-1].append("[]")
            position = token.end()
        depth -= token.lastgroup == "closing"
    (outermost,) = chunk_stack
    return _loads("".join(outermost) + text[position:])


def _encode(value: Any, depth: int = 0) -> str:
    if isinstance(value, _RawNumber):
        return str(value)
    if not isinstance(value, dict | list):
        return json.dumps(value)
    if depth == _MAX_PARSE_DEPTH:
        return "[]"
    if isinstance(value, list):
        return f"[{','.join([_encode(item, depth + 1) for item in value])}]"
    return f"{{{','.join([f'{json.dumps(name)}:{_encode(item, depth + 1)}' for name, item in value.items()])}}}"
