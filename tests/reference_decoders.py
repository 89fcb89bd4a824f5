"""Plain-Python decoders written straight from the rules, used as brute-force references in tests."""

import json
import math
import re

QUOTE_FIELDS = ("id", "symbol", "name", "current_price", "market_cap", "total_volume")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _number(v):
    if isinstance(v, bool) or v is None or isinstance(v, (str, list, dict)):
        return None
    return float(v)


def unwrap(text):
    """(wrapped, text) with the bytes-literal wrapper removed and its escapes undone."""
    if text.startswith("b'") and text.endswith("'") and len(text) >= 3:
        return True, re.sub(r"\\([\\'])", r"\1", text[2:-1])
    return False, text


def decode_value(value):
    """(reason, rows) for one record value; rows are (position, six fields)."""
    if value is None or len(value) == 0:
        return "null_value", []
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", []
    _, text = unwrap(text)
    try:
        doc = json.loads(text)
    except ValueError:
        return "unparseable", []
    if isinstance(doc, dict):
        doc = [doc]
    if not isinstance(doc, list) or any(e is not None and not isinstance(e, dict) for e in doc):
        return "unparseable", []
    rows = []
    for pos, e in enumerate(doc, 1):
        if e is None or e.get("id") is None:
            continue
        rows.append((pos, _text(e.get("id")), _text(e.get("symbol")), _text(e.get("name")),
                     _number(e.get("current_price")), _number(e.get("market_cap")), _number(e.get("total_volume"))))
    return (None if rows else "no_quotes"), rows


def parses_whole(text):
    if text is None:
        return False
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
