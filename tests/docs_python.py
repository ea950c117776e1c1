"""A plain-Python statement of staged-line validation, for comparison."""

from __future__ import annotations

import json

REVIEW_FIELDS = ["_id", "overall", "verified", "reviewTime", "reviewerID", "asin", "style",
                 "reviewerName", "reviewText", "summary", "unixReviewTime", "vote", "image"]
STRING_FIELDS = {"_id", "reviewTime", "reviewerID", "asin", "reviewerName", "reviewText",
                 "summary", "vote"}


def _typed(name, value):
    if value is None:
        return None
    if name in STRING_FIELDS:
        return value if isinstance(value, str) else None
    if name == "overall":
        ok = isinstance(value, (int, float)) and not isinstance(value, bool)
        return float(value) if ok else None
    if name == "unixReviewTime":
        ok = isinstance(value, int) and not isinstance(value, bool)
        return value if ok else None
    if name == "verified":
        return value if isinstance(value, bool) else None
    if name == "style":
        ok = isinstance(value, dict) and all(v is None or isinstance(v, str)
                                             for v in value.values())
        return value if ok else None
    if name == "image":
        ok = isinstance(value, list) and all(v is None or isinstance(v, str) for v in value)
        return value if ok else None
    raise ValueError(name)


def parse_line(doc: str):
    """(reason, fields) of one staged line; fields is None for a malformed line."""
    try:
        obj = json.loads(doc.strip())
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    fields = {n: _typed(n, obj.get(n)) for n in REVIEW_FIELDS}
    if fields["_id"] is None:
        return "missing_id", fields
    if not fields["asin"]:
        return "missing_asin", fields
    if fields["unixReviewTime"] is None:
        return "missing_time", fields
    return None, fields
