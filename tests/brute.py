"""Plain-Python statements of what the jobs compute, for brute-force comparison.

Nothing here uses Spark: lines are decoded with the standard ``json`` module
and results are computed with ordinary loops and pandas on small inputs.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

TEXT_FIELDS = ["timestamp", "user_id", "user_city", "product_id", "product_cat", "seller_id", "action_type"]
LAYOUT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def _load(text: str):
    text = text.strip()
    try:
        return json.loads(text)
    except ValueError:
        pass
    if text.startswith("{'"):
        try:
            return ast.literal_eval(text.replace(":null", ":None").replace(": null", ": None"))
        except (ValueError, SyntaxError):
            return None
    return None


def parse_time(text):
    if text is None:
        return None
    m = LAYOUT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if frac:
        base += dt.timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def decode(value: str) -> dict:
    obj = _load(value) if value is not None else None
    row = {f: None for f in TEXT_FIELDS + ["price"]}
    if isinstance(obj, dict):
        for f in TEXT_FIELDS:
            v = obj.get(f)
            if v is None:
                continue
            if isinstance(v, bool):
                row[f] = "true" if v else "false"
            elif isinstance(v, (int, float, str)):
                row[f] = str(v)
            else:
                row[f] = json.dumps(v, separators=(",", ":"))
        p = obj.get("price")
        if isinstance(p, bool):
            row["price"] = None
        elif isinstance(p, (int, float)):
            row["price"] = float(p)
        elif p == "NaN":
            row["price"] = math.nan
    row["event_time"] = parse_time(row["timestamp"])
    return row


def graph(events):
    """Edges {(src, dst, type): weight} and vertices {(id, type)} of decoded events."""
    edges = Counter()
    vertices = set()
    for e in events:
        u, s, p, a = e["user_id"], e["seller_id"], e["product_id"], e["action_type"]
        if u is not None and p is not None:
            edges[(u, p, a)] += 1
        if s is not None and p is not None:
            edges[(s, p, "PROPOSE")] += 1
        for vid, vt in ((u, "user"), (s, "seller"), (p, "product")):
            if vid is not None:
                vertices.add((vid, vt))
    return edges, vertices


def degrees(edges, vertices):
    ins, outs = defaultdict(int), defaultdict(int)
    for (s, d, _t) in edges:
        outs[s] += 1
        ins[d] += 1
    return {(v, t): (ins[v], outs[v], ins[v] + outs[v]) for v, t in vertices}


def top(deg, k):
    order = sorted(deg.items(), key=lambda kv: (-kv[1][2], kv[0][0], kv[0][1]))
    return order[:k]
