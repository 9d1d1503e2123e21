"""Plain-Python statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return frozenset()
    if len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def near_duplicates(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """doc_id -> (size of its set, least id it is linked with), from every pair that shares a shingle."""
    sets = {d: shingle_set(t) for d, t in rows}
    parent = {d: d for d in sets}

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for d, s in sets.items():
        for shingle in s:
            holders[shingle].append(d)
    shared = Counter()
    for ids in holders.values():
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                shared[min(a, b), max(a, b)] += 1
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {d: (len(s), find(d)) for d, s in sets.items()}


def without_repeated_passages(rows: list[tuple[int, str]], least: int) -> dict[int, str]:
    """doc_id -> text without the lines in any run of at least so many words that an earlier text holds; ids ascend."""
    seen, left = set(), {}
    for d, text in rows:
        lines = text.split("\n")
        runs = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        runs = [(i, j) for i, j in runs if len(WORD.findall("\n".join(lines[i:j]))) >= least]
        cut = {k for i, j in runs if tuple(lines[i:j]) in seen for k in range(i, j)}
        left[d] = "\n".join(x for k, x in enumerate(lines) if k not in cut)
        seen |= {tuple(lines[i:j]) for i, j in runs}
    return left


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered)


def url_rule(url: str | None, rules: tuple[tuple[str, str], ...]) -> tuple[str, str, str | None]:
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = lower_ascii(host)
    fitting = []
    for rule, _ in rules:
        own, _, rest = rule.partition("/")
        if (host == own or host.endswith(f".{own}")) and path.startswith(f"/{rest}"):
            fitting.append(rule)
    return host, path, max(fitting, key=len, default=None)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def fixed_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of e-mail addresses, IP addresses, card and phone numbers."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(kinds.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def span_digest(spans: list[tuple[int, int, str]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()


def nearest(rows: list[tuple[int, list | None]], query: int, k: int) -> list[tuple[int, int]]:
    """(vec_id, score) of the k best other vectors."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    mine = dict(usable).get(query)
    if mine is None:
        return []
    scores = [(-sum(a * b for a, b in zip(mine, v, strict=True)), i) for i, v in usable if i != query and len(v) == len(mine)]
    return [(i, -s) for s, i in sorted(scores)[:k]]
