"""Plain versions of the corpus operators for one machine and few rows, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile("[^\x20\x09-\x0D]+")
FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def _valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def fixed_forms(text: str | None) -> list[tuple[str, int, int]]:
    """Personal data of a fixed form: (kind, start, end) by start, then kind."""
    found = [(m.start(), number, kind, m.end()) for number, (kind, form) in enumerate(FORMS.items())
             for m in form.finditer(text or "") if _valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def shingle_set(text: str | None, size: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def duplicate_groups(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest reachable id by id, from all pairs that share a shingle."""
    sets = {key: shingle_set(text, size) for key, text in rows}
    first = {key: key for key in sets}

    def root(key: int) -> int:
        while first[key] != key:
            key = first[key]
        return key

    holders: dict = {}
    for key, members in sets.items():
        for shingle in members:
            holders.setdefault(shingle, []).append(key)
    for key, members in sets.items():
        for other, common in Counter(o for s in members for o in holders[s] if o > key).items():
            if 100 * common >= percent * (len(members) + len(sets[other]) - common):
                low, high = sorted((root(key), root(other)))
                first[high] = low
    return {key: (len(members), root(key)) for key, members in sets.items()}


def quality(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def targets(sizes: dict[str | None, int], passes: int = 3) -> dict[str | None, float]:
    """Words for each source: shares by weight 1, 2, 3 in turn, none above `passes` sizes."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    result, left, waiting = {}, float(sum(sizes.values())), set(names)
    while waiting:
        total = sum(weights[name] for name in waiting)
        full = {name for name in waiting if weights[name] * left / total > passes * sizes[name]}
        if not full:
            return result | {name: weights[name] * left / total for name in waiting}
        result |= {name: float(passes * sizes[name]) for name in full}
        left -= sum(result[name] for name in full)
        waiting -= full
    return result


def edited(texts: list[str]) -> list[str]:
    """SHA-256 of each text with its last third replaced by the beginning of the next, the last one's by the first's."""
    following = [*texts[1:], *texts[:1]]
    return [hashlib.sha256((t[: len(t) - len(t) // 3] + after[: len(t) // 3]).encode()).hexdigest()
            for t, after in zip(texts, following)]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def equal_texts(rows: list[tuple[int, str | None]]) -> set[tuple]:
    """(doc_id, keep_id, group_size, kept, digest) of documents with unique ids."""
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(ascii_lower(text), []).append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def source_differences(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """(lang, source, part, item, value, rank) from rows (text, lang, source), term by term and pair by pair."""
    form = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    holders: dict[str, Counter] = {}
    counts: dict[str, dict[str, Counter]] = {}
    for text, lang, source in rows:
        found = form.findall(ascii_lower(text))
        holders.setdefault(lang or "", Counter()).update(set(found))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
    result = set()
    for lang, sources in counts.items():
        kept = [term for term, n in holders[lang].items() if n >= least]

        def shares(count: Counter) -> dict[str, int]:
            size = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (size + 2 * len(kept)) for term in kept}

        def ranked(part: str, source: str, values: dict[str, int], limit: int | None) -> None:
            order = sorted(values.items(), key=lambda pair: (-pair[1], pair[0].encode()))
            result.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order[:limit], 1))

        whole = shares(sum(sources.values(), Counter()))
        own = {source: shares(count) for source, count in sources.items()}
        for source, p in own.items():
            ranked("pair", source, {other: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)
                                    for other, q in own.items() if other != source}, None)
            ranked("term", source, {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept
                                    if sources[source][t] and p[t] > whole[t]}, top)
    return result


def clusters(rows: list[tuple[int, list[float] | None]], count: int, rounds: int, components: int) -> set[tuple]:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid digest) in whole numbers, one vector at a time."""
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]]

    def nearest(vector: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for vector in vectors.values():
            members.setdefault(nearest(vector)[1], []).append(vector)
        for number, held in members.items():
            centroids[number] = [sum(column) // len(held) for column in zip(*held)]
    found = {i: nearest(vector) for i, vector in vectors.items()}
    inertia = Counter()
    for distance, number in found.values():
        inertia[number] += distance
    return {(i, number, distance, inertia[number], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
            for i, (distance, number) in found.items()}
