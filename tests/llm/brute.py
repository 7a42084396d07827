"""Plain one-document-at-a-time versions that the distributed operators are compared with."""

from __future__ import annotations

import re
from collections import Counter

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def simhash(text: str | None) -> int:
    found = words(lower(text))
    if not found:
        return 0
    runs = [found[i:i + 3] for i in range(len(found) - 2)] or [found]
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints.items():
            for j, b in fingerprints.items():
                if (a ^ b).bit_count() <= 3 and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def kept_words(texts: dict[int, str | None], window: int) -> dict[int, list[str]]:
    """Words left in each document once passages of earlier documents are cut."""
    split = {i: words(t) for i, t in texts.items()}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at:at + window]), i)
    kept = {}
    for i, found in split.items():
        cut = {at + j for at in range(len(found) - window + 1) if first[tuple(found[at:at + window])] < i
               for j in range(window)}
        kept[i] = [w for at, w in enumerate(found) if at not in cut]
    return kept


def rule_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    found = words(text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    number = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if number[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return {"n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}
