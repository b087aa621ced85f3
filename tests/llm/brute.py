"""Plain definitions of what the corpus operators compute, for comparison on small rows."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text, size):
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def components(texts, size, percent):
    """Smallest reachable id per id, comparing all sets with all."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def repeated_words(text):
    words = WORD.findall(text or "")
    count = Counter(zip(words, words[1:], words[2:]))
    return len({k + j for k in range(len(words) - 2) if count[tuple(words[k : k + 3])] > 1 for j in range(3)})
