"""A separable labelled corpus for learning tests (made up for the tests).

Each review holds six words from its class's own vocabulary and four shared
words, chosen from the row number without randomness.  The class
vocabularies fall in hash buckets the other class never uses.
"""

from tests.murmur import bucket

SHARED = ["film", "story", "scene", "actor"]
CANDIDATES = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel", "india", "juliet",
              "kilo", "lima", "mike", "november", "oscar", "papa", "quebec", "romeo", "sierra", "tango",
              "uniform", "victor", "whiskey", "xray", "yankee", "zulu"]


def class_vocabularies(n_classes: int, size: int = 4):
    used = {bucket(w) for w in SHARED}
    vocab = [[] for _ in range(n_classes)]
    for w in CANDIDATES:
        b = bucket(w)
        for c in range(n_classes):
            if len(vocab[c]) < size and b not in used:
                vocab[c].append(w)
                used.add(b)
                break
    assert all(len(v) == size for v in vocab)
    return vocab


def corpus(n_rows: int = 200, n_classes: int = 2):
    names = ["positive", "negative", "neutral"][:n_classes]
    vocab = class_vocabularies(n_classes)
    rows = []
    for i in range(n_rows):
        c = i % n_classes
        own = [vocab[c][(i + j) % len(vocab[c])] for j in range(6)]
        shared = [SHARED[(i + j) % len(SHARED)] for j in range(4)]
        rows.append((i, " ".join(own[:3] + shared[:2] + own[3:] + shared[2:]), names[c]))
    return rows
