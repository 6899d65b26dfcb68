"""Plain Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import groupby
from math import log10

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(words, width):
    """Return all n-grams of ``width`` words. A shorter, non-empty input produces a single n-gram."""
    return (
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )


def contiguous_ranges(positions):
    """Merge a set of integers into maximal contiguous half-open ranges."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def quality_measures(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    counts = Counter(windows(words, 5))
    repeated = {
        i + offset
        for i, ngram in enumerate(windows(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text, width=3):
    hashes = [
        xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42)
        for ngram in windows(WORD_PATTERN.findall(ascii_lower(text)), width)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance=3):
    """Map each id to the smallest id in its component, linking fingerprints within Hamming ``max_distance``."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                key
                for key in fingerprints.keys() - labels
                if (fingerprints[key] ^ current).bit_count() <= max_distance
            ]
            labels.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return labels


def benchmark_hits(texts, items, width=10):
    """Yield the word count, matched word positions and matched benchmark item ids for each text."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(PLAIN_WORD_PATTERN.findall(ascii_lower(text)), width):
            items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for text in texts:
        words, hit_positions, matched_ids = (
            PLAIN_WORD_PATTERN.findall(ascii_lower(text)),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram]
        yield len(words), hit_positions, sorted(
            str(item_id) for item_id in matched_ids if item_id is not None
        )


def remove_repeated_spans(texts, window=100):
    """Deduplicate byte windows in input order, yielding each text's removed byte ranges and remaining bytes."""
    seen = set()
    for text in texts:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed.update(range(start, start + window))
            seen.add(data[start : start + window])
        yield contiguous_ranges(removed), bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )


def unigram_scores(texts, training_texts):
    """Yield each text's token count, in-vocabulary count, training token total and smoothed log10 probability."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*WORD_PATTERN.findall(ascii_lower(text)), None]
    )
    total = counts.total()
    for text in texts:
        tokens = [*WORD_PATTERN.findall(ascii_lower(text)), None]
        score = sum(
            log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def _extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def _is_card_number(text):
    digits = _extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum([*digits[::2], *(sum(divmod(2 * d, 10)) for d in digits[1::2])]) % 10
        == 0
    )


STRUCTURED_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(part) <= 255 for part in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_structured_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRUCTURED_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def source_targets(sizes, weights, max_epochs=3):
    """Allocate the total size by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
