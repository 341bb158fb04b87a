"""Brute-force reference implementations of the text operators."""

import hashlib
import re
from collections import Counter, defaultdict


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def meets_jaccard_threshold(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def find_near_duplicate_components(rows, width=5, threshold_percent=80):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` per row using an all-pairs comparison."""
    shingle_sets = []
    for _, text in rows:
        tokens = words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
            }
            - {()}
        )
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and not left.isdisjoint(right)
            and meets_jaccard_threshold(left, right, threshold_percent)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for start, (doc_id, _) in enumerate(rows):
        visited = [start]
        for node in visited:
            visited += set(neighbors[node]).difference(visited)
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result.append(
            (doc_id, len(shingle_sets[start]), component_id, len(neighbors[start]))
        )
    return result


def remove_repeated_spans(rows, width=50):
    """Return ``(doc_id, removed spans, kept bytes)`` per row by enumerating every byte window."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_id)
    result = []
    for doc_id, text in encoded_rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return result


def maximal_repeats(rows, min_length):
    """Map each maximal repeat shared by two or more texts to its ``(doc_id, start)`` occurrences. Texts must be distinct."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in rows:
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1 : start] or doc_id
                right = text[end : end + 1] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    (doc_id, start, left, right)
                )
    return {
        repeat: sorted(occurrence[:2] for occurrence in occurrences)
        for repeat, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[field] for occurrence in occurrences}) > 1
            for field in (0, 2, 3)
        )
    }


def removed_lines(rows, threshold_percent=80):
    """Return the indices of each document's lines that are near duplicates of an earlier line. IDs must be unique."""
    seen_by_size, result = defaultdict(set), {}
    for doc_id, text in sorted(rows):
        result[doc_id] = []
        for line_index, line in enumerate((text or "").split("\n")):
            tokens = frozenset(words(line))
            candidate_sizes = range(
                len(tokens) * threshold_percent // 100,
                len(tokens) * 100 // threshold_percent + 1,
            )
            if any(
                meets_jaccard_threshold(tokens, candidate, threshold_percent)
                for size in candidate_sizes
                for candidate in seen_by_size[size]
            ):
                result[doc_id].append(line_index)
            seen_by_size[len(tokens)].add(tokens)
    return result


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(_extract_digits(match)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}

PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text, patterns):
    """Return ``(kind, start, end)`` for each valid match, sorted by start offset and then pattern order."""
    valid_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def summarize_spans(text, patterns):
    """Return the span count for each kind, followed by the SHA-256 digest of the serialized spans."""
    matched_spans = spans(text, patterns)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matched_spans)
    return *(
        sum(span[0] == kind for span in matched_spans) for kind in patterns
    ), sha256(serialized)


def compute_conversation_digests(rows):
    """Aggregate ``(conv_id, turn, role, text)`` rows by conversation.

    Return ``(conv_id, turn count, transcript digest, trained character count, trained text digest)`` tuples.
    """
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        trained_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        result.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(trained_text),
                sha256(trained_text),
            )
        )
    return result
