"""Brute-force reference implementations of the corpus jobs, used to compute expected test results."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def word_ngrams(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def base_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def quality_vector(text: str) -> list[float]:
    """Return the transformed quality features of a text, which must contain at least one word."""
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated, _ = base_statistics(
        text
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n_lines = sum(
        bool(re.search(r"[^\x20\x09-\x0D]", line)) for line in text.split("\n")
    )
    n_other_nonalpha = (
        sum(char.isascii() and not char.isalpha() for word in words for char in word)
        - n_symbols
    )
    n_adjacent_repeats = sum(left == right for left, right in word_ngrams(words, 2))
    ratios = [
        n_symbols / n_chars,
        len(re.findall("[A-Z]", text)) / n_chars,
        n_other_nonalpha / n_chars,
        n_duplicate_lines / n_lines,
    ]
    return [
        np.log1p(n_chars / n_words),
        *np.arcsin(
            np.sqrt([*ratios, n_repeated / n_words, n_adjacent_repeats / n_words])
        ),
    ]


def estimate_robust_centre_and_precision(
    vectors: np.ndarray, tolerances: list[float], factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the centre and precision matrix with MCD C-steps, using a full sort to keep exactly the nearest half."""
    ridge = np.diag(np.square(tolerances))
    support_size = len(vectors) / 2
    centre = np.quantile(vectors.round(2), 0.5, axis=0, method="inverted_cdf")
    covariance = ridge
    last_logdet = np.inf
    while True:
        residuals = vectors - centre
        nearest = vectors[
            np.argsort(np.vecdot(residuals @ np.linalg.inv(covariance), residuals))
        ]
        weights = np.clip(support_size - np.arange(len(vectors)), 0, 1) / support_size
        centre = weights @ nearest
        covariance = (
            factor * (weights * (nearest - centre).T) @ (nearest - centre) + ridge
        )
        if last_logdet - (last_logdet := np.linalg.slogdet(covariance)[1]) <= 0.01:
            return centre, np.linalg.inv(covariance)


def quality_distances(
    docs: list[tuple], tolerances: list[float], factor: float, prior: int
) -> dict[int, list[float]]:
    """Return language and source Mahalanobis distances for ``doc_id, text, lang, source`` rows that pass the base rules."""
    passed = [
        (row, np.array(quality_vector(row[1])))
        for row in docs
        if not base_statistics(row[1])[-1]
    ]
    estimates, distances = {}, defaultdict(list)
    for level in range(3):
        for key in {row[2 : 2 + level] for row, _ in passed}:
            members = np.array(
                [vector for row, vector in passed if row[2 : 2 + level] == key]
            )
            group_estimate, weight = estimate_robust_centre_and_precision(
                members, tolerances, factor
            ), len(members) / (len(members) + prior)
            estimates[key] = [
                parent + weight * (child - parent)
                for child, parent in zip(
                    group_estimate, estimates.get(key[:-1], group_estimate)
                )
            ]
    for row, vector in passed:
        for centre, precision in (estimates[row[2:3]], estimates[row[2:4]]):
            length_weight = min(len(row[1].split()) / 100, 1)
            distances[row[0]].append(
                np.sqrt(
                    (vector - centre) @ precision @ (vector - centre) * length_weight
                )
            )
    return distances


def extract_best_container_texts(node: list) -> list[str]:
    """Return the non-link texts of the highest-scoring container in a tree of lists with ``(text, is_link)`` leaves."""

    def collect_leaves(node: list, depth: int = 0) -> list[tuple]:
        return [
            leaf
            for child in node
            for leaf in (
                collect_leaves(child, depth + 1)
                if type(child) is list
                else [(*child, depth)]
            )
        ]

    def score(node: list) -> float:
        leaves = collect_leaves(node)
        content_score = sum(
            (1 + text.count(",") + min(len(text) // 100, 3)) / [1, 2, 6, 9, 12][depth]
            for text, _, depth in leaves
        )
        return content_score * (
            1
            - sum(len(leaf[0]) * leaf[1] for leaf in leaves)
            / sum(len(leaf[0]) for leaf in leaves)
        )

    def collect_containers(node: list) -> list[list]:
        return [
            node,
            *(
                container
                for child in node
                if type(child) is list
                for container in collect_containers(child)
            ),
        ]

    return [
        text
        for text, is_link, _ in collect_leaves(max(collect_containers(node), key=score))
        if not is_link
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def jaccard_join(
    docs: list[tuple], width: int = 5, threshold_pct: int = 75
) -> tuple[list[tuple], list[tuple]]:
    """Return each row's representative id and the similarity edges found by comparing all distinct shingle sets."""
    min_ids = {}
    for doc_id, text in docs:
        if doc_id is not None and (shingle_set := shingles(text, width)):
            min_ids[shingle_set] = min(doc_id, min_ids.get(shingle_set, doc_id))
    members = [
        (
            member_id,
            (
                None
                if member_id is None
                else min_ids.get(shingles(text, width), member_id)
            ),
        )
        for member_id, text in docs
    ]
    edges = [
        (
            *sorted((min_ids[left], min_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_ids, 2)
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return members, edges


def connected_components(
    docs: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id`` rows by comparing every pair of documents that share a shingle."""
    shingle_sets = []
    postings = defaultdict(list)
    parent = {doc_id: doc_id for doc_id, _ in docs}

    def find(node: int | None) -> int | None:
        while parent[node] != node:
            node = parent[node]
        return node

    for row, (doc_id, text) in enumerate(docs):
        shingle_sets.append(shingles(text, width))
        if doc_id is None:
            continue
        for candidate, overlap in Counter(
            candidate
            for shingle in shingle_sets[row]
            for candidate in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[row]) + len(shingle_sets[candidate]) - overlap
            ):
                min_root, max_root = sorted((find(doc_id), find(docs[candidate][0])))
                parent[max_root] = min_root
        for shingle in shingle_sets[row]:
            postings[shingle].append(row)
    return [
        (doc_id, len(shingle_set), find(doc_id))
        for (doc_id, _), shingle_set in zip(docs, shingle_sets)
    ]


def find_repeated_ranges(texts: list[bytes], length: int) -> list[list[dict]]:
    """Count all byte windows and return each text's maximal ranges covered by repeated windows."""
    window_hashes = [
        [
            hashlib.md5(data[start : start + length]).digest()
            for start in range(len(data) - length + 1)
        ]
        for data in texts
    ]
    counts = Counter(digest for doc_hashes in window_hashes for digest in doc_hashes)
    ranges = []
    for data, doc_hashes in zip(texts, window_hashes):
        repeat_mask = bytearray(len(data))
        for start, digest in enumerate(doc_hashes):
            if counts[digest] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        ranges.append(
            [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\1+", repeat_mask)
            ]
        )
    return ranges


def remove_repeated_ranges(
    docs: list[tuple], length: int = 400, shared_length: int = 200
) -> list[tuple]:
    """Return ``doc_id, n_bytes``, removed ranges, retained bytes, shared ranges and the maximum words per shared range."""
    texts = [(text or "").encode() for _, text in docs]
    rows = []
    for (doc_id, _), data, removed, shared in zip(
        docs, texts, *(find_repeated_ranges(texts, n) for n in (length, shared_length))
    ):
        removed_offsets = {
            offset for span in removed for offset in range(span["start"], span["end"])
        }
        retained = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        max_shared_words = max(
            [0, *(len(data[span["start"] : span["end"]].split()) for span in shared)]
        )
        rows.append((doc_id, len(data), removed, retained, shared, max_shared_words))
    return rows


def detect_contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` rows by looking up every n-gram in the benchmark."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for width in widths:
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(
            str(item_id) for item_id in matched_ids if item_id is not None
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows


def count_phrases(docs: list[tuple], max_words: int = 4) -> Counter:
    """Count each ``(lang, words)`` n-gram in ``doc_id, text, lang`` rows; ``(lang, ())`` holds the total word count."""
    counts = Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            counts.update(
                (lang, ngram)
                for size in range(1, max_words + 1)
                for ngram in word_ngrams(words, size)
            )
    return counts


def rank_collocations(
    docs: list[tuple], top_k: int, min_count: int, max_words: int = 4
) -> list[tuple]:
    counts = count_phrases(docs, max_words)
    candidates = [
        (lang, words)
        for (lang, words), count in counts.items()
        if count >= min_count and len(words) > 1
    ]
    subsumed = {
        (lang, ngram)
        for lang, words in candidates
        for size in range(2, len(words))
        for ngram in word_ngrams(list(words), size)
        if 100 * counts[lang, words] >= 80 * counts[lang, ngram]
    }
    scored = defaultdict(list)
    for lang, words in set(candidates) - subsumed:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
        )
        scored[lang].append(
            (
                " ".join(words),
                phrase_count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * phrase_count // sum(weakest_split),
            )
        )
    return [
        (lang, rank, *row)
        for lang, rows in scored.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top_k], 1
        )
    ]


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof: its left and right sibling digests at every level."""
    nodes, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_manifest(rows: list[dict], arity: int) -> list[tuple]:
    """Return each row with its leaf hash, per-source subroot, Merkle root and inclusion proof."""
    sources = sorted(
        {row.get("source") for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    source_groups = [
        [row for row in sorted_rows if row.get("source") == source]
        for source in sources
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def compute_root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        leaf = sha256_hex(left_siblings, leaf, right_siblings)
    return leaf
