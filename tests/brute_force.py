"""Brute-force Python reference implementations of computations that SQL cannot express."""

import csv
import gzip
import hashlib
import html
import io
import json
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import regex

from lodgemart.sources.deliveries import TABLE_BY_FILENAME


def lcs_length(left: str, right: str) -> int:
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
        prev_row = row
    return prev_row[-1]


def name_similarity(left: str, right: str) -> int:
    if left == right:
        return 100
    return round(200 * lcs_length(left, right) / (len(left) + len(right)))


def get_matchable_rows(listings: list[dict]) -> list[tuple]:
    rows = [
        tuple(map(row.get, ("id", "name", "latitude", "longitude"))) for row in listings
    ]
    return sorted(
        row for row in rows if None not in row and all(map(math.isfinite, row[2:]))
    )


def is_duplicate_pair(left: tuple, right: tuple) -> bool:
    is_nearby = abs(left[2] - right[2]) < 0.001 and abs(left[3] - right[3]) < 0.001
    return is_nearby and name_similarity(left[1], right[1]) >= 85


def assign_duplicates(listings: list[dict]) -> list[tuple]:
    canonical_rows, matches = [], []
    for row in get_matchable_rows(listings):
        canonical = next(
            (
                candidate
                for candidate in canonical_rows
                if is_duplicate_pair(candidate, row)
            ),
            None,
        )
        if canonical is None:
            canonical_rows.append(row)
        else:
            score = name_similarity(canonical[1], row[1])
            matches.append((canonical[0], row[0], canonical[1], row[1], score, "fuzzy"))
    return matches


def connected_components(edges) -> list[set]:
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def cluster_duplicates(listings: list[dict]) -> list[tuple]:
    pairs = combinations(get_matchable_rows(listings), 2)
    edges = {(a[0], b[0]) for a, b in pairs if a[0] != b[0] and is_duplicate_pair(a, b)}
    return [
        (node, min(cluster), len(cluster))
        for cluster in connected_components(edges)
        for node in cluster
    ]


def parse_export(filename: str, content: bytes) -> list[dict] | None:
    """Return the records of an export file, or None if it is malformed."""
    try:
        text = (
            gzip.decompress(content) if filename.endswith(".gz") else content
        ).decode("utf-8-sig")
        if filename.endswith(".geojson"):
            return json.loads(text).get("features", [])
        header, *rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
    except (ValueError, OSError, EOFError, csv.Error):
        return None
    if any(len(row) > len(header) for row in rows):
        return None
    return [dict(zip(header, row, strict=False)) for row in rows]


def load_in_order(files: list[dict]) -> list[dict]:
    """Load archived files in delivery order; return those not skipped, with hash and records."""
    loaded, attempts = set(), []
    for file in sorted(
        files, key=lambda f: (f["delivered_at"], f["city"], f["file_path"])
    ):
        filename = file["file_path"]
        digest = hashlib.md5(file["file_bytes"]).hexdigest()
        if filename in TABLE_BY_FILENAME and (filename, digest) not in loaded:
            records = parse_export(filename, file["file_bytes"])
            attempts.append(
                {
                    **file,
                    "hash": digest,
                    "table": TABLE_BY_FILENAME[filename],
                    "records": records,
                }
            )
            if records is not None:
                loaded.add((filename, digest))
    return attempts


def extract_review_texts(reviews: list[dict]) -> list[dict]:
    """Return reviews with a valid date and non-empty cleaned text, adding ``text`` and ``day``."""
    valid_reviews = []
    for review in reviews:
        text = " ".join(
            regex.sub("<[^>]+>", " ", html.unescape(review["comments"] or "")).split()
        )
        try:
            review_date = date.fromisoformat(review["date"] or "")
        except ValueError:
            continue
        if text and review_date.isoformat() == review["date"]:
            valid_reviews.append({**review, "text": text, "day": review_date})
    return valid_reviews


def score_reviews(reviews: list[dict], weights: list[dict]) -> list[dict]:
    """Add ``stars``, ``score`` and ``confidence`` to the reviews with usable text."""
    lexicon = {row["token"]: row for row in weights}
    scored = []
    for review in extract_review_texts(reviews):
        tokens = regex.findall(r"\p{L}+", review["text"].lower())[:512]
        token_weights = [lexicon[token] for token in tokens if token in lexicon]
        totals = {
            star: sum(row[f"weight_{star}"] for row in token_weights)
            for star in (3, 4, 2, 5, 1)
        }
        stars = max(totals, key=totals.get)
        softmax_denominator = sum(
            math.exp((total - totals[stars]) / 100) for total in totals.values()
        )
        scored.append(
            {
                **review,
                "stars": stars,
                "score": (stars - 3) / 2,
                "confidence": 1 / softmax_denominator,
            }
        )
    return scored


def chi_squared_sf(statistic: float, dof: int) -> float:
    x = statistic / 2
    if x <= 0:
        return 1.0
    shapes = [dof / 2 - step for step in range(1, dof // 2 + 1)]
    terms = (math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in shapes)
    return (math.erfc(math.sqrt(x)) if dof % 2 else 0.0) + sum(terms)


def f_distribution_sf(statistic: float, dof_between: int, dof_within: int) -> float:
    """Compute the F survival function via the incomplete beta series, using symmetry to converge."""

    def incomplete_beta(x: float, a: float, b: float) -> float:
        log_scale = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b)
        total, term, step = 0.0, 1.0, 0
        while term > 1e-17 * total:
            total += term
            term *= x * (a + b + step) / (a + 1 + step)
            step += 1
        return total * math.exp(log_scale + a * math.log(x) + b * math.log1p(-x))

    x = dof_within / (dof_within + dof_between * statistic)
    a = dof_within / 2
    b = dof_between / 2
    return (
        incomplete_beta(x, a, b)
        if x < a / (a + b)
        else 1 - incomplete_beta(1 - x, b, a)
    )


def dagostino_pearson(values: list[float]) -> tuple:
    n = len(values)
    if n < 8 or len(set(values)) == 1:
        return None, None
    mean = statistics.fmean(values)
    m2, m3, m4 = (
        statistics.fmean((x - mean) ** power for x in values) for power in (2, 3, 4)
    )
    y = m3 / m2**1.5 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    b2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * b2 - 2) - 1)
    z1 = math.asinh(y / math.sqrt(2 / (w * w - 1))) / math.sqrt(math.log(w))
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (m4 / m2**2 - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_b1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_b1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_b1 * (2 / sqrt_b1 + math.sqrt(1 + 4 / sqrt_b1**2))
    z2 = 1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    k2 = z1**2 + z2**2 * 9 * a / 2
    return k2, math.exp(-k2 / 2)


def levene(samples: list[list[float]]) -> tuple:
    medians = map(statistics.median, samples)
    deviations = [
        [abs(x - median) for x in xs]
        for xs, median in zip(samples, medians, strict=True)
    ]
    means = [statistics.fmean(zs) for zs in deviations]
    grand_mean = statistics.fmean(z for zs in deviations for z in zs)
    ss_between = sum(
        len(zs) * (mean - grand_mean) ** 2
        for zs, mean in zip(deviations, means, strict=True)
    )
    ss_within = sum(
        (z - mean) ** 2 for zs, mean in zip(deviations, means, strict=True) for z in zs
    )
    k, n = len(samples), sum(map(len, samples))
    statistic = ss_between / (k - 1) / (ss_within / (n - k))
    return statistic, f_distribution_sf(statistic, k - 1, n - k)


def tie_correction_term(values: list[float]) -> int:
    return sum(count**3 - count for count in Counter(values).values())


def mann_whitney(first: list[float], second: list[float], two_sided: bool) -> tuple:
    first_counts = Counter(first).items()
    second_counts = Counter(second).items()
    u = sum(
        m * n * ((x > y) + (x == y) / 2)
        for x, m in first_counts
        for y, n in second_counts
    )
    num_pairs = len(first) * len(second)
    n = len(first) + len(second)
    stddev = math.sqrt(
        num_pairs / 12 * (n + 1 - tie_correction_term(first + second) / (n * (n - 1)))
    )
    z = ((max(u, num_pairs - u) if two_sided else u) - num_pairs / 2 - 0.5) / stddev
    return (
        u,
        min(1.0, math.erfc(z / math.sqrt(2)) / (1 if two_sided else 2)),
        1 - 2 * u / num_pairs,
    )


def kruskal_wallis(samples: list[list[float]]) -> tuple:
    values = sorted(x for sample in samples for x in sample)
    ranks = {
        x: (bisect_left(values, x) + bisect_right(values, x) + 1) / 2
        for x in set(values)
    }
    k, n = len(samples), len(values)
    rank_sum_term = sum(
        Fraction(sum(map(ranks.get, sample))) ** 2 / len(sample) for sample in samples
    )
    h = float(12 * rank_sum_term / (n * (n + 1)) - 3 * (n + 1)) / (
        1 - tie_correction_term(values) / (n**3 - n)
    )
    return h, chi_squared_sf(h, k - 1), (h - k + 1) / (n - k)
