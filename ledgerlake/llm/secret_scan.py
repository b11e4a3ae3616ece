"""Find secrets in texts: known forms, and other strings that a battery of tests calls random.

A string that no known form covers is read in the narrowest encoding that fits it (hex, base32,
digits and letters of one case, letters, or base64).  Four tests ask whether its symbols could be drawn evenly
and independently: chi-squared over the alphabet, runs above and below its middle, correlation of
neighbours, and the number of letters that are common in words.  Their combined p-value is small for
ordinary text.  The strings of one text are tested together: a weighted
Benjamini-Hochberg step, where longer strings weigh more, rejects randomness so that at most
MISSED_SHARE of the rejected strings are expected to be random after all.  The others are reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
HEX_SYMBOLS = "0123456789abcdef"
BASE32_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LOWER_SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyz"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE64_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
COMMON_LETTERS = frozenset("etaoinsrETAOINSR")
MISSED_SHARE = 0.05
SPANS = "array<struct<first:int,kind:int,last:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and hex strings, each kind leftmost first."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def alphabet_of(string: str) -> str:
    """Symbols of the narrowest encoding that fits a string of base64 symbols."""
    return next(a for a in (HEX_SYMBOLS, BASE32_SYMBOLS, LOWER_SYMBOLS, LOWER_SYMBOLS.upper(), LETTERS, BASE64_SYMBOLS) if set(string) <= set(a))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(x: float, df: int) -> float:
    """Chance of a larger value, by the cube-root normal approximation."""
    spread = 2 / (9 * df)
    return 0.5 * math.erfc(((x / df) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def _binomial_tail(k: int, n: int, chance: float) -> float:
    """Chance of k or more hits in n draws."""
    if k <= n * chance:
        return 1.0
    term = total = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(chance) + (n - k) * math.log1p(-chance))
    for i in range(k, n):
        term *= (n - i) / (i + 1) * chance / (1 - chance)
        total += term
    return min(total, 1.0)


def randomness(string: str) -> float:
    """Combined p-value of the four tests for even, independent symbols."""
    string = string.rstrip("=").replace("-", "+").replace("_", "/")
    if set(string.lower()) <= set(HEX_SYMBOLS):
        string = string.lower()
    alphabet = alphabet_of(string)
    symbols, size, n = [alphabet.index(c) for c in string], len(alphabet), len(string)
    bins = max(4, min(size, n // 5))
    counts = [0] * bins
    for s in symbols:
        counts[s * bins // size] += 1
    share = [0] * bins
    for s in range(size):
        share[s * bins // size] += 1
    uniform = _chi_squared_tail(sum((c - n * w / size) ** 2 / (n * w / size) for c, w in zip(counts, share)), bins - 1)

    high = [s >= size // 2 for s in symbols]
    up = sum(high)
    runs, down = 1 + sum(a != b for a, b in zip(high, high[1:])), n - up
    if not up or not down:
        even_runs = 0.0
    else:
        mean = 1 + 2 * up * down / n
        even_runs = _two_sided((runs - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9)))

    centre = (size - 1) / 2
    spread = (size * size - 1) / 12
    serial = _two_sided(sum((a - centre) * (b - centre) for a, b in zip(symbols, symbols[1:])) / (spread * math.sqrt(n - 1)))

    wordlike = _binomial_tail(sum(c in COMMON_LETTERS for c in string), n, sum(c in COMMON_LETTERS for c in alphabet) / size)

    fisher = -sum(math.log(max(p, 1e-300)) for p in (uniform, even_runs, serial, wordlike))
    return math.exp(-fisher) * (1 + fisher + fisher ** 2 / 2 + fisher ** 3 / 6)


def random_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings outside the known spans for which randomness isn't rejected."""
    tested, taken, at = [], [], 0
    for a, _, b in sorted(known):
        if taken and a <= taken[-1][1]:
            taken[-1][1] = max(b, taken[-1][1])
        else:
            taken.append([a, b])
    for m in CANDIDATE.finditer(text):
        # Both lists are in order, so each is gone through once.
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            tested.append((randomness(m[0]), len(m[0].rstrip("=")), m.start(), m.end()))
    if not tested:
        return []
    mean_length = sum(t[1] for t in tested) / len(tested)
    weighed = sorted((p * mean_length / length, start, end) for p, length, start, end in tested)
    rejected = max((k for k, (p, _, _) in enumerate(weighed, 1) if p <= MISSED_SHARE * k / len(weighed)), default=0)
    return [(start, 3, end) for _, start, end in weighed[rejected:]]


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    if not text:
        return []
    known = known_secrets(text)
    return sorted(known + random_strings(text, known))


def _secret_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[dict(zip(("first", "kind", "last"), s)) for s in find_secrets(t)] for t in batch], dtype=object)


def scan_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """docs with a column of secrets: their first code point, kind (index into KINDS) and end.

    A column named like the new one is replaced.  Null and empty texts have none.
    """
    return docs.withColumn(to, F.pandas_udf(_secret_spans, SPANS)(F.col(text)))
