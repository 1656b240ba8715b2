"""Secrets in texts: known patterns, and strings of high entropy.

Spans are found with DataFrame functions alone. A pattern's matches and the text between them
(`regexp_extract_all` and `split`) give every span's position by adding up lengths.

* ``assign``: a value of six characters or more assigned to a name such as *password*.
* ``access``: an access key id, ``AKIA`` and 16 or more capitals and digits.
* ``hex``: a run of 24 or more lower-case hexadecimal digits.
* ``entropy``: a candidate string with a window whose Shannon entropy is too high for words. The
  window slides over the candidate, and each step updates the entropy by the counts of the one
  character that goes and the one that comes. Each character class has its own window and threshold. Candidates
  that match an allow-list pattern are left alone; the list never suppresses the other kinds.

Defined results: a NULL text has no spans, like an empty one. Equal rows give equal results, and
every input row and column stays. Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one class, and the entropy (bits per character) that makes one a secret."""

    candidate: str
    window: int
    threshold: float


START, END = "(?<![A-Za-z0-9+/_-])", "(?![A-Za-z0-9+/_-])"
NUMBERS = "(?=[A-Za-z]*[0-9]+[A-Za-z]+[0-9])"

# Single letters between other kinds of characters, as random strings have and names in paths do not.
MIXED_UP = "(?<![A-Za-z])[a-z]([A-Z]|[0-9]+[A-Za-z])|(?<![A-Z])[A-Z][0-9]+[A-Za-z]|[A-Z][a-z][A-Z]"

# What tells a short string in both cases from names: letters mixed up twice, or once beside a digit, or
# two separate numbers.
ANY = "[A-Za-z0-9_-]*?"
SCRAMBLED = f"(?:{ANY}(?:{MIXED_UP})){{2}}|(?={ANY}[0-9]){ANY}(?:{MIXED_UP})|{NUMBERS}"

# Long words stay out, since a candidate has a digit or letters mixed up; runs of one class are tried in this order.
CLASSES = (
    CharacterClass(r"\b(?=[A-F]*[0-9])[0-9A-F]{24,}\b", 24, 3.0),
    CharacterClass(
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}",
        24,
        3.9,
    ),
    # In lower case, a string needs two separate numbers to look unlike a word with a year; in upper case,
    # one between letters.
    # Hexadecimal strings have patterns of their own, and so have access keys.
    CharacterClass(rf"{START}(?![0-9a-f]+\b){NUMBERS}(?=[0-9]*[a-z])[a-z0-9]{{16,}}{END}", 16, 3.1),
    CharacterClass(rf"{START}(?![0-9A-F]+\b|AKIA)(?=[A-Z0-9]*[A-Z][0-9]+[A-Z])[A-Z0-9]{{16,}}{END}", 16, 3.0),
    CharacterClass(rf"{START}(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?={SCRAMBLED})[A-Za-z0-9_-]{{16,23}}{END}", 16, 3.3),
)

# Strings that look random but are public: UUIDs, file paths, and documentation examples.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    rf"^(?!.*({MIXED_UP}))[^/]*(/[^/]{{1,20}}){{3,}}$",
    r"EXAMPLE|example",
)

KINDS = ("assign", "access", "hex", "entropy")

SPANS = "array<struct<start:int,end:int,kind:int,found:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost, non-overlapping match of ``pattern``: an array of (start, end, kind, found).

    A text without a match costs one scan.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    spans = F.aggregate(
        F.arrays_zip(found.alias("found"), F.transform(between, F.length).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda acc, hit: F.struct(
            (acc.at + hit.gap + F.coalesce(F.length(hit["found"]), F.lit(0))).alias("at"),
            F.when(hit["found"].isNull(), acc.spans)
            .otherwise(
                F.array_append(
                    acc.spans,
                    F.struct(
                        (acc.at + hit.gap).alias("start"),
                        (acc.at + hit.gap + F.length(hit["found"])).alias("end"),
                        F.lit(KINDS.index(kind)).alias("kind"),
                        hit["found"].alias("found"),
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda acc: acc.spans,
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def has_random_window(candidate: Column, window: int, threshold: float) -> Column:
    """Whether any ``window`` characters in a row have a Shannon entropy of ``threshold`` bits each.

    With counts c of the window's characters, the entropy is log2(window) - sum(c log2 c) / window.
    A step of the window takes one character out and one in, which changes two terms of the sum.
    Once a window passes, the rest is skipped.
    """
    terms = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    growth = F.array(*(F.lit(terms[c] - terms[c - 1]) for c in range(1, window + 1)))
    logs = F.array(*(F.lit(math.log2(c)) for c in range(1, window + 1)))
    limit = (math.log2(window) - threshold) * window + 1e-9

    def count(part: Column, at: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.substring(candidate, at, F.lit(1)), F.lit("")))

    def step(total: Column, at: Column) -> Column:
        # What the windows before and after the step share, without the two characters.
        shared = F.substring(candidate, at - window + 1, F.lit(window - 1))
        return F.when(total <= limit, total).otherwise(
            total
            - F.element_at(growth, count(shared, at - window) + 1)
            + F.element_at(growth, count(shared, at) + 1)
        )

    first = F.aggregate(
        F.sequence(F.lit(1), F.lit(window)),
        F.lit(0.0),
        lambda acc, at: acc + F.element_at(logs, count(F.substring(candidate, 1, window), at)),
    )
    later = F.filter(F.sequence(F.lit(window), F.length(candidate)), lambda at: at > window)
    return (F.length(candidate) >= window) & (F.aggregate(later, first, step) <= limit)


def _is_random(kind: CharacterClass, allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    def test(span: Column) -> Column:
        public = reduce(lambda a, b: a | b, (span["found"].rlike(p) for p in allowed), F.lit(False))
        return ~public & has_random_window(span["found"], kind.window, kind.threshold)

    return test


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``spans``: array of (start, end, kind, found), ordered by start, then kind.

    ``kind`` is an index into ``KINDS``.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    known = [
        F.filter(matches(whole, ASSIGNED, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= 6),
        matches(whole, ACCESS_KEY, "access"),
        matches(whole, LONG_HEX, "hex"),
    ]
    random = [F.filter(matches(whole, c.candidate, "entropy"), _is_random(c, allowed)) for c in CLASSES]
    return docs.withColumn(spans, F.array_sort(F.concat(*known, *random)))


def redact(docs: DataFrame, text: str = "text", spans: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of the text replaced by ``mark``; overlapping spans become one mark.

    Texts without spans, NULL texts included, stay as they are.
    """
    whole = F.col(f"`{text}`")
    rebuilt = F.aggregate(
        F.col(f"`{spans}`"),
        F.struct(F.lit(0).alias("done"), F.lit("").alias("out")),
        lambda acc, s: F.when(
            s.end > acc.done,
            F.struct(
                s.end.alias("done"),
                F.when(
                    s.start >= acc.done,
                    F.concat(acc.out, F.substring(whole, acc.done + 1, s.start - acc.done), F.lit(mark)),
                )
                .otherwise(acc.out)
                .alias("out"),
            ),
        ).otherwise(acc),
        lambda acc: F.concat(acc.out, F.substring(whole, acc.done + 1, F.length(whole))),
    )
    return docs.withColumn(text, F.when(F.size(spans) > 0, rebuilt).otherwise(whole))
