"""Secrets in texts: known forms, and random strings by their Shannon entropy.

Known forms are an assignment to a secret's name, an access key and a long
hexadecimal string. What lies outside them is searched for other long runs: one
counts as a secret if some window of it has the entropy of random characters of
its class. In paths, parts that are plain words or placeholders end a run. The
entropy of a window follows from that of the window before by the counts of the
one character that leaves and the one that enters. Everything is a column
expression; no Python runs on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Known forms: pattern, group whose length counts, least length of that group.
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}


WINDOW = 24
_PART = "[A-Za-z0-9+_-]"
_WORD = "(?:(?:[a-z]{1,23}+|[A-Z][a-z]++)(?:[A-Z][a-z]++)*+[0-9]{0,4}+|[A-Z]{1,23}+[0-9]{0,4}+|[0-9]{1,4}+[a-z]{0,3}+)"
_WORDS = f"[+_-]*+(?:{_WORD}(?:[+_-]++{_WORD})*+[+_-]*+)?+"
_UUID = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
PLACEHOLDER = "(?i:example|placeholder|x{4,}|0{4,}|1234567)"
#: Parts of a path that aren't random. Short ones must be lower-case letters, as a random string with slashes has short parts too.
_PLAIN = f"(?:(?:(?={_PART}{{8}}){_WORDS}|[a-z]{{3,23}}+|{_UUID})(?!{_PART})|(?={_PART}{{1,23}}+(?!{_PART})){_PART}*?{PLACEHOLDER})"
#: Runs to look at.
RANDOM = {
    "random_hex": r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?![0-9A-Za-z])",
    "random_text": f"(?<!{_PART})(?=[A-Za-z0-9+/_-]{{{WINDOW}}})(?:(?<!/)/++)?+(?!{_PLAIN}){_PART}++(?:/++(?!{_PLAIN}){_PART}++)*+(?:/++(?!{_PART}))?+",
}
#: Character classes of each kind, with the entropy in bits per character that nearly all random windows of the class reach.
CLASSES = {
    "random_hex": {"[0-9A-Fa-f]": 3.0},
    "random_text": {"[a-z0-9+/_-]": 3.5, "[A-Z0-9+/_-]": 3.5, "[A-Za-z0-9+/_-]": 3.7},
}


def window_entropy(run: Column, window: int, enough: float = math.inf) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The run must have at least that many characters. Once a window reaches
    ``enough``, its entropy is returned and the others aren't looked at.
    """
    costs = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))
    most = window * (math.log2(window) - enough)

    def slide(numbers: Column) -> Column:
        """Move the window on by one character, whose count rises while that of the one left behind falls."""

        def change(state: Column, number: Column, by: int) -> Column:
            n = F.element_at(state["counts"], number)
            return F.element_at(costs, n + 1 + by) - F.element_at(costs, n + 1)

        def step(state: Column, i: Column) -> Column:
            new, old = F.element_at(numbers, i), F.when(i > window, F.element_at(numbers, F.greatest(i - window, F.lit(1)))).otherwise(0)
            counts = F.transform(state["counts"], lambda n, at: n + (at + 1 == new).cast("int") - (at + 1 == old).cast("int"))
            left = F.when(old > 0, change(state, F.greatest(old, F.lit(1)), -1)).otherwise(0.0)
            total = state["total"] + F.when(new == old, 0.0).otherwise(change(state, new, 1) + left)
            least = F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"])
            return F.when(state["least"] <= most, state).otherwise(F.struct(counts.alias("counts"), total.alias("total"), least.alias("least")))

        start = F.struct(F.array_repeat(F.lit(0), F.array_max(numbers)).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(numbers)), start, step, lambda state: state["least"])

    # What a lambda is given is worked out once, however often the lambda uses it.
    characters = F.transform(F.array(run), lambda r: F.split(r, ""))
    known = F.transform(characters, lambda c: F.struct(c.alias("all"), F.array_distinct(c).alias("distinct")))
    numbers = F.transform(known, lambda k: F.transform(k["all"], lambda c: F.array_position(k["distinct"], c).cast("int")))
    return F.log2(F.lit(float(window))) - F.element_at(F.transform(numbers, slide), 1) / window


def _located(text: Column, pattern: str, keep: Column, whole: Column) -> Column:
    """Places (start, end) of the matches for which ``keep`` holds, from the texts between all matches."""
    gaps = F.split(text, pattern, -1)

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.element_at(gaps, i))
        end = start + F.length(F.element_at(whole, i))
        place = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.element_at(keep, i), F.array_append(state["places"], place)).otherwise(state["places"]).alias("places"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("places"))
    places = F.aggregate(F.sequence(F.lit(1), F.size(whole)), start, add, lambda state: state["places"])
    return F.when(F.exists(keep, lambda k: k), places).otherwise(none)


def _replaced(text: Column, places: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark`` of (end of the places before, place) for each place; places are ordered by start."""

    def add(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["text"], between, mark(state["at"], s)).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(places, start, add, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(places) > 0, whole).otherwise(text)


def _is_random(run: Column, kind: str) -> Column:
    """Whether some window without a placeholder has the entropy of its class."""
    rest, found = F.regexp_replace(run, PLACEHOLDER, " "), F.lit(False)
    for characters, entropy in CLASSES[kind].items():
        same = F.regexp_extract_all(rest, F.lit(f"{characters}{{{WINDOW},}}"), F.lit(0))
        highest = F.array_max(F.transform(same, lambda part: window_entropy(part, WINDOW, entropy)))
        found = found | F.coalesce(highest >= entropy, F.lit(False))
    return found


def find_secrets(docs: DataFrame, text: str = "text", result: str = "secrets") -> DataFrame:
    """Add a column with the secrets of a text: an array of (start, kind, end), by start, then kind.

    Places count characters from 0, end exclusive. ``kind`` is one of ``KNOWN``
    or ``RANDOM``; random strings are looked for outside the known forms. A
    null text has none.
    """
    kinds = [*KNOWN, *RANDOM]
    matches, keeps = ({k: f"_{result}_{name}_{k}" for k in kinds} for name in ("match", "keep"))
    found, content, places, extra = docs, F.coalesce(F.col(text), F.lit("")), [], []

    def kept(kind: str) -> Column:
        whole = F.col(matches[kind])
        if kind in RANDOM:
            return F.transform(whole, lambda run: _is_random(run, kind))
        pattern, group, least = KNOWN[kind]
        counted = F.when(F.size(whole) > 0, F.regexp_extract_all(content, F.lit(pattern), F.lit(group))).otherwise(whole) if group else whole
        return F.transform(counted, lambda run: F.length(run) >= least)

    def located(kind: str, pattern: str) -> Column:
        at = _located(content, pattern, F.col(keeps[kind]), F.col(matches[kind]))
        return F.transform(at, lambda p: F.struct(p["start"].alias("start"), F.lit(kinds.index(kind)).alias("nth"), F.lit(kind).alias("kind"), p["end"].alias("end")))

    for n, patterns in enumerate([{k: v[0] for k, v in KNOWN.items()}, *({k: v} for k, v in RANDOM.items())]):
        if n:  # what was found before is blank
            found = found.withColumn(f"_{result}_rest_{n}", _replaced(content, F.col(places[-1]), lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(s["start"], at))))
            content = F.col(f"_{result}_rest_{n}")
            extra.append(f"_{result}_rest_{n}")
        found = found.withColumns({matches[k]: F.regexp_extract_all(content, F.lit(p), F.lit(0)) for k, p in patterns.items()})
        found = found.withColumns({keeps[k]: kept(k) for k in patterns})
        places.append(f"_{result}_places_{n}")
        found = found.withColumn(places[-1], F.array_sort(F.concat(*(located(k, p) for k, p in patterns.items()))))
    ordered = F.array_sort(F.concat(*places))
    return found.withColumn(result, F.transform(ordered, lambda s: F.struct(s["start"], s["kind"], s["end"]))).drop(*matches.values(), *keeps.values(), *places, *extra)


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of each secret of a text; all rows and other columns stay as they are."""
    found = find_secrets(docs, text, "_secrets")
    redacted = _replaced(F.col(text), F.col("_secrets"), lambda at, s: F.when(s["start"] >= at, F.lit(mark)).otherwise(""))
    return found.withColumn(text, redacted).drop("_secrets")
