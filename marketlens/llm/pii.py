"""Personal data in text: fixed patterns, and a model for what they miss.

Patterns find well-formed emails, addresses, card and phone numbers. They
fail where numbers stand side by side, since a pattern takes both for one, and
where an address is spelled out. There a semi-Markov conditional random field
reads the neighbourhood: it scores whole candidate spans (digit count, check
digit, grouping, words before), and dynamic programming over spans of bounded
length picks the boundaries and kinds that fit best together.
"""

from __future__ import annotations

import collections
import functools
import itertools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Begins at the first digit of a run only, so long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _check_digit(digits: str) -> bool:
    """The Luhn check of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) < 4 and int(p or "0") < 256 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and _check_digit(digits)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything that the patterns find, by kind, then start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # The part before an @ is looked up backwards, in time linear in the text.
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


# Where the model looks: numbers of eight signs or more, and spelled-out addresses.
_NUMBER = re.compile(r"[0-9][0-9\x20().-]{6,}[0-9]")
_AT = re.compile(r"[\[({]\s*at\s*[\])}]", re.I)
_HOST = re.compile(r"\s*[\w-]+(?:\s*(?:\.|[\[({]\s*dot\s*[\])}])\s*[\w-]+)+", re.I)
_SPELLED = re.compile(rf"[\w.%+-]+\s*{_AT.pattern}{_HOST.pattern}", re.I)
_TOKEN = re.compile(r"\s*[\[({]\s*(?:at|dot)\s*[\])}]\s*|[0-9]+|[^\W0-9_]+|.", re.S | re.I)
_NATIONAL = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[- .][0-9]{4}")
_GROUPED = re.compile(r"[0-9]{3}([- .])[0-9]{3}\1[0-9]{4}")
# Card numbers as they are printed: in one, or in groups.
_PRINTED = re.compile(r"[0-9]+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(\1[0-9]{3})?|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5}")
_ABROAD = re.compile(r"\+[0-9]{1,3}[ (.-][0-9\x20().-]*")
_CUES = (re.compile(r"(?:card|visa|master\w*|amex|credit)\W*(?:no|number)?\W*$", re.I), re.compile(r"(?:tel|phone|call|fax|mobile|cell)\w*\W*$", re.I))

#: Spans of so many tokens at most are candidates.
MOST_TOKENS = 18
_BEFORE = 20
_FEATURES = 11
_NONE = -1e9


def _span_features(text: str, start: int, end: int, digits: str) -> np.ndarray | None:
    """What a candidate span looks like as a whole; None if it can be of no kind.
    ``digits`` are those in it."""
    span = text[start:end]
    card = 13 <= len(digits) <= 19 and _PRINTED.fullmatch(span) is not None and _check_digit(digits)
    phone = 9 <= len(digits) <= 15 and any(form.fullmatch(span) for form in (_ABROAD, _NATIONAL, _GROUPED))
    number = card or phone
    ip = not number and _IP.fullmatch(span) is not None and _is_ip(span)
    spelled = not (number or ip) and not span[0].isdigit() and _SPELLED.fullmatch(span) is not None
    if not (number or ip or spelled):
        return None
    found = np.zeros(_FEATURES)
    found[0], found[1], found[2], found[3] = 1, card, ip, spelled
    if card:
        found[4] = len(span) > len(digits)
    if phone:
        found[5] = span[0] == "+"
        found[6] = re.fullmatch(r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[- .]?[0-9]{4}", span) is not None
        found[7] = _NATIONAL.fullmatch(span) is not None
        found[8] = _GROUPED.fullmatch(span) is not None
    if number:
        before = text[max(0, start - _BEFORE) : start]
        found[9], found[10] = (cue.search(before) is not None for cue in _CUES)
    return found


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Region:
    """A stretch of text cut into tokens, with its candidate spans: first token,
    length less one, and features."""

    def __init__(self, text: str, start: int, end: int) -> None:
        tokens = [m[0] for m in _TOKEN.finditer(text, start, end)]
        self.edges = [start, *itertools.accumulate(map(len, tokens), initial=start)][1:]
        numbers = [t if "0" <= t[0] <= "9" else "" for t in tokens]
        digits, until = "".join(numbers), [0, *itertools.accumulate(map(len, numbers))]
        self.spans: list[tuple[int, int, np.ndarray]] = []
        for i, token in enumerate(tokens):
            spelled = not numbers[i] and token not in "+("
            if token.isspace():
                continue
            for d in range(min(MOST_TOKENS, len(tokens) - i)):
                size = until[i + d + 1] - until[i]
                if size > 19 and not spelled and d != 6:
                    if d > 6:
                        break
                    continue
                if spelled or (numbers[i + d] and (size > 8 or d == 6)):
                    found = _span_features(text, self.edges[i], self.edges[i + d + 1], digits[until[i] : until[i + d + 1]])
                    if found is not None:
                        self.spans.append((i, d, found))

    @functools.cached_property
    def looks(self) -> np.ndarray:
        """The features by first token and length less one; zero where there is no candidate."""
        looks = np.zeros((len(self.edges) - 1, MOST_TOKENS, _FEATURES))
        for i, d, found in self.spans:
            looks[i, d] = found
        return looks

    def groups(self) -> Iterator[tuple[int, int, list[tuple[int, int, np.ndarray]]]]:
        """Candidates that overlap or touch: first token, token after the last, and spans.
        All tokens between groups are plain text."""
        low = high = 0
        spans: list[tuple[int, int, np.ndarray]] = []
        for span in self.spans:
            if spans and span[0] > high:
                yield low, high, spans
                spans = []
            if not spans:
                low = high = span[0]
            spans.append(span)
            high = max(high, span[0] + span[1] + 1)
        if spans:
            yield low, high, spans

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """By first token, length less one, and kind; kind 0 is plain text, token by token."""
        scores = np.full((*self.looks.shape[:2], len(KINDS) + 1), _NONE)
        scores[:, 0, 0] = 0
        scores[..., 1:] = np.where(self.looks[..., :1] > 0, self.looks @ weights.T, _NONE)
        return scores


class SpanModel:
    """Weights of features by kind, and of one kind following another."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), _FEATURES))
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def best(self, region: Region) -> list[Span]:
        """The likeliest division of a region into spans and plain tokens."""
        return [span for group in region.groups() for span in self.best_of(region, *group)]

    def best_of(self, region: Region, low: int, high: int, spans: list[tuple[int, int, np.ndarray]]) -> list[Span]:
        """The likeliest spans of one of the region's groups. Plain text surrounds
        it, so it can be divided apart from all others."""
        n, starts = high - low, collections.defaultdict(list)
        for i, d, found in spans:
            starts[i - low].append((d, self.weights @ found))
        best, back = np.full((n + 1, len(KINDS) + 1), _NONE), {}
        best[0, 0] = 0
        for i in range(n):
            entry = best[i][:, None] + self.follows
            came, entry = entry.argmax(axis=0).tolist(), entry.max(axis=0)
            if entry[0] > best[i + 1, 0]:
                best[i + 1, 0], back[i + 1, 0] = entry[0], (i, came[0])
            for d, scores in starts.get(i, ()):
                total = entry[1:] + scores
                for kind in (np.flatnonzero(total > best[i + d + 1, 1:]) + 1).tolist():
                    best[i + d + 1, kind], back[i + d + 1, kind] = total[kind - 1], (i, came[kind])
        ends = best[n] + self.follows[:, 0] * (high < len(region.edges) - 1)
        at, kind, found = n, int(ends.argmax()), []
        while at:
            start, before = back[at, kind]
            if kind:
                found.append((KINDS[kind - 1], region.edges[low + start], region.edges[low + at]))
            at, kind = start, before
        return found[::-1]

    def slopes(self, region: Region, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the log-likelihood of the true spans."""
        scores, n, kinds = region.scores(self.weights), len(region.looks), len(KINDS) + 1
        ends, starts = np.full((n + 1, kinds), _NONE), np.full((n + 1, kinds), _NONE)
        entry = np.full((n, kinds), _NONE)
        ends[0, 0] = 0
        for j in range(n + 1):
            if j:
                i = np.arange(max(0, j - MOST_TOKENS), j)
                ends[j] = _log_sum(entry[i] + scores[i, j - i - 1], 0)
            if j < n:
                entry[j] = _log_sum(ends[j][:, None] + self.follows, 0)
        after = np.full((n + 1, kinds), _NONE)
        after[n] = 0
        for i in range(n - 1, -1, -1):
            d = np.arange(min(MOST_TOKENS, n - i))
            starts[i] = _log_sum(scores[i, d] + after[i + d + 1], 0)
            after[i] = _log_sum(self.follows + starts[i], 1)
        whole = _log_sum(ends[n], 0)
        weights, follows = np.zeros_like(self.weights), np.zeros_like(self.follows)
        for i in range(n):
            d = np.arange(min(MOST_TOKENS, n - i))
            chance = np.exp(entry[i] + scores[i, d] + after[i + d + 1] - whole)
            weights -= chance[:, 1:].T @ region.looks[i, d]
            follows -= np.exp(ends[i][:, None] + self.follows + starts[i] - whole)
        at, kind, true = 0, 0, {s: (KINDS.index(k) + 1, e) for k, s, e in spans}
        while at < n:
            now, end = true.get(region.edges[at], (0, region.edges[at + 1]))
            last = region.edges.index(end)
            if now:
                weights[now - 1] += region.looks[at, last - at - 1]
            follows[kind, now] += 1
            at, kind = last, now
        return weights, follows


def labelled_regions(count: int = 300, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Lines made up to learn from, with the spans in them: numbers and spelled-out
    addresses side by side, among dates, sums and other numbers that are none."""
    pick = random.Random(seed)

    def number(digits: int) -> str:
        return str(pick.randint(1, 9)) + "".join(str(pick.randint(0, 9)) for _ in range(digits - 1))

    def card() -> str:
        body = number(15)
        whole = next(body + str(c) for c in range(10) if _check_digit(body + str(c)))
        gap = pick.choice(("", "", " ", "-"))
        return gap.join(whole[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        country = pick.choice(("+{} ", "+{} ", "+{} ", "")).format(number(pick.randint(1, 2)))
        return f"{country}({number(3)}) {number(3)}-{number(4)}"

    def grouped() -> str:
        gap = pick.choice("- .")
        return gap.join((number(3), number(3), number(4)))

    def email() -> str:
        at, dot = pick.choice((" [at] ", "(at)", " (at) ", "[at]")), pick.choice((".", " [dot] ", "(dot)"))
        return f"ann.{number(2)}{at}mail{dot}example{dot}com"

    def other() -> str:
        return pick.choice((number(pick.randint(1, 12)), number(16), f"20{number(2)}-0{number(1)}-1{number(1)}", f"{number(3)}.{number(2)}",
                            f"({number(2)})", f"{number(3)} {number(3)} {number(3)}", f"{number(3)}-{number(2)}-{number(4)}", grouped()))

    makers = (("card", card), ("phone", phone), ("email", email), ("ip", lambda: ".".join(str(pick.randint(1, 255)) for _ in range(4))))
    lines = []
    for _ in range(count):
        line, spans = pick.choice(("", "see ", "call ", "card no ", "the ")), []
        for _ in range(pick.randint(1, 3)):
            kind, make = pick.choice(makers) if pick.random() < 0.6 else ("", other)
            part = make()
            # Groups of digits are a phone number only where the line says so.
            if pick.random() < 0.15:
                kind, part = "phone", grouped()
                line += pick.choice(("call ", "tel ", "phone: ", "Tel. ", "mobile "))
            if kind:
                spans.append((kind, len(line), len(line) + len(part)))
            line += part + pick.choice((" ", " ", " ", ", ", " and "))
        lines.append((line.rstrip(), spans))
    return lines


@functools.cache
def default_model(passes: int = 8, rate: float = 0.3) -> SpanModel:
    """Fits a model to :func:`labelled_regions` by the gradient of the likelihood."""
    model = SpanModel()
    known = [(Region(line, 0, len(line)), spans) for line, spans in labelled_regions()]
    squares = [np.ones_like(model.weights), np.ones_like(model.follows)]
    for _ in range(passes):
        for region, spans in known:
            for values, slope, square in zip((model.weights, model.follows), model.slopes(region, spans), squares):
                slope -= 1e-3 * values
                square += slope**2
                values += rate * slope / np.sqrt(square)
    return model


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Where a text may hold what the patterns miss."""
    for match in _NUMBER.finditer(text):
        start = match.start()
        while start and text[start - 1] in "+(":
            start -= 1
        yield start, match.end()
    for match in _AT.finditer(text):
        start, host = match.start(), _HOST.match(text, match.end())
        while start and text[start - 1].isspace():
            start -= 1
        while start and text[start - 1] in _LOCAL:
            start -= 1
        if host and start < match.start():
            yield start, host.end()


def decoded(model: SpanModel, text: str, start: int, end: int, size: int = 20_000) -> Iterator[Span]:
    """The model's spans in a region of any length, read about ``size`` characters
    at a time: the same as if read at once, since it is cut only in plain text."""
    width = size
    while end - start > width:
        region = Region(text, start, start + width)
        # Candidates that begin later may need tokens beyond the part.
        sure = len(region.edges) - 2 - MOST_TOKENS
        for low, high, spans in region.groups():
            if high >= sure:
                sure = min(sure, low)
                break
            yield from model.best_of(region, low, high, spans)
        if sure > 0:
            start, width = region.edges[sure], size
        else:
            width *= 2
    yield from model.best(Region(text, start, end))


def private_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans that the patterns find, and those that only the model finds, in
    code points. No added span overlaps another."""
    text = text or ""
    base = pattern_spans(text)
    taken, added = sorted((s, e) for _, s, e in base), []
    for start, end in regions(text):
        for kind, s, e in decoded(model, text, start, end):
            if not any(a < e and s < b for a, b in _near(taken, s, e)):
                added.append((kind, s, e))
    return base, added


def _near(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Of spans sorted by start, those that may overlap start to end: patterns
    give at most one span of each kind that begins before and reaches in."""
    from bisect import bisect_left

    return spans[max(0, bisect_left(spans, (start, start)) - 2 * len(KINDS)) : bisect_left(spans, (end, end))]


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_private(text: Column, model: SpanModel | None = None) -> Column:
    """Column of (base, added): personal data found by the patterns and by the
    model, each an array of (kind, start, end). Null texts are empty."""
    chosen = model or default_model()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base: {_SPANS}, added: {_SPANS}>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [private_spans(t.as_py(), chosen) for t in texts]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r[k]] for r in rows], spans) for k in (0, 1)]
            yield pa.StructArray.from_arrays(columns, names=["base", "added"])

    return found(text)
