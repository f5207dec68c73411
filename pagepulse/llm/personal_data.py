"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain rules find the standard forms.  A character tagger, trained on what the
rules find and on rewritten forms of it, adds spans in other layouts, such as
phone numbers without a country code.  It reads every stretch of text around a
digit or an at sign; no span of these kinds is without one.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.char_tagger import CharTagger
from pagepulse.llm.shared import SPANS, outside, span_frame, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind changes no match; it keeps long runs of digits from being
# read again from each of their digits.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ANCHOR = re.compile(r"[0-9@]+")

WINDOW, STRIDE, MARGIN = 64, 32, 20
# A long run of digits is read in sections, each with some text around it, and
# windows are scored in groups, so memory doesn't grow with a text.
SECTION, OVERLAP, GROUP = 8192, 256, 512
# Most stretches of each kind that the tagger learns from.
PIECES_EACH = 200
# Characters of a piece to learn from, without what is around it.
PIECE = 1024
# Character classes: padding, digit, capital, small letter, other letter, white
# space, other; then every ASCII sign on its own.
SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
CLASSES = 7 + len(SIGNS)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_part(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(NOT_DIGIT.sub("", text)) <= 15


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all standard forms, in text order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if ANCHOR.search(text):
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(_is_part, m.groups()))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m.group())]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if _is_phone(m.group())]
    return sorted(found)


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted spans with overlapping ones joined, each named for its first."""
    out: list[tuple[int, int, int]] = []
    for start, kind, end in spans:
        if out and start < out[-1][2]:
            out[-1] = (*out[-1][:2], max(end, out[-1][2]))
        else:
            out.append((start, kind, end))
    return out


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    classes = _ASCII_CLASSES[np.minimum(codes, 127)]
    beyond = np.flatnonzero(codes > 126)
    if len(beyond):
        classes[beyond] = [4 if text[k].isalpha() else 5 if text[k].isspace() else 6 for k in beyond]
    return classes


_ASCII_CLASSES = np.array([1 if c.isdigit() else 2 if c.isupper() else 3 if c.islower() else 5 if c.isspace()
                           else 7 + SIGNS.index(c) if c in SIGNS else 6 for c in map(chr, range(128))], np.int64)


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text within ``MARGIN`` of a digit or at sign, merged."""
    out: list[tuple[int, int]] = []
    for m in ANCHOR.finditer(text):
        low, high = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], high)
        else:
            out.append((low, high))
    return out


def sections(text: str) -> Iterator[tuple[int, int, int, int]]:
    """The stretches of a text in parts of at most ``SECTION`` characters: where
    each starts and ends, and the part to read with it."""
    for low, high in stretches(text):
        for start in range(low, high, SECTION):
            end = min(high, start + SECTION)
            yield start, end, max(low, start - OVERLAP), min(high, end + OVERLAP)


def _windows(classes: np.ndarray) -> np.ndarray:
    """Overlapping windows over one stretch, the last one padded."""
    count = max(1, -(-(len(classes) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(classes)] = classes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


# In an overlap, a window counts by how far a character is from its edges.
_TRUST = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans the tagger finds in each text.  Scores of overlapping windows are
    averaged, and each section is then decoded as a whole.  A span belongs to
    the section it starts in."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    queue: list[tuple[int, tuple[int, int, int, int], np.ndarray]] = []
    waiting = 0

    def flush() -> None:
        scores = tagger.scores(np.concatenate([w for *_, w in queue]))
        first = 0
        for number, (start, end, low, high), windows in queue:
            part = scores[first:first + len(windows)]
            first += len(windows)
            total = np.zeros((len(windows) * STRIDE + WINDOW, part.shape[2]), np.float32)
            trust = np.zeros((len(total), 1), np.float32)
            for k, window in enumerate(part):
                total[k * STRIDE:k * STRIDE + WINDOW] += window * _TRUST
                trust[k * STRIDE:k * STRIDE + WINDOW] += _TRUST
            mean = total[:high - low] / trust[:high - low]
            if mean.argmax(1).any():
                found[number] += [(low + s, kind, low + e) for s, kind, e in spans_of(tagger.decode(mean)) if start <= low + s < end]

    for number, text in enumerate(texts):
        for section in sections(text):
            windows = _windows(character_classes(text[section[2]:section[3]]))
            queue.append((number, section, windows))
            waiting += len(windows)
            if waiting >= GROUP:
                flush()
                queue, waiting = [], 0
    if queue:
        flush()
    return found


def spans_of(tags: np.ndarray) -> list[tuple[int, int, int]]:
    starts = np.flatnonzero(tags % 2)
    out = []
    for start in starts:
        end = start + 1
        while end < len(tags) and tags[end] == tags[start] + 1:
            end += 1
        out.append((int(start), int(tags[start]) // 2, int(end)))
    return out


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span holds what its kind needs, in any layout."""
    if kind == 0:
        return "@" in text[1:-1] and "." in text
    if kind == 1:
        parts = re.split("[^0-9]+", text)
        return len(parts) == 4 and all(p and _is_part(p) for p in parts)
    return _is_card(text) if kind == 2 else _is_phone(text)


def all_spans(tagger: CharTagger | None, texts: list[str]) -> list[tuple[list, list]]:
    """For each text the spans that the rules find and those the tagger adds.
    Tagged spans that touch a rule's span are left out."""
    out = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts) if tagger else [[]] * len(texts)):
        rules = rule_spans(text)
        free = outside(rules)
        more = [(s, k, e) for s, k, e in tagged if free(s, e) and plausible(k, text[s:e])]
        out.append((rules, more))
    return out


def rewritten(kind: int, value: str, random: np.random.Generator) -> str:
    """The same datum in a layout that the rules don't know."""
    digits = NOT_DIGIT.sub("", value)
    if kind == 3:
        d = digits[-10:]
        return str(random.choice([f"({d[:3]}) {d[3:6]}-{d[6:]}", f"{d[:3]}-{d[3:6]}-{d[6:]}", f"{d[:3]}.{d[3:6]}.{d[6:]}"]))
    if kind == 2:
        return str(random.choice([".", " - ", "/"])).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    if kind == 1:
        return str(random.choice(["-", " . "])).join(value.split("."))
    return value.replace("@", str(random.choice([" @ ", "@ ", " @"])))


def training_windows(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and at signs with the tags of the rules' spans;
    for each text with spans also a copy with the spans rewritten."""
    random = np.random.default_rng(seed)
    windows, tags = [], []

    def add(text: str, spans: list[tuple[int, int, int]]) -> None:
        marks = np.zeros(len(text), np.int64)
        for start, kind, end in spans:
            marks[start:end] = 2 * kind + 2
            marks[start] = 2 * kind + 1
        for low, high in stretches(text):
            windows.append(_windows(character_classes(text[low:high])))
            tags.append(_windows(marks[low:high]))

    for text in texts:
        spans = merged(rule_spans(text))
        add(text, spans)
        parts, moved, last, size = [], [], 0, 0
        for start, kind, end in spans:
            value = rewritten(kind, text[start:end], random)
            parts += [text[last:start], value]
            size += start - last
            moved.append((size, kind, size + len(value)))
            size, last = size + len(value), end
        if moved:
            add("".join(parts) + text[last:], moved)
    return (np.concatenate(windows), np.concatenate(tags)) if windows else (np.empty((0, WINDOW), np.int64),) * 2


def surroundings(text: str) -> list[str]:
    """The stretches that may hold personal data, with some more around them.
    Long ones are cut into pieces of bounded length."""
    return [text[max(0, start - WINDOW):min(high, start + PIECE) + WINDOW]
            for low, high in stretches(text) for start in range(low, high, PIECE)]


def training_pieces(docs: DataFrame, most: int = PIECES_EACH) -> list[str]:
    """Distinct stretches of ``docs`` to learn from, picked by hash: for each
    kind up to ``most`` in which the rules find it, and up to ``most`` times the
    number of kinds in which they find nothing."""
    limits = [most] * len(KINDS) + [most * len(KINDS)]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The pieces of lowest hash among all are so in their own part as well.
        lowest: list[dict[str, int]] = [{} for _ in limits]

        def shorten(kind: int) -> None:
            lowest[kind] = dict(sorted(lowest[kind].items(), key=lambda p: (p[1], p[0]))[:limits[kind]])

        for batch in batches:
            for text in batch["text"]:
                for piece in surroundings(text):
                    place = xxhash.xxh64_intdigest(piece.encode("utf-8", "replace")) >> 1
                    for kind in {k for _, k, _ in rule_spans(piece)} or {len(KINDS)}:
                        lowest[kind][piece] = place
                        if len(lowest[kind]) >= 4 * limits[kind]:
                            shorten(kind)
        for kind in range(len(limits)):
            shorten(kind)
            yield pd.DataFrame([(kind, h, piece) for piece, h in lowest[kind].items()], columns=["kind", "place", "piece"])

    found = stored(docs.where("text is not null").select("text").mapInPandas(pick, "kind int, place long, piece string"))
    picked = [found.where(F.col("kind") == kind).distinct().orderBy("place", "piece").limit(limit)
              for kind, limit in enumerate(limits)]
    rows = functools.reduce(DataFrame.unionByName, picked).select("place", "piece").collect()
    return [piece for _, piece in sorted({(row.place, row.piece) for row in rows})]


def fit_tagger(docs: DataFrame, most: int = PIECES_EACH, seed: int = 3) -> CharTagger | None:
    """Train on the rules' findings in a bounded choice of stretches from all
    of ``docs``, see ``training_pieces``.  Null if the rules find nothing in
    any text: rules then work alone."""
    windows, tags = training_windows(training_pieces(docs, most), seed)
    return CharTagger(CLASSES, len(KINDS)).fit(windows, tags) if tags.any() else None


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, column: str = "found") -> DataFrame:
    """``docs`` with two arrays of (kind, start, end): ``rules`` has what the
    rules find, ``spans`` that and what the tagger adds.

    Offsets count characters (code points), ends are exclusive, order is by
    start, then kind.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(SPANS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = all_spans(shared.value, [t or "" for t in texts])
            yield span_frame(((rules, rules + tagged) for rules, tagged in found), KINDS)

    return docs.withColumn(column, search("text"))


def redact(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as
    ``[email]``; all other characters and columns stay.  Null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = all_spans(shared.value, [t or "" for t in texts])
            yield pd.Series([t if t is None else replaced(t, sorted(a + b)) for t, (a, b) in zip(texts, found)], dtype=object)

    return docs.withColumn("text", clean("text"))


def replaced(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, last = [], 0
    for start, kind, end in merged(spans):
        parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = end
    return "".join(parts) + text[last:]
