"""Secrets in texts: assigned passwords, access keys, long hexadecimal strings.

Plain rules find the standard forms.  Other long strings near a word such as
``key`` or ``secret`` are judged by novelty: how many bytes a string adds to the
compressed size of the text before it, when the compressor already knows a
dictionary of identifiers and code.  Words, paths and names shrink; random
strings don't, and are reported.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.shared import SPANS, outside, span_frame

KINDS = ("assign", "access", "hex", "novel")
# Without the ASCII flag, two letters beyond ASCII would match s and k.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
# An equals sign separates a name from its value, or pads the value's end.
CANDIDATE_START = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]+={0,6}")
SENSITIVE = re.compile(r"password|passwd|pwd|secret|token|api.?key|private.?key|access.?key|credential|bearer|auth",
                       re.IGNORECASE)
# Shortest candidate, the farthest it may start after the word, and the text
# before it that the compressor sees.
LEAST_LENGTH, BEFORE, CONTEXT = 16, 48, 512
# Compressed bytes a string must add for each of its characters: in general,
# without capitals, which are rare and so need more bytes, and if it changes
# between letters and digits often.  Names and dates hardly ever do; hexadecimal
# strings do, and need few bytes.
NOVELTY, NOVELTY_OF_LOWER, NOVELTY_OF_MIXED = 0.88, 0.75, 0.6
SWITCH = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
MANY_SWITCHES = 4
# Characters that show the compressor how often each one occurs, and the share
# of digits added to those of the dictionary.
SHOWN, MORE_DIGITS = 1500, 0.3


CODE = """import from return class def function const let var public private static final void string
int long float double bool boolean true false null None self this new try catch except finally raise throw
if else elif for while switch case break continue import export default async await lambda yield with as in
http://www.example.com/index.html https://github.com/ application/json Content-Type text/html charset=utf-8
username password access_token refresh_token client_secret client_id api_key private_key public_key session
authorization bearer credentials config settings environment development production localhost database
connection_string request response handler controller service repository manager factory builder provider
getElementById addEventListener toString hashCode equals println System.out.println console.log
/usr/local/bin/ /home/user/ /etc/config/"""
IN_ORDER = "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"


class NoveltyJudge:
    """Measures what a string adds to the compressed text before it.

    A compressor stores a short text as it is, and then every new string costs
    one byte a character.  So shuffled characters of the dictionary come first:
    frequent letters get short codes, even in the shortest text.
    """

    def __init__(self, dictionary: str):
        content = zstandard.ZstdCompressionDict(f"{dictionary} {IN_ORDER}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False)
        known = dictionary.replace("\n", " ")
        known += "0123456789-" * int(len(known) * MORE_DIGITS / 11)
        self.shown = "".join(random.Random(7).sample(known, min(SHOWN, len(known))))

    def size(self, text: str) -> int:
        return len(self.compressor.compress((self.shown + text).encode("utf-8", "replace")))

    def added(self, text: str, start: int, end: int) -> float:
        """Marginal compressed bytes for each character of a span: after the
        text before it or, if that explains the span better, after none."""
        return min(self.size(before + text[start:end]) - self.size(before)
                   for before in (text[max(0, start - CONTEXT):start], "")) / (end - start)

    def novel(self, text: str, start: int, end: int) -> bool:
        if len(SWITCH.findall(text, start, end)) >= MANY_SWITCHES:
            least = NOVELTY_OF_MIXED
        else:
            least = NOVELTY_OF_LOWER if text[start:end].islower() else NOVELTY
        return self.added(text, start, end) >= least


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all standard forms, in text order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def novel_spans(judge: NoveltyJudge, text: str, rules: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Incompressible strings just after a sensitive word and outside ``rules``."""
    found: dict[int, int] = {}
    free = outside(rules)
    for word in SENSITIVE.finditer(text):
        for m in CANDIDATE_START.finditer(text, word.end(), word.end() + BEFORE + 1):
            start = m.start()
            if start in found:
                continue
            # Only the start must be near the word.
            end = CANDIDATE.match(text, start).end()
            found[start] = 0
            if end - start >= LEAST_LENGTH and free(start, end):
                found[start] = end if judge.novel(text, start, end) else 0
    return [(start, 3, end) for start, end in found.items() if end]


def find_secrets(docs: DataFrame, identifiers: str = "", column: str = "found") -> DataFrame:
    """``docs`` with two arrays of (kind, start, end): ``rules`` has what the
    rules find, ``spans`` that and the novel strings.

    ``identifiers`` is text that extends the compressor's dictionary, such as
    common names of a code base.  Offsets count characters (code points), ends
    are exclusive, order is by start, then kind.  Null and empty texts have no
    spans.
    """
    dictionary = f"{identifiers}\n{CODE}"

    @F.pandas_udf(SPANS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = NoveltyJudge(dictionary)

        def spans(text: str):
            rules = rule_spans(text)
            return rules, rules + novel_spans(judge, text, rules)

        for texts in batches:
            yield span_frame((spans(t or "") for t in texts), KINDS)

    return docs.withColumn(column, search("text"))


def common_identifiers(docs: DataFrame, size: int = 2000) -> str:
    """The ``size`` words that most texts of ``docs`` share, joined by spaces."""
    words = F.explode(F.array_distinct(F.split("text", r"[^\p{L}_]+"))).alias("word")
    rows = (docs.select(words).where("length(word) between 3 and 40").groupBy("word").count()
            .where("count > 1").orderBy(F.desc("count"), "word").limit(size).collect())
    # The compressor reaches the end of its dictionary most cheaply.
    return " ".join(row.word for row in reversed(rows))
