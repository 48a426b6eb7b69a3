"""Quality rules as a short-circuit cascade, ordered by rejections per cost.

Each rule rejects a text by a few counts.  What a rule costs and how many texts
it rejects is measured on a sample; rules that reject most per second run first,
and a text leaves the cascade at the first rule that rejects it.  The order
changes the time only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_WHITE = b" \t\n\x0b\x0c\r"
_CAPITALS = re.compile(r"[^\W\d_]{2,}")
_UNLETTERED = re.compile(rb"(?<!\S)[^\sA-Za-z\x80-\xff]+(?!\S)")


class TextFacts:
    """Words and counts of one text, each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text, self.words = text, text.split()
        self._made: dict[str, int] = {}

    def __getattr__(self, name: str) -> int:
        if name not in _FACTS:
            raise AttributeError(name)
        if name not in self._made:
            self._made[name] = _FACTS[name](self)
        return self._made[name]


def _repeated_lines(f: TextFacts) -> int:
    lines = Counter(line for line in f.text.split(b"\n") if line.strip(_WHITE))
    return lines.total() - len(lines)


def _repeated_words(f: TextFacts) -> int:
    windows = list(zip(f.words, f.words[1:], f.words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def _capital_words(f: TextFacts) -> int:
    return sum(w.isupper() for w in _CAPITALS.findall(f.text.decode("utf-8", "replace")))


#: Facts by name: code points in words, symbol characters, lines equal to an earlier one,
#: words inside repeated three-word windows, words of two or more letters all in capitals,
#: and words that have no ASCII letter and no non-ASCII character.
_FACTS: dict[str, Callable[[TextFacts], int]] = {
    "word_chars": lambda f: len(f.text.translate(None, _CONTINUATION + _WHITE)),
    "n_symbols": lambda f: len(f.text) - len(f.text.translate(None, SYMBOLS)),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
    "n_capital_words": _capital_words,
    "n_unlettered": lambda f: len(_UNLETTERED.findall(f.text)),
}


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


#: A text is short under 50 words, and repetitive if over half of its words stand in repeated three-word windows.
BASE_RULES = (
    Rule("short", lambda f: len(f.words) < 50),
    Rule("repetitive", lambda f: 100 * f.n_repeat_words > 50 * len(f.words)),
)
#: Signs of tables, markup, shouting and boilerplate.
CONTENT_RULES = (
    Rule("symbols", lambda f: 10 * f.n_symbols > len(f.words)),
    Rule("word_length", lambda f: not 2 * len(f.words) <= f.word_chars <= 15 * len(f.words)),
    Rule("repeated_lines", lambda f: f.n_dup_lines >= 3 and 10 * f.n_dup_lines > 3 * (f.text.count(b"\n") + 1)),
    Rule("capitals", lambda f: 2 * f.n_capital_words > len(f.words)),
    Rule("unlettered", lambda f: 5 * f.n_unlettered > len(f.words)),
)


def measure_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 500, text_col: str = "text") -> list[dict]:
    """Seconds and rejections of each rule on up to ``sample_rows`` texts, most rejections per second first."""
    texts = [TextFacts(r[0].encode()) for r in docs.select(text_col).where(F.col(text_col).isNotNull()).limit(sample_rows).collect()]
    found = []
    for i, rule in enumerate(rules):
        for t in texts:
            t._made.clear()
        began = time.perf_counter()
        rejected = sum(rule.rejects(t) for t in texts)
        seconds = max(time.perf_counter() - began, 1e-9)
        found.append({"rule": i, "name": rule.name, "rejected": rejected, "seconds": seconds})
    return sorted(found, key=lambda r: (-r["rejected"] / r["seconds"], r["seconds"]))


def apply_quality_rules(
    docs: DataFrame,
    base: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = CONTENT_RULES,
    sample_rows: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Counts of every whole text, whether a base rule rejects it, and the cascade's verdict ``kept``.

    The base counts are reported for every text.  The rules of the cascade run only
    on texts that pass the base rules, cheapest rejections first.  A null text counts
    as empty; with the default rules it is short.  Repeated rows give repeated results.
    """
    order = [rules[m["rule"]] for m in measure_rules(docs, rules, sample_rows, text_col)]

    def start():
        def of_text(text: bytes | None) -> tuple:
            f = TextFacts(text or b"")
            failed = any([r.rejects(f) for r in base])
            kept = not failed and not any(r.rejects(f) for r in order)
            return len(f.words), f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words, failed, kept

        return of_text

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_texts(docs, fields, start, id_col, text_col)
