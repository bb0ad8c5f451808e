"""Licence notices and SPDX expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a pass over a
text's words. The licence expression behind a tag (``MIT OR GPL-2.0-only WITH
Classpath-exception-2.0``) is evaluated with the shunting-yard algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = "spdx license identifier"
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "all rights reserved": "reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
# How freely a text under the licence may be reused, from 0 to 1.
FREEDOM = {
    "agpl": 0.1,
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "cc-by-sa": 0.5,
    "cc0": 1.0,
    "epl": 0.6,
    "gpl": 0.2,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.6,
    "public-domain": 1.0,
    "reserved": 0.0,
}
UNKNOWN = 0.5
WITH_EXCEPTION = 0.6  # an exception frees at least linking

TAG_LINE = re.compile(r"spdx-license-identifier[ \t]*:([^\r\n]*)", re.IGNORECASE)
EXPRESSION_PART = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
BINDS = {"or": 1, "and": 2, "with": 3}
# Lower-cases A-Z and blanks all other ASCII characters but digits and a-z.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def licence_label(identifier: str) -> str:
    """The label of an SPDX identifier: its family if known, else the identifier itself."""
    name = identifier.lower()
    families = [f for f in FREEDOM if name == f or name.startswith(f + "-")]
    return max(families, key=len, default=name)


def evaluate_expression(text: str) -> tuple[float, set[str]] | None:
    """Freedom and labels of a licence expression; null if the text isn't one.

    ``or`` leaves the choice (the larger value), ``and`` binds to both (the smaller one),
    ``with`` adds an exception. Whatever follows a complete expression is ignored.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        right, left = values.pop(), values.pop()
        name = operators.pop()
        values.append(max(left, right) if name == "or" else min(left, right) if name == "and" else max(left, WITH_EXCEPTION))

    at, operand_next = 0, True
    while part := EXPRESSION_PART.match(text, at):
        token = part[1]
        name = token.lower()
        if operand_next:
            if token == "(":
                operators.append(token)
            elif token == ")" or name in BINDS:
                return None
            else:
                exception = bool(operators) and operators[-1] == "with"
                label = licence_label(token)
                values.append(UNKNOWN if exception else FREEDOM.get(label, UNKNOWN))
                if not exception:
                    labels.add(label)
                operand_next = False
        elif token == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif name in BINDS:
            while operators and operators[-1] != "(" and BINDS[operators[-1]] >= BINDS[name]:
                apply()
            operators.append(name)
            operand_next = True
        else:
            break
        at = part.end()
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0], labels


def notice_automaton() -> ahocorasick.Automaton:
    """Finds whole phrases in words joined, led and ended by one space."""
    automaton = ahocorasick.Automaton()
    for phrase in {TAG, *BASE_PHRASES, *MORE_PHRASES}:
        automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str | None) -> tuple:
    """The columns of ``scan_licences`` for one text."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    base, labels, starts, found = set(), set(), [], []
    spaces, counted = 0, 0
    for end, (phrase, length) in automaton.iter(joined):
        spaces, counted = spaces + joined.count(" ", counted, end), end
        if phrase == TAG:
            continue
        if phrase in BASE_PHRASES:
            starts.append(spaces - length)
            base.add(BASE_PHRASES[phrase])
        labels.add(BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase])
    found = [FREEDOM[label] for label in labels]
    for line in TAG_LINE.finditer(text) if f" {TAG} " in joined else ():
        if result := evaluate_expression(line[1]):
            found.append(result[0])
            labels |= result[1]
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        min(found, default=UNKNOWN),
    )


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence marks of every text, one row per document.

    Returns doc_id, n_words, n_base (places of the four base notices), first_word and
    last_word (the smallest and largest of their starts in words, null without any),
    base_labels and labels (distinct, sorted, joined by commas) and score: how freely the
    strictest licence found lets the text be reused, 0.5 if none is found or known.
    Words are runs of digits, letters and non-ASCII characters, in lower case. A null text
    counts as empty; identifiers are passed on as they are; other columns are ignored.
    """
    fields = [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = notice_automaton()
        for batch in batches:
            rows = [(doc_id.as_py(), *scan_text(automaton, text.as_py())) for doc_id, text in zip(*batch.columns)]
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
