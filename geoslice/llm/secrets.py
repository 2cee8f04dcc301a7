"""Secret scans: fixed patterns, and hard-to-guess values next to words that announce a credential."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.llm.guess_cost import guess_cost

BASE_KINDS = ("assign", "access", "hex")
# Values that take at least this many guesses (as a power of ten) are reported.
MIN_GUESSES = 9.0

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A credential word before a link such as ':' or 'is' and the start of a value, which may be the next credential word.
_CONTEXT = re.compile(r"""(?ai:pass(?:word|wd|phrase|code)|\bpwd|\bpin|secret|token|api[_-]?key|credentials?|bearer)(?=["']?"""
                      r"""(?:\x20{0,3}(?:[:=]>?|\bis\b)\x20{0,3}|\x20)["'(]?([^\s"'<>(),;]))""", re.A)
_VALUE = re.compile(r"""[^\s"'<>(),;]+""", re.A)
# The words in a value of letters only, as in 'JavaScript' or 'HTMLPage'.
_WORDS = re.compile(r"[A-Z]+(?![^A-Z/'\u2019-])|[A-Z]?[^A-Z/'\u2019-]+")
_JOINTS = re.compile("[-/'\u2019]")
# Guesses, as powers of ten, for a word of any language and for a letter.
_WORD_COST, _LETTER_COST = 4.0, 1.4
_CUES = ("passw", "passp", "passc", "pwd", "pin", "secret", "token", "api", "credential", "bearer")


def _value_cost(value: str) -> float:
    """Guesses for a value in running text, where letters of one case are most likely a word."""
    plain, cost = value.strip(".:!?"), guess_cost(value)
    # So are those between hyphens and the like, as in 'well-known'; it takes three to make a passphrase.
    if all(part.isalpha() for part in _JOINTS.split(plain)):
        return min(cost, sum(min(_WORD_COST, _LETTER_COST * len(word)) for word in _WORDS.findall(plain)))
    return cost


def secret_spans(text: str | None, min_guesses: float = MIN_GUESSES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then kind.

    Kinds ``assign``, ``access`` and ``hex`` are fixed patterns.  ``guess`` is a
    value after a credential word that takes ``min_guesses`` and that no fixed
    pattern covers.  Spans of one kind never overlap; offsets count code points.
    """
    if not text:
        return []
    found = []
    low = text.lower()
    cued = any(cue in low for cue in _CUES)
    if cued:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if cued:
        taken = sorted(found, key=lambda s: s[1])
        at, reach, end = 0, 0, 0
        for m in _CONTEXT.finditer(text):
            start = m.start(1)
            if start < end:  # part of the value before, which was weighed as a whole
                continue
            end = _VALUE.match(text, start).end()
            while at < len(taken) and taken[at][1] < end:
                reach = max(reach, taken[at][2])
                at += 1
            if reach <= start and end - start >= 6 and _value_cost(text[start:end]) >= min_guesses:
                found.append(("guess", start, end))
    order = {k: i for i, k in enumerate((*BASE_KINDS, "guess"))}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def _scan(min_guesses: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t.as_py(), min_guesses)]
                     for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)],
                                             [*batch.schema.names[:-1], "spans"])
    return run


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", min_guesses: float = MIN_GUESSES) -> DataFrame:
    """The columns ``keep`` and ``spans``, an array of ``kind, start, end``, for every row.

    Null and empty texts have no spans; repeated rows are scanned alike.  The
    whole text is scanned.  ``keep`` may hold the text column itself.
    """
    chosen = docs.select(*keep, F.col(text_col).alias("_scanned"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(_scan(min_guesses), f"{schema}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def without_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; rows and columns stay as they are."""
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = []
            for value in batch.column(at):
                text, done, parts = value.as_py(), 0, []
                for _, start, end in secret_spans(text):
                    if end > done:
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = end
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return docs.mapInArrow(run, schema)
