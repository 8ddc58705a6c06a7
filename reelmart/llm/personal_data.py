"""Personal data in texts: exact patterns, and a conditional random field for the rest.

The patterns find well-formed addresses and numbers.  A linear-chain conditional
random field over word shapes, trained on a small labelled table, adds those
written in other ways, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive runs and looks behind keep the time linear in the text's length.
_EMAIL = regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")

#: The labelled table: made-up texts in which each item of a kind is marked.
EXAMPLES = (
    "call [phone|+1 (017) 555-0100] today", "call [phone|(017) 555-0101] today", "fax [phone|017 555 0102] or [phone|017-555-0103]",
    "tel. [phone|+49 30 5550104]", "mobile: [phone|0170 5550105], evenings", "ring [phone|555-0106] now", "ring [phone|555.010.7123] now",
    "[phone|+33 1 55 50 01 08]", "write [phone|(030) 5550109] down",
    "mail [email|anna.b12@mail.example.com] soon", "mail <[email|carl@example.org]> soon", "[email|d.e@localhost] is down", "to: [email|f7@example]",
    "from [ip|192.0.2.17] at night", "host [ip|198.51.100.4]:8080 fails", "block [ip|203.0.113.0]/24 now", "server [ip|10.0.0.300] replied",
    "paid with [card|4000 0012 3456 7899] in full", "card [card|4000001234567899] expired", "card [card|4000-0012-3456-7890] expired",
    "number [card|5100001234567890] was [card|371000123456789]", "the [card|6011000012345678] of the",
    "since 1998 and until 2004", "version 2.0 of the", "release 3.11.2 is out", "Licensed under CC BY-NC 4.0.", "General Public License, version 3.",
    "on 2019-05-12 at 12:30", "on 12.05.2019 at 9", "12/05/2019", "it costs $1,200.50 in all", "some 10 000 people", "about 3.5 to 4.5 percent", "up by 25% in May",
    "see pages 12-14 and 117", "section 4.2.1 says", "room B12 on floor 3", "isbn 978-3-16-148410-0 is", "order A-10293 from", "item 20391 and item 20392",
    "1 2 3 4 5 6 7 8 9", "scores: 3:1, 2:2", "in 1,234,567 cases", "a=1 b=2", "x1 x2 y3", "http://example.com/en/5000 page", "mp3 and h264",
    'token = "87e15d78b9d8ef29b6c10061e3551a60fa07e990" in', "hash 04dbebab91ab85687d33", "id 550e8400-e29b-41d4-a716-446655440000",
    "@anna and @carl said", "meet @ noon", "2048 x 1024 pixels", "between 100 and 200", "12 345", "7", "0.001", "1e10",
)

_LABELS = ("", *KINDS)


def shape(word: str) -> str:
    """``X`` for letters and ``9`` for digits, one for each run; other characters stay."""
    return re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "X", word[:200]))


def _features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: its shape, its digits, and its neighbours' shapes."""
    shapes = [shape(w.strip(".,;:!?\"'<>")) for w in words]
    digits = [min(20, sum(c.isdigit() for c in w[:200])) for w in words]
    out = []
    for i, s in enumerate(shapes):
        before = shapes[i - 1] if i else "start"
        after = shapes[i + 1] if i + 1 < len(shapes) else "end"
        size = "0" if not digits[i] else next(str(n) for n in (2, 3, 4, 6, 8, 11, 19, 20) if digits[i] <= n)
        out.append(["any", f"shape {s}", f"digits {size}", f"{s} {size}", f"before {before}", f"after {after}",
                    f"letters {'X' in s}", f"at {'@' in s}", f"dots {s.count('.')}", f"begins {s[:1]}"])
    return out


def _runs(text: str) -> Iterator[list[re.Match]]:
    """Runs of neighbouring words that hold a digit or ``@``; other words end a run."""
    run: list[re.Match] = []
    for word in _WORD.finditer(text):
        if _MARKED.search(word[0]):
            run.append(word)
        elif run:
            yield run
            run = []
    if run:
        yield run


def _labelled(example: str) -> tuple[str, list[tuple[int, int, int]]]:
    text, spans = "", []
    for part in re.split(r"(\[\w+\|[^\]]*\])", example):
        if marked := re.fullmatch(r"\[(\w+)\|([^\]]*)\]", part):
            spans.append((len(text), len(text) + len(marked[2]), _LABELS.index(marked[1])))
            part = marked[2]
        text += part
    return text, spans


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Field:
    """A linear-chain conditional random field: weights by feature and label, and by label pair."""

    def __init__(self, examples: tuple[str, ...] = EXAMPLES, steps: int = 300, rate: float = 0.1, pull: float = 0.02):
        sequences = []
        for text, spans in map(_labelled, examples):
            for run in _runs(text):
                labels = [next((k for a, b, k in spans if a < w.end() and w.start() < b), 0) for w in run]
                sequences.append((_features([w[0] for w in run]), labels))
        self.names = {f: i for i, f in enumerate(sorted({f for words, _ in sequences for w in words for f in w}))}
        self.weights, self.moves = np.zeros((len(self.names) + 1, len(_LABELS))), np.zeros((len(_LABELS),) * 2)
        ids = [self._ids(words) for words, _ in sequences]
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        for _ in range(steps):
            slopes = [-pull * self.weights, -pull * self.moves]
            for words, (_, labels) in zip(ids, sequences, strict=True):
                self._add_slope(words, np.array(labels), *slopes)
            for value, slope, square in zip((self.weights, self.moves), slopes, squares, strict=True):
                square += slope ** 2
                value += rate * slope / np.sqrt(square)
        self.weights[-1] = 0

    def _ids(self, words: list[list[str]]) -> np.ndarray:
        return np.array([[self.names.get(f, -1) for f in w] for w in words])

    def _add_slope(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> None:
        """Add the slope of the labels' log-probability: what is observed less what is expected."""
        scores, n = self.weights[ids].sum(axis=1), len(ids)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[t] += _log_sum(ahead[t - 1][:, None] + self.moves, 0)
        for t in range(n - 2, -1, -1):
            back[t] = _log_sum(self.moves + scores[t + 1] + back[t + 1], 1)
        total = _log_sum(ahead[-1], 0)
        change = -np.exp(ahead + back - total)
        change[np.arange(n), labels] += 1
        np.add.at(weights, ids, change[:, None])
        for t in range(1, n):
            moves -= np.exp(ahead[t - 1][:, None] + self.moves + scores[t] + back[t] - total)
            moves[labels[t - 1], labels[t]] += 1

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence of words, by Viterbi over batches of like lengths."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            longest = 2 * len(sequences[order[0]])
            batch = [i for i in order[:1000] if len(sequences[i]) <= longest]
            order = order[len(batch):]
            lengths = np.array([len(sequences[i]) for i in batch])
            scores = np.zeros((len(batch), lengths.max(), len(_LABELS)))
            for row, i in enumerate(batch):
                scores[row, :lengths[row]] = self.weights[self._ids(_features(sequences[i]))].sum(axis=1)
            best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                on = lengths > t
                came[:, t] = np.where(on[:, None], ways.argmax(axis=1), np.arange(len(_LABELS)))
                best = np.where(on[:, None], ways.max(axis=1) + scores[:, t], best)
            labels = np.zeros(scores.shape[:2], int)
            labels[:, -1] = best.argmax(axis=1)
            for t in range(scores.shape[1] - 1, 0, -1):
                labels[:, t - 1] = came[np.arange(len(batch)), t, labels[:, t]]
            for row, i in enumerate(batch):
                out[i] = labels[row, :lengths[row]]
        return out


@lru_cache(maxsize=4)
def trained(examples: tuple[str, ...] = EXAMPLES) -> Field:
    return Field(examples)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Well-formed items: leftmost, without overlap within a kind, by start and then by kind."""
    found = [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split(".")))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return [(a, b, KINDS[k]) for a, k, b in sorted(found)]


def _added(runs: list[list[re.Match]], labels: list[np.ndarray], known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Labelled words joined to spans, without the marks around them, where no pattern matched."""
    out, nearest = [], 0
    for run, own in zip(runs, labels, strict=True):
        i = 0
        while i < len(run):
            j = i + 1
            # Only numbers are written in several words.
            while j < len(run) and own[j] == own[i] and _LABELS[own[i]] in ("card", "phone"):
                j += 1
            if own[i]:
                piece = run[i].string[run[i].start():run[j - 1].end()]
                begin = run[i].start() + len(piece) - len(piece.lstrip(".,;:!?\"'<>[{"))
                end = begin + len(piece.strip(".,;:!?\"'<>[]{}"))
                while nearest < len(known) and known[nearest][1] <= begin:
                    nearest += 1
                if begin < end and not any(a < end for a, _, _ in known[nearest:nearest + 1]):
                    out.append((begin, end, _LABELS[own[i]]))
            i = j
    return out


def find_in(texts: list[str | None], field: Field) -> list[tuple[list, list]]:
    """For each text its pattern spans and the spans that the model adds."""
    out: list[tuple[list, list]] = [([], [])] * len(texts)
    marked = [i for i, t in enumerate(texts) if t and _MARKED.search(t)]
    for k in range(0, len(marked), 500):
        part = marked[k:k + 500]
        runs = [list(_runs(texts[i])) for i in part]
        labels = iter(field.decode([[w[0] for w in run] for text in runs for run in text]))
        for i, own in zip(part, runs, strict=True):
            known = pattern_spans(texts[i])
            covered = sorted(known, key=lambda s: s[1])
            out[i] = known, _added(own, [next(labels) for _ in own], covered)
    return out


SPAN = "struct<start: int, end: int, kind: string, by: string>"


def find_personal_data(docs: DataFrame, examples: tuple[str, ...] = EXAMPLES) -> DataFrame:
    """Adds ``spans`` to ``docs``: start, end (exclusive, in characters), kind, and ``by`` (pattern or model).

    ``docs`` needs ``text``; all other columns stay, whatever their names.
    ``examples`` is the labelled table.  Spans are ordered by start and kind.  A
    null or empty text has none.  Repeated rows are treated alike; an empty table
    gives an empty result.
    """
    @F.pandas_udf(f"array<{SPAN}>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([
            sorted([(a, b, k, "pattern") for a, b, k in known] + [(a, b, k, "model") for a, b, k in added], key=lambda s: (s[0], KINDS.index(s[2])))
            for known, added in find_in(texts.tolist(), trained(examples))], dtype=object)

    return docs.withColumn("spans", find("text"))


def mask_personal_data(docs: DataFrame, examples: tuple[str, ...] = EXAMPLES) -> DataFrame:
    """``docs`` with each item of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping items are replaced together, by the kind of the first.  Null
    texts stay null.  All columns stay as they are but for ``text``.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text, (known, added) in zip(texts, find_in(texts.tolist(), trained(examples)), strict=True):
            parts, at = [], 0
            for begin, end, kind in sorted(known + added):
                if begin >= at:
                    parts += [text[at:begin], f"<{kind}>"]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))
