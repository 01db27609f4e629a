"""Licence mentions: exact phrases, and short notices found although a few letters differ."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose every exact occurrence counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices searched with a few errors allowed, with their labels. Words only, lower case.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "licensed under the isc license": "isc",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}
#: Words that tell licences apart. A notice and what is found must have the same ones, without any error.
TELLING = frozenset("apache lesser affero mozilla mit isc cc by nc nd sa".split()) | frozenset(map(str, range(10)))
#: A-Z lower-cased, every other ASCII character that is no letter or digit made a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
          "spans array<struct<label:string,word:bigint,edits:int,found:string>>")


def _telling(words: str) -> list[str]:
    return [word for word in words.split() if word in TELLING]


@lru_cache(maxsize=8)
def _searcher(notices: tuple[tuple[str, str], ...], letters_per_error: int):
    """Automaton of seeds and, per notice, its pattern.

    A notice with at most k errors holds one of its k + 1 parts unchanged, so every match shows up
    as an exact hit of a part.
    """
    seeds, patterns = {}, []
    for n, (notice, label) in enumerate(notices):
        errors = len(notice) // letters_per_error
        pattern = regex.compile(f"(?b)(?:{regex.escape(notice, special_only=True)}){{e<={errors}}}")
        patterns.append((pattern, label, len(notice), errors, _telling(notice)))
        cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
        for start, stop in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[start:stop], []).append((n, start))
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, (len(seed), places))
    if seeds:
        automaton.make_automaton()
    return automaton, patterns


def _fuzzy(text: str, notices: tuple[tuple[str, str], ...], letters_per_error: int) -> list[tuple[int, int, str, int, str]]:
    """The best matches as (start, stop, label, errors, text found), overlapping ones left out."""
    automaton, patterns = _searcher(notices, letters_per_error)
    found, tried = set(), {}
    for end, (size, places) in automaton.iter(text) if len(automaton) else ():
        for n, start in places:
            pattern, label, length, errors, telling = patterns[n]
            before = tried.get(n, 0)
            if end + 1 - size < before:  # this seed lies in an earlier match
                continue
            at = max(0, end + 1 - size - start - errors)
            match = pattern.search(text, max(at, before), at + length + 3 * errors)
            around = match and text[text.rfind(" ", 0, match.start() + 1) + 1:text.find(" ", match.end() - 1)]
            if match and (not telling or telling == _telling(around)):
                tried[n] = match.end()
                found.add((sum(match.fuzzy_counts), -length, match.start(), match.end(), label, match.group()))
    best = []
    for edits, _, start, stop, label, words in sorted(found):
        if all(stop <= a or start >= b for a, b, *_ in best):
            best.append((start, stop, label, edits, words))
    return sorted(best)


def scan(text: bytes | None, phrases: Mapping[str, str], notices: Mapping[str, str], letters_per_error: int) -> tuple:
    """The columns of ``license_mentions`` for one UTF-8 text."""
    words = (text or b"").translate(WORDS).split()
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in phrases.items():
        target, at, seen, word = f" {phrase} ".encode(), 0, 0, 0
        while (at := line.find(target, at)) >= 0:
            word += line.count(b" ", seen, at)
            places.append(word)
            base.add(label)
            seen, at = at, at + 1
    plain = line.decode(errors="replace")
    spans, last, word = [], 0, 0
    for start, _, label, edits, found in _fuzzy(plain, tuple(notices.items()), letters_per_error):
        start += plain[start] == " "
        word += plain.count(" ", last, start)
        last = start
        spans.append({"label": label, "word": word - 1, "edits": edits, "found": found.strip()})
    score = 1.0 if places else max((1 - s["edits"] / len(s["found"]) for s in spans), default=0.0)
    labels = base | {s["label"] for s in spans}
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), max(0.0, score), spans)


def license_mentions(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                     letters_per_error: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan whole texts for licence phrases and, with errors allowed, for short licence notices.

    A text is read as its words in lower case: runs of letters, digits and non-ASCII characters.
    Returns per document ``id_col``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how
    often phrases occur exactly, and the smallest and largest word number where one starts (from 0,
    else null); ``base_labels``, the labels of those phrases; ``labels``, with those of notices added
    (both distinct, sorted, joined by commas); ``score``: 1 for an exact phrase, less for a notice
    with errors, 0 for none; and ``spans``: each notice found, with its first word, its number of
    errors and its words in the text.

    A notice may have one inserted, deleted or changed letter per ``letters_per_error`` of its
    letters, but none in a number or a word that tells it from another licence's. Null and empty texts have no words. Rows are independent, so no data is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(t.as_py(), phrases, notices, letters_per_error) for t in batch.column(1)]
            columns = list(zip(*rows)) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["id", *names])

    span = pa.struct([("label", pa.string()), ("word", pa.int64()), ("edits", pa.int32()), ("found", pa.string())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col))
