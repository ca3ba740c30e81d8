"""License notices found with template markup.

A template is license wording in which ``<<beginOptional>> ... <<endOptional>>``
may be missing and ``<<var;match="m,n">>`` stands for any m to n words. It is
compiled into an automaton over words that accepts a place of a text only if
all mandatory wording stands there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.texts import plain_words, text_bytes
from trialframe.sources.tables import read_table

#: Phrases without markup, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices, and their labels.
TEMPLATES = {
    "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License "
    "<<beginOptional>>as published by the Free Software Foundation<<endOptional>> <<beginOptional>>either<<endOptional>> version 3": "gpl-3.0",
    "licensed under the <<beginOptional>>terms of the<<endOptional>> Apache License Version 2.0": "apache-2.0",
    "licensed under <<beginOptional>>a Creative Commons<<endOptional>> CC BY-NC <<var;match=\"0,2\">>": "cc-by-nc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;match=\"1,8\">> and associated documentation files": "mit",
    "Redistribution and use <<beginOptional>>of this software<<endOptional>> in source and binary forms, with or without modification, are permitted": "bsd",
    "Copyright <<var;match=\"1,12\">> all rights reserved": "all-rights-reserved",
}

_MARK = re.compile(r'<<(beginOptional|endOptional|var;match="(\d+),(\d+)")>>')


class Template:
    """An automaton over words.

    State s goes to ``s + 1`` by ``words[s]`` (None: any word); ``skips[s]`` are
    states reached without a word. The last state accepts.
    """

    def __init__(self, source: str):
        self.words: list[bytes | None] = []
        self.skips: list[list[int]] = [[]]
        opened, at = [], 0
        for mark in [*_MARK.finditer(source), None]:
            for word in plain_words(source[at : mark.start() if mark else None].encode()):
                self._add(word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.words))
            elif mark[1] == "endOptional":
                self.skips[opened.pop()].append(len(self.words))
            else:
                least, most = int(mark[2]), int(mark[3])
                first = len(self.words) + least
                for _ in range(most):
                    self._add(None)
                for s in range(first, len(self.words)):
                    self.skips[s].append(len(self.words))
        if opened or not self.words or self.words[0] is None or self.skips[0]:
            raise ValueError(f"a template starts with mandatory wording and closes its optional parts: {source}")
        lead = next((i for i, w in enumerate(self.words) if i and (w is None or self.skips[i])), len(self.words))
        #: Mandatory words at the start; a text is searched for them first.
        self.lead = b" " + b" ".join(self.words[:lead]) + b" "

    def _add(self, word: bytes | None) -> None:
        self.words.append(word)
        self.skips.append([])

    def _reached(self, states: dict[int, int]) -> dict[int, int]:
        """``states`` with all that follow without a word; each has its number of exact words."""
        todo = list(states)
        while todo:
            s = todo.pop()
            for t in self.skips[s]:
                if states.get(t, -1) < states[s]:
                    states[t] = states[s]
                    todo.append(t)
        return states

    def match(self, words: list[bytes]) -> tuple[int, int] | None:
        """Length of the longest accepted beginning of ``words`` and how many of its words are template wording."""
        states, best = self._reached({0: 0}), None
        for n, word in enumerate([*words, None], 0):
            if len(self.words) in states:
                best = n, states[len(self.words)]
            if word is None:
                break
            step: dict[int, int] = {}
            for s, exact in states.items():
                if s < len(self.words) and self.words[s] in (word, None):
                    step[s + 1] = max(step.get(s + 1, 0), exact + (self.words[s] is not None))
            if not step:
                break
            states = self._reached(step)
        return best


def find_notices(text: bytes, templates: list[Template]) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Number of words, and (template, first word, words, exact words) of every place a template accepts."""
    words = plain_words(text)
    joined, found = b" " + b" ".join(words) + b" ", []
    for i, template in enumerate(templates):
        at, counted, index = joined.find(template.lead), 0, 0
        while at >= 0:
            index, counted = index + joined.count(b" ", counted, at), at
            matched = template.match(words[index : index + len(template.words)])
            if matched:
                found.append((i, index, *matched))
            at = joined.find(template.lead, at + 1)
    return len(words), found


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """All license notices of every row of ``docs``.

    Returns the id column, ``n_words`` and ``notices``: an array of ``label``, ``phrase``
    (from ``phrases``, not ``templates``), ``first_word``, ``n_words`` and ``exact`` (share of
    its words that are template wording), empty for texts without any. Null
    texts count as empty; rows are judged each on their own.
    """
    compiled = [Template(t) for t in [*phrases, *templates]]
    labels, plain = [*phrases.values(), *templates.values()], len(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, rows = zip(*(find_notices(t.as_py(), compiled) for t in b.column("text"))) if b.num_rows else ((), ())
            notices = [[{"label": labels[i], "phrase": i < plain, "first_word": at, "n_words": n, "exact": exact / n} for i, at, n, exact in found] for found in rows]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(sizes, pa.int64()), pa.array(notices, kind)], names=["id", "n_words", "notices"])

    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("exact", pa.float64())]))
    source = docs.select(F.col(id_col).alias("id"), text_bytes(text_col))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_words long, notices array<struct<label:string,phrase:boolean,first_word:long,n_words:long,exact:double>>"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document; ``score`` is the exactness of the best notice."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda x: x["phrase"])
    starts = F.transform(base, lambda x: x["first_word"])
    text = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        text(base).alias("base_labels"),
        text(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["exact"])), F.lit(0.0)).alias("score"),
    )
