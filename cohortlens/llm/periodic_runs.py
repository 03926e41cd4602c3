"""Stretches of text that repeat with a fixed period, found by string synchronising sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import id_and_text
from cohortlens.llm.textops import distinct_words, ranges, sliding_min, span_hashes, text_slices

#: Periods that a run holds at least, and words.
PERIODS = 4
LEAST_WORDS = 6
#: Periods below this are found by comparing each word with the one so many words on.
#: Synchronising sets serve the longer ones; their smallest windows have this many words.
SHORT_PERIODS = 8
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)

RUNS = "array<struct<start: long, length: long, period: long>>"


def _equal_stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches with a period."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same))
    return edges[::2], edges[1::2] + period


def _stretch_around(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The maximal stretch with ``period`` that holds the words ``at`` and ``at + period``."""
    end, size = at, 64
    while True:
        differ = words[end:end + size][:max(0, len(words) - period - end)] != words[end + period:end + period + size]
        if differ.any() or not len(differ):
            end += int(differ.argmax()) if len(differ) else 0
            break
        end, size = end + len(differ), 2 * size
    start, size = at, 64
    while start:
        low = max(0, start - size)
        differ = words[low:start] != words[low + period:start + period]
        if differ.any():
            start = low + len(differ) - int(differ[::-1].argmax())
            break
        start, size = low, 2 * size
    return start, end + period


def synchronising_set(words: np.ndarray, window: int, periodic: np.ndarray) -> np.ndarray:
    """Positions chosen alike wherever the next ``2 * window`` words are alike.

    Of the windows that start at a position or up to ``window`` words later, the one with
    the smallest hash must be the first or the last. ``periodic`` marks windows that
    repeat a short period; they are never chosen, so the set stays sparse.
    """
    start = np.arange(len(words) - window + 1)
    order = np.where(periodic[:len(start)], _NEVER, span_hashes(words, start, start + window))
    least = sliding_min(order, window + 1)
    ends = (least == order[:len(least)]) | (least == order[window:])
    return np.flatnonzero(ends & (least != _NEVER))


def _proposals(words: np.ndarray, window: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period): neighbours in the synchronising set with equal contexts, one of each stretch."""
    chosen = synchronising_set(words, window, periodic)
    context = span_hashes(words, chosen, chosen + 2 * window)
    by = np.argsort(context, kind="stable")
    at, apart = chosen[by][:-1], np.diff(chosen[by])
    near = (np.diff(context[by]) == 0) & (apart >= window) & (apart < 2 * window)
    at, period = at[near], apart[near]
    by = np.lexsort((at, period))
    at, period = at[by], period[by]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * window)
    return at[new], period[new]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs of all texts, by text, start and period.

    ``words`` holds a number per word, all texts joined, and ``bounds`` the first word of
    each text. A run is a maximal stretch with its smallest period, which it holds
    ``PERIODS`` times or more, and of ``LEAST_WORDS`` or more words.

    A run of period p has, at the scale w <= p < 2w, a chosen position within its first w
    words, and the same context p words on. Only where it repeats a much shorter period are
    no positions chosen, but that run has been found at an earlier scale.
    """
    size, texts = np.diff(bounds), np.arange(len(bounds) - 1)
    first = bounds[:-1] + texts
    joined = np.empty(len(words) + len(texts), np.int64)
    joined[first + size] = -2 - texts  # a number of its own ends each text, so that no run crosses it
    joined[ranges(first, size)] = words
    starts, ends, periods = ([np.zeros(0, np.int64)] for _ in range(3))
    known = np.zeros(0, np.int64)
    for period in range(1, min(SHORT_PERIODS, len(joined))):
        a, b = _equal_stretches(joined, period)
        long = b - a >= max(LEAST_WORDS, PERIODS * period)
        a, b = a[long], b[long]
        new = ~np.isin(a * (len(joined) + 1) + b, known)  # else a shorter period fits the whole stretch
        a, b = a[new], b[new]
        known = np.concatenate([known, a * (len(joined) + 1) + b])
        for found, x in ((starts, a), (ends, b), (periods, np.full(len(a), period))):
            found.append(x)
    seen = set(known.tolist())
    window = SHORT_PERIODS
    while len(some := np.flatnonzero(size >= PERIODS * window)):
        a, b, p = (np.concatenate(x) for x in (starts, ends, periods))
        dense = (p * PERIODS <= window) & (b - a >= window)
        marks = np.zeros(len(joined) + 1, np.int64)
        np.add.at(marks, a[dense], 1)
        np.add.at(marks, b[dense] - window + 1, -1)
        place = ranges(first[some], size[some] + 1)
        part = joined[place]
        found = []
        for at, period in zip(*(x.tolist() for x in _proposals(part, window, (np.cumsum(marks) > 0)[place]))):
            low, high = _stretch_around(part, at, period)
            if high - low >= PERIODS * period:
                low = int(place[low])
                high = low + high - int(np.searchsorted(place, low))
                if (key := low * (len(joined) + 1) + high) not in seen:
                    seen.add(key)
                    found.append((low, high, period))
        for x, column in zip((starts, ends, periods), np.array(found, np.int64).reshape(-1, 3).T):
            x.append(column)
        window *= 2
    a, b, p = (np.concatenate(x) for x in (starts, ends, periods))
    by = np.lexsort((p, a))
    text = np.searchsorted(first, a[by], "right") - 1
    return text, a[by] - first[text], (b - a)[by], p[by]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every document.

    Words are separated by ASCII white space. ``runs`` lists start (a word number from 0),
    length and period of each stretch that repeats its smallest period four times or more,
    over six words or more, by start and period. ``collapsed`` is the text with only the
    first period of each run left, its words joined by single spaces. Null and empty texts
    have no runs and collapse to an empty text. Rows without an id are left out; every
    other row has one result, also if it repeats an id. A text is never divided.
    """
    def search(batches):
        for ids, data, offsets in text_slices(batches):
            codes, bounds = distinct_words(data, offsets)
            text, start, length, period = find_runs(np.asarray(codes.indices, np.int64), bounds)
            cuts = np.searchsorted(text, np.arange(len(ids) + 1))
            raw, collapsed = data.tobytes(), []
            for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                words = raw[offsets[k]:offsets[k + 1]].split()
                if a < b:
                    keep = np.ones(len(words), bool)
                    for i in range(a, b):
                        keep[start[i] + period[i]:start[i] + length[i]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                collapsed.append(b" ".join(words))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)],
                                              ["start", "length", "period"])
            yield pa.record_batch({"id": pa.array(ids), "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                                   "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    return id_and_text(docs, id_col, text_col).mapInArrow(search, f"id long, runs {RUNS}, collapsed string")


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats most often, by exact length / period; the first one on ties, null if there is none."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", strongest_run("runs"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    ended = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(ended, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
