"""Find stretches of a text where the same words come round again and again, and collapse them.

Comparing every distance between words would cost the square of a text's length.
Instead, places are selected by the words around them alone, so a repeated
phrase has them in the same spots each time it comes round: two selected places
with the same surroundings propose their distance as a period.  Selection is
repeated for surroundings twice as wide each time, with fewer and fewer places.
Surroundings that themselves repeat a short phrase select nothing; their short
periods are known by then, the shortest ones from direct comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routehouse.llm.common import text_slices
from routehouse.llm.hashing import mix, prefix_sums, sequence_hashes, span_hashes, word_spans

REPEATS = 3       # a period counts once its words stand there this many times
FIRST_SCALE = 6   # periods from 1.5 times this on are proposed by selected places
NOTHING = np.uint64(2**64 - 1)
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    """Runs (start, end, period) of periods too short for selected places."""
    runs = []
    for period in range(1, FIRST_SCALE * 3 // 2):
        same = np.zeros(max(0, len(words) - period) + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= REPEATS * period
        runs.append(np.stack([start[long], end[long], np.full(long.sum(), period)]))
    return runs


def _selected(blocks: np.ndarray, scale: int, runs: list[np.ndarray]) -> np.ndarray:
    """Places chosen by the 2 * ``scale`` words from there on, and by nothing else.

    A place is chosen if the lowest hash of ``scale`` words among these stands at
    either end.  Hashes of words with a period up to a third of ``scale`` don't
    take part.
    """
    start, end, period = np.concatenate(runs, axis=1)
    inside = (period <= scale // REPEATS) & (end - start >= scale)
    change = np.zeros(len(blocks) + 1, np.int64)
    np.add.at(change, start[inside], 1)
    np.add.at(change, end[inside] - scale + 1, -1)
    blocks = np.where(np.cumsum(change[:-1]) > 0, NOTHING, blocks)
    low = _lowest(blocks, scale + 1)
    return np.flatnonzero(((blocks[:-scale] == low) | (blocks[scale:] == low)) & (low != NOTHING))


def _proposals(places: np.ndarray, surroundings: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of places with the same surroundings, 1.5 to 3 scales apart."""
    order = np.argsort(surroundings, kind="stable")
    places, surroundings = places[order], surroundings[order]
    found, distances, step = [], [], 1
    # Equal surroundings stand over a third of a scale apart, so there are at most nine steps.
    while step < len(places):
        apart = places[step:] - places[:-step]
        near = (surroundings[step:] == surroundings[:-step]) & (apart < 3 * scale)
        if not near.any():
            break
        near &= 2 * apart >= 3 * scale
        found.append(places[:-step][near])
        distances.append(apart[near])
        step += 1
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(found), join(distances)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, width: int) -> np.ndarray:
    """For how many places from ``at`` on, going by ``step``, the word a period later is the same."""
    reach = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    while len(going):
        here = (at[going] + reach[going] * step)[:, None] + np.arange(width) * step
        there = here + period[going, None]
        same = words[np.clip(here, 0, len(words) - 1)] == words[np.clip(there, 0, len(words) - 1)]
        whole = same.all(axis=1)
        reach[going] += np.where(whole, width, same.argmin(axis=1))
        going = going[whole]
    return reach


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray, scale: int) -> np.ndarray:
    """The runs (start, end, period) that the proposals belong to."""
    order = np.lexsort((places, periods))
    start, period = places[order], periods[order]
    end = start + 2 * scale
    for _ in range(2):
        # Join stretches that touch, then those with nothing but equal words between them.
        apart = (period[1:] != period[:-1]) | (start[1:] > end[:-1])
        first, last = np.r_[True, apart][:len(start)], np.r_[apart, True][:len(start)]
        start, end, period = start[first], end[last], period[first]
        close = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] - end[:-1] <= 2 * scale))
        gap = start[close + 1] - end[close]
        between = np.arange(2 * scale)
        here = np.minimum(end[close, None] + between, len(words) - 1)
        same = words[here] == words[np.minimum(here + period[close, None], len(words) - 1)]
        whole = (same | (between >= gap[:, None])).all(axis=1)
        end[close[whole]] = start[close[whole] + 1]
    end = end + _reach(words, end, period, 1, scale) + period
    start = start - _reach(words, start - 1, period, -1, scale)
    long = end - start >= REPEATS * period
    return np.stack([start[long], end[long], period[long]])


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, smallest period) with at least three periods, by start and period.

    ``words`` are hashes of the words of several texts, with a value that occurs
    nowhere else before, between and after them; ``longest`` is the number of
    words of the longest text.
    """
    runs = _short_periods(words)
    scale, blocks = FIRST_SCALE, sequence_hashes(words, FIRST_SCALE)
    while REPEATS * scale * 3 <= 2 * longest:
        wider = mix(blocks[:-scale] * np.uint64(0xD6E8FEB86659FD93) + blocks[scale:])
        places = _selected(blocks, scale, runs)
        places, periods = _proposals(places, wider[places], scale)
        if len(places):
            runs.append(_extended(words, places, periods, scale))
        scale, blocks = 2 * scale, wider
    start, end, period = np.concatenate(runs, axis=1)
    # A run is also found by multiples of its period; the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start[order], end[order], period[order]])


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray,
               kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[kept]
    starts, ends = starts[kept], ends[kept]
    followed = np.r_[owner[1:] == owner[:-1], False][:len(owner)]
    data = data.copy()
    data[ends[followed]] = 32
    inside = _covered(len(data), starts, ends + followed)
    sizes = np.bincount(owner, ends + followed - starts, len(bounds) - 1).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                 [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)]), pa.py_buffer(data[inside])]).cast(pa.string())


def _runs_of_batches(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(pa.array(np.arange(len(batch))), batch.column(1)):
                starts, ends, bounds = word_spans(data, offsets)
                counts = np.diff(bounds)
                # One separator before each text and one after the last; text k's words start k + 1 places later.
                words = np.zeros(len(starts) + len(rows) + 1, np.uint64)
                breaks = bounds + np.arange(len(bounds))
                words[breaks] = mix(np.arange(1, len(bounds) + 1, dtype=np.uint64))
                place = np.arange(len(starts)) + np.repeat(np.arange(len(rows)), counts) + 1
                words[place] = span_hashes(prefix_sums(data), starts, ends)
                first, last, period = find_runs(words, int(counts.max(initial=0)))
                long = last - first >= least
                first, last, period = first[long], last[long], period[long]
                text = np.searchsorted(breaks, first) - 1
                kept = ~_covered(len(words), first + period, last)[place]
                runs = pa.StructArray.from_arrays([pa.array(first - breaks[text] - 1), pa.array(last - first), pa.array(period)],
                                                  ["start", "length", "period"])
                groups = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows[0], len(rows)), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(groups), runs),
                     _collapsed(data, offsets, starts, ends, bounds, kept)], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def repeated_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Find and collapse runs of repeated words in every text.

    A run is a stretch of at least ``least`` words, and of three periods, in
    which words one period apart are identical and which can't be extended.
    Words are separated by ASCII white space and compared as they are.

    ``docs`` has ``doc_id`` (may be null or repeat) and ``text``; other columns
    are ignored.  Null and empty texts have no words.  Returns for each row
    ``doc_id``, ``n_words``, ``runs`` (an array of start, length and smallest
    period, in words, by start and period) and ``collapsed``: the text's words
    joined by one space, without those that any run repeats after its first period.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return texts.mapInArrow(_runs_of_batches(least), f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed string")
