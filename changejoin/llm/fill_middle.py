"""Fill-in-the-middle training texts: prefix, suffix and middle, cut between words.

A text is cut at two random units, a unit being a word with the white space
before it. Cuts are ranks of units, while texts are sliced by code points; an
indexable skip list leads from one to the other. Its lowest lane has a link
for every unit, each lane above links over several links of the one below, and
every link carries how many units and code points it spans. Going down from
the top lane, adding up spans until the rank is reached, finds both cuts
exactly without walking through a long text unit by unit.

Spark draws the cuts, slices the texts and puts them together; only the ranks
go through Python, for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changejoin.llm.text_arrays import WHITE, slices

#: Put before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Links of a lane that one link of the next lane spans.
SPAN = 16

CUTS = pa.struct([("units", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


class SkipLists:
    """Skip lists over the units of many texts, side by side.

    `widths` has the code points of every unit; those of text i lie at
    bounds[i] to bounds[i + 1].
    """

    def __init__(self, widths: np.ndarray, bounds: np.ndarray):
        self.lanes = [(bounds, np.ones(len(widths), np.int64), widths)]
        while (np.diff(bounds) > SPAN).any():
            links = -(-np.diff(bounds) // SPAN)
            above = np.concatenate([[0], np.cumsum(links)])
            # Where each link of the new lane starts in the lane below.
            starts = np.repeat(bounds[:-1] - above[:-1] * SPAN, links) + np.arange(above[-1]) * SPAN
            self.lanes.append((above, *(np.add.reduceat(w, starts) for w in self.lanes[-1][1:])))
            bounds = above

    def code_points(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of that rank, in each text."""
        left, passed, at = ranks.copy(), np.zeros(len(ranks), np.int64), None
        for lane in reversed(range(len(self.lanes))):
            bounds, units, points = self.lanes[lane]
            at = bounds[:-1].copy() if at is None else bounds[:-1] + (at - self.lanes[lane + 1][0][:-1]) * SPAN
            going = np.arange(len(ranks))
            while True:
                going = going[at[going] < bounds[going + 1]]
                going = going[units[at[going]] <= left[going]]
                if not len(going):
                    break
                left[going] -= units[at[going]]
                passed[going] += points[at[going]]
                at[going] += 1
        return passed


def unit_widths(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every unit of texts in UTF-8, and each text's bounds among the units."""
    white, last = WHITE[raw], np.zeros(len(raw), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    # A unit ends with its word, or with the text if white space follows the last word.
    ends = np.flatnonzero(last | (~white & np.append(white[1:], False))) + 1
    code_points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return np.diff(code_points[np.concatenate([[0], ends])]), np.searchsorted(ends, bounds, "right")


def _cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, *draws in columns:
        found = [pa.array([], CUTS)]
        draws = [d.to_numpy() for d in draws]
        for first, last, raw, bounds in slices(texts):
            widths, places = unit_widths(raw, bounds)
            units, lists = np.diff(places), SkipLists(widths, places)
            ranks = np.sort([d[first:last] % (units + 1) for d in draws], axis=0)
            cuts = [lists.code_points(r) for r in ranks]
            found.append(pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (units, *cuts)], fields=list(CUTS)))
        yield pa.concat_arrays(found)


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must be found again in a text put together: none may run into another."""
    tails = {m[i:] for m in markers for i in range(1, len(m))}
    if len(set(markers)) < 3 or not all(markers) or any(
            a != b and a in b for a in markers for b in markers) or any(m.startswith(t) for m in markers for t in tails):
        raise ValueError(f"markers overlap: {markers}")


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the text put together and its form alone."""
    prefix, suffix, middle = markers

    def after(start: str, end: str | None = None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    return (F.when(form == PREFIX_FIRST, F.concat(after(prefix, suffix), after(middle), after(suffix, middle)))
            .when(form == SUFFIX_FIRST, F.concat(after(prefix, middle), after(middle), after(suffix, prefix)))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn `percent` of the texts into fill-in-the-middle form, whole texts always.

    Returns one row per document: id, units, form, output, prefix_chars and
    middle_chars (code points, null for plain texts). `form` is `psm` or `spm`,
    by whether prefix or suffix comes first, the latter for
    `suffix_first_percent` of them; or `plain` for all others, for empty texts
    and for those that hold a marker, whose output is the text itself.

    Every draw depends on seed and id alone, so a repeated run gives the same
    texts, and rows with the same id get the same draws. A null text counts as
    empty, a null id as an empty one; other columns aren't read.
    """
    _check_markers(markers)
    ident, text = F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    drawn = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(F.concat(F.lit(f"{seed}:"), ident), 256).alias("hash"))
    draws = [F.conv(F.substring("hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = drawn.select("id", "text", *(d.alias(f"draw{i}") for i, d in enumerate(draws))).withColumn(
        "cut", F.arrow_udf(_cuts, "units long, first long, second long")("text", "draw0", "draw1"))

    marked = F.lit(False)
    for m in markers:
        marked = marked | F.col("text").contains(m)
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), PLAIN)
            .when(F.col("draw3") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    parts = [F.lit(markers[0]), F.col("text").substr(F.lit(1), first),
             F.lit(markers[1]), F.col("text").substr(second + 1, F.length("text"))]
    middle = [F.lit(markers[2]), F.col("text").substr(first + 1, second - first)]
    output = (F.when(F.col("form") == PREFIX_FIRST, F.concat(*parts, *middle))
              .when(F.col("form") == SUFFIX_FIRST, F.concat(*parts[2:], *parts[:2], *middle)).otherwise(F.col("text")))
    formed = F.col("form") != PLAIN
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col), F.col("cut.units").alias("units"), "form", output.alias("output"),
        F.when(formed, F.col("cut.first")).alias("prefix_chars"),
        F.when(formed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"))
